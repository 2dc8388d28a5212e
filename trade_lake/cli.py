"""Load, maintain, check and report on a customs-trade warehouse."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from trade_lake import model, storage
from trade_lake.catalog import AUDITS, JOBS, STAR_REPORTS, call_with_options
from trade_lake.plans import amended_star, backfill, incremental, olap
from trade_lake.plans.fact import DEFAULT_BATCH
from trade_lake.plans.refresh import STEPS, Load
from trade_lake.quality import raw_verification
from trade_lake.session import build_session
from trade_lake.sources import tables
from trade_lake.sources.csv_files import land_files
from trade_lake.sources.monthly_csv import Delivery
from trade_lake.sources.star import Star
from trade_lake.sources.warehouse import Warehouse
from trade_lake.streaming import amendments, feeds, kpis, staging

log = logging.getLogger(__name__)

# A result with more columns is printed as a list.
MAX_TABLE_COLUMNS = 20

# Each stream's input table, its job, and the reader of what it maintains.
STREAMS = {
    "staging": (tables.RAW_LINES, staging.ingest_lines, staging.ingested_lines),
    "monthly-kpis": (tables.RAW_LINES, kpis.track_monthly_kpis, kpis.monthly_kpis),
    "latest-amendments": (
        tables.AMENDMENTS,
        amendments.track_latest,
        amendments.latest_amendments,
    ),
    "daily-amendments": (
        tables.AMENDMENTS,
        amendments.track_daily_counts,
        amendments.daily_counts,
    ),
}


class Commands:
    """One method per command. Each returns the rows to show."""

    def __init__(self, spark: SparkSession, options: Namespace, scratch: str) -> None:
        self.spark = spark
        self.options = options
        self.scratch = scratch

    def refresh(self) -> DataFrame:
        """Rebuild the warehouse from the monthly CSV files, or run or resume some of the steps."""
        options = self.options
        warehouse = Warehouse(self.spark, options.warehouse)
        load = Load(
            warehouse,
            self._lines,
            self._dictionary,
            options.export_dir,
            options.batch_id,
        )
        (load.resume if options.resume else load.run)(options.steps)
        return load.report()

    def check_files(self) -> DataFrame:
        """Check the monthly CSV files before loading them."""
        return Delivery(self._records()).check()

    def add_files(self) -> DataFrame:
        """Add the CSV files that the warehouse does not hold yet."""
        warehouse = Warehouse(self.spark, self.options.warehouse)
        warehouse.finish_rewrite(model.FACT)
        # An amended line leaves the fact, but keeps its id in staging.
        ids = [
            warehouse.read_or_empty(table).select(table.primary_key)
            for table in (model.STAGING, model.FACT)
        ]
        [last_id] = (
            ids[0].union(ids[1]).selectExpr("greatest(max(line_id), 0L)").first()
        )
        records = self._records(
            first_line_id=last_id + 1, skip=warehouse.files.loaded()
        )
        if records.isEmpty():
            log.warning("There is no new CSV file in %s", self.options.csv_dir)
        else:
            incremental.load_new_files(
                warehouse, Delivery(records).lines(), self.options.batch_id
            )
        return incremental.get_added_files(warehouse).orderBy("load_order")

    def withdraw(self) -> DataFrame:
        """Take one file back out of the warehouse."""
        return incremental.withdraw_file(
            self._loaded_warehouse(), self.options.file_name
        )

    def amend(self) -> DataFrame:
        """Apply a data folder's amendments to the warehouse, and show the monthly totals."""
        warehouse = self._loaded_warehouse()
        amended_star.amend_star(
            warehouse, self._input(tables.AMENDMENTS), self.options.batch_id
        )
        return warehouse.read(model.MONTHLY_REVENUE)

    def backfill(self) -> DataFrame:
        """Add a data folder's older load to the warehouse, and show the monthly totals."""
        warehouse = self._loaded_warehouse()
        older = self._input(tables.ARCHIVE_FACTS), self._input(tables.ARCHIVE_MEMBERS)
        backfill.backfill(warehouse, *older, self.options.batch_id)
        return warehouse.read(model.MONTHLY_REVENUE)

    def report(self) -> DataFrame:
        """Run a standing report on the warehouse or on its export."""
        export_dir = self.options.export_dir
        star = Star(
            self._loaded_warehouse(export_dir),
            model.PUBLISHED_FACT if export_dir else model.FACT,
        )
        return call_with_options(
            STAR_REPORTS[self.options.name], star, year=self.options.year
        )

    def sql(self) -> DataFrame:
        """Run a Spark SQL query over the warehouse's tables and the item view."""
        warehouse = self._loaded_warehouse()
        warehouse.create_views()
        olap.create_item_view(Star(warehouse))
        return self.spark.sql(self.options.query)

    def audit(self) -> DataFrame:
        """Audit the warehouse as it is stored: all figures at a glance, or one check in detail."""
        return AUDITS[self.options.check](self._loaded_warehouse())

    def verify(self) -> DataFrame:
        """Recompute a month's totals or rankings from the CSV files alone."""
        check = (
            raw_verification.month_totals
            if self.options.figures == "totals"
            else raw_verification.month_rankings
        )
        return check(self._lines(), self.options.year, self.options.month)

    def reconcile(self) -> DataFrame:
        """Set the warehouse's monthly figures beside those of the CSV files."""
        return raw_verification.reconcile(
            Star(self._loaded_warehouse()), self._lines(), self.options.year
        )

    def stream(self) -> DataFrame:
        """Keep a table current from the Parquet files that arrive in an inbox."""
        table, start, read_result = STREAMS[self.options.name]
        warehouse = Warehouse(self.spark, self.options.warehouse)
        start(
            feeds.read_file_stream(self.spark, self.options.inbox, table),
            warehouse,
            self.options.every,
        ).awaitTermination()
        return read_result(warehouse)

    def land(self) -> DataFrame:
        """Turn the CSV files into the input tables of a data folder, on which any job can run."""

        def write(table: model.Table, rows: DataFrame) -> DataFrame:
            return storage.store(
                rows.select(*table.columns),
                tables.input_path(self.options.data_dir, table),
            )

        records = self._records()
        lines = write(tables.RAW_LINES, Delivery(records).lines())
        write(tables.RAW_RECORDS, records)
        if (dictionary := self._dictionary()) is not None:
            write(tables.DESTINATIONS, dictionary)
        return lines.groupBy("archivo").agg(count("*").alias("lines"))

    def run(self) -> DataFrame:
        """Run a job on the input tables of a data folder."""
        options = self.options
        job = JOBS[self.options.job]
        settings = {
            "year": options.year,
            "month": options.month,
            "file_name": options.file_name,
        }
        return call_with_options(
            job,
            self.spark,
            options.data_dir,
            warehouse_dir=options.warehouse,
            **settings,
        )

    def _loaded_warehouse(self, root: str | None = None) -> Warehouse:
        warehouse = Warehouse(self.spark, root or self.options.warehouse)
        if not warehouse.has(model.FACT):
            raise FileNotFoundError(
                f"There is no loaded warehouse at {warehouse.root}."
            )
        return warehouse

    def _input(self, table: model.Table) -> DataFrame:
        return tables.read_input(self.spark, self.options.data_dir, table)

    def _records(self, **selection: Any) -> DataFrame:
        if not self.options.csv_dir:
            raise ValueError("The staging step needs --csv-dir.")
        return land_files(
            self.spark, self.options.csv_dir, f"{self.scratch}/records", **selection
        )

    def _lines(self) -> DataFrame:
        return Delivery(self._records()).lines()

    def _dictionary(self) -> DataFrame | None:
        path = self.options.dictionary
        if not path or not storage.exists(self.spark, path):
            return None
        records = land_files(self.spark, path, f"{self.scratch}/dictionary")
        return Delivery(records).lines(list(tables.DESTINATIONS.columns))


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="trade_lake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("jobs", help="List the jobs that `run` knows.").set_defaults(
        command=None
    )

    def option(*flags: str, **settings: Any) -> ArgumentParser:
        holder = ArgumentParser(add_help=False)
        holder.add_argument(*flags, **settings)
        return holder

    general = [
        option(
            "--master", help="Spark master; by default that of spark-submit, or local"
        ),
        option(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        ),
        option(
            "--output",
            metavar="DIR",
            help="write the whole result as Parquet into this new folder",
        ),
        option(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="rows to print without --output (default: 50)",
        ),
    ]
    csv_dir = option("--csv-dir", required=True, help="folder of the monthly CSV files")
    warehouse = option(
        "--warehouse", required=True, metavar="DIR", help="folder of the warehouse"
    )
    data_dir = option("--data-dir", required=True, help="folder of the input tables")
    dictionary = option(
        "--dictionary",
        metavar="CSV",
        help="the dictionary of destination codes, saved as CSV",
    )
    batch_id = option(
        "--batch-id", default=DEFAULT_BATCH, help="stamped on the fact rows loaded"
    )
    year = option("--year", type=int, default=model.DEFAULT_YEAR)
    month = option("--month", type=int, default=1, choices=range(1, 13), metavar="1-12")

    def command(
        method: Callable[[Commands], DataFrame], *options: ArgumentParser
    ) -> ArgumentParser:
        name = method.__name__.replace("_", "-")
        purpose = method.__doc__
        added = commands.add_parser(
            name, help=purpose, description=purpose, parents=[*options, *general]
        )
        added.set_defaults(command=method)
        return added

    refresh = command(Commands.refresh, warehouse, dictionary, batch_id)
    refresh.add_argument(
        "--csv-dir", help="folder of the monthly CSV files; needed for the staging step"
    )
    refresh.add_argument(
        "--export-dir", help="where to publish the star (default: in the warehouse)"
    )
    refresh.add_argument("--steps", nargs="+", choices=STEPS, default=STEPS)
    refresh.add_argument(
        "--resume", action="store_true", help="start at the first unfinished step"
    )

    command(Commands.check_files, csv_dir)
    command(Commands.add_files, csv_dir, warehouse, batch_id)
    command(Commands.withdraw, option("file_name"), warehouse)
    command(Commands.amend, data_dir, warehouse, batch_id)
    command(Commands.backfill, data_dir, warehouse, batch_id)

    report = command(Commands.report, option("name", choices=STAR_REPORTS), year)
    source = report.add_mutually_exclusive_group(required=True)
    source.add_argument("--warehouse", metavar="DIR")
    source.add_argument("--export-dir")

    command(Commands.sql, option("query"), warehouse)
    command(
        Commands.audit,
        option("check", nargs="?", choices=AUDITS, default="figures"),
        warehouse,
    )
    command(
        Commands.verify,
        option("figures", choices=["totals", "rankings"]),
        csv_dir,
        year,
        month,
    )
    command(Commands.reconcile, csv_dir, warehouse, year)

    stream = command(Commands.stream, option("name", choices=STREAMS), warehouse)
    stream.add_argument("--inbox", required=True, metavar="DIR")
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running, as in "5 minutes"; else stop when caught up',
    )

    command(Commands.land, csv_dir, dictionary, data_dir)
    run = command(
        Commands.run, option("job", choices=JOBS, metavar="JOB"), data_dir, year, month
    )
    run.add_argument(
        "--warehouse",
        metavar="DIR",
        help="where a job stores its tables (default: a scratch folder)",
    )
    run.add_argument("--file-name", help="the file whose withdrawal is tried")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(arguments)
    if options.command is None:
        for name, job in JOBS.items():
            print(f"{name:30}{inspect.getdoc(job)}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("trade_lake").setLevel(logging.INFO)
    spark = build_session(
        options.master, dict(setting.partition("=")[::2] for setting in options.conf)
    )
    try:
        with storage.scratch_folder(spark, "command") as scratch:
            result = options.command(Commands(spark, options, scratch))
            if options.output:
                result.write.parquet(options.output)
            else:
                result.show(
                    options.show,
                    truncate=80,
                    vertical=len(result.columns) > MAX_TABLE_COLUMNS,
                )
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
