"""Read and write the warehouse, a directory of named Parquet tables."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from trade_lake import model, storage
from trade_lake.model import FILE_PARTITION, PART, Dimension, Table
from trade_lake.operators.joins import SizedFrame, measure_sizes
from trade_lake.operators.shaping import union_by_name
from trade_lake.sources.file_log import FileLog


def conform_to_schema(rows: DataFrame, table: Table, *extra_exprs: str) -> DataFrame:
    """Cast and reorder `rows` to the table schema, append `extra_exprs` and tag the primary key in column metadata."""
    rows = rows.selectExpr(
        *[
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in table.columns.items()
        ],
        *extra_exprs,
    )
    return (
        rows.withMetadata(table.primary_key, {"primary_key": True})
        if table.primary_key
        else rows
    )


def list_partitions(rows: DataFrame, table: Table) -> list[str]:
    """Return the partition paths for `rows`. Values are not escaped, so they must be numbers, dates or plain names."""
    values = (
        rows.select(*[col(name).cast("string") for name in table.partition_columns])
        .distinct()
        .collect()
    )
    return [
        "/".join(map("{}={}".format, table.partition_columns, value))
        for value in values
    ]


def _stored_columns(table: Table) -> dict[str, str]:
    hidden_cols = {FILE_PARTITION: "bigint", PART: "int"}
    return {
        **table.columns,
        **{
            name: dtype
            for name, dtype in hidden_cols.items()
            if name in table.partition_columns
        },
    }


def _next_version(table: Table) -> Table:
    return dataclasses.replace(table, name=f"next/{table.name}")


class Warehouse:
    """The Parquet tables under `root`, which defaults to a new shared scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or storage.new_scratch_path(spark, "warehouse")
        self.files = FileLog(self.journal("files"))

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def has(self, table: Table) -> bool:
        return storage.exists(self.spark, self.path(table))

    def journal(self, name: str) -> storage.Journal:
        return storage.Journal(self.spark, f"{self.root}/journals/{name}")

    def read(self, table: Table) -> DataFrame:
        return (
            self._scan(table).selectExpr(*table.columns)
            if table.partition
            else self._scan(table)
        )

    def read_or_empty(self, table: Table) -> DataFrame:
        return (
            self.read(table)
            if self.has(table)
            else self._no_rows(table).select(*table.columns)
        )

    def read_located(self, table: Table) -> DataFrame:
        """Read the table with all its partition columns, including hidden ones."""
        return self._scan(table)

    def read_partitions(self, table: Table, partitions: Sequence[str]) -> DataFrame:
        """Read `partitions` (see `list_partitions`) with their partition columns, without listing any others."""
        paths = [f"{self.path(table)}/{partition}" for partition in partitions]
        existing_paths = [path for path in paths if storage.exists(self.spark, path)]
        return (
            self._scan(table, *existing_paths, basePath=self.path(table))
            if existing_paths
            else self._no_rows(table)
        )

    def read_file_rows(self, table: Table, file_names: Sequence[str]) -> DataFrame:
        """Read the rows loaded from the given source files, using partition pruning."""
        hashes = [xxhash64(lit(name)) for name in file_names]
        return (
            self._scan(table)
            .where(col(FILE_PARTITION).isin(hashes))
            .selectExpr(*table.columns)
        )

    def declare(self, table: Table) -> None:
        """Create or truncate the table, leaving an empty Parquet file that records its schema."""
        self.finish_rewrite(table)
        self.replace(table, self._no_rows(table))
        if table.partition:
            # Spark writes no files for an empty partitioned table, so store the schema in a placeholder partition.
            self._clear(
                table,
                "/".join(
                    f"{name}=__HIVE_DEFAULT_PARTITION__"
                    for name in table.partition_columns
                ),
            )

    def replace(self, table: Table, rows: DataFrame) -> None:
        self._write(table, rows, "overwrite", "static")

    def replace_partitions(self, table: Table, rows: DataFrame) -> None:
        """Overwrite only the partitions present in `rows`. Use `rewrite` if `rows` is derived from the table."""
        self._write(table, rows, "overwrite", "dynamic")

    def rewrite(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Sequence[str] | None = None,
        **metadata: Any,
    ) -> None:
        """Overwrite a table, or the given `partitions` (see `list_partitions`), with rows derived from it.

        The rows are staged first, so a crash causes no data loss. `metadata` is committed together with them.
        """
        self.replace(_next_version(table), rows)
        self.journal(table.name).append(
            rewriting=True, partitions=partitions, notes=metadata
        )
        self.finish_rewrite(table)

    def finish_rewrite(self, table: Table) -> dict[str, Any]:
        """Complete the table's last rewrite if it is still pending, and return its commit metadata."""
        journal = self.journal(table.name)
        staged_table = _next_version(table)
        last_entry = journal.last()
        if last_entry.get("rewriting"):
            partitions = last_entry["partitions"]
            (self.replace if partitions is None else self.replace_partitions)(
                table, self._scan(staged_table)
            )
            for partition in partitions or ():
                if not storage.exists(
                    self.spark, f"{self.path(staged_table)}/{partition}"
                ):
                    self._clear(table, partition)
            journal.append(rewriting=False, notes=last_entry["notes"])
        return last_entry.get("notes", {})

    def append(self, table: Table, rows: DataFrame) -> None:
        self._write(table, rows, "append", "static")

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a job's result as the table `name`, overwriting any existing one, and read it back."""
        return storage.store(rows, f"{self.root}/{name}", "overwrite")

    def delete_file_rows(self, table: Table, file_name: str) -> None:
        """Delete the rows loaded from one source file, without rewriting other partitions."""
        [file_hash] = self.spark.sql("SELECT xxhash64(?)", [file_name]).first()
        if not storage.exists(
            self.spark, f"{self.path(table)}/{FILE_PARTITION}={file_hash}"
        ):
            return
        partition_spec = ", ".join(
            [f"{FILE_PARTITION} = '{file_hash}'", *table.partition_columns[1:]]
        )
        self.spark.sql(
            f"INSERT OVERWRITE {{stored}} PARTITION ({partition_spec}) SELECT * FROM {{nothing}}",
            stored=self._scan(table),
            nothing=self._no_rows(table).drop(FILE_PARTITION),
        )

    def create_views(self) -> None:
        """Register the stored tables as temporary views for Spark SQL."""
        for table in filter(self.has, (*model.BASE_TABLES, model.MONTHLY_REVENUE)):
            self.read(table).createOrReplaceTempView(table.name)

    def members(self, dimensions: Sequence[Dimension] = model.DIMENSIONS) -> DataFrame:
        """Union the stored dimensions as (dim_name, member_id, clave), where `clave` is the natural key."""
        return union_by_name(
            self.read_or_empty(dimension).selectExpr(
                f"'{dimension.name}' AS dim_name",
                f"CAST({dimension.primary_key} AS bigint) AS member_id",
                f"CAST({dimension.natural_key} AS string) AS clave",
            )
            for dimension in dimensions
        )

    def key_tables(
        self, dimensions: Sequence[Dimension]
    ) -> dict[Dimension, SizedFrame]:
        """Return a key lookup per dimension, with columns named after the source field and the fact's foreign key."""
        lookups = [
            self.read(d).selectExpr(
                f"{d.natural_key} AS {d.field}", f"{d.primary_key} AS {d.fact_key}"
            )
            for d in dimensions
        ]
        return dict(zip(dimensions, measure_sizes(lookups)))

    def _scan(self, table: Table, *paths: str, **options: str) -> DataFrame:
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in _stored_columns(table).items()
        )
        reader = self.spark.read.schema(schema).options(
            partitionOverwriteMode="static", **options
        )
        return reader.parquet(*paths or [self.path(table)])

    def _no_rows(self, table: Table) -> DataFrame:
        null_exprs = [
            f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in _stored_columns(table).items()
        ]
        return (
            self.spark.range(0, numPartitions=1).selectExpr(*null_exprs).where("false")
        )

    def _clear(self, table: Table, partition: str) -> None:
        empty_df = conform_to_schema(self._no_rows(table), table).drop(
            *table.partition_columns
        )
        empty_df.write.parquet(f"{self.path(table)}/{partition}", "overwrite")

    def _write(
        self, table: Table, rows: DataFrame, mode: str, overwrite_mode: str
    ) -> None:
        hidden_cols = {
            FILE_PARTITION: "xxhash64(string(archivo))",
            PART: PART if PART in rows.columns else table.part_rule,
        }
        partition_exprs = [
            f"{expr} AS {name}"
            for name, expr in hidden_cols.items()
            if name in table.partition_columns
        ]
        writer = conform_to_schema(rows, table, *partition_exprs).write.option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.parquet(self.path(table), mode, table.partition_columns or None)
