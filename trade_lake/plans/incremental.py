"""Incremental file loads and withdrawals for the fact table, maintaining one first-line flag per item.

A new file's rows are written once, and existing data is rewritten only in the parts where a flag changes.
Changes are derived from the lines, never from the flags, so a run interrupted between writes is
safe to retry.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    row_number,
    struct,
    xxhash64,
)

from trade_lake import model, storage
from trade_lake.functions.measures import null_unless, coalesce_zero, sum_or_zero
from trade_lake.operators.bitmaps import build_id_bitmap, split_by_bloom_filter
from trade_lake.operators.joins import SizedFrame, lookup_join, materialise_with_size
from trade_lake.operators.shaping import union_by_name
from trade_lake.plans.amended_star import describe_by_current_lines
from trade_lake.plans.dimensions import extend_dimensions
from trade_lake.plans.fact import DEFAULT_BATCH, fact_rows, located_lines, revise_fact
from trade_lake.plans.olap import refresh_summaries
from trade_lake.plans.staging import staged, staged_lines
from trade_lake.sources.trade import Lines, Trade, line_order
from trade_lake.sources.warehouse import Warehouse, list_partitions

log = logging.getLogger(__name__)

_LOAD_METRICS = {
    "load_order": "int",
    **dict.fromkeys(
        ("lines_added", "items_added", "flags_moved", "total_items"), "bigint"
    ),
    "total_fob": model.TOTAL_TYPE,
}
_LINE_FIELDS = (*model.SUBITEM_KEY, "line_id", "fob_dolar")


def load_new_files(
    warehouse: Warehouse, raw_lines: DataFrame, batch_id: str = DEFAULT_BATCH
) -> None:
    """Load the new files in `raw_lines` into staging and the star schema, and refresh the monthly totals."""
    new_files = _find_new_files(warehouse, raw_lines)
    new_lines = lookup_join(
        raw_lines, new_files, ["archivo"], spread_by="line_id", how="semi"
    )
    warehouse.replace_partitions(model.STAGING, staged(new_lines))
    staged_rows = warehouse.read_partitions(
        model.STAGING, list_partitions(new_files.rows, model.STAGING)
    )
    add_files(warehouse, staged_lines(staged_rows), batch_id)
    refresh_summaries(warehouse)


def add_files(
    warehouse: Warehouse, lines: Lines, batch_id: str = DEFAULT_BATCH
) -> None:
    """Load new files into the star schema, one at a time in arrival order.

    Key lookup, comparison and writing run once for all new files, using a scratch directory. Each file's
    partition is then moved into the fact table, and the flag is cleared on the lines it supersedes.
    """
    warehouse.finish_rewrite(model.FACT)
    if not warehouse.has(model.FACT):
        warehouse.declare(model.FACT)
    new_files = _find_new_files(warehouse, lines.table)
    if not new_files.count:
        return
    file_order = new_files.select("archivo", "turn")
    new_lines = lines.over(
        lookup_join(
            lines.table, file_order, ["archivo"], spread_by="line_id", how="inner"
        )
    )
    existing_lines = lookup_join(
        located_lines(warehouse),
        new_files,
        ["archivo"],
        spread_by="line_id",
        how="anti",
    )
    with storage.scratch_folder(
        warehouse.spark, "additions", parent=warehouse.root
    ) as scratch_dir:
        scratch_warehouse = Warehouse(warehouse.spark, scratch_dir)
        metrics, flag_updates = _prepare_fact_rows(
            warehouse, scratch_warehouse, existing_lines, new_lines, batch_id
        )
        previous_load_count = get_added_files(warehouse).count()
        file_loads = metrics.join(new_files.rows, "turn").withColumn(
            "load_order", col("turn") + previous_load_count
        )
        for file_load in storage.checkpointed(
            file_loads.orderBy("turn")
        ).toLocalIterator():
            _apply_file_load(warehouse, scratch_warehouse, file_load, flag_updates)


def get_added_files(warehouse: Warehouse) -> DataFrame:
    """Return load metrics and running totals for each file added since the last full load."""
    return warehouse.files.additions(
        ", ".join(f"{name} {data_type}" for name, data_type in _LOAD_METRICS.items())
    )


def _find_new_files(warehouse: Warehouse, lines: DataFrame) -> SizedFrame:
    """Return files not yet loaded, with a load sequence number (`turn`) from 1; 0 denotes existing data."""
    files = lines.groupBy("archivo").agg(
        F.min("line_id").alias("arrival"), count("*").alias("lines_added")
    )
    # The unpartitioned window is safe: there is only one row per new file.
    load_columns = {
        "turn": row_number().over(Window.orderBy("arrival")),
        model.FILE_PARTITION: xxhash64("archivo"),
    }
    return materialise_with_size(
        files.join(warehouse.files.loaded(), "archivo", "anti").withColumns(
            load_columns
        )
    )


def _prepare_fact_rows(
    warehouse: Warehouse,
    scratch_warehouse: Warehouse,
    existing_lines: DataFrame,
    new_lines: Trade,
    batch_id: str,
) -> tuple[DataFrame, SizedFrame]:
    """Write new fact rows to `scratch_warehouse` and return the metrics and flag updates for each file load."""
    spark = warehouse.spark
    incoming = _to_sortable_lines(new_lines.lines(*_LINE_FIELDS, "turn"))
    existing = _to_sortable_lines(
        existing_lines.select(*_LINE_FIELDS, "es_primer_subitem", lit(0).alias("turn"))
    )
    candidates, unaffected = split_by_bloom_filter(existing, incoming, model.ITEM_KEY)
    first_line_changes, _ = storage.run_concurrently(
        spark,
        [
            lambda: storage.store(
                _find_first_line_changes(union_by_name([candidates, incoming])),
                f"{scratch_warehouse.root}/takeovers",
            ),
            lambda: extend_dimensions(warehouse, new_lines),
        ],
    )
    first_line_bitmap = build_id_bitmap(
        first_line_changes.where("turn > 0"), "line.place.line_id"
    )
    scratch_warehouse.replace(
        model.FACT, fact_rows(warehouse, new_lines, first_line_bitmap, batch_id)
    )

    superseded = first_line_changes.where("holder IS NOT NULL").selectExpr(
        "holder.place.line_id", "turn", "false AS new_flag"
    )
    flag_updates = _locate_changes(
        existing_lines.unionByName(located_lines(scratch_warehouse)), superseded
    )
    return (
        _compute_load_metrics(
            union_by_name(
                [
                    first_line_changes,
                    unaffected.where("es_primer_subitem"),
                    new_lines.lines("turn"),
                ]
            )
        ),
        flag_updates,
    )


def _locate_changes(lines: DataFrame, changes: DataFrame) -> SizedFrame:
    """Add fact partition columns to changes keyed by `line_id`, in the format `revise_fact` expects."""
    line_partitions = lines.select("line_id", *model.FACT.partition_columns)
    located_changes = lookup_join(
        line_partitions, changes, ["line_id"], spread_by="line_id", how="inner"
    )
    return materialise_with_size(
        located_changes.withColumnRenamed("line_id", "id_fact")
    )


def _apply_file_load(
    warehouse: Warehouse,
    scratch_warehouse: Warehouse,
    file_load: Row,
    flag_updates: SizedFrame,
) -> None:
    partition = f"{model.FILE_PARTITION}={file_load.file_hash}"
    source_path, target_path = (
        f"{wh.path(model.FACT)}/{partition}" for wh in (scratch_warehouse, warehouse)
    )
    if storage.exists(warehouse.spark, target_path):
        warehouse.delete_file_rows(model.FACT, file_load.archivo)
    storage.publish(warehouse.spark, source_path, target_path)
    if file_load.flags_moved:
        revise_fact(warehouse, flag_updates.where(f"turn = {file_load.turn}"))
    warehouse.files.added(
        file_load.archivo, **{name: file_load[name] for name in _LOAD_METRICS}
    )
    log.info(
        "%s: %d lines added, %d flags moved",
        file_load.archivo,
        file_load.lines_added,
        file_load.flags_moved,
    )


def _find_first_line_changes(lines: DataFrame) -> DataFrame:
    """Return each `line` that becomes its item's first in a load (`turn`), with the previous first (`holder`)."""
    first_per_load = lines.groupBy(*model.ITEM_KEY, "turn").agg(
        F.min("line").alias("line")
    )
    # Pre-aggregation limits each window partition to one row per load, regardless of the item's line count.
    previous_loads_window = (
        Window.partitionBy(*model.ITEM_KEY)
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates = first_per_load.select(
        "turn", "line", F.min("line").over(previous_loads_window).alias("holder")
    )
    return candidates.where("holder IS NULL OR line < holder")


def _to_sortable_lines(lines: DataFrame) -> DataFrame:
    """Add a sortable `line` struct whose minimum per item is that item's first line."""
    return lines.withColumn("line", struct(line_order().alias("place"), "fob_dolar"))


def _compute_load_metrics(first_line_changes: DataFrame) -> DataFrame:
    """Compute deltas and running totals per load. Rows with a null `line` only ensure their load is included."""
    deltas = first_line_changes.groupBy("turn").agg(
        (count("line") - count("holder")).alias("items_added"),
        count("holder").alias("flags_moved"),
        (sum_or_zero("line.fob_dolar") - sum_or_zero("holder.fob_dolar")).alias(
            "fob_change"
        ),
    )
    running_window = Window.orderBy("turn")
    totals = {
        "total_items": F.sum("items_added").over(running_window),
        "total_fob": F.sum("fob_change").over(running_window),
    }
    return deltas.withColumns(totals)


def withdraw_file(warehouse: Warehouse, file_name: str) -> DataFrame:
    """Delete a file's lines from the warehouse and return the outcome for each affected item.

    Dimension members are retained to keep ids stable, but descriptions for the file's tariff codes are
    recomputed from the remaining staged lines. Idempotent.
    """
    warehouse.finish_rewrite(model.FACT)
    lines = located_lines(warehouse)
    affected = storage.checkpointed(
        _first_lines_before_and_after_withdrawal(lines, file_name)
    )
    if warehouse.files.holds(file_name) or not affected.isEmpty():
        new_first_lines = affected.where("new <> old").selectExpr(
            "new.place.line_id", "true AS new_flag"
        )
        revise_fact(warehouse, _locate_changes(lines, new_first_lines))
        if warehouse.has(model.STAGING):
            describe_by_current_lines(
                warehouse,
                warehouse.read_file_rows(model.STAGING, [file_name]),
                file_name,
            )
        else:
            log.warning(
                "The warehouse has no staging table, so products keep the descriptions from %s",
                file_name,
            )
        for table in filter(warehouse.has, (model.STAGING, model.FACT)):
            warehouse.delete_file_rows(table, file_name)
        if warehouse.has(model.MONTHLY_REVENUE):
            refresh_summaries(warehouse)
        warehouse.files.withdrawn(file_name)

    return affected.select(
        *model.ITEM_KEY,
        "lines_removed",
        col("old.place.line_id").alias("old_line_id"),
        col("new.place.line_id").alias("new_line_id"),
        expr(
            "CASE WHEN new IS NULL THEN 'removed' WHEN new <> old THEN 'reflagged' ELSE 'kept' END AS outcome"
        ),
        (coalesce_zero("new.fob_dolar") - col("old.fob_dolar"))
        .cast(model.TOTAL_TYPE)
        .alias("fob_change"),
    )


def _first_lines_before_and_after_withdrawal(
    fact_lines: DataFrame, file_name: str
) -> DataFrame:
    """Return the first line before (`old`) and after (`new`) withdrawal for each item with a line in the file."""
    lines = _to_sortable_lines(fact_lines.select(*_LINE_FIELDS, model.FILE_PARTITION))
    in_file = col(model.FILE_PARTITION) == xxhash64(lit(file_name))
    candidates, _ = split_by_bloom_filter(lines, lines.where(in_file), model.ITEM_KEY)
    return (
        candidates.groupBy(*model.ITEM_KEY)
        .agg(
            count_if(in_file).alias("lines_removed"),
            F.min("line").alias("old"),
            F.min(null_unless(~in_file, "line")).alias("new"),
        )
        .where("lines_removed > 0")
    )
