"""Helpers for reading file streams and starting streaming queries.

Rows may arrive arbitrarily late, so state cannot be expired with a watermark. The jobs therefore keep
their state in warehouse tables rather than in the executors' state stores.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trade_lake.model import Table
from trade_lake.sources.warehouse import Warehouse


def read_file_stream(
    spark: SparkSession,
    source_dir: str,
    table: Table,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Stream Parquet files from `source_dir` using the table's declared schema."""
    return (
        spark.readStream.schema(table.ddl)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )


def start(
    writer: DataStreamWriter, warehouse: Warehouse, target: Table, every: str | None
) -> StreamingQuery:
    """Start or resume the query that maintains `target`, with its checkpoint under the warehouse root.

    `every` is the trigger interval, such as "5 minutes". Without it, the query processes the available data and stops.
    """
    writer = writer.option(
        "checkpointLocation", f"{warehouse.root}/progress/{target.name}"
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def start_foreach_batch(
    stream: DataFrame,
    apply_batch: Callable[[Warehouse, DataFrame, int], None],
    warehouse: Warehouse,
    target: Table,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls `apply_batch` with each micro-batch and its ID. A batch is replayed after a failure."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(Warehouse(batch.sparkSession, warehouse.root), batch, batch_id)

    return start(
        stream.writeStream.foreachBatch(process_batch), warehouse, target, every
    )
