"""Clean incoming lines and stream them into a staging table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trade_lake import model
from trade_lake.functions.dates import official_month
from trade_lake.plans.staging import staged, staged_lines
from trade_lake.sources.warehouse import Warehouse, conform_to_schema
from trade_lake.streaming import feeds

# Separate from the batch staging table, since readers of a file sink only see files listed in its metadata log.
LIVE_STAGING = replace(model.STAGING, name="stg_aduana_continua", partition=None)


def ingest_lines(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Parse a stream of raw lines and append them to the live staging table.

    The file sink logs the files of each committed batch, giving exactly-once output even across restarts.
    """
    rows = conform_to_schema(staged(feed), LIVE_STAGING)
    writer = rows.writeStream.format("parquet").option(
        "path", warehouse.path(LIVE_STAGING)
    )
    return feeds.start(writer, warehouse, LIVE_STAGING, every)


def ingested_lines(warehouse: Warehouse) -> DataFrame:
    """Return the main fields of the lines ingested so far."""
    key_cols = ["line_id", "archivo", *model.SUBITEM_KEY, "oficializacion"]
    value_cols = ["pais_origen", "mercaderia", "fob_dolar", "iva"]
    lines = staged_lines(warehouse.read_or_empty(LIVE_STAGING)).lines(
        *key_cols, *value_cols
    )
    return lines.select(*key_cols, official_month(), *value_cols)
