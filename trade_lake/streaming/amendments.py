"""Tables maintained from the amendment feed, which contains duplicate and out-of-order rows.

Both jobs are idempotent, so replaying a batch has no effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trade_lake.functions.dates import utc_day, year_month
from trade_lake.functions.labels import RED_CHANNEL
from trade_lake.model import MONEY_TYPE, Table
from trade_lake.operators.joins import get_shuffle_partitions
from trade_lake.plans.amendments import newest_versions
from trade_lake.sources.trade import Lines
from trade_lake.sources.warehouse import Warehouse, list_partitions
from trade_lake.storage import checkpointed
from trade_lake.streaming import feeds
from trade_lake.streaming.state import AffectedBuckets, is_batch_pending

LATEST_AMENDMENTS = Table(
    "enmiendas_vigentes",
    {
        "despacho_cifrado": "string",
        "item": "int",
        "numero_subitem": "int",
        "amendment_id": "bigint",
        "emitido": "timestamp",
        "cancelacion": "date",
        "canal": "string",
        "fob_dolar": MONEY_TYPE,
        "iva": MONEY_TYPE,
        "bucket": "int",
    },
    partition="bucket",
)
SEEN_AMENDMENTS = Table(
    "enmiendas_recibidas",
    {"amendment_id": "bigint", "issue_day": "date"},
    "amendment_id",
    "issue_day",
)
DAILY_COUNTS = Table(
    "agg_enmiendas_por_dia",
    {
        "issue_day": "date",
        "aduana": "string",
        "amendments": "bigint",
        "red_channel": "bigint",
        "first_emitido": "timestamp",
        "last_emitido": "timestamp",
        "issue_month": "string",
    },
    partition="issue_month",
)


def track_latest(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each amended sub-item. After each batch, the table has one row per key."""
    versions = Lines(feed).lines(
        *[name for name in LATEST_AMENDMENTS.columns if name in feed.columns]
    )
    return feeds.start_foreach_batch(
        versions, merge_latest, warehouse, LATEST_AMENDMENTS, every
    )


def merge_latest(warehouse: Warehouse, batch: DataFrame, _number: int) -> None:
    AffectedBuckets(warehouse, LATEST_AMENDMENTS, newest_versions(batch)).merge(
        newest_versions
    )


def latest_amendments(warehouse: Warehouse) -> DataFrame:
    return warehouse.read_or_empty(LATEST_AMENDMENTS).drop("bucket")


def track_daily_counts(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain amendment counts per customs office and UTC issue date, deduplicated by amendment ID.

    A redelivered row keeps its original issue time, so each batch only checks IDs in its own date partitions.
    """
    amendments = feed.select(
        "amendment_id",
        "emitido",
        "aduana",
        "canal",
        utc_day("emitido").alias("issue_day"),
    )
    return feeds.start_foreach_batch(
        amendments, update_daily_counts, warehouse, DAILY_COUNTS, every
    )


def update_daily_counts(warehouse: Warehouse, batch: DataFrame, number: int) -> None:
    """Add new amendments to the counts, marking them as seen only after the counts are committed."""
    incoming = checkpointed(batch.distinct())
    seen_ids = warehouse.read_partitions(
        SEEN_AMENDMENTS, list_partitions(incoming, SEEN_AMENDMENTS)
    )
    new_rows = checkpointed(
        incoming.join(seen_ids, "amendment_id", "anti").withColumn(
            "issue_month", year_month("issue_day")
        )
    )
    if is_batch_pending(warehouse, DAILY_COUNTS, number) and (
        month_partitions := list_partitions(new_rows, DAILY_COUNTS)
    ):
        keys = ("issue_month", "issue_day", "aduana")
        is_red = f"bigint(canal <=> '{RED_CHANNEL}') AS red_channel"
        deltas = new_rows.selectExpr(
            *keys,
            "1 AS amendments",
            is_red,
            "emitido first_emitido",
            "emitido last_emitido",
        )
        agg_funcs = {
            "amendments": F.sum,
            "red_channel": F.sum,
            "first_emitido": F.min,
            "last_emitido": F.max,
        }
        counts = (
            warehouse.read_partitions(DAILY_COUNTS, month_partitions)
            .unionByName(deltas)
            .groupBy(*keys)
        )
        counts = counts.agg(
            *[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
        )
        warehouse.rewrite(DAILY_COUNTS, counts, month_partitions, batch=number)
    warehouse.append(
        SEEN_AMENDMENTS,
        new_rows.repartitionByRange(
            get_shuffle_partitions(warehouse.spark), "issue_day", "amendment_id"
        ),
    )


def daily_counts(warehouse: Warehouse) -> DataFrame:
    return warehouse.read_or_empty(DAILY_COUNTS).drop("issue_month")
