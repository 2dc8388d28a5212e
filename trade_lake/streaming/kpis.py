"""Monthly item counts, FOB and VAT per operation, updated incrementally from out-of-order lines.

Each batch reads the stored first lines for its declarations. If it contains an earlier line for an item,
the old contribution is retracted and the new one added. The totals are committed first, together with
the batch ID, so a replayed batch is not double-counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import StreamingQuery

from trade_lake import model
from trade_lake.functions.dates import official_month
from trade_lake.functions.measures import null_unless, sum_or_zero
from trade_lake.model import MONEY_TYPE, TOTAL_TYPE, Table
from trade_lake.operators.shaping import union_by_name
from trade_lake.sources.trade import Lines, line_order
from trade_lake.sources.warehouse import Warehouse
from trade_lake.streaming import feeds
from trade_lake.streaming.state import AffectedBuckets, is_batch_pending

_LINE = f"""struct<
    place: struct<subitem: int, line_id: bigint>,
    anio_mes: string, operacion: string, fob_usd: {MONEY_TYPE}, vat_usd: {MONEY_TYPE}
>"""
FIRST_LINES = Table(
    "kpi_primeras_lineas",
    {"despacho_cifrado": "string", "item": "int", "line": _LINE, "bucket": "int"},
    partition="bucket",
)
TOTALS = Table(
    "kpi_mensual",
    {
        "anio_mes": "string",
        "operacion": "string",
        "items": "bigint",
        "fob_usd": TOTAL_TYPE,
        "vat_usd": TOTAL_TYPE,
    },
)


def track_monthly_kpis(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the monthly totals from a stream of raw lines."""
    return feeds.start_foreach_batch(
        compute_contributions(feed), apply_batch, warehouse, TOTALS, every
    )


def monthly_kpis(warehouse: Warehouse) -> DataFrame:
    return warehouse.read_or_empty(TOTALS)


def compute_contributions(raw_lines: DataFrame) -> DataFrame:
    """Return each raw line's item key and contribution (`line`). Only an item's first line counts towards the totals."""
    lines = Lines(raw_lines).lines(
        *model.SUBITEM_KEY,
        "line_id",
        "oficializacion",
        "operacion",
        "fob_dolar",
        "iva_usd",
    )
    contribution = struct(
        line_order(), official_month(), "operacion", "fob_dolar", "iva_usd"
    ).cast(_LINE)
    return lines.select(*model.ITEM_KEY, contribution.alias("line"))


def apply_batch(warehouse: Warehouse, batch: DataFrame, number: int) -> None:
    """Update the totals and first-line state from one micro-batch of `compute_contributions` output."""
    buckets = AffectedBuckets(warehouse, FIRST_LINES, _first_lines(batch))
    if is_batch_pending(warehouse, TOTALS, number):
        totals = (
            union_by_name(
                [
                    monthly_kpis(warehouse),
                    _compute_deltas(buckets.stored, buckets.arrived),
                ]
            )
            .groupBy("anio_mes", "operacion")
            .agg(
                F.sum("items").alias("items"),
                *[sum_or_zero(name).alias(name) for name in ("fob_usd", "vat_usd")],
            )
        )
        warehouse.rewrite(TOTALS, totals.where("items > 0"), batch=number)
    buckets.merge(_first_lines)


def _first_lines(lines: DataFrame) -> DataFrame:
    return lines.groupBy(lines.drop("line").columns).agg(F.min("line").alias("line"))


def _compute_deltas(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return signed deltas that add each new first line to the totals and retract the line it replaces."""
    changes = (
        union_by_name([stored.withColumn("is_stored", lit(True)), incoming])
        .groupBy(*model.ITEM_KEY)
        .agg(
            F.min("line").alias("line"),
            F.min(null_unless("is_stored", "line")).alias("displaced"),
        )
        .where("displaced IS NULL OR line < displaced")
    )
    signed_lines = changes.selectExpr(
        "stack(2, 1, line, -1, displaced) AS (sign, line)"
    ).where("line IS NOT NULL")
    return signed_lines.select("sign", "line.*").selectExpr(
        "anio_mes",
        "operacion",
        "sign AS items",
        "sign * fob_usd AS fob_usd",
        "sign * vat_usd AS vat_usd",
    )
