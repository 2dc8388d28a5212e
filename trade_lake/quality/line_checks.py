"""Line-level data quality checks: parse failures and invalid, duplicate or late-arriving records."""

from __future__ import annotations

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, when

from trade_lake import model, storage
from trade_lake.functions.dates import official_month
from trade_lake.functions.measures import percent_of_total, sum_or_zero
from trade_lake.functions.parsing import is_parseable
from trade_lake.functions.text import fingerprint
from trade_lake.operators.shaping import union_by_name
from trade_lake.sources.trade import Lines, Trade
from trade_lake.sources.warehouse import Warehouse

QUARANTINE = "stg_cuarentena"
ACCEPTED = "stg_aceptadas"

# Metadata fields that describe the source file rather than the line itself.
FILE_FIELDS = ("anio", "mes")

_UNPARSEABLE = 2


def profile_typed_fields(raw_df: DataFrame) -> DataFrame:
    """Count missing, unparseable and parseable values, actual zeros and negatives per file and typed field."""
    fields = (*model.DATE_FIELDS, *model.NUMBER_FIELDS, *model.AMOUNT_FIELDS)
    # Most lines share the same combination of value categories, so pre-aggregate before unpivoting.
    pattern_counts_df = raw_df.groupBy(
        "archivo", *[_classify_value(field).alias(field) for field in fields]
    ).count()
    category_conditions = {
        "missing": "kind IS NULL",
        "unreadable": f"kind = {_UNPARSEABLE}",
        "readable": f"kind <> {_UNPARSEABLE}",
        "zeros": "kind = 0",
        "negatives": "kind = -1",
    }
    return (
        pattern_counts_df.unpivot(["archivo", "count"], list(fields), "field", "kind")
        .groupBy("archivo", "field")
        .agg(
            *[
                expr(f"sum(if({condition}, count, 0)) AS {name}")
                for name, condition in category_conditions.items()
            ]
        )
    )


def _classify_value(field: str) -> Column:
    """Return null if missing, `_UNPARSEABLE` if parsing fails, the sign for amounts, and 1 otherwise."""
    raw_value = col(field)
    category = when(raw_value.isNull(), None).when(~is_parseable(field), _UNPARSEABLE)
    if field in model.AMOUNT_FIELDS:
        category = category.when(~raw_value.rlike("[1-9]"), 0).when(
            raw_value.contains("-"), -1
        )
    return category.otherwise(1)


def quarantine_lines(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Write each raw line to the accepted or quarantine table and return the quarantined lines' error flags."""
    typed_col = Lines(raw_df).field
    error_flags = {
        "no_declaration": typed_col("despacho_cifrado").isNull(),
        "no_item": typed_col("item").isNull(),
        "no_date": typed_col("oficializacion").isNull(),
        "bad_rate": typed_col("cotizacion") <= 0,
        "cleared_too_early": (
            typed_col("cancelacion") < typed_col("oficializacion")
        ).eqNullSafe(True),
    }
    is_invalid = reduce(or_, error_flags.values())
    outputs = {
        QUARANTINE: raw_df.where(is_invalid).withColumns(error_flags),
        ACCEPTED: raw_df.where(~is_invalid),
    }
    quarantined_df, _ = storage.run_concurrently(
        warehouse.spark, [partial(warehouse.save, *o) for o in outputs.items()]
    )
    return quarantined_df.select("line_id", "archivo", *error_flags)


def repeated_subitems(raw_df: DataFrame) -> DataFrame:
    """Find sub-items that appear on multiple lines and flag those whose raw values differ.

    Lines are compared by hash, so the shuffle carries 32 bytes of content per line instead of 45 fields.
    """
    content_hash = fingerprint(
        *[field for field in model.SOURCE_FIELDS if field not in FILE_FIELDS]
    )
    lines_df = Lines(raw_df.withColumn("content", content_hash)).lines(
        *model.SUBITEM_KEY, "line_id", "archivo", "content"
    )
    return (
        lines_df.dropna(subset=list(model.ITEM_KEY))
        .groupBy(*model.SUBITEM_KEY)
        .agg(
            count("*").alias("copies"),
            count_distinct("archivo").alias("files"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
            (F.min("content") != F.max("content")).alias("changed"),
        )
        .where("copies > 1")
    )


def summarise_carry_over(trade: Trade) -> DataFrame:
    """Aggregate lines, items and FOB by file and official month, with each file's share of the month's lines."""
    lines_df = trade.lines("archivo", "oficializacion").withColumn("line", lit(1))
    items_df = trade.items("archivo", "oficializacion", "fob_dolar")
    return (
        union_by_name([lines_df, items_df])
        .groupBy("archivo", official_month())
        .agg(
            count("line").alias("lines"),
            count("fob_dolar").alias("items"),
            sum_or_zero("fob_dolar").alias("fob_usd"),
        )
        .withColumn("month_share_pct", percent_of_total("lines", "anio_mes"))
    )
