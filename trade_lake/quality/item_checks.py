"""Consistency checks for items and declarations: across lines, against sub-items and against declared totals."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, isnotnull, lit, min_by

from trade_lake import model
from trade_lake.functions.measures import null_unless, sum_subitem_value, total
from trade_lake.functions.text import fingerprint
from trade_lake.operators.joins import lookup_join
from trade_lake.operators.picking import first_per_key
from trade_lake.operators.shaping import unpivot_row
from trade_lake.sources.trade import Lines, Trade, line_order
from trade_lake.storage import checkpointed

# Item-level fields that totals depend on. They should be identical on every line of an item.
HEADER_FIELDS = (
    "fob_dolar",
    "iva",
    "cotizacion",
    "kilo_neto",
    "kilo_bruto",
    "oficializacion",
    "posicion",
    "pais_origen",
)

# Declaration-level fields that should be identical on every line of a declaration.
DECLARATION_FIELDS = (*model.DATE_FIELDS, "aduana", "operacion", "canal")

# Absolute (USD) and relative tolerances between the sub-item total and the item's FOB; the larger applies.
VALUE_ALLOWANCE_USD = Decimal(1)
VALUE_ALLOWANCE_SHARE = Decimal("0.01")

# Rule name -> (declared value, expected value computed from its components, tolerance).
TAX_RULES = {
    "base_usd": (
        "imponible_dolar",
        "fob_dolar + flete_dolar + seguro_dolar + ajuste_a_incluir - ajuste_a_deducir",
        "0.05",
    ),
    "base_local": (
        "imponible_gs",
        "if(cotizacion > 0, imponible_dolar * cotizacion, NULL)",
        "cotizacion",
    ),
    "total": ("total", "derecho + isc + servicio + renta + iva + otros_amount", "5"),
}
_TAX_FIELDS = """
    imponible_dolar fob_dolar flete_dolar seguro_dolar ajuste_a_incluir ajuste_a_deducir
    imponible_gs cotizacion total derecho isc servicio renta iva otros_amount
""".split()


def find_header_conflicts(raw_lines: DataFrame) -> DataFrame:
    """Return one row per item and header field whose typed value differs across the item's lines.

    A first pass finds the few items whose raw strings differ; only their lines are unpivoted.
    """
    trade = Lines(raw_lines.withColumn("header", fingerprint(*HEADER_FIELDS)))
    candidate_items = (
        trade.lines(*model.ITEM_KEY, "header")
        .dropna()
        .groupBy(*model.ITEM_KEY)
        .agg((F.min("header") != F.max("header")).alias("differs"))
        .where("differs")
    )
    lines = trade.lines(*model.SUBITEM_KEY, "line_id", *HEADER_FIELDS)
    values = lookup_join(
        lines, candidate_items, model.ITEM_KEY, spread_by="line_id", how="semi"
    ).unpivot(
        [*model.SUBITEM_KEY, "line_id"],
        [col(f).cast("string").alias(f) for f in HEADER_FIELDS],
        "field",
        "value",
    )
    values_with_counts = values.withColumns({"lines": lit(1), "first": line_order()})
    return _find_conflicting_values(values_with_counts, model.ITEM_KEY).drop(
        "first_value"
    )


def find_declaration_conflicts(trade: Trade) -> DataFrame:
    """Return one row per declaration and field whose typed value differs across the declaration's lines.

    Lines that match on all fields are pre-aggregated; only the few declarations with multiple
    variants are unpivoted.
    """
    key = "despacho_cifrado"
    lines = trade.lines(key, "line_id", *DECLARATION_FIELDS).where(isnotnull(key))
    variants = lines.groupBy(key, *DECLARATION_FIELDS).agg(
        count("*").alias("lines"), F.min("line_id").alias("first")
    )
    variants = checkpointed(variants)
    conflicts = lookup_join(
        variants,
        variants.groupBy(key).count().where("count > 1"),
        [key],
        spread_by="first",
        how="semi",
    )
    string_columns = [
        col(field).cast("string").alias(field) for field in DECLARATION_FIELDS
    ]
    return _find_conflicting_values(
        conflicts.unpivot([key, "lines", "first"], string_columns, "field", "value"),
        [key],
    )


def _find_conflicting_values(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys and fields with multiple values. Input rows need a count (`lines`) and sort key (`first`)."""
    variants = values.groupBy(*keys, "field", "value").agg(
        F.sum("lines").alias("lines"), F.min("first").alias("first")
    )
    return (
        variants.groupBy(*keys, "field")
        .agg(
            count("*").alias("distinct_values"),
            F.sum("lines").alias("lines"),
            min_by("value", "first").alias("first_value"),
            (F.sum("lines") - min_by("lines", "first")).alias("differing_lines"),
        )
        .where("distinct_values > 1")
    )


def find_subitem_value_mismatches(trade: Trade) -> DataFrame:
    """Return items whose sub-item total (quantity * unit price) is outside the tolerance of the declared FOB."""
    subitems = trade.subitems(
        "line_id", "cantidad_subitem", "precion_unitario_subitem", "fob_dolar"
    )
    items = first_per_key(
        subitems.dropna(subset=list(model.ITEM_KEY)),
        model.ITEM_KEY,
        line_order(),
        ["fob_dolar"],
        subitems=count("*"),
        subitem_value=sum_subitem_value(),
    )
    comparison = items.selectExpr(
        *model.ITEM_KEY,
        "subitems",
        "fob_dolar AS fob_usd",
        "subitem_value",
        "subitem_value - fob_dolar AS difference",
    )
    tolerance = greatest(
        lit(VALUE_ALLOWANCE_USD), F.abs("fob_usd") * VALUE_ALLOWANCE_SHARE
    )
    return comparison.where(F.abs("difference") > tolerance)


def find_numbering_gaps(trade: Trade) -> DataFrame:
    """Return items with gaps in their sub-item numbers between 1 and the maximum.

    If sub-item 1 is missing, the item's first line may arrive late and change its values.
    """
    subitem_number = col("numero_subitem")
    return (
        trade.lines(*model.SUBITEM_KEY)
        .distinct()
        .groupBy(*model.ITEM_KEY)
        .agg(
            F.max(subitem_number).alias("highest_number"),
            (F.max(subitem_number) - count_if(subitem_number > 0)).alias(
                "missing_numbers"
            ),
            (F.min(null_unless(subitem_number > 0, subitem_number)) > 1).alias(
                "lacks_first"
            ),
        )
        .where(
            "despacho_cifrado IS NOT NULL AND item IS NOT NULL AND missing_numbers > 0"
        )
    )


def summarise_reassigned_sections(trade: Lines) -> DataFrame:
    """Aggregate item counts and FOB for each mismatched pair of declared and product sections, including nulls.

    Reports take an item's section from the single line that describes its tariff code, so an error in that
    line misclassifies the code's entire value.
    """
    items = trade.items("posicion", "rubro", "fob_dolar").withColumnRenamed(
        "rubro", "declared_rubro"
    )
    return (
        trade.per_product(items, ["fob_dolar"], "rubro")
        .where("declared_rubro IS DISTINCT FROM rubro")
        .groupBy("declared_rubro", col("rubro").alias("reported_rubro"))
        .agg(
            count("*").alias("tariff_codes"),
            F.sum("items").alias("items"),
            total("fob_dolar").alias("fob_usd"),
        )
    )


def find_tax_rule_violations(trade: Lines) -> DataFrame:
    """Return one row per item and rule where the tax base or total does not reconcile with its components."""
    rules = {
        name: [F.expr(expr).cast(model.TOTAL_TYPE) for expr in exprs]
        for name, exprs in TAX_RULES.items()
    }
    return (
        trade.items("line_id", *_TAX_FIELDS)
        .select(
            "line_id", unpivot_row("rule", ["declared", "expected", "allowance"], rules)
        )
        .where("abs(declared - expected) > allowance")
        .drop("allowance")
    )
