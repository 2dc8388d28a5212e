"""Amendments: complete sub-item lines reissued after their monthly file.

An amendment is applied only if it has a declaration and an item number. The latest version of a sub-item
is selected by issue time, with ties broken by the highest id, regardless of arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, min_by, struct, year

from trade_lake import model, storage
from trade_lake.functions.dates import month_name, year_month
from trade_lake.functions.measures import null_unless, sum_counts, total, sum_or_zero
from trade_lake.operators.joins import join_null_safe, lookup_join
from trade_lake.operators.picking import last_per_key
from trade_lake.operators.ranking import with_window_columns
from trade_lake.operators.shaping import union_by_name
from trade_lake.plans.olap import VIEW_FIELDS
from trade_lake.sources.trade import Lines, Trade, line_order
from trade_lake.sources.warehouse import Warehouse

AMENDED_STAGING = "stg_aduana_enmendada"
AMENDMENT_HISTORY = "hist_enmiendas"
MONTHLY_TOTALS = "agg_items_por_mes"

VERSION_ORDER = ("emitido", "amendment_id")


def filter_applicable_amendments(amendments: DataFrame) -> DataFrame:
    return amendments.dropna(subset=list(model.ITEM_KEY))


def newest_versions(amendments: DataFrame) -> DataFrame:
    """Return the latest amendment for each sub-item. Expects typed input."""
    return last_per_key(
        filter_applicable_amendments(amendments),
        model.SUBITEM_KEY,
        struct(*VERSION_ORDER),
        amendments.columns,
    )


def merge_amendments(
    warehouse: Warehouse, lines: DataFrame, amendments: DataFrame
) -> DataFrame:
    """Upsert staged amendments into staged lines, save the result and return the saved table.

    A sub-item's latest version replaces all its lines (`updated`) or is `inserted`; other lines are
    `kept`. The source lines are not modified, so the merge is idempotent.
    """
    latest = storage.store(newest_versions(amendments))
    amended_keys = latest.selectExpr(*model.SUBITEM_KEY, "'updated' AS action")
    tagged_lines = lookup_join(
        lines, amended_keys, model.SUBITEM_KEY, spread_by="line_id"
    )
    unchanged_lines = tagged_lines.where("action IS NULL").drop("action")
    updated_keys = (
        tagged_lines.where("action IS NOT NULL")
        .select(*model.SUBITEM_KEY, "action")
        .distinct()
    )
    upserts = join_null_safe(latest, updated_keys, model.SUBITEM_KEY, "left").fillna(
        {"action": "inserted"}
    )
    merged = union_by_name(
        [
            unchanged_lines.selectExpr(
                "'line' AS source", "line_id AS source_id", "'kept' AS action", "*"
            ),
            upserts.selectExpr(
                "'amendment' AS source", "amendment_id AS source_id", "*"
            ),
        ]
    )
    return warehouse.save(AMENDED_STAGING, merged.drop("line_id", "amendment_id"))


def load_history(warehouse: Warehouse, amendments: Lines) -> DataFrame:
    """Save every version of each amended sub-item with its validity period (SCD Type 2)."""
    versions = filter_applicable_amendments(
        amendments.lines(*model.SUBITEM_KEY, *VERSION_ORDER, "fob_dolar")
    ).distinct()
    history = with_window_columns(
        versions, VERSION_ORDER, model.SUBITEM_KEY, neighbours=["emitido", "fob_dolar"]
    ).selectExpr(
        "amendment_id",
        *model.SUBITEM_KEY,
        "CAST(number AS int) AS version",
        "emitido AS valid_from",
        "next_emitido AS valid_to",
        "next_emitido IS NULL AS is_current",
        "fob_dolar",
        f"CAST(fob_dolar - previous_fob_dolar AS {model.TOTAL_TYPE}) AS fob_change",
    )
    return warehouse.save(AMENDMENT_HISTORY, history)


def restate_months(warehouse: Warehouse, trade: Trade, amendments: Lines) -> DataFrame:
    """Return item counts and FOB per official month, before and after the amendments.

    Overwrites both monthly aggregates with the amended totals: one for all items, and one for the item view,
    which dashboards read. Does not require the fact table; `amend_star` applies the amendments there.
    """
    first_lines = _first_lines_before_and_after(trade, amendments).unpivot(
        [], ["before", "after"], "side", "line"
    )
    daily_totals = storage.checkpointed(
        first_lines.where("line IS NOT NULL")
        .groupBy("side", "line.oficializacion", "line.in_view")
        .agg(
            count("*").alias("items"),
            total("line.fob_dolar").alias("fob"),
            total("line.iva").alias("iva"),
        )
    )

    def metric_for_side(side: str, metric: str) -> Column:
        return null_unless(col("side") == side, metric)

    restated = daily_totals.groupBy(year_month("oficializacion").alias("anio_mes")).agg(
        *[
            sum_counts(metric_for_side(side, "items")).alias(f"items_{side}")
            for side in ("before", "after")
        ],
        *[
            sum_or_zero(metric_for_side(side, "fob")).alias(f"fob_{side}")
            for side in ("before", "after")
        ],
    )
    current_totals = restated.where("items_after > 0").selectExpr(
        "anio_mes", "items_after AS items", "fob_after AS fob_usd"
    )
    warehouse.save(MONTHLY_TOTALS, current_totals)
    view_by_month = daily_totals.where("side = 'after' AND in_view").groupBy(
        year("oficializacion"), month_name("oficializacion")
    )
    revenue = view_by_month.agg(total("fob"), total("iva"), F.sum("items"))
    warehouse.replace(
        model.MONTHLY_REVENUE, revenue.toDF(*model.MONTHLY_REVENUE.columns)
    )
    return restated.selectExpr(
        "*", f"CAST(fob_after - fob_before AS {model.TOTAL_TYPE}) AS fob_change"
    )


def _first_lines_before_and_after(trade: Trade, amendments: Lines) -> DataFrame:
    """Return each item's first line before and after the amendments.

    Both are computed in one shuffle, since an amendment sorts ahead of the lines it replaces.
    """
    fields = (*VIEW_FIELDS, "fob_dolar", "iva")
    latest = newest_versions(
        amendments.lines(*model.SUBITEM_KEY, *VERSION_ORDER, *fields)
    )
    all_lines = union_by_name(
        [
            trade.lines(*model.SUBITEM_KEY, "line_id", *fields),
            latest.drop(*VERSION_ORDER),
        ]
    )
    in_view = expr(" AND ".join(f"{field} IS NOT NULL" for field in VIEW_FIELDS)).alias(
        "in_view"
    )
    values = struct("oficializacion", "fob_dolar", "iva", in_view)
    # Amendments have a null line id, and nulls sort first within a struct.
    return all_lines.groupBy(*model.ITEM_KEY).agg(
        min_by(values, null_unless(isnotnull("line_id"), line_order())).alias("before"),
        min_by(values, line_order()).alias("after"),
    )
