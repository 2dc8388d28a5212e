"""Sum and ratio expressions. Monetary amounts are summed as exact decimals; only final ratios are doubles."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from trade_lake.model import MONEY_TYPE, TOTAL_TYPE


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def total(amount: Column | str) -> Column:
    """Return the exact decimal sum, or null for empty input."""
    return F.sum(amount).cast(TOTAL_TYPE)


def coalesce_zero(amount: Column | str) -> Column:
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    return coalesce_zero(F.sum(amount))


def sum_counts(count_col: Column | str) -> Column:
    """Sum a count column, returning 0 for empty input."""
    return coalesce(F.sum(count_col), lit(0))


def item_and_fob_aggregates() -> tuple[Column, Column]:
    """Return the `items` and `fob_usd` aggregates used by most item summaries."""
    return count("*").alias("items"), total("fob_dolar").alias("fob_usd")


def sum_subitem_value() -> Column:
    """Return the exact sum of quantity times unit price across sub-items."""
    return F.sum(col("cantidad_subitem") * col("precion_unitario_subitem")).cast(
        "decimal(38,6)"
    )


def null_unless(condition: Column | str, value: Column | str) -> Column:
    """Return `value` where `condition` is true and null otherwise, so aggregates skip non-matching rows."""
    return when(as_column(condition), as_column(value))


def ratio(numerator: Column | str, denominator: Column | str, per: int = 1) -> Column:
    """Return `per * numerator / denominator` as a double, or null if the denominator is 0.

    Both operands are scaled to whole cents before the cast to double, so equal fractions produce
    identical doubles and tie when ranked.
    """
    return try_divide(
        (as_column(numerator) * (100 * per)).cast("double"),
        (as_column(denominator) * 100).cast("double"),
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    return ratio(numerator, denominator, per=100)


def window_sum(measure: str, *partition_cols: str) -> Column:
    """Sum `measure` over a window partitioned by `partition_cols`, or over all rows if none are given.

    Intended for top-N results and other DataFrames with a bounded row count. Otherwise use
    `shaping.with_totals`.
    """
    return F.sum(measure).over(Window.partitionBy(*partition_cols))


def percent_of_total(measure: str, *partition_cols: str) -> Column:
    """Return each row's `measure` as a percentage of its `window_sum`."""
    return percent(measure, window_sum(measure, *partition_cols))


def growth_percent(current: Column | str, previous: Column | str) -> Column:
    """Return the percentage change from `previous` to `current`, or null unless `previous` is positive."""
    current = as_column(current)
    previous = as_column(previous)
    return when(previous > 0, percent(current - previous, previous))


def vat_to_usd(vat: Column | str, exchange_rate: Column | str) -> Column:
    """Convert VAT from local currency to USD, rounded to cents. Return null on a zero rate or overflow."""
    return try_divide(vat, exchange_rate).try_cast(MONEY_TYPE)
