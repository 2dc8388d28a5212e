"""Clearance times and declaration backlog per customs office."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, greatest, least

from trade_lake import model
from trade_lake.functions.dates import days_in_months, first_day, last_day
from trade_lake.functions.measures import null_unless
from trade_lake.operators.shaping import fill_missing_periods
from trade_lake.reports.composition import get_cleared_items
from trade_lake.sources.trade import Trade

PERCENTILES = (50, 90, 99)


def clearance_percentiles(trade: Trade, year: int) -> DataFrame:
    """Compute exact nearest-rank percentiles of days to clearance per office and channel.

    Percentiles are derived from a histogram, so even the busiest office sorts only one row per distinct duration.
    """
    histogram = (
        get_cleared_items(trade, year, "aduana", "canal")
        .groupBy("aduana", "canal", "days")
        .count()
    )
    group_window = Window.partitionBy("aduana", "canal")
    cumulative_counts = histogram.withColumns(
        {
            "reached": F.sum("count").over(group_window.orderBy("days")),
            "items": F.sum("count").over(group_window),
        }
    )
    return cumulative_counts.groupBy("aduana", "canal", "items").agg(
        *[
            F.min(null_unless(expr(f"100 * reached >= {p} * items"), "days")).alias(
                f"p{p}_days"
            )
            for p in PERCENTILES
        ],
        F.max("days").alias("max_days"),
    )


def compute_daily_backlog(trade: Trade, year: int) -> DataFrame:
    """Count declarations opened, cleared and still open at end of day, per office and day of the year.

    The backlog is a running sum of open (+1) and clear (-1) events, which avoids exploding declarations by day.
    Event dates are clamped to the year so that every office appears; events after year end do not affect the counts.
    """
    declarations = trade.declarations("aduana", *model.DATE_FIELDS).where(
        "aduana IS NOT NULL AND oficializacion <= coalesce(cancelacion, oficializacion)"
    )
    events = declarations.selectExpr(
        "aduana", "stack(2, oficializacion, 1, cancelacion, -1) AS (day, change)"
    )
    is_in_year = col("day").between(first_day(year), last_day(year))
    daily_counts = (
        events.where("day IS NOT NULL")
        .groupBy(
            "aduana",
            least(greatest("day", first_day(year)), last_day(year)).alias("fecha"),
        )
        .agg(
            count_if(is_in_year & (col("change") > 0)).alias("opened"),
            count_if(is_in_year & (col("change") < 0)).alias("cleared"),
            F.sum(null_unless(col("day") <= last_day(year), "change")).alias("change"),
        )
    )
    return (
        fill_missing_periods(daily_counts, "aduana", "fecha", days_in_months(year))
        .fillna(0)
        .withColumn(
            "open_at_end",
            F.sum("change").over(Window.partitionBy("aduana").orderBy("fecha")),
        )
        .drop("change")
    )
