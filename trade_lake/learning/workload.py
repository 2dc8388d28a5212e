"""Forecast daily declaration counts for each customs office."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    struct,
    try_divide,
)

from trade_lake.functions.dates import days_in_months, first_day, is_official_date_in
from trade_lake.functions.measures import null_unless, sum_counts
from trade_lake.sources.trade import Trade
from trade_lake.storage import checkpointed

# Prior strength: the global weekday distribution is weighted as this many of an office's own declarations.
PRIOR_DECLARATIONS = 500


def forecast_daily_declarations(trade: Trade, year: int, month: int = 12) -> DataFrame:
    """Return the `actual` declaration count, a flat `baseline` and the `forecast` per office and day of `month`.

    Only the earlier months of the year are used for training. Each office's volume is allocated by its weekday
    distribution, which shrinks towards the global distribution for small offices. The forecast approximates the
    median of a Poisson distribution with the resulting mean, since the median minimises absolute error.
    """
    daily_counts_df = checkpointed(
        trade.declarations("aduana", "oficializacion")
        .where(isnotnull("aduana") & is_official_date_in(year, 1, month))
        .groupBy("aduana", col("oficializacion").alias("fecha"))
        .agg(count("*").alias("actual"))
    )
    history_df = daily_counts_df.where(col("fecha") < first_day(year, month))
    weekday_volumes = array(
        *[
            sum_counts(null_unless(F.weekday("fecha") == weekday, "actual"))
            for weekday in range(7)
        ]
    )
    office_totals_df = history_df.groupBy("aduana").agg(
        F.sum("actual").alias("volume"), weekday_volumes.alias("per_weekday")
    )
    global_totals = history_df.agg(
        struct(F.sum("actual").alias("volume"), weekday_volumes.alias("per_weekday"))
    ).scalar()

    weekday_counts = _count_weekdays_before(year, month)
    weekday = F.weekday("fecha")
    volume = col("volume")
    global_share = global_totals["per_weekday"][weekday] / global_totals["volume"]
    smoothed_share = (
        col("per_weekday")[weekday] + global_share * PRIOR_DECLARATIONS
    ) / (volume + PRIOR_DECLARATIONS)
    mean = (
        volume
        * smoothed_share
        / lit([weekday_counts[day] for day in range(7)])[weekday]
    )
    return (
        office_totals_df.withColumn(
            "fecha", explode(days_in_months(year, month, month))
        )
        .join(daily_counts_df, ["aduana", "fecha"], "left")
        .select(
            "aduana",
            "fecha",
            coalesce("actual", lit(0)).alias("actual"),
            try_divide(volume, lit(weekday_counts.total())).alias("baseline"),
            floor(mean + 1 / 3).cast("double").alias("forecast"),
        )
    )


def _count_weekdays_before(year: int, month: int) -> Counter[int]:
    """Count the occurrences of each weekday (Monday = 0) in `year` before the start of `month`."""
    start = date(year, 1, 1)
    return Counter(
        (start + timedelta(offset)).weekday()
        for offset in range((date(year, month, 1) - start).days)
    )
