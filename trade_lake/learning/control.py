"""Customs control models that predict red channel assignment and clearance time.

Both are linear models with light L2 regularisation. Declarations with identical features and labels are
aggregated into one weighted row before fitting, so the optimiser doesn't scan them all on every iteration.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    expm1,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    log1p,
    log2,
)

from trade_lake import model
from trade_lake.functions.dates import clearance_days, is_official_date_in
from trade_lake.functions.labels import CHANNEL_NAMES, RED_CHANNEL
from trade_lake.functions.measures import null_unless, sum_counts
from trade_lake.learning.training import (
    TRAINING_MONTHS,
    hash_features,
    repartition_deterministically,
    linear_score,
)
from trade_lake.operators.joins import SizedFrame, materialise_with_size
from trade_lake.sources.trade import Trade
from trade_lake.storage import checkpointed

RISK_FIELDS = (
    "operacion",
    "regimen",
    "aduana",
    "medio_transporte",
    "pais_origen",
    "rubro",
)
DELAY_FIELDS = ("canal", "aduana", "medio_transporte", "rubro")
USED_GOODS = "USADO"

_FIT_PARAMS = {
    "weightCol": "count",
    "standardization": False,
    "maxIter": 40,
    "tol": 1e-4,
}


def predict_red_channel(
    trade: Trade, year: int, training_months: int = TRAINING_MONTHS
) -> DataFrame:
    """Return the red channel label and predicted probability for each declaration after the training period.

    Features are limited to what is known at filing time, such as header fields, item count and maximum item value.
    """
    item_aggregates = {
        "size": floor(log2(count("*"))),
        "dearest_item": floor(log1p(greatest(F.max("fob_dolar"), lit(0)))),
        "has_used_goods": count_if(col("uso") == USED_GOODS) > 0,
    }
    declarations_df = (
        trade.declarations(
            "oficializacion",
            "canal",
            "fob_dolar",
            "uso",
            *RISK_FIELDS,
            **item_aggregates,
        )
        .where(col("canal").isin(*CHANNEL_NAMES))
        .withColumn("is_red", col("canal") == RED_CHANNEL)
    )
    feature_cols = [*RISK_FIELDS, *item_aggregates]
    train_counts, test_df = _split_train_test(
        declarations_df, [*feature_cols, "is_red"], year, training_months
    )

    red_count, total_count = train_counts.rows.agg(
        sum_counts(null_unless("is_red", "count")), sum_counts("count")
    ).first()
    if 0 < red_count < total_count:
        train_df = _build_training_examples(
            train_counts, feature_cols, "double(is_red)"
        )
        probability = 1 / (
            1
            + exp(
                -linear_score(
                    LogisticRegression(regParam=3 / total_count, **_FIT_PARAMS).fit(
                        train_df
                    )
                )
            )
        )
    else:
        probability = lit((red_count + 1) / (total_count + 2))
    return hash_features(test_df, feature_cols).select(
        "despacho_cifrado", "is_red", probability.alias("red_probability")
    )


def predict_clearance_days(
    trade: Trade, year: int, training_months: int = TRAINING_MONTHS
) -> DataFrame:
    """Return the actual (if known) and predicted days to clearance for each declaration after the training period.

    Delays are multiplicative and long-tailed, so the model is fitted on a log scale, which targets the median.
    """
    days = clearance_days()
    declarations_df = trade.declarations(*model.DATE_FIELDS, *DELAY_FIELDS).withColumn(
        "days", null_unless(days >= 0, days)
    )
    train_counts, test_df = _split_train_test(
        declarations_df, [*DELAY_FIELDS, "days"], year, training_months
    )

    min_days, max_days, total_count = train_counts.rows.agg(
        F.min("days"), F.max("days"), sum_counts("count")
    ).first()
    if min_days != max_days:
        train_df = _build_training_examples(
            train_counts, list(DELAY_FIELDS), "log1p(days)"
        )
        log_days = linear_score(
            LinearRegression(
                regParam=1 / total_count, solver="l-bfgs", **_FIT_PARAMS
            ).fit(train_df)
        )
        predicted_days = expm1(greatest(log_days, lit(0.0)))
    else:
        predicted_days = lit(float(min_days or 0))
    return hash_features(test_df, DELAY_FIELDS).select(
        "despacho_cifrado",
        col("days").alias("actual_days"),
        predicted_days.alias("predicted_days"),
    )


def _split_train_test(
    df: DataFrame, columns: list[str], year: int, training_months: int
) -> tuple[SizedFrame, DataFrame]:
    """Split a year by date into training counts grouped by `columns` (label last) and unaggregated test rows."""
    year_df = checkpointed(df.where(is_official_date_in(year)))
    is_train = is_official_date_in(year, 1, training_months)
    return materialise_with_size(
        year_df.where(is_train & isnotnull(columns[-1])).groupBy(*columns).count()
    ), year_df.where(~is_train)


def _build_training_examples(
    train_counts: SizedFrame, feature_cols: list[str], label_expr: str
) -> DataFrame:
    partitioned_df = repartition_deterministically(
        train_counts.rows, train_counts.count, train_counts.rows.columns
    )
    return hash_features(partitioned_df, feature_cols).withColumn(
        "label", expr(label_expr)
    )
