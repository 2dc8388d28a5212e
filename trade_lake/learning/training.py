"""Helpers for efficient, reproducible model training and for scoring linear models."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, from_json, lit, unwrap_udt, zip_with

from trade_lake.storage import checkpointed

TRAINING_MONTHS = 9
NUM_HASHED_FEATURES = 2**13
ROWS_PER_TASK = 50_000

# MLlib merges partition sums in task completion order, so weights vary by about 1e-12 between runs.
WEIGHT_DECIMALS = 5


def repartition_deterministically(
    rows: DataFrame, row_count: int, keys: Sequence[str]
) -> DataFrame:
    """Repartition, sort and checkpoint `rows` so that their layout depends only on `keys` and `row_count`.

    MLlib samples and aggregates per partition, so the fitted model would otherwise depend
    on the input partitioning.
    """
    return checkpointed(
        rows.repartition(
            math.ceil(row_count / ROWS_PER_TASK), *keys
        ).sortWithinPartitions(*keys)
    )


def hash_features(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Hash `fields` into a fixed-size sparse `features` vector. Null and unseen values need no special handling."""
    return FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES, inputCols=list(fields), outputCol="features"
    ).transform(rows)


def linear_score(
    fitted_model: LinearRegressionModel | LogisticRegressionModel,
) -> Column:
    """Compute the linear predictor from the `hash_features` output, rounding the weights for reproducibility.

    `fitted_model.transform` would send the model's training summary to the executors along with the SparkSession,
    which Spark 4.1 cannot serialise once the session has observed a metric.
    """
    coefficients = fitted_model.coefficients.toArray().round(WEIGHT_DECIMALS)
    weights = from_json(lit(json.dumps(coefficients.tolist())), "array<double>")
    features = unwrap_udt("features")
    terms = zip_with(
        features["indices"],
        features["values"],
        lambda index, value: weights[index] * value,
    )
    return aggregate(
        terms,
        lit(round(fitted_model.intercept, WEIGHT_DECIMALS)),
        lambda acc, term: acc + term,
    )
