"""Cluster tariff codes into logistics segments by value per kg, weight per item and packaging ratio."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, log, stddev_pop, struct

from trade_lake.functions.measures import ratio
from trade_lake.learning.training import repartition_deterministically
from trade_lake.sources.trade import Trade
from trade_lake.storage import checkpointed

FEATURES = ("log_value", "log_weight", "packaging")


def build_logistics_profiles(trade: Trade, year: int) -> DataFrame:
    """Compute `FEATURES` per imported tariff code: log value per kg, log weight per item and packaging ratio."""
    fob, net_weight, gross_weight = (
        F.sum(field) for field in ("fob_dolar", "kilo_neto", "kilo_bruto")
    )
    return (
        trade.imports("posicion", "fob_dolar", "kilo_neto", "kilo_bruto", year=year)
        .where(
            "posicion IS NOT NULL AND fob_dolar > 0 AND kilo_neto > 0 AND kilo_bruto >= kilo_neto"
        )
        .groupBy("posicion")
        .agg(
            log(ratio(fob, net_weight)).alias("log_value"),
            log(ratio(net_weight, count("*"))).alias("log_weight"),
            ratio(gross_weight - net_weight, gross_weight).alias("packaging"),
        )
    )


def cluster_products(
    trade: Trade, year: int, num_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Return each tariff code's profile and `segment`, assigned by k-means on the standardised features."""
    profiles_df = checkpointed(build_logistics_profiles(trade, year))
    code_count, *feature_stats = profiles_df.agg(
        count("*"),
        *[struct(avg(f), stddev_pop(f), F.min(f) < F.max(f)) for f in FEATURES],
    ).first()
    scaled_features = [
        (col(f) - mean) / stddev
        for f, (mean, stddev, has_variance) in zip(FEATURES, feature_stats)
        if has_variance
    ]
    if not scaled_features:
        return profiles_df.withColumn("segment", lit(0))

    features_df = repartition_deterministically(
        profiles_df, code_count, ["posicion"]
    ).withColumn("features", array_to_vector(array(*scaled_features)))
    kmeans_model = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    return kmeans_model.transform(features_df).select("posicion", *FEATURES, "segment")
