"""Brand analytics. Brands are free text, so their cardinality grows with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    isnotnull,
    length,
    lit,
    min_by,
    negative,
    regexp_replace,
    struct,
    when,
)

from trade_lake import model
from trade_lake.functions.dates import is_official_date_in
from trade_lake.functions.measures import sum_subitem_value
from trade_lake.functions.text import ascii_upper
from trade_lake.operators.graphs import connected_components
from trade_lake.operators.joins import lookup_join
from trade_lake.operators.ranking import with_rank
from trade_lake.operators.similarity import find_one_edit_edges, text_id
from trade_lake.sources.trade import Trade
from trade_lake.storage import checkpointed

# Shorter names are too likely to be within one edit of an unrelated brand.
MIN_FUZZY_MATCH_LENGTH = 8


def rank_by_value(trade: Trade, year: int) -> DataFrame:
    """Rank all imported brands by total sub-item value. Sub-items with no brand fall back to the item's brand."""
    subitems_df = trade.subitems(
        "oficializacion",
        "operacion",
        "sub_item_marca",
        "marca_item",
        "cantidad_subitem",
        "precion_unitario_subitem",
    )
    brand_totals_df = (
        subitems_df.withColumn("marca", coalesce("sub_item_marca", "marca_item"))
        .where(
            is_official_date_in(year)
            & (col("operacion") == model.IMPORT)
            & isnotnull("marca")
        )
        .groupBy("marca")
        .agg(
            count("*").alias("subitems"),
            count_distinct("despacho_cifrado").alias("declarations"),
            sum_subitem_value().alias("value_usd"),
        )
    )
    return with_rank(brand_totals_df, "value_usd", "marca").withColumnRenamed(
        "rank", "value_rank"
    )


def cluster_spellings(trade: Trade) -> DataFrame:
    """Map each brand spelling to the most frequent spelling in its cluster, `canonical`.

    Spellings are normalised to uppercase ASCII letters and digits. Two spellings match if their normalised
    names are equal, or are long enough for fuzzy matching and one edit apart. Clustering is transitive.
    """
    normalised_name = col("form")
    # Spellings that normalise to an empty string stay singletons; the "?" prefix avoids collisions with other node IDs.
    node_id = when(normalised_name != "", text_id(normalised_name)).otherwise(
        concat(lit("?"), "marca")
    )
    spellings_df = checkpointed(
        trade.lines("marca_item")
        .dropna()
        .groupBy(col("marca_item").alias("marca"))
        .agg(count("*").alias("lines"))
        .withColumn("form", ascii_upper(regexp_replace("marca", "[^A-Za-z0-9]", "")))
        .withColumn("node", node_id)
    )
    fuzzy_candidates_df = (
        spellings_df.select(normalised_name)
        .where(length(normalised_name) >= MIN_FUZZY_MATCH_LENGTH)
        .distinct()
    )
    components_df = connected_components(
        find_one_edit_edges(fuzzy_candidates_df, "form")
    )
    clustered_df = lookup_join(
        spellings_df, components_df, ["node"], spread_by="marca"
    ).selectExpr("marca", "lines", "coalesce(component, node) AS component")
    cluster_stats_df = clustered_df.groupBy("component").agg(
        min_by("marca", struct(negative("lines"), "marca")).alias("canonical"),
        count("*").alias("group_spellings"),
        F.sum("lines").alias("group_lines"),
    )
    return lookup_join(
        clustered_df, cluster_stats_df, ["component"], spread_by="marca"
    ).drop("component")
