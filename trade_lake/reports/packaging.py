"""Analysis of packaging weight (gross minus net weight) by product section."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lit, negative, struct

from trade_lake import storage
from trade_lake.functions.labels import packaging_band, format_weight
from trade_lake.functions.measures import null_unless, percent, ratio, total
from trade_lake.functions.text import truncate_label
from trade_lake.operators.ranking import with_window_columns, top_n
from trade_lake.operators.shaping import union_by_name, with_totals
from trade_lake.sources.trade import Trade

LABEL_WIDTH = 38
RANKINGS = {
    "rank_gross": "total_kilo_bruto",
    "rank_ratio": "ratio_embalaje",
    "rank_packaging": "peso_embalaje_kg",
}


def _aggregate_by_section(trade: Trade, year: int) -> DataFrame:
    """Aggregate weights, packaging and freight by section for items with positive gross and net weights."""
    amount_fields = ["kilo_bruto", "kilo_neto", "flete_dolar"]
    valid_items_df = trade.items("posicion", *amount_fields, year=year).where(
        "kilo_bruto > 0 AND kilo_neto > 0"
    )
    gross, net, freight = map(total, amount_fields)
    return (
        trade.per_product(valid_items_df, amount_fields, "rubro")
        .where("rubro IS NOT NULL")
        .groupBy("rubro")
        .agg(
            truncate_label(col("rubro"), LABEL_WIDTH, "…").alias("label"),
            F.sum("items").alias("items"),
            gross.alias("total_kilo_bruto"),
            net.alias("total_kilo_neto"),
            freight.alias("total_flete_usd"),
            (gross - net).alias("peso_embalaje_kg"),
            percent(gross - net, gross).alias("ratio_embalaje"),
            ratio(freight, gross).alias("flete_por_kg_bruto"),
            packaging_band(gross - net, gross).alias("banda"),
        )
    )


def by_section(trade: Trade, year: int) -> DataFrame:
    """Return each section's weights, packaging and freight, with its rank for each metric in `RANKINGS`."""
    sections_df = storage.checkpointed(_aggregate_by_section(trade, year))
    metrics_df = union_by_name(
        sections_df.select(
            "rubro", lit(ranking).alias("ranking"), negative(metric).alias(metric)
        )
        for ranking, metric in RANKINGS.items()
    )
    grouped_ranks = with_window_columns(
        metrics_df, [*RANKINGS.values(), "rubro"], ["ranking"]
    ).groupBy("rubro")
    rank_cols = [
        F.max(null_unless(col("ranking") == ranking, "number"))
        .cast("int")
        .alias(ranking)
        for ranking in RANKINGS
    ]
    return sections_df.join(grouped_ranks.agg(*rank_cols), "rubro").orderBy(
        "rank_gross"
    )


def highlights(trade: Trade, year: int, count: int = 12) -> DataFrame:
    """Return the top sections by packaging ratio, with formatted weights.

    The mean ratio and the section with the highest packaging weight are computed across all sections.
    """
    sections_df = with_totals(
        _aggregate_by_section(trade, year),
        mean_ratio=avg("ratio_embalaje"),
        most_packaging=F.min(struct(negative("peso_embalaje_kg"), "rubro"))["rubro"],
    )
    top_df = top_n(sections_df, count, desc("ratio_embalaje"), "rubro").orderBy(
        "position"
    )
    return top_df.select(
        "position",
        "rubro",
        "ratio_embalaje",
        format_weight(col("total_kilo_bruto")).alias("gross_text"),
        format_weight(col("total_kilo_neto")).alias("net_text"),
        format_weight(col("peso_embalaje_kg")).alias("packaging_text"),
        "mean_ratio",
        "most_packaging",
    )
