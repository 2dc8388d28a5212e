"""Analytics for tariff codes and the tariff hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    desc,
    expr,
    grouping_id,
    lag,
    min_by,
    month,
    negative,
    struct,
    when,
)

from trade_lake.functions.measures import (
    growth_percent,
    null_unless,
    coalesce_zero,
    percent,
    total,
)
from trade_lake.operators.cooccurrence import find_frequent_pairs
from trade_lake.operators.joins import lookup_join, materialise_with_size
from trade_lake.operators.ranking import with_window_columns, top_n_per_group
from trade_lake.operators.shaping import fill_missing_periods
from trade_lake.sources.trade import Trade
from trade_lake.storage import checkpointed

# Section, chapter, heading and tariff code.
HIERARCHY = ("rubro", "desc_capitulo", "desc_partida", "posicion")

# A code is class A or B if the cumulative value share of higher-ranked codes is below the respective percentage.
CLASS_A_PCT, CLASS_B_PCT = 80, 95


def rollup_hierarchy(trade: Trade, year: int) -> DataFrame:
    """Roll up import item counts and FOB at every hierarchy `depth`, from 0 (grand total) to 4 (tariff code)."""
    code_totals = trade.per_product(
        trade.imports("posicion", "fob_dolar", year=year),
        ["fob_dolar"],
        *HIERARCHY[:-1],
    )
    nodes = materialise_with_size(
        code_totals.rollup(*HIERARCHY).agg(
            (len(HIERARCHY) - bit_count(grouping_id())).alias("depth"),
            F.sum("items").alias("items"),
            total("fob_dolar").alias("fob_usd"),
        )
    )
    parent_keys = {
        f"parent_{name}": null_unless(col("depth") > level, name)
        for level, name in enumerate(HIERARCHY, start=1)
    }
    parent_keys["parent_depth"] = col("depth") - 1
    parents = nodes.select(
        *[f"{name} AS parent_{name}" for name in (*HIERARCHY, "depth", "fob_usd")]
    )
    return lookup_join(
        nodes.rows.withColumns(parent_keys),
        parents,
        list(parent_keys),
        spread_by=struct(*HIERARCHY),
    ).select(
        "depth",
        *HIERARCHY,
        "items",
        "fob_usd",
        percent("fob_usd", "parent_fob_usd").alias("parent_share_pct"),
    )


def compute_monthly_growth(trade: Trade, year: int) -> DataFrame:
    """Compute FOB per section for all twelve months, with growth, a three-month moving average and a running total."""
    items = trade.items("posicion", "oficializacion", "fob_dolar", year=year)
    items_with_month = items.select(
        "posicion", month("oficializacion").alias("mes_numero"), "fob_dolar"
    )
    monthly_totals = (
        trade.per_product(items_with_month, ["fob_dolar"], "rubro")
        .where("rubro IS NOT NULL")
        .groupBy("rubro", "mes_numero")
        .agg(total("fob_dolar").alias("fob_usd"))
    )
    filled_totals = fill_missing_periods(
        monthly_totals, "rubro", "mes_numero", expr("sequence(1, 12)")
    )
    section_window = Window.partitionBy("rubro").orderBy("mes_numero")
    three_month_sum = F.sum("fob_usd").over(section_window.rowsBetween(-2, 0))
    return filled_totals.withColumn("fob_usd", coalesce_zero("fob_usd")).withColumns(
        {
            "growth_pct": growth_percent(
                "fob_usd", lag("fob_usd").over(section_window)
            ),
            "mean_3_months": null_unless(
                col("mes_numero") >= 3, three_month_sum.cast("double") / 3
            ),
            "year_to_date": F.sum("fob_usd").over(section_window),
        }
    )


def _sum_fob_by_code_and_origin(imports: DataFrame) -> DataFrame:
    return (
        imports.dropna()
        .groupBy("posicion", "pais_origen")
        .agg(total("fob_dolar").alias("fob_usd"))
    )


def get_top_products_per_country(trade: Trade, year: int, top_n: int = 3) -> DataFrame:
    """Return each origin's top tariff codes by import FOB, with their share of that origin's total."""
    code_origin_totals = checkpointed(
        _sum_fob_by_code_and_origin(
            trade.imports("posicion", "pais_origen", "fob_dolar", year=year)
        )
    )
    origin_totals = code_origin_totals.groupBy("pais_origen").agg(
        total("fob_usd").alias("supplied")
    )
    top_products = top_n_per_group(
        code_origin_totals, ["pais_origen"], top_n, desc("fob_usd"), "posicion"
    )
    return top_products.join(origin_totals, "pais_origen").select(
        col("pais_origen").alias("pais_nombre"),
        "position",
        "posicion",
        "fob_usd",
        percent("fob_usd", "supplied").alias("country_share_pct"),
    )


def compute_concentration(trade: Trade, year: int) -> DataFrame:
    """Compute each imported tariff code's ABC class by value and the Herfindahl index (`hhi`) of its origins."""
    imports = trade.imports("posicion", "pais_origen", "fob_dolar", year=year).where(
        "fob_dolar > 0"
    )
    code_stats = (
        _sum_fob_by_code_and_origin(imports)
        .groupBy("posicion")
        .agg(
            total("fob_usd").alias("fob"),
            count("*").alias("origins"),
            min_by("pais_origen", struct(negative("fob_usd"), "pais_origen")).alias(
                "top_origin"
            ),
            (F.sum(F.pow("fob_usd", 2)) / F.pow(F.sum("fob_usd"), 2)).alias("hhi"),
        )
    )
    preceding_fob_x100 = expr("running_fob - fob") * 100
    total_fob = col("total_fob")
    abc_class = (
        when(preceding_fob_x100 < total_fob * CLASS_A_PCT, "A")
        .when(preceding_fob_x100 < total_fob * CLASS_B_PCT, "B")
        .otherwise("C")
    )
    return with_window_columns(
        code_stats, [negative("fob"), "posicion"], sums=["fob"]
    ).select(
        "posicion",
        col("number").alias("position"),
        col("fob").alias("fob_usd"),
        percent("running_fob", total_fob).alias("cumulative_pct"),
        abc_class.alias("abc_class"),
        "origins",
        "top_origin",
        "hhi",
    )


def find_cooccurring_codes(trade: Trade) -> DataFrame:
    """Find tariff code pairs in two or more declarations; `lift` is the ratio of observed to expected co-occurrence."""
    basket_members = materialise_with_size(
        trade.lines("despacho_cifrado", "posicion")
        .toDF("basket", "member")
        .dropna()
        .distinct()
    )
    declaration_count = basket_members.rows.agg(count_distinct("basket")).scalar()
    return find_frequent_pairs(basket_members).select(
        col("member_a").alias("posicion_a"),
        col("member_b").alias("posicion_b"),
        "together",
        col("baskets_a").alias("declarations_a"),
        col("baskets_b").alias("declarations_b"),
        (expr("together / baskets_a / baskets_b") * declaration_count).alias("lift"),
    )
