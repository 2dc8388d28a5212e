"""Declaration-level summaries, destination code aggregates and stratified sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    min_by,
    negative,
    struct,
    when,
    xxhash64,
)

from trade_lake import model
from trade_lake.functions.measures import item_and_fob_aggregates, null_unless, total
from trade_lake.operators.joins import lookup_join, materialise_with_size
from trade_lake.operators.picking import first_per_key
from trade_lake.operators.ranking import with_window_columns
from trade_lake.sources.trade import Lines, Trade

SAMPLE_TABLE = "stg_muestra"


def summarise_declarations(trade: Lines) -> DataFrame:
    """Return one row per declaration with its first line's header, counts, FOB, taxes and main tariff code."""
    header_cols = ["line_id", "operacion", "aduana", "oficializacion"]
    lines = trade.lines("despacho_cifrado", "archivo", *header_cols)
    file_headers = first_per_key(
        lines,
        ["despacho_cifrado", "archivo"],
        col("line_id"),
        header_cols,
        lines=count("*"),
    )
    headers = first_per_key(
        file_headers,
        ["despacho_cifrado"],
        col("line_id"),
        header_cols,
        lines=F.sum("lines"),
        files=count("*"),
    )
    fob_sort_key = null_unless(
        isnotnull("posicion"), struct(negative("fob_usd"), "posicion")
    )
    item_totals = (
        trade.items("despacho_cifrado", "posicion", "fob_dolar", "total")
        .groupBy("despacho_cifrado", "posicion")
        .agg(*item_and_fob_aggregates(), total("total").alias("taxes_local"))
        .groupBy("despacho_cifrado")
        .agg(
            F.sum("items").alias("items"),
            count("posicion").alias("tariff_codes"),
            total("fob_usd").alias("fob_usd"),
            total("taxes_local").alias("taxes_local"),
            min_by("posicion", fob_sort_key).alias("main_posicion"),
        )
    )
    return headers.drop("line_id").join(item_totals, "despacho_cifrado")


def aggregate_by_destination(
    trade: Trade, dictionary: DataFrame, year: int
) -> DataFrame:
    """Aggregate items and FOB by destination code, adding descriptions for codes with exactly one dictionary entry."""
    text_fields = [
        (column, field)
        for column, field in model.DICTIONARY_FIELDS.items()
        if field not in ("cd", "observacion")
    ]
    is_unique = count("*") == 1
    destination_lookup = (
        dictionary.distinct()
        .groupBy(col("cd").alias("destinacion"))
        .agg(
            when(is_unique, "known").otherwise("ambiguous").alias("status"),
            *[
                null_unless(is_unique, F.min(field)).alias(column)
                for column, field in text_fields
            ],
        )
    )
    totals = (
        trade.items("destinacion", "fob_dolar", year=year)
        .groupBy("destinacion")
        .agg(*item_and_fob_aggregates())
    )
    return destination_lookup.join(totals, "destinacion", "right").fillna(
        {"status": "unknown"}
    )


def sample(trade: Lines, rate_denominator: int = 20, seed: int = 0) -> DataFrame:
    """Sample 1 / `rate_denominator` of each office's declarations, rounded up, and return all their raw lines.

    Declarations are selected in hash order within each office, so the sample is pseudorandom
    but unaffected by input row order or task retries.
    """
    declarations = trade.declarations("aduana").withColumnRenamed("aduana", "stratum")
    sample_hash = xxhash64(lit(seed), "despacho_cifrado")
    sampled = materialise_with_size(
        with_window_columns(
            declarations, [sample_hash, "despacho_cifrado"], ["stratum"]
        )
        .where((col("number") - 1) * rate_denominator < col("group_size"))
        .selectExpr("despacho_cifrado", "stratum", "group_size AS stratum_declarations")
    )
    lines = (
        trade.table
        if sampled.fits_broadcast
        else _prefilter_sample_candidates(
            trade.table, sampled.rows, sample_hash, rate_denominator
        )
    )
    return lookup_join(
        lines, sampled, ["despacho_cifrado"], spread_by="line_id", how="inner"
    )


def _prefilter_sample_candidates(
    lines: DataFrame, sampled: DataFrame, sample_hash: Column, rate_denominator: int
) -> DataFrame:
    """Reduce shuffle size by keeping only low hashes, plus the few high hashes sampled from very small offices."""
    is_low_hash = sample_hash / 2.0**64 + 0.5 < 2 / rate_denominator
    high_hash_keys = sampled.where(~is_low_hash).selectExpr(
        "despacho_cifrado", "true AS is_exception"
    )
    flagged_lines = lookup_join(
        lines, high_hash_keys, ["despacho_cifrado"], spread_by="line_id"
    )
    return flagged_lines.where(is_low_hash | col("is_exception")).drop("is_exception")
