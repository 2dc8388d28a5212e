"""Jobs that train and apply the models on the trade lines in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trade_lake.learning import control, sections, segments, workload
from trade_lake.model import DEFAULT_YEAR
from trade_lake.sources.tables import read_trade


def learn_red_channel(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Predict the red channel probability for each fourth-quarter declaration."""
    return control.predict_red_channel(read_trade(spark, data_dir), year)


def learn_clearance_days(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Predict the days to clearance for each fourth-quarter declaration."""
    return control.predict_clearance_days(read_trade(spark, data_dir), year)


def learn_section_from_text(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Predict each fourth-quarter item's product section from its description."""
    return sections.predict_sections(read_trade(spark, data_dir), year)


def learn_product_segments(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Cluster imported tariff codes into six logistics segments."""
    return segments.cluster_products(read_trade(spark, data_dir), year)


def forecast_office_workload(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Forecast each office's daily declaration counts for December from the preceding months."""
    return workload.forecast_daily_declarations(read_trade(spark, data_dir), year)
