"""Job entry points that run the audits and data quality checks on the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trade_lake.model import DEFAULT_YEAR
from trade_lake.plans.fact import load_star
from trade_lake.plans.refresh import STAR_STEPS, Load
from trade_lake.quality import (
    deduplication,
    item_checks,
    key_audits,
    line_checks,
    raw_verification,
)
from trade_lake.quality.warehouse_audit import audit_warehouse
from trade_lake.sources.tables import (
    ARCHIVE_FACTS,
    ARCHIVE_MEMBERS,
    RAW_LINES,
    read_dictionary,
    read_input,
    read_repartitioned,
    read_trade,
)
from trade_lake.sources.trade import Lines
from trade_lake.sources.warehouse import Warehouse


def warehouse_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load staging and the star schema, then audit the stored tables."""
    warehouse = Warehouse(spark, warehouse_dir)
    load = Load(
        warehouse,
        lambda: read_repartitioned(spark, data_dir),
        lambda: read_dictionary(spark, data_dir),
    )
    load.run(STAR_STEPS)
    return audit_warehouse(warehouse).figures


def audit_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null foreign keys in the archived fact table for each dimension."""
    return key_audits.null_keys(read_input(spark, data_dir, ARCHIVE_FACTS))


def audit_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the archived fact table that have no matching dimension member."""
    members_df = read_input(spark, data_dir, ARCHIVE_MEMBERS)
    return key_audits.orphan_keys(
        read_input(spark, data_dir, ARCHIVE_FACTS), members_df
    )


def audit_dimension_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate natural keys in the archived dimensions."""
    return key_audits.duplicate_members(read_input(spark, data_dir, ARCHIVE_MEMBERS))


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate primary keys in the archived fact and dimension tables."""
    members_df = read_input(spark, data_dir, ARCHIVE_MEMBERS)
    return key_audits.primary_keys(
        read_input(spark, data_dir, ARCHIVE_FACTS), members_df
    )


def audit_first_subitem_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived items whose first sub-item flag is missing or set on multiple rows."""
    return key_audits.misflagged_items(read_input(spark, data_dir, ARCHIVE_FACTS))


def dedup_worst_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five items with the most lines and how much their FOB is overstated without deduplication."""
    return deduplication.worst_items(read_trade(spark, data_dir))


def dedup_impact(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compare the year's row count, FOB and VAT before and after deduplicating by item."""
    return deduplication.impact(read_trade(spark, data_dir), year)


def verify_raw_totals(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = 1
) -> DataFrame:
    """Recompute a month's line and item counts, FOB and VAT from the raw lines."""
    return raw_verification.month_totals(
        read_input(spark, data_dir, RAW_LINES), year, month
    )


def verify_raw_rankings(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = 1
) -> DataFrame:
    """Recompute a month's top countries, tariff codes and offices from the raw lines."""
    return raw_verification.month_rankings(
        read_input(spark, data_dir, RAW_LINES), year, month
    )


def reconcile_raw_with_gold(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Build the star schema and reconcile its monthly totals with totals recomputed from the raw lines."""
    star = load_star(
        Warehouse(spark, warehouse_dir), Lines(read_repartitioned(spark, data_dir))
    )
    return raw_verification.reconcile(
        star, read_input(spark, data_dir, RAW_LINES), year
    )


def carry_over_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which official months each monthly file contains."""
    return line_checks.summarise_carry_over(read_trade(spark, data_dir))


def unreadable_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, unparseable values and actual zeros per file and field."""
    return line_checks.profile_typed_fields(read_repartitioned(spark, data_dir))


def line_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine lines with invalid keys, dates or exchange rates, and save the rest as accepted."""
    return line_checks.quarantine_lines(
        Warehouse(spark, warehouse_dir), read_repartitioned(spark, data_dir)
    )


def repeated_subitems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sub-items, distinguishing exact duplicates from changed records."""
    return line_checks.repeated_subitems(read_input(spark, data_dir, RAW_LINES))


def item_header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items whose lines have conflicting values in an item-level field."""
    return item_checks.find_header_conflicts(read_input(spark, data_dir, RAW_LINES))


def declaration_header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find declarations whose lines have conflicting dates, offices, operations or channels."""
    return item_checks.find_declaration_conflicts(read_trade(spark, data_dir))


def subitem_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items whose sub-item values do not sum to the declared FOB."""
    return item_checks.find_subitem_value_mismatches(read_trade(spark, data_dir))


def tax_arithmetic_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items whose tax base or tax total is inconsistent with its components."""
    return item_checks.find_tax_rule_violations(read_trade(spark, data_dir))


def subitem_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items with gaps in their sub-item numbers, which suggest missing source lines."""
    return item_checks.find_numbering_gaps(read_trade(spark, data_dir))


def section_reassignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the items and FOB reported under a different section from the one declared."""
    return item_checks.summarise_reassigned_sections(read_trade(spark, data_dir))
