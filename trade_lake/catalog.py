"""Registry of named jobs that read a data directory, and reports and audits that read a warehouse."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame

from trade_lake.analytics import jobs as analytics_jobs
from trade_lake.learning import jobs as learning_jobs
from trade_lake.model import DIMENSIONS, FACT
from trade_lake.plans import jobs as plans_jobs
from trade_lake.plans import olap
from trade_lake.quality import deduplication, key_audits, warehouse_audit
from trade_lake.quality import jobs as quality_jobs
from trade_lake.reports import composition, dashboard, headline, packaging, rankings
from trade_lake.reports import jobs as reports_jobs
from trade_lake.sources.warehouse import Warehouse

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        plans_jobs,
        reports_jobs,
        quality_jobs,
        analytics_jobs,
        learning_jobs,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

STAR_REPORTS: dict[str, Callable[..., DataFrame]] = {
    "fob-total": headline.fob_total,
    "vat-total": headline.vat_total,
    "fob-by-month": headline.fob_by_month,
    "top-countries": rankings.top_countries,
    "top-products": rankings.top_products,
    "top-sections": rankings.top_sections,
    "top-origins": lambda trade: olap.top_origins(olap.item_view(trade)),
    "office-share": rankings.office_share,
    "dashboard": dashboard.panels,
    "dashboard-cube": dashboard.cube,
    "import-export": composition.import_export,
    "tax-composition": composition.tax_composition,
    "agreement-shares": composition.agreement_shares,
    "channel-clearance": composition.channel_clearance,
    "packaging": packaging.by_section,
    "packaging-highlights": packaging.highlights,
    "dedup-worst-items": deduplication.worst_items,
    "dedup-impact": deduplication.impact,
}

AUDITS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "figures": lambda warehouse: warehouse_audit.audit_warehouse(warehouse).figures,
    "tables": warehouse_audit.table_contents,
    "months": warehouse_audit.monthly_load_check,
    "null-keys": lambda warehouse: key_audits.null_keys(warehouse.read(FACT)),
    "orphan-keys": lambda warehouse: key_audits.orphan_keys(
        warehouse.read(FACT), warehouse.members(), DIMENSIONS
    ),
    "duplicate-members": lambda warehouse: key_audits.duplicate_members(
        warehouse.members(), DIMENSIONS
    ),
    "primary-keys": lambda warehouse: key_audits.primary_keys(
        warehouse.read(FACT), warehouse.members()
    ),
    "flags": lambda warehouse: key_audits.misflagged_items(warehouse.read(FACT)),
}


def call_with_options(
    function: Callable[..., DataFrame], *args: Any, **options: Any
) -> DataFrame:
    """Call a job or report, passing only the truthy options that its signature accepts."""
    accepted_params = inspect.signature(function).parameters
    return function(
        *args,
        **{
            name: value
            for name, value in options.items()
            if name in accepted_params and value
        },
    )
