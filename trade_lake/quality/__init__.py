"""Star schema audits, source data quality checks, and source-to-warehouse reconciliation."""
