"""Customs trade warehouse and analytics on Spark. Builds a star schema and reports from monthly CSV files."""
