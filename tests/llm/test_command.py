"""Tests for the corpus jobs CLI."""

from __future__ import annotations

from tests.samples import rows_of
from trade_lake.llm import jobs
from trade_lake.llm.__main__ import main


def test_cli_writes_job_output(spark, small_dir, tmp_path):
    main(["page_texts", "--data-dir", small_dir, "--output", str(tmp_path / "texts")])
    assert rows_of(spark.read.parquet(str(tmp_path / "texts"))) == rows_of(
        jobs.page_texts(spark, small_dir)
    )
