"""Tests for applying amendments to the persisted star schema, using hand-written expected rows."""

from __future__ import annotations

import pytest

from tests.samples import make_amendment, make_line, rows_of, write_input_tables
from trade_lake import model
from trade_lake.plans import amendments, jobs
from trade_lake.plans.incremental import withdraw_file
from trade_lake.sources.tables import AMENDMENTS
from trade_lake.sources.warehouse import Warehouse

LINES = [
    make_line(1, "a", 1, 2, fob_dolar=10, mercaderia="SHORT", rubro="KEPT"),
    make_line(
        2, "b", 1, 1, fob_dolar=5, mercaderia="THE LONGEST TEXT", rubro="REPLACED"
    ),
    make_line(3, "b", 1, 1, fob_dolar=6),
    make_line(4, None, 1, 1, fob_dolar=1, oficializacion=None),
]
AMENDMENT_ROWS = [
    make_amendment(
        1,
        "2025-03-01T10:00",
        "a",
        1,
        1,
        fob_dolar=20,
        oficializacion="1/2/2025",
        aduana="AEROPUERTO",
    ),
    make_amendment(
        2,
        "2025-05-01T10:00",
        "b",
        "01",
        1,
        fob_dolar=7,
        posicion="0001",
        mercaderia="NEW",
        canal=None,
    ),
    make_amendment(3, "2025-04-01T10:00", "b", 1, 1, fob_dolar=900),
    make_amendment(4, "2025-04-01T10:00", None, 1, 1, fob_dolar=900),
]
COMPARED_COLUMNS = (
    "source",
    "source_id",
    "es_primer_subitem",
    "fob_usd",
    "aduana",
    "canal",
)
EXPECTED_AMENDED_ROWS = [
    ("amendment", 1, True, 20, "AEROPUERTO", "V"),
    ("amendment", 2, True, 7, "PUERTO", None),
    ("line", 1, False, 10, "PUERTO", "V"),
    ("line", 4, True, 1, "PUERTO", "V"),
]
EXPECTED_MONTHLY_TOTALS = [(2025, "February", 20, 0, 1), (2025, "January", 7, 0, 1)]


def list_fact_files(tmp_path):
    return set(tmp_path.glob("warehouse/fact_aduana/*/*/*.parquet"))


def test_restatement_updates_persisted_totals(spark, tmp_path):
    data_dir = write_input_tables(tmp_path, lines=LINES, amendments=AMENDMENT_ROWS * 2)
    warehouse = Warehouse(spark)
    assert rows_of(jobs.olap_monthly_revenue(spark, data_dir, warehouse.root)) == [
        (2025, "January", 15, 0, 2)
    ]
    restated_rows = rows_of(jobs.amendment_restatement(spark, data_dir, warehouse.root))
    assert restated_rows == [
        (None, 1, 1, 1, 1, 0),
        ("2025-01", 2, 1, 15, 7, -8),
        ("2025-02", 0, 1, 0, 20, 20),
    ]
    assert rows_of(warehouse.read(model.MONTHLY_REVENUE)) == EXPECTED_MONTHLY_TOTALS
    monthly_totals_df = spark.read.parquet(
        f"{warehouse.root}/{amendments.MONTHLY_TOTALS}"
    )
    assert rows_of(monthly_totals_df) == [
        (None, 1, 1),
        ("2025-01", 1, 7),
        ("2025-02", 1, 20),
    ]


def test_upsert_and_history_persist_full_tables(spark, tmp_path):
    data_dir = write_input_tables(tmp_path, lines=LINES, amendments=AMENDMENT_ROWS * 2)
    root = Warehouse(spark).root
    jobs.amendment_upsert(spark, data_dir, root)
    merged_df = spark.read.parquet(f"{root}/{amendments.AMENDED_STAGING}")
    assert set(model.SOURCE_FIELDS) < set(merged_df.columns)
    expected = [
        ("inserted", 1, None),
        ("kept", 1, "SHORT"),
        ("kept", 4, None),
        ("updated", 2, "NEW"),
    ]
    assert rows_of(merged_df, "action", "source_id", "mercaderia") == expected

    jobs.amendment_history(spark, data_dir, root)
    history_df = spark.read.parquet(f"{root}/{amendments.AMENDMENT_HISTORY}")
    expected_versions = [(1, 1, True, None), (2, 2, True, -893), (3, 1, False, None)]
    assert (
        rows_of(history_df, "amendment_id", "version", "is_current", "fob_change")
        == expected_versions
    )
