"""Test each job's edge cases on small inputs with hand-computed expected results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.samples import FEBRUARY, JANUARY, make_line, rows_of
from trade_lake import model
from trade_lake.model import EXPORT, IMPORT
from trade_lake.quality import line_checks


def test_every_office_has_row_per_day_regardless_of_declaration_dates(run_job):
    daily_df = run_job(
        "open_declarations_daily",
        make_line(
            1, "a", aduana="PAST", oficializacion="1/3/2024", cancelacion="2/3/2024"
        ),
        make_line(2, "b", aduana="FUTURE", oficializacion="2/1/2026"),
        make_line(
            3, "carried over", oficializacion="30/12/2024", cancelacion="2/1/2025"
        ),
        make_line(4, "same day", oficializacion="5/1/2025", cancelacion="5/1/2025"),
        make_line(
            5, "cleared next year", oficializacion="31/12/2025", cancelacion="1/1/2026"
        ),
        make_line(
            6,
            "backwards",
            aduana="NONE",
            oficializacion="5/1/2025",
            cancelacion="4/1/2025",
        ),
    )
    assert rows_of(daily_df.groupBy("aduana").count()) == [
        ("FUTURE", 365),
        ("PAST", 365),
        ("PUERTO", 365),
    ]
    assert rows_of(daily_df.where("opened + cleared + abs(open_at_end) > 0")) == [
        ("PUERTO", date(2025, 1, 1), 0, 0, 1),
        ("PUERTO", date(2025, 1, 2), 0, 1, 0),
        ("PUERTO", date(2025, 1, 5), 1, 1, 0),
        ("PUERTO", date(2025, 12, 31), 1, 0, 1),
    ]


def test_every_line_is_accepted_or_quarantined_with_all_raw_fields(
    spark, run_job, tmp_path
):
    lines = [
        make_line(1, cancelacion="15/1/2025"),
        make_line(2, None, "x", fob_dolar="S/D"),
        make_line(
            3, oficializacion="2025-01-15", cancelacion="1/1/2020", cotizacion="0,004"
        ),
        make_line(4, cancelacion="14/1/2025"),
        make_line(5, ""),
    ]
    violations_df = run_job(
        "line_quarantine", *lines, warehouse_dir=str(tmp_path / "stored")
    ).drop("archivo")
    assert rows_of(violations_df) == [
        (2, 1, 1, 0, 0, 0),
        (3, 0, 0, 1, 1, 0),
        (4, 0, 0, 0, 0, 1),
    ]
    fields = ("line_id", "archivo", *model.SOURCE_FIELDS)
    for table, expected in (
        (line_checks.ACCEPTED, lines[::4]),
        (line_checks.QUARANTINE, lines[1:4]),
    ):
        stored_df = spark.read.parquet(str(tmp_path / "stored" / table))
        assert rows_of(stored_df, *fields) == [
            tuple(map(row.get, fields)) for row in expected
        ]


def test_missing_rate_is_imputed_with_mode_of_latest_day_with_rates(run_job):
    valid_rate_lines = [
        make_line(n, item=n, oficializacion="1/6/2024", cotizacion=rate)
        for n, rate in enumerate([9, 9, 8, 8, 1])
    ]
    invalid_rates = {"31/5/2024": None, "1/6/2024": "-5", "1/1/2025": "0", "never": "0"}
    lines = [
        make_line(n, item=n, oficializacion=day, cotizacion=invalid_rates[day], iva=-1)
        for n, day in enumerate(invalid_rates, 10)
    ]
    repaired = rows_of(
        run_job("vat_rate_repair", *valid_rate_lines, *lines),
        "line_id",
        "rate_date",
        "rate",
        "vat_usd",
    )
    assert repaired == [
        (10, None, None, None),
        *[(n, date(2024, 6, 1), 8, Decimal("-0.13")) for n in (11, 12)],
    ]


def test_undervaluation_requires_ten_items_and_price_below_fifth_of_lower_median(
    run_job,
):
    prices_by_code = {
        "ten": ["1,99", 2, 10, 10, 10, 50, 50, 50, 50, 50],
        "nine": [1, *[50] * 8, 0],
    }
    code_price_pairs = [
        (code, price) for code, prices in prices_by_code.items() for price in prices
    ]
    lines = [
        make_line(n, item=n, posicion=code, fob_dolar=price, kilo_neto=1)
        for n, (code, price) in enumerate(code_price_pairs)
    ]
    assert rows_of(run_job("undervalued_imports", *lines)) == [
        (0, "ten", 10, 1.99, 10, pytest.approx(8.01))
    ]


def test_raw_totals_filter_then_deduplicate_in_file_name_order(run_job):
    totals_df = run_job(
        "verify_raw_totals",
        make_line(1, "a", "1", 1, fob_dolar=1000, oficializacion="1/2/2025"),
        make_line(2, "a", "1", 2, fob_dolar=100),
        make_line(
            3, "a", "1", 3, fob_dolar="0,125", iva=3500, archivo="2025_ABRIL.csv"
        ),
        make_line(4, "a", "01", 1, fob_dolar="S/D", iva=5, cotizacion=0),
        make_line(5, "b", fob_dolar=1000, archivo="2024_DICIEMBRE.csv"),
    )
    assert rows_of(totals_df) == [
        ("ALL", 3, 2, 0.125, 0.5),
        (EXPORT, 0, 0, 0, 0),
        (IMPORT, 3, 2, 0.125, 0.5),
    ]


def test_declaration_conflicts_compare_typed_values_and_count_null_as_value(run_job):
    conflicts_df = run_job(
        "declaration_header_conflicts",
        make_line(
            1,
            "a",
            None,
            oficializacion="4/3/2025",
            cancelacion="soon",
            canal="R",
            aduana=None,
        ),
        make_line(2, "a", oficializacion="04/03/2025", canal="r"),
        make_line(3, "a", oficializacion="4/3/2025", canal="R "),
        make_line(4, "b"),
        make_line(5, "b", oficializacion=None),
        make_line(6, None),
        make_line(7, None, canal="N"),
    )
    assert rows_of(conflicts_df) == [
        ("a", "aduana", 2, 3, None, 2),
        ("a", "canal", 3, 3, "R", 2),
        ("b", "oficializacion", 2, 2, "2025-01-15", 1),
    ]


def test_item_conflicts_compare_typed_values_against_first_line(run_job):
    lines = [
        make_line(1, "a", 1, 2, fob_dolar="1,5"),
        make_line(2, "a", 1, 3, fob_dolar="1.50"),
        make_line(3, "a", 1, 1, fob_dolar=2),
    ]
    non_conflicting = [
        make_line(4, "b", iva="S/D"),
        make_line(5, "b", iva=0),
        make_line(6, None, iva=1),
        make_line(7, None, iva=2),
    ]
    assert rows_of(run_job("item_header_conflicts", *lines, *non_conflicting)) == [
        ("a", 1, "fob_dolar", 2, 3, 2)
    ]


def test_duplicate_is_flagged_as_changed_if_any_raw_field_except_file_month_differs(
    run_job,
):
    duplicates_df = run_job(
        "repeated_subitems",
        *[
            make_line(1, "copy", mes="ENERO"),
            make_line(2, "copy", mes="FEBRERO", archivo=FEBRUARY),
        ],
        *[
            make_line(3, "moved", uso="X"),
            make_line(4, "moved", regimen="X"),
            make_line(5, "single"),
        ],
    )
    assert rows_of(duplicates_df, "despacho_cifrado", "copies", "files", "changed") == [
        ("copy", 2, 2, 0),
        ("moved", 2, 1, 1),
    ]


def test_carry_over_attributes_item_to_file_of_its_first_line(run_job):
    lines = [
        make_line(
            n, "a", 1, 4 - n, fob_dolar=7, archivo=FEBRUARY if n == 3 else JANUARY
        )
        for n in range(4)
    ]
    expected = [(JANUARY, "2025-01", 3, 0, 0, 75), (FEBRUARY, "2025-01", 1, 1, 7, 25)]
    assert rows_of(run_job("carry_over_by_file", *lines)) == expected


def test_subitem_value_check_tolerates_one_dollar_or_one_percent(run_job):
    values = [(10, 11), (10, "11,01"), (1000, 990), (1000, "989,99")]
    price_fields = [
        {"fob_dolar": fob, "cantidad_subitem": 1, "precion_unitario_subitem": price}
        for fob, price in values
    ]
    mismatches_df = run_job(
        "subitem_value_check",
        *[
            make_line(n, item=n % 4, **fields)
            for n, fields in enumerate(price_fields * 2)
        ],
    )
    assert rows_of(mismatches_df, "item", "subitems", "difference") == [
        (1, 1, Decimal("1.01")),
        (3, 1, Decimal("-10.01")),
    ]


def test_detects_gaps_in_subitem_numbers(run_job):
    subitem_keys = [(1, 1), (1, 2), (1, 2), (2, 0), (2, 3), (3, 1), (3, "B"), (3, 4)]
    gaps_df = run_job(
        "subitem_number_gaps",
        *[make_line(n, "a", *key) for n, key in enumerate(subitem_keys)],
    )
    assert rows_of(gaps_df) == [("a", 2, 3, 2, True), ("a", 3, 4, 2, False)]


def test_clearance_percentiles_use_nearest_rank_of_positive_durations(run_job):
    lines = [
        make_line(n, item=n, cancelacion=f"{15 + n}/1/2025") for n in range(-1, 11)
    ]
    assert rows_of(run_job("clearance_percentiles", *lines)) == [
        ("PUERTO", "V", 10, 5, 9, 10, 10)
    ]


def test_duty_rates_include_no_agreement_baseline(run_job):
    duties = [
        ("A", None, 10),
        ("A", "sin acuerdo", 30),
        ("A", "ACE 18", 0),
        ("B", "ACE 18", 5),
    ]
    lines = [
        make_line(
            n,
            item=n,
            posicion=section,
            rubro=section,
            acuerdo=agreement,
            derecho=duty,
            imponible_gs=100,
        )
        for n, (section, agreement, duty) in enumerate(duties)
    ]
    rates = rows_of(
        run_job("duty_rate_by_agreement", *lines),
        "rubro",
        "acuerdo",
        "rate_pct",
        "general_rate_pct",
    )
    assert rates == [
        ("A", "ACE 18", 0, 20),
        ("A", "Sin Acuerdo", 20, 20),
        ("B", "ACE 18", 5, None),
    ]


def test_price_index_uses_only_codes_present_in_january(run_job):
    imports = [
        ("A", 1, 10, 10),
        ("B", 1, 10, 5),
        ("A", 2, 60, 30),
        ("B", 2, 20, 10),
        ("C", 2, 999, 1),
    ]
    lines = [
        make_line(
            n,
            item=n,
            posicion=code,
            oficializacion=f"1/{month}/2025",
            fob_dolar=fob,
            kilo_neto=kilos,
        )
        for n, (code, month, fob, kilos) in enumerate(imports)
    ]
    price_index = rows_of(run_job("import_price_index", *lines))
    assert price_index == [
        (1, 2, 100, 100, 100),
        (2, 2, 150, 160, pytest.approx(24_000**0.5)),
    ]


def test_items_are_reassigned_to_section_of_longest_description(run_job):
    lines = [
        make_line(1, "a", rubro="SAID", mercaderia="A", fob_dolar=5),
        make_line(2, "b", rubro=None, mercaderia="LONGER"),
    ]
    assert rows_of(run_job("section_reassignments", *lines)) == [
        ("SAID", None, 1, 1, 5)
    ]


def test_sample_is_stored_with_all_raw_fields(spark, run_job, tmp_path):
    lines = [make_line(1, fob_dolar="S/D"), make_line(2, aduana="LATER")]
    fields = ("line_id", "archivo", *model.SOURCE_FIELDS)
    run_job("declaration_sample", *lines, warehouse_dir=str(tmp_path / "stored"))
    stored_df = spark.read.parquet(str(tmp_path / "stored" / "stg_muestra"))
    assert rows_of(stored_df, *fields) == [tuple(map(row.get, fields)) for row in lines]
