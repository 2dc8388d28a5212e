"""Test audits and dimension loads on small inputs with hand-computed expected results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from tests.samples import JANUARY, items, make_line, rows_of
from trade_lake.sources.tables import ARCHIVE_MEMBERS

_FACT_COLUMNS = ("id_fact", "pais_key", "despacho_id", "es_primer_subitem", "fob_usd")
_FACTS = [(1, 1, "a", True, Decimal(5))] * 2 + [
    (None, 2, None, None, Decimal(3)),
    (2, 7, "b", True),
    (3, None, "b"),
]
_MEMBERS = [
    (1, "dim_pais", "ALFA"),
    (3, "dim_pais", "ALFA"),
    (2, "dim_pais", None),
    (7, "dim_aduana", "VIEJA"),
]
ARCHIVE = {
    "old_facts": [dict(zip(_FACT_COLUMNS, fact)) for fact in _FACTS],
    "old_members": [dict(zip(ARCHIVE_MEMBERS.columns, member)) for member in _MEMBERS],
}


def test_unmatched_foreign_key_is_reported_as_orphan_not_null(run_job):
    null_counts = rows_of(run_job("audit_null_keys", tables=ARCHIVE))
    assert len(null_counts) == 12 and ("pais_key", 1, 5) in null_counts
    orphans_df = run_job("audit_orphan_keys", tables=ARCHIVE)
    assert orphans_df.count() == 8 and rows_of(orphans_df.where("NOT ok")) == [
        ("pais_key", "dim_pais", 1, 1, False)
    ]


def test_duplicate_names_and_ids_are_counted_per_table(run_job):
    duplicates = rows_of(run_job("audit_dimension_duplicates", tables=ARCHIVE))
    assert len(duplicates) == 7 and {
        ("dim_pais", 3, 1, False),
        ("dim_marca", 0, 0, True),
    } < set(duplicates)
    expected = [
        ("dim_aduana", 1, 0, 0, 0, True),
        ("dim_pais", 3, 0, 0, 0, True),
        ("fact_aduana", 5, 1, 1, 1, False),
    ]
    assert rows_of(run_job("audit_primary_keys", tables=ARCHIVE)) == expected


def test_missing_or_duplicate_first_subitem_flags_are_reported_with_fob_error(run_job):
    expected = [(None, None, 1, 0, 0, 3, -3), ("a", None, 2, 2, 10, 5, 5)]
    assert rows_of(run_job("audit_first_subitem_flags", tables=ARCHIVE)) == expected


def test_new_surrogate_keys_start_after_max_stored_id(run_job):
    members_df = run_job(
        "dimension_upsert",
        make_line(1, posicion=None, pais_procedenciadestino="B - BETA"),
        tables=ARCHIVE,
    )
    assert rows_of(members_df) == [
        ("dim_aduana", "PUERTO", "new", None, 8),
        ("dim_aduana", "VIEJA", "retained", 7, 7),
        ("dim_pais", "ALFA", "matched", 1, 1),
        ("dim_pais", "BETA", "new", None, 4),
    ]


def test_members_are_case_and_whitespace_sensitive_except_no_agreement_label(run_job):
    lines = items(
        "acuerdo uso",
        ("sin acuerdo", ""),
        ("SIN ACUERDO", "a"),
        ("SIN ACUERDO ", "A"),
        (None, None),
    )
    assert rows_of(run_job("dim_agreement_load", *lines)) == [
        ("SIN ACUERDO ", 1),
        ("Sin Acuerdo", 2),
    ]
    uses_df = run_job("dim_simple_load", *lines).where("dim_name = 'dim_destino'")
    assert rows_of(uses_df, "valor", "member_id") == [("", 1), ("A", 2), ("a", 3)]


def test_operations_are_flagged_by_case_sensitive_prefix(run_job):
    lines = items(
        "operacion",
        ("EXPORTACION",),
        ("IMPORTACION MENOR",),
        ("REEXPORTACION",),
        ("importacion",),
    )
    assert [row[2:] for row in rows_of(run_job("dim_operation_load", *lines))] == [
        (0, 1),
        (1, 0),
        (0, 0),
        (0, 0),
    ]


def test_country_and_date_dimensions_use_both_source_columns(run_job):
    country_lines = items(
        "pais_origen pais_procedenciadestino",
        ("ES - ESPA\\A", "X - "),
        (None, "A - B - ESPAÑA\xa0"),
    )
    assert rows_of(run_job("dim_country_load", *country_lines)) == [
        ("", 1),
        ("ESPAÑA", 2),
    ]
    date_lines = items(
        "oficializacion cancelacion",
        ("31/2/2025", "4/10/1999"),
        ("04/10/1999", "2025-03-04"),
    )
    calendar = rows_of(run_job("dim_date_load", *date_lines))
    assert calendar == [
        (19991004, date(1999, 10, 4), 1999, 10, "October", 4, "1999-10")
    ]


def test_item_view_excludes_item_whose_first_line_has_null_office(run_job):
    lines = [
        make_line(1, "a", 1, 1, aduana=None, fob_dolar=9),
        make_line(2, "a", 1, 2),
        make_line(3, "b", oficializacion="1/5/2020"),
    ]
    assert rows_of(run_job("olap_item_view", *lines)) == [
        (3, 3, 2020, "May", "ALFA", "PUERTO", 0, 0, 0)
    ]
    assert rows_of(run_job("olap_top_origins", *lines)) == [(1, "ALFA", 0)]


def test_zeros_and_negatives_are_classified_before_rounding(run_job):
    lines = items("iva", (None,), ("",), ("1e3",), ("-0,00",), ("-0,001",), (" ,5 ",))
    counts_df = run_job("unreadable_value_counts", *lines)
    assert rows_of(counts_df.where("field = 'iva'")) == [
        (JANUARY, "iva", 1, 2, 3, 1, 1)
    ]


def test_tax_check_accepts_difference_equal_to_tolerance(run_job):
    declared_amounts = [("10,05", "22,10", 8), ("10,06", "22,13", "8,01")]
    tax_inputs = {"fob_dolar": 11, "ajuste_a_deducir": 1, "cotizacion": 2, "otros": 3}
    lines = items("imponible_dolar imponible_gs total", *declared_amounts, **tax_inputs)
    violations = rows_of(
        run_job("tax_arithmetic_check", *lines), "line_id", "rule", "expected"
    )
    assert violations == [
        (1, "base_local", Decimal("20.12")),
        (1, "base_usd", 10),
        (1, "total", 3),
    ]


def test_raw_totals_count_item_in_every_month_it_appears(run_job):
    lines = [
        make_line(1, "a", 1, 2, fob_dolar=5),
        make_line(2, "a", 1, 1, fob_dolar=7, oficializacion="1/2/2025"),
    ]
    monthly_df = run_job("reconcile_raw_with_gold", *lines)
    assert monthly_df.count() == 12
    assert rows_of(monthly_df.where("NOT matches")) == [
        ("2025-01", 0, 1, -1, 0, 5, -5, 0, 0, False)
    ]
    rankings_df = run_job(
        "verify_raw_rankings",
        *lines,
        make_line(3, "b", mercaderia="SECOND", aduana=None),
    )
    assert rows_of(rankings_df.where("scope = 'ALL'").drop("scope")) == [
        ("country", 1, "ALFA", None, 5, None),
        ("office", 1, "PUERTO", None, 5, 100),
        ("product", 1, "0101", "SECOND", 5, None),
    ]


def test_dedup_audits_measure_overcounting_in_naive_sums(run_job):
    lines = [
        make_line(1, None, fob_dolar=4),
        make_line(2, None, fob_dolar=6),
        make_line(3, "z", fob_dolar=-2),
        make_line(4, "z"),
    ]
    assert rows_of(run_job("dedup_worst_items", *lines)) == [
        (1, "z", 1, 2, 0, -2, 0),
        (2, None, 1, 2, 6, 10, 10 / 6),
    ]
    assert rows_of(run_job("dedup_impact", *lines)) == [
        ("fob", 8, 2, 4),
        ("rows", 4, 2, 2),
        ("vat", 0, 0, None),
    ]
