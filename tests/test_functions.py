"""Check column expressions against hand-computed values. Malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, explode, lit
from tests.settings import session_settings
from trade_lake.functions import dates, labels, measures, parsing, text


def assert_maps(spark, column_fn, cases):
    input_df = spark.range(1).select(explode(lit([*cases, None])).alias("text"))
    results = dict(input_df.select("text", column_fn(col("text"))).collect())
    assert {value: results[value] for value in cases} == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_amounts(spark, ansi):
    valid_cases = {
        "-12,5": "-12.50",
        "12.5": "12.50",
        ",5": "0.50",
        "7,": "7",
        " +3 ": "3",
    }
    valid_cases |= {"1,005": "1.01", "-1,005": "-1.01"}
    invalid_inputs = [
        None,
        "",
        "1.234,56",
        "S/D",
        "1e3",
        "1.0d",
        "NaN",
        ",",
        "1 2",
        "5\n",
        "١٢",
        "1" * 14,
    ]
    expected = {raw: Decimal(value) for raw, value in valid_cases.items()}
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_maps(spark, parsing.amount, expected | dict.fromkeys(invalid_inputs, 0))
        assert_maps(
            spark, parsing.amount_or_null, expected | dict.fromkeys(invalid_inputs)
        )


def test_parses_only_valid_day_first_dates(spark):
    invalid_inputs = [
        None,
        "29/02/2025",
        "2025-03-04",
        "4/3/25",
        "4/3/2025 10:00",
        " 4/3/2025",
        "1/13/2025",
        "1/1/0000",
    ]
    valid_cases = {
        "4/3/2025": date(2025, 3, 4),
        "29/02/2024": date(2024, 2, 29),
        "1/1/0001": date(1, 1, 1),
    }
    assert_maps(
        spark, parsing.day_first_date, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parses_unsigned_integers(spark):
    invalid_inputs = [None, "", " 1", "+1", "-1", "1.0", "1A", "1234567890"]
    assert_maps(
        spark,
        parsing.whole_number,
        {"007": 7, "999999999": 999_999_999} | dict.fromkeys(invalid_inputs),
    )


def test_parses_country_names(spark):
    cases = {
        "US - EE UU": "EE UU",
        "A - B - C\xa0": "C",
        "ES - ESPA\\A": "ESPAÑA",
        "SOLO": "SOLO",
        "X - ": "",
    }
    assert_maps(spark, parsing.country_name, cases | {None: None})


def test_strip_removes_only_surrounding_unicode_whitespace(spark):
    whitespace = (
        "\t\n \x85\N{NO-BREAK SPACE}\N{EM SPACE}\N{LINE SEPARATOR}\N{IDEOGRAPHIC SPACE}"
    )
    expected = [
        "",
        "a",
        "a\n b",
        "\N{PACKAGE}",
        "a\N{PACKAGE}",
        "\N{ZERO WIDTH SPACE}",
        "a\N{PACKAGE}" * 20_000,
    ]
    assert_maps(
        spark,
        text.strip,
        {whitespace + value + whitespace: value for value in expected},
    )


def test_normalises_header_names(spark):
    cases = {
        " Fob Dolar ": "fob_dolar",
        "PAIS PROCEDENCIA/DESTINO": "pais_procedenciadestino",
        "CÓD.": "cd",
    }
    assert_maps(spark, parsing.header_name, cases)


def test_canonical_agreement_normalises_case_only_for_no_agreement_label(spark):
    cases = {
        "sin ACUERDO": "Sin Acuerdo",
        "SIN ACUERDO ": "SIN ACUERDO ",
        "ace 18": "ace 18",
        None: None,
    }
    assert_maps(spark, labels.canonical_agreement, cases)


def test_format_weight_selects_unit_before_rounding(spark):
    cases = {"1245000": "1.25M kg", "999999": "1000.0K kg", "3350": "3.4K kg"}
    cases |= {"999,5": "1000 kg", "-2500,5": "-2501 kg"}
    assert_maps(
        spark, lambda weight_kg: labels.format_weight(parsing.amount(weight_kg)), cases
    )


def test_packaging_bands_exclude_lower_bound(spark):
    cases = {
        "20,01": "intensivo",
        "20": "moderado",
        "10,01": "moderado",
        "10": "ligero",
        "-5": "ligero",
    }
    assert_maps(
        spark,
        lambda weight_kg: labels.packaging_band(parsing.amount(weight_kg), lit(100)),
        cases,
    )


def test_labels_are_truncated_by_code_point(spark):
    assert_maps(
        spark,
        lambda label: text.truncate_label(label, 2),
        {"ab": "ab", "\U0001f4e6bc": "\U0001f4e6b..."},
    )


def test_vat_to_usd_rounds_half_away_from_zero(spark):
    cases = {
        "200": Decimal("0.01"),
        "-200": Decimal("-0.01"),
        "200,01": Decimal(0),
        "0": None,
        "x": None,
    }
    assert_maps(
        spark,
        lambda rate: measures.vat_to_usd(lit(Decimal("1.00")), parsing.amount(rate)),
        cases,
    )


def test_utc_day_ignores_session_time_zone(spark):
    cases = {
        "2025-03-01T00:00:00Z": date(2025, 3, 1),
        "1969-12-31T23:59:59.5Z": date(1969, 12, 31),
    }
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Lima"}):
        assert_maps(
            spark, lambda timestamp: dates.utc_day(timestamp.cast("timestamp")), cases
        )


def test_fingerprint_distinguishes_column_boundaries_and_nulls(spark):
    df = spark.sql(
        "VALUES ('a', NULL), (NULL, 'a'), ('a', ''), ('', 'a'), ('ab', 'c'), ('a', 'bc')"
    )
    assert df.select(text.fingerprint("col1", "col2")).distinct().count() == 6
