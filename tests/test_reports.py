"""Test shared report rules and parity between reports on the stored star schema and on the source lines."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.samples import make_df, make_line, rows_of
from trade_lake.plain_sql import build_job_sql
from trade_lake.reports import composition, headline, jobs, rankings
from trade_lake.sources.trade import Lines
from trade_lake.sources.warehouse import Warehouse


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_items_are_deduplicated_to_their_first_line(spark):
    lines = [
        *(
            make_line(1, "numeric order", 1, "10", fob_dolar=900),
            make_line(2, "numeric order", "01", "2", fob_dolar=1),
        ),
        *(
            make_line(3, "nulls last", 1, None, fob_dolar=900),
            make_line(4, "nulls last", 1, 7, fob_dolar=2),
        ),
        *(
            make_line(6, None, None, 1, fob_dolar=900),
            make_line(5, None, "x", 1, fob_dolar=4),
        ),
        *(
            make_line(7, "old", 1, 2, fob_dolar=900),
            make_line(8, "old", 1, 1, fob_dolar=900, oficializacion="31/12/2024"),
        ),
    ]
    assert rows_of(headline.fob_total(Lines(make_df(spark, lines)), 2025)) == [(7,)]


def test_top_products_uses_longest_description_after_truncation(spark):
    lines = [
        make_line(1, "a", mercaderia="SHORT", fob_dolar=1),
        make_line(2, "a", 1, 2, mercaderia="L" * 50, oficializacion=None),
        make_line(3, "b", mercaderia="Z" * 99, fob_dolar=2),
        make_line(4, "c", mercaderia="L" * 60, fob_dolar=4, posicion="0202"),
    ]
    assert rows_of(rankings.top_products(Lines(make_df(spark, lines)), 2025)) == [
        (1, "L" * 50, "L" * 45 + "...", 7)
    ]


def test_agreement_with_exactly_one_percent_is_not_grouped_as_other(spark):
    shares = {
        "BIG": "97,51",
        "EDGE": "1",
        "SMALL": "0,99",
        None: "0,25",
        "sin acuerdo": "0,25",
    }
    lines = [
        make_line(n, item=n, acuerdo=name, fob_dolar=fob)
        for n, (name, fob) in enumerate(shares.items())
    ]
    result = composition.agreement_shares(Lines(make_df(spark, lines)), 2025)
    assert rows_of(result, "acuerdo", "pct") == [
        ("BIG", 97.51),
        ("EDGE", 1.0),
        ("Otros acuerdos", 1.49),
    ]


def test_channel_shares_round_half_to_even(spark):
    lines = [
        make_line(n, item=n, canal="V" if n else "R", cancelacion="16/01/2025")
        for n in range(16)
    ]
    result = composition.channel_clearance(Lines(make_df(spark, lines)), 2025)
    assert rows_of(result, "nombre", "pct") == [
        ("Rojo", Decimal("6.2")),
        ("Verde", Decimal("93.8")),
    ]


def test_dashboard_from_export_matches_dashboard_sql(spark, small_dir):
    expected = run_sql(build_job_sql(jobs.report_dashboard), small_dir)
    assert_same_rows(
        jobs.report_dashboard_from_export(spark, small_dir).toArrow(), expected
    )
