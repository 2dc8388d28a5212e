"""Test reports and analytics jobs on small inputs with hand-computed expected results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from tests.samples import FEBRUARY, items, make_line, rows_of
from trade_lake.model import EXPORT, IMPORT


def test_vat_total_rounds_per_item_but_tax_composition_does_not(run_job):
    lines = items("iva derecho cotizacion", (1, 6, 8), (1, 0, 8), (500, 0, 0), isc=-1)
    assert rows_of(run_job("report_vat_total", *lines)) == [(Decimal("0.26"),)]
    assert rows_of(run_job("report_tax_composition", *lines)) == [
        ("Derecho", 0.75, 75, 1),
        ("IVA", 0.25, 25, 1),
    ]


def test_fob_by_month_uses_official_date_and_omits_empty_months(run_job):
    lines = items(
        "oficializacion fob_dolar",
        ("31/12/2024", 9),
        ("31/12/2025", 2),
        ("1/1/2026", 9),
    )
    assert rows_of(run_job("report_fob_by_month", *lines)) == [
        (2025, 12, "December", "2025-12", 2)
    ]


def test_office_shares_use_top_five_but_section_totals_use_all_sections(run_job):
    lines = items(
        "aduana posicion rubro", *[(name,) * 3 for name in "JIHGFEDCBA"], fob_dolar=1
    )
    assert rows_of(run_job("report_office_share", *lines)) == [
        (n, name, 1, 20) for n, name in enumerate("ABCDE", 1)
    ]
    sections = rows_of(run_job("report_top_sections", *lines))
    assert sections == [(n, name, name, 1, 10) for n, name in enumerate("ABCDEFGH", 1)]


def test_operations_preserve_case_and_have_null_share_when_total_is_zero(run_job):
    lines = items("operacion fob_dolar", (IMPORT, 5), ("importacion", -5), (None, 9))
    operations = rows_of(run_job("report_import_export", *lines))
    assert operations == [(IMPORT, 1, 5, 50, None), ("importacion", 1, -5, 50, None)]


def test_packaging_is_ranked_by_three_metrics(run_job):
    weights = [
        ("A", "A", 10, 5),
        ("B", "B", 1250, 1000),
        ("C", "C", 1250, 1375),
        ("D", "D", 9, 0),
    ]
    lines = items("posicion rubro kilo_bruto kilo_neto", *weights)
    rankings = [
        row[-4:] for row in rows_of(run_job("report_packaging_by_section", *lines))
    ]
    assert rankings == [
        ("intensivo", 3, 1, 2),
        ("moderado", 1, 2, 1),
        ("ligero", 2, 3, 3),
    ]
    highlights = rows_of(run_job("report_packaging_highlights", *lines))
    assert highlights[2] == (3, "C", -10, "1.3K kg", "1.4K kg", "-125 kg", 20, "B")


def test_cube_and_hierarchy_distinguish_null_values_from_subtotals(run_job):
    lines = items("aduana posicion fob_dolar", (None, "A", 1), ("PASO", "B", 3))
    cube_df = run_job("dashboard_cube", *lines).where("rolled_up IN (13, 15)")
    assert rows_of(cube_df, "rolled_up", "aduana", "fob_usd") == [
        (13, None, 1),
        (13, "PASO", 3),
        (15, None, 4),
    ]
    shares = rows_of(
        run_job("tariff_hierarchy_totals", *lines), "depth", "parent_share_pct"
    )
    assert shares == [(0, None), (1, 100), (2, 100), (3, 100), (4, 25), (4, 75)]


def test_partner_country_is_origin_for_imports_and_destination_for_exports(run_job):
    trades = [
        (IMPORT, "X", "Y", 8),
        (EXPORT, "Y", "X", 2),
        (EXPORT, "X", "Y", 3),
        ("OTRA", "X", "X", 9),
    ]
    lines = items("operacion pais_origen pais_procedenciadestino fob_dolar", *trades)
    assert rows_of(run_job("trade_balance_by_country", *lines)) == [
        ("X", 8, 2, -6, 25),
        ("Y", 0, 3, 3, None),
    ]


def test_growth_is_null_when_previous_month_is_missing_or_zero(run_job):
    lines = items(
        "oficializacion fob_dolar",
        ("1/1/2025", 4),
        ("1/3/2025", 2),
        ("1/4/2025", 7),
        rubro="R",
    )
    months = [row[2:] for row in rows_of(run_job("monthly_growth_by_section", *lines))]
    assert len(months) == 12
    assert months[:4] == [
        (4, None, None, 4),
        (0, -100, None, 4),
        (2, None, 2, 6),
        (7, 250, 3, 13),
    ]


def test_prior_year_quarter_deduplicates_flagged_rows_and_uses_min_country_name(
    run_job,
):
    archived_fact = {
        "pais_key": 1,
        "es_primer_subitem": True,
        "oficializacion": date(2024, 10, 1),
        "fob_usd": Decimal(4),
    }
    archive = {
        "old_facts": [
            archived_fact,
            archived_fact,
            archived_fact | {"es_primer_subitem": None},
            archived_fact | {"oficializacion": date(2024, 9, 30)},
        ],
        "old_members": [
            {"member_id": 1, "dim_name": "dim_pais", "clave": name}
            for name in ("Z", "X", None)
        ],
    }
    lines = items(
        "pais_origen fob_dolar", ("X", 5), ("Z", 1), oficializacion="1/10/2025"
    )
    assert rows_of(run_job("year_on_year_by_country", *lines, tables=archive)) == [
        ("X", 4, 5, 25),
        ("Z", 0, 1, None),
    ]


def test_top_product_shares_are_relative_to_all_codes_in_country(run_job):
    lines = items(
        "posicion fob_dolar", ("D", 4), ("C", 2), ("B", 2), ("A", 2), (None, 9)
    )
    top_products = rows_of(
        run_job("top_products_per_country", *lines),
        "position",
        "posicion",
        "country_share_pct",
    )
    assert top_products == [(1, "D", 40), (2, "A", 20), (3, "B", 20)]


def test_destination_code_with_conflicting_entries_is_ambiguous(run_job):
    entries = [
        {"cd": code, "descripcin": text}
        for code, text in [("A", "x"), ("A", "x"), ("B", "x"), ("B", "y")]
    ]
    lines = items("destinacion", ("A",), ("B",), ("A ",))
    codes_df = run_job(
        "destination_code_summary", *lines, tables={"destinations": entries}
    )
    expected = [
        ("A", "known", "x", 1),
        ("A ", "unknown", None, 1),
        ("B", "ambiguous", None, 1),
    ]
    assert (
        rows_of(codes_df, "destinacion", "status", "descripcion_dest", "items")
        == expected
    )


def test_missing_brand_falls_back_to_item_brand_and_ties_share_rank(run_job):
    brands = [("A", "Z", 2), (None, "B", 2), ("a", None, 1), (None, None, 9)]
    lines = items(
        "sub_item_marca marca_item cantidad_subitem",
        *brands,
        precion_unitario_subitem="0,5",
    )
    ranking_df = run_job(
        "brand_value_ranking",
        *lines,
        lines[2] | {"line_id": 9, "cantidad_subitem": "900"},
    )
    assert rows_of(ranking_df) == [
        ("A", 1, 1, 1, 1),
        ("B", 1, 1, 1, 1),
        ("a", 1, 1, 0.5, 3),
    ]


def test_freight_cost_is_ratio_of_sums(run_job):
    lines = items(
        "kilo_bruto fob_dolar flete_dolar seguro_dolar",
        (1, 10, 4, 1),
        (9, 90, 1, 0),
        (0, 10, 99, 0),
    )
    assert rows_of(run_job("freight_cost_by_route", *lines)) == [
        (None, None, 2, 10, 100, 5, 1, 0.5, 6)
    ]


def test_declaration_header_comes_from_first_ingested_line(run_job):
    first_line = make_line(1, "a", 1, 2, aduana=None, fob_dolar=900)
    later_lines = [
        make_line(2, "a", 1, 1, posicion="B", fob_dolar=5, total=1),
        make_line(3, "a", None, posicion="A", fob_dolar=5),
    ]
    summary_df = run_job(
        "declaration_summary",
        first_line,
        *[row | {"archivo": FEBRUARY} for row in later_lines],
    )
    assert rows_of(summary_df) == [
        ("a", IMPORT, None, date(2025, 1, 15), 3, 2, 2, 2, 10, 1, "A")
    ]


def test_abc_class_uses_cumulative_share_of_higher_ranked_codes(run_job):
    lines = items(
        "posicion pais_origen fob_dolar",
        ("P", "Y", 40),
        ("P", "X", 40),
        ("Q", "X", 15),
        ("R", "X", 5),
    )
    expected = [
        ("P", 1, 80, 80, "A", 2, "X", 0.5),
        ("Q", 2, 15, 95, "B", 1, "X", 1),
        ("R", 3, 5, 100, "C", 1, "X", 1),
    ]
    assert rows_of(run_job("import_concentration", *lines)) == expected


def test_pair_lift_includes_single_code_declarations(run_job):
    declaration_codes = [
        (declaration, code)
        for declaration, codes in enumerate(["AABC", "AB", "A", "D"])
        for code in codes
    ]
    lines = items("despacho_cifrado posicion", *declaration_codes)
    assert rows_of(run_job("products_declared_together", *lines)) == [
        ("A", "B", 2, 3, 2, 8 / 6)
    ]
