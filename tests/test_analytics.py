"""Check analytics jobs that have no plain SQL equivalent against brute-force results or error bounds."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.brute_force import (
    find_connected_components,
    is_one_edit_apart,
    solve_pagerank,
)
from tests.samples import make_df, make_line, rows_of
from trade_lake import model
from trade_lake.analytics import brands, declarations, jobs
from trade_lake.sources.tables import read_trade
from trade_lake.sources.trade import Lines


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def brute_force_spelling_groups(spellings):
    line_counts = Counter(spelling for spelling in spellings if spelling is not None)
    normalised = {
        spelling: re.sub("[^A-Za-z0-9]", "", spelling).upper()
        for spelling in line_counts
    }

    def is_fuzzy_match(left, right):
        return left == right != "" or (
            min(len(left), len(right)) >= 8 and is_one_edit_apart(left, right)
        )

    edges = [
        (a, b)
        for a, b in combinations(line_counts, 2)
        if is_fuzzy_match(normalised[a], normalised[b])
    ]
    return sorted(
        (
            spelling,
            line_counts[spelling],
            min(group, key=lambda s: (-line_counts[s], s)),
            len(group),
            sum(line_counts[s] for s in group),
        )
        for group in find_connected_components([*edges, *zip(line_counts)])
        for spelling in group
    )


def test_spelling_groups_match_brute_force(spark, small_dir):
    spellings = [
        row.marca_item
        for row in read_trade(spark, small_dir).lines("marca_item").collect()
    ]
    assert rows_of(
        jobs.brand_spelling_groups(spark, small_dir)
    ) == brute_force_spelling_groups(spellings)


def test_spelling_groups_match_brute_force_on_edge_cases(spark, any_size):
    # Synthetic brands and misspellings.
    edit_chain = ["B" * n + "A" * (12 - n) for n in range(13)]
    short_names = ["SIETE77", "SIETE78", "SIETE777", "siete-77"]
    long_names = ["XY" * 40 + "Z", "XY" * 40, "XY" * 39 + "QQ", "L" * 63, "L" * 64]
    spellings = [
        *edit_chain,
        edit_chain[5],
        *short_names,
        *long_names,
        "",
        "***",
        "ÑÑ",
        None,
        "TRANSPOSE",
        "TRANSPOES",
    ]
    trade = Lines(
        make_df(
            spark,
            [make_line(n, marca_item=spelling) for n, spelling in enumerate(spellings)],
        )
    )
    assert rows_of(brands.cluster_spellings(trade)) == brute_force_spelling_groups(
        spellings
    )


def test_transit_hub_rank_matches_reference_pagerank(spark, data_dir):
    flows = Counter()
    inflow = Counter()
    outflow = Counter()
    imports_df = read_trade(spark, data_dir).imports(
        *model.COUNTRY_FIELDS, "fob_dolar", year=2025
    )
    for origin, shipping_country, fob in imports_df.collect():
        if (
            fob > 0
            and origin != shipping_country
            and None not in (origin, shipping_country)
        ):
            flows[origin, shipping_country] += fob
            outflow[origin] += fob
            inflow[shipping_country] += fob
    scores = solve_pagerank([(*edge, fob) for edge, fob in flows.items()], 0.85)
    expected = [
        (country, inflow[country], outflow[country], pytest.approx(score, abs=1e-9))
        for country, score in scores.items()
    ]
    assert rows_of(jobs.transit_hub_rank(spark, data_dir)) == expected


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    rows_by_period = defaultdict(list)
    for day, *values in (
        read_trade(spark, data_dir)
        .lines("oficializacion", *model.ITEM_KEY, "marca_item")
        .collect()
    ):
        if day and day.year == 2025:
            rows_by_period["2025"].append(values)
            rows_by_period[f"{day:%Y-%m}"].append(values)

    def count_distinct_with_tolerance(values):
        return pytest.approx(
            len({value for value in values if None not in value}), rel=0.05, abs=2
        )

    expected = [
        (
            period,
            len(rows),
            *[
                count_distinct_with_tolerance(tuple(row[key_slice]) for row in rows)
                for key_slice in (slice(1), slice(2), slice(2, 3))
            ],
        )
        for period, rows in sorted(rows_by_period.items())
    ]
    assert rows_of(jobs.approx_monthly_distincts(spark, data_dir)) == expected


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_quantile_rank_error_is_within_half_a_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    groups = defaultdict(list)
    items_df = read_trade(spark, data_dir).items(
        "aduana", "operacion", "fob_dolar", year=2025
    )
    for office, operation, fob in rows_of(items_df):
        if fob > 0:
            groups[office, operation].append(float(fob))

    for office, operation, item_count, *estimates in jobs.approx_fob_quantiles(
        spark, data_dir
    ).collect():
        values = groups.pop((office, operation))
        assert item_count == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.005) * item_count)
            max_rank = math.ceil((quantile + 0.005) * item_count)
            assert (
                values[max(min_rank, 1) - 1]
                <= estimate
                <= values[min(max_rank, item_count) - 1]
            )
    assert not groups


def test_stratified_sample_keeps_whole_declarations_and_ignores_row_order(
    spark, any_size
):
    strata = {"BUSY": 4001, "EVEN": 40, "LONE": 1, None: 21}
    headers = [
        (f"{office}-{n:04}", office)
        for office, size in strata.items()
        for n in range(size)
    ]
    lines = [
        make_line(n, declaration_id, aduana=office)
        for n, (declaration_id, office) in enumerate(headers)
    ]
    lines += [
        make_line(10_000 + n, declaration_id, aduana="LATER")
        for n, (declaration_id, _) in enumerate(headers)
    ] + [make_line(-1, None)]

    columns = ("despacho_cifrado", "stratum", "stratum_declarations")
    sample_counts = Counter(
        rows_of(declarations.sample(Lines(make_df(spark, lines))), *columns)
    )
    assert set(sample_counts.values()) == {2}
    assert Counter(row[1:] for row in sample_counts) == {
        (office, n): math.ceil(n / 20) for office, n in strata.items()
    }
    assert abs(
        sum(declaration_id < "BUSY-2000" for declaration_id, *_ in sample_counts) / 201
        - 0.5
    ) < 2.5 / math.sqrt(201)
    assert (
        Counter(
            rows_of(
                declarations.sample(Lines(make_df(spark, reversed(lines)))), *columns
            )
        )
        == sample_counts
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.brand_spelling_groups,
        jobs.transit_hub_rank,
        jobs.approx_monthly_distincts,
        jobs.approx_fob_quantiles,
        jobs.declaration_sample,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
