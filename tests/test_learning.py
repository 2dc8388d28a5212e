"""Tests for the ML models: accuracy on holdout months, data leakage and degenerate input."""

from __future__ import annotations

from datetime import date
from statistics import median

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.samples import make_df, make_line, rows_of
from trade_lake import model
from trade_lake.learning import control, jobs, sections, segments, training, workload
from trade_lake.sources.tables import read_trade
from trade_lake.sources.trade import Lines

HOLDOUT_DATE = "15/12/2025"
ALL_JOBS = [
    jobs.learn_red_channel,
    jobs.learn_clearance_days,
    jobs.learn_section_from_text,
    jobs.learn_product_segments,
    jobs.forecast_office_workload,
]


def override_fields(trade, declarations_df, **fields):
    """Return the trade lines with `fields` overwritten for the given declarations."""
    flagged_df = trade.table.join(
        declarations_df.selectExpr("despacho_cifrado", "true AS chosen"),
        "despacho_cifrado",
        "left",
    )
    return Lines(
        flagged_df.withColumns(
            {f: when(col("chosen"), v).otherwise(col(f)) for f, v in fields.items()}
        )
    )


def test_red_channel_meets_auc_threshold_without_target_leakage(spark, large_dir):
    scores_df = jobs.learn_red_channel(spark, large_dir)
    scores_pdf = scores_df.toPandas()
    num_positives = scores_pdf.is_red.sum()
    ranks = scores_pdf.red_probability.rank()
    assert (
        ranks[scores_pdf.is_red].sum() - num_positives * (num_positives + 1) / 2
    ) / num_positives / (len(scores_pdf) - num_positives) >= 0.70
    assert scores_pdf.red_probability.between(0, 1).all()

    modified_trade = override_fields(
        read_trade(spark, large_dir), scores_df, canal="R", cancelacion="1/1/2030"
    )
    assert rows_of(
        control.predict_red_channel(modified_trade, 2025).drop("is_red")
    ) == rows_of(scores_df.drop("is_red"))


def test_clearance_predictions_beat_median_baseline_without_target_leakage(
    spark, large_dir
):
    trade = read_trade(spark, large_dir)
    predictions_df = jobs.learn_clearance_days(spark, large_dir)
    date_ranges = rows_of(
        trade.declarations(*model.DATE_FIELDS).dropna(), *model.DATE_FIELDS
    )
    training_days = [
        (end - start).days
        for start, end in date_ranges
        if start.year == 2025 and start.month <= 9
    ]
    median_days = median(days for days in training_days if days >= 0)
    predictions_pdf = predictions_df.toPandas()
    labelled_pdf = predictions_pdf.dropna(subset="actual_days")
    assert (
        labelled_pdf.actual_days - labelled_pdf.predicted_days
    ).abs().mean() <= 0.85 * (labelled_pdf.actual_days - median_days).abs().mean()
    assert (predictions_pdf.predicted_days >= 0).all() and len(labelled_pdf) < len(
        predictions_pdf
    )

    rerun_df = control.predict_clearance_days(
        override_fields(trade, predictions_df, cancelacion="1/1/2030"), 2025
    )
    assert rows_of(rerun_df.drop("actual_days")) == rows_of(
        predictions_df.drop("actual_days")
    )


@pytest.mark.parametrize(
    "job",
    [jobs.learn_red_channel, jobs.learn_clearance_days, jobs.learn_product_segments],
)
def test_training_is_deterministic_with_many_partitions(
    spark, medium_dir, monkeypatch, job
):
    monkeypatch.setattr(training, "ROWS_PER_TASK", 100)
    assert rows_of(job(spark, medium_dir)) == rows_of(job(spark, medium_dir))


def test_section_predictions_meet_accuracy_threshold(spark, large_dir):
    predictions_pdf = jobs.learn_section_from_text(spark, large_dir).toPandas()
    assert (
        predictions_pdf.declared_rubro == predictions_pdf.predicted_rubro
    ).mean() >= 0.75


def test_section_predictions_depend_only_on_full_description(spark, any_size):
    training_labels = {
        "CABLE DE COBRE": "METAL",
        "TUBO DE COBRE": "METAL",
        "CLAVO DE ACERO": "METAL",
        "JUGO DE UVA": "FRUTA",
    }
    holdout_cases = {
        "jugo": "FRUTA",
        "JUGO": "FRUTA",
        "RELLENO " * 700 + "UVA": "FRUTA",
        "": "METAL",
        "NUNCA VISTO": "METAL",
    }
    lines = [
        make_line(n, item=n, mercaderia=text, rubro=section)
        for n, (text, section) in enumerate(training_labels.items())
    ]
    lines += [
        make_line(
            n, item=n, mercaderia=text, rubro="NUEVO", oficializacion=HOLDOUT_DATE
        )
        for n, text in enumerate(holdout_cases, 10)
    ]
    predictions_df = sections.predict_sections(Lines(make_df(spark, lines)), 2025)
    assert rows_of(predictions_df) == [
        (n, "NUEVO", section) for n, section in enumerate(holdout_cases.values(), 10)
    ]


def test_segments_are_compact_and_independent_of_partitioning(spark, large_dir):
    segments_df = jobs.learn_product_segments(spark, large_dir)
    segments_pdf = segments_df.toPandas()
    features = segments_pdf[list(segments.FEATURES)].to_numpy()
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments_pdf.segment) == set(range(6))
    centroids = np.array(
        [features[segments_pdf.segment == segment].mean(axis=0) for segment in range(6)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.98
    assert ((features - centroids[segments_pdf.segment]) ** 2).sum() <= 0.45 * (
        features**2
    ).sum()

    repartitioned_trade = Lines(read_trade(spark, large_dir).table.repartition(5))
    assert rows_of(segments.cluster_products(repartitioned_trade, 2025)) == rows_of(
        segments_df
    )


def test_clustering_handles_fewer_distinct_codes_than_segments(spark):
    lines = [
        make_line(n, item=n, posicion=n, fob_dolar=fob, kilo_neto=4, kilo_bruto=5)
        for n, fob in enumerate([4, 4, 400])
    ]
    first, second, third = rows_of(
        segments.cluster_products(Lines(make_df(spark, lines)), 2025)
    )
    assert first[1:4] == pytest.approx((0, np.log(4), 0.2))
    assert first[-1] == second[-1] != third[-1]


def test_forecasts_beat_constant_baseline(spark, large_dir):
    forecast_pdf = jobs.forecast_office_workload(spark, large_dir).toPandas()
    assert (forecast_pdf.actual - forecast_pdf.forecast).abs().mean() <= 0.95 * (
        forecast_pdf.actual - forecast_pdf.baseline
    ).abs().mean()
    assert (forecast_pdf.forecast >= 0).all() and set(
        forecast_pdf.groupby("aduana").size()
    ) == {31}


def test_forecasts_capture_weekly_seasonality_without_holdout_leakage(spark):
    mondays = [
        date.fromordinal(date(2025, 1, 6).toordinal() + 7 * week) for week in range(47)
    ]
    lines = [
        make_line(n, f"D{n}", oficializacion=f"{day:%d/%m/%Y}")
        for n, day in enumerate(mondays * 2)
    ]
    lines += [
        make_line(n, f"D{n}", oficializacion="2/12/2025") for n in range(100, 400)
    ]
    lines += [make_line(500, "new office", aduana="NUEVA", oficializacion=HOLDOUT_DATE)]
    expected = [
        ("PUERTO", date(2025, 12, d), 300 * (d == 2), 94 / 334, 2 * (d % 7 == 1))
        for d in range(1, 32)
    ]
    assert (
        rows_of(
            workload.forecast_daily_declarations(Lines(make_df(spark, lines)), 2025)
        )
        == expected
    )


@pytest.mark.parametrize(
    "early",
    [[], [make_line(1, "early", cancelacion="18/01/2025", mercaderia="A", rubro="R")]],
)
def test_models_return_a_row_with_little_or_no_training_data(spark, early):
    holdout_line = make_line(
        2, "late", oficializacion=HOLDOUT_DATE, aduana=None, mercaderia="B", rubro="S"
    )
    trade = Lines(make_df(spark, [*early, holdout_line]))
    [(_, _, probability)] = control.predict_red_channel(trade, 2025).collect()
    assert 0 < probability < 1
    assert rows_of(control.predict_clearance_days(trade, 2025)) == [
        ("late", None, 3 if early else 0)
    ]
    assert rows_of(sections.predict_sections(trade, 2025)) == [
        (2, "S", "R" if early else None)
    ]


@pytest.mark.parametrize("job", ALL_JOBS)
def test_models_handle_edge_case_and_empty_input(spark, awkward_dir, empty_dir, job):
    predictions = [row[-1] for row in job(spark, awkward_dir).collect()]
    assert predictions and None not in predictions
    assert job(spark, empty_dir).collect() == []
