"""End-to-end CLI tests, from CSV ingestion to reports."""

from __future__ import annotations

from itertools import count

import pytest

from tests.samples import JANUARY, make_csv_bytes, make_line, rows_of
from trade_lake.catalog import JOBS
from trade_lake.cli import main


@pytest.fixture
def run(spark, tmp_path):
    run_ids = count()

    def run_command(*args):
        output_path = str(tmp_path / f"result-{next(run_ids)}")
        main([*map(str, args), "--output", output_path])
        return spark.read.parquet(output_path)

    return run_command


@pytest.fixture
def csv_dir(tmp_path):
    monthly_dir = tmp_path / "monthly"
    monthly_dir.mkdir()
    lines = [
        make_line(0, "a", 1, 2, fob_dolar="10,50", destinacion="IC04"),
        make_line(0, "b", 1, 1, fob_dolar=5, pais_origen="BB - BETA"),
    ]
    (monthly_dir / JANUARY).write_bytes(make_csv_bytes(lines))
    return monthly_dir


@pytest.fixture
def dictionary(tmp_path):
    path = tmp_path / "destinations.csv"
    header = "CÓD.,DESCRIPCIÓN,SUSPENSIVO / DEFINITIVO / TEMPORAL,IMPORT / EXPORT"
    path.write_bytes(
        f"{header}\r\nIC04,A CONSUMO,DEFINITIVO,IMPORT\r\n".encode("cp1252")
    )
    return path


def test_check_files_and_verify_run_without_warehouse(run, csv_dir):
    assert rows_of(
        run("check-files", "--csv-dir", csv_dir), "archivo", "full_records"
    ) == [(JANUARY, 2)]
    assert rows_of(run("verify", "totals", "--csv-dir", csv_dir), "scope", "fob_total")[
        0
    ] == ("ALL", 15.5)


def test_batch_and_streaming_jobs_read_landed_files(run, csv_dir, dictionary, tmp_path):
    data_dir = tmp_path / "data"
    landed_df = run(
        "land", "--csv-dir", csv_dir, "--dictionary", dictionary, "--data-dir", data_dir
    )
    assert rows_of(landed_df) == [(JANUARY, 2)]
    codes_df = run("run", "destination_code_summary", "--data-dir", data_dir)
    assert rows_of(codes_df, "destinacion", "status") == [
        (None, "unknown"),
        ("IC04", "known"),
    ]
    assert rows_of(
        run("run", "report_fob_total", "--data-dir", data_dir, "--year", 2024)
    ) == [(None,)]
    inbox = data_dir / "customs_lines.parquet"
    totals_df = run(
        "stream", "monthly-kpis", "--inbox", inbox, "--warehouse", tmp_path / "live"
    )
    assert rows_of(totals_df, "items", "fob_usd") == [(2, 15.5)]


@pytest.mark.parametrize(
    "command", [["audit", "--warehouse"], ["check-files", "--csv-dir"]]
)
def test_missing_directory_exits_with_error_message(run, tmp_path, capsys, command):
    with pytest.raises(SystemExit, match="1"):
        run(*command, tmp_path / "nowhere")
    assert "nowhere" in capsys.readouterr().err


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    descriptions = dict(
        row.split(maxsplit=1) for row in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(JOBS) and "None" not in descriptions.values()
