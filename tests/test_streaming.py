"""Test the streaming jobs with restarts, late data, duplicate deliveries and replayed batches."""

from __future__ import annotations

from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.samples import make_amendment, make_arrow_table, make_line, rows_of
from trade_lake.model import IMPORT
from trade_lake.sources.tables import AMENDMENTS, RAW_LINES
from trade_lake.sources.warehouse import Warehouse
from trade_lake.streaming import amendments, kpis, staging, state
from trade_lake.streaming.feeds import read_file_stream


class StreamHarness:
    """Write files to a source directory and restart the streaming job after each one."""

    def __init__(self, spark, base_dir, table, job):
        self.warehouse = Warehouse(spark, str(base_dir / "warehouse"))
        self._folder = base_dir
        self._table = table
        self._job = job
        self._numbers = count()
        (base_dir / "inbox").mkdir()

    def deliver(self, *rows):
        pq.write_table(
            make_arrow_table(rows, self._table),
            self._folder / "inbox" / f"{next(self._numbers)}.parquet",
        )
        self._catch_up()

    def replay_last_batch(self):
        """Restart as if the job had crashed after writing the last batch but before committing it."""
        last_commit = max(self._folder.glob("warehouse/progress/*/commits/[0-9]"))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
        assert self._catch_up().lastProgress.batchId == int(last_commit.name)

    def _catch_up(self):
        stream = read_file_stream(
            self.warehouse.spark, str(self._folder / "inbox"), self._table
        )
        query = self._job(stream, self.warehouse)
        query.awaitTermination()
        return query


@pytest.fixture
def feed_for(spark, tmp_path):
    return lambda table, job: StreamHarness(spark, tmp_path, table, job)


def test_each_line_is_staged_exactly_once(feed_for):
    harness = feed_for(RAW_LINES, staging.ingest_lines)
    harness.deliver(make_line(2, fob_dolar="1,005"), make_line(3, fob_dolar="1,005"))
    harness.deliver(make_line(1, oficializacion="1/2/1999", pais_origen="ES - ESPA\\A"))
    harness.replay_last_batch()
    staged_df = staging.ingested_lines(harness.warehouse)
    expected = [
        (1, "1999-02", "ESPAÑA", "0.00"),
        (2, "2025-01", "ALFA", "1.01"),
        (3, "2025-01", "ALFA", "1.01"),
    ]
    assert (
        rows_of(
            staged_df.selectExpr(
                "line_id", "anio_mes", "pais_origen", "string(fob_dolar)"
            )
        )
        == expected
    )


def test_late_first_line_replaces_item_contribution_to_kpis(feed_for, any_size):
    harness = feed_for(RAW_LINES, kpis.track_monthly_kpis)
    harness.deliver(
        make_line(1, "a", 1, 3, fob_dolar=10, iva=7000),
        make_line(2, None, None, 2, fob_dolar=1, operacion=None),
    )
    assert rows_of(kpis.monthly_kpis(harness.warehouse)) == [
        ("2025-01", None, 1, 1, 0),
        ("2025-01", IMPORT, 1, 10, 1),
    ]

    harness.deliver(
        make_line(3, "a", 1, 2, fob_dolar=20, oficializacion="1/5/2024"),
        make_line(4, None, None, 9, fob_dolar=500),
    )
    harness.replay_last_batch()
    assert rows_of(kpis.monthly_kpis(harness.warehouse)) == [
        ("2024-05", IMPORT, 1, 20, 0),
        ("2025-01", None, 1, 1, 0),
    ]

    harness.deliver(make_line(5, "a", 1, 1, fob_dolar=30, iva=14000, operacion=None))
    assert rows_of(kpis.monthly_kpis(harness.warehouse)) == [
        ("2025-01", None, 2, 31, 2)
    ]


def test_growing_state_is_rebucketed_without_data_loss(feed_for, monkeypatch):
    monkeypatch.setattr(state, "ROWS_PER_BUCKET", 4)
    harness = feed_for(RAW_LINES, kpis.track_monthly_kpis)
    harness.deliver(*[make_line(n, f"D{n}", 1, 2, fob_dolar=1) for n in range(100)])
    harness.replay_last_batch()
    assert harness.warehouse.finish_rewrite(kpis.FIRST_LINES) == {"buckets": 32}
    harness.deliver(
        *[make_line(100 + n, f"D{n}", 1, 1 + n % 2, fob_dolar=3) for n in range(100)]
    )
    assert rows_of(kpis.monthly_kpis(harness.warehouse), "items", "fob_usd") == [
        (100, 200)
    ]
    assert harness.warehouse.read(kpis.FIRST_LINES).count() == 100


def test_upsert_keeps_one_row_per_subitem_for_any_batch_size(feed_for):
    harness = feed_for(AMENDMENTS, amendments.track_latest)
    harness.deliver(*[make_amendment(n, "2025-03-01T10:00", "a", n) for n in range(40)])
    harness.deliver(make_amendment(40, "2025-04-01T10:00", "a", 0))
    harness.replay_last_batch()
    assert rows_of(
        harness.warehouse.read(amendments.LATEST_AMENDMENTS), "amendment_id"
    ) == [(n,) for n in range(1, 41)]
    harness.deliver(
        *[make_amendment(40 + n, "2025-04-01T10:00", "a", n) for n in range(1, 30)]
    )
    assert rows_of(
        harness.warehouse.read(amendments.LATEST_AMENDMENTS), "amendment_id"
    ) == [(n,) for n in range(30, 70)]


def numbered_row(number):
    """Build a row usable as either a line or an amendment, with a unique declaration and day per `number`."""
    return make_amendment(
        number, f"2025-03-{number + 1:02}T10:00", f"D{number}", fob_dolar=1
    ) | {"line_id": number}


# Per stateful job: (input table, job, state table, result table, SQL aggregate for the total count).
STATEFUL_STREAMS = {
    "kpis": (
        RAW_LINES,
        kpis.track_monthly_kpis,
        kpis.FIRST_LINES,
        kpis.TOTALS,
        "sum(items)",
    ),
    "latest": (
        AMENDMENTS,
        amendments.track_latest,
        amendments.LATEST_AMENDMENTS,
        amendments.LATEST_AMENDMENTS,
        "count(*)",
    ),
    "daily": (
        AMENDMENTS,
        amendments.track_daily_counts,
        amendments.SEEN_AMENDMENTS,
        amendments.DAILY_COUNTS,
        "sum(amendments)",
    ),
}


@pytest.mark.parametrize("name", STATEFUL_STREAMS)
def test_small_batch_reads_only_affected_state_partition(feed_for, name):
    table, job, state_table, result_table, count_expr = STATEFUL_STREAMS[name]
    harness = feed_for(table, job)
    harness.deliver(numbered_row(0))
    [affected_partition] = Path(harness.warehouse.path(state_table)).glob("*=*")
    harness.deliver(*map(numbered_row, range(1, 30)))
    other_files = {
        path: path.read_bytes()
        for path in affected_partition.parent.glob("*/*.parquet")
        if path.parent != affected_partition
    }
    assert len(other_files) > 5
    for path in other_files:
        # Corrupt the file so that any attempt to read it fails.
        path.write_bytes(b"not a Parquet file")
    harness.deliver(numbered_row(0) | {"item": "2", "line_id": 99, "amendment_id": 99})
    for path, content in other_files.items():
        path.write_bytes(content)
    assert rows_of(harness.warehouse.read(result_table).selectExpr(count_expr)) == [
        (31,)
    ]


@pytest.mark.parametrize("name", STATEFUL_STREAMS)
def test_crash_during_partition_overwrite_loses_no_data(feed_for, monkeypatch, name):
    table, job, _, result_table, count_expr = STATEFUL_STREAMS[name]
    harness = feed_for(table, job)
    original_replace_partitions = Warehouse.replace_partitions
    harness.deliver(*map(numbered_row, range(20)))

    def fail_after_partial_write(self, target, df):
        original_replace_partitions(
            self, target, df.dropDuplicates(target.partition_columns)
        )
        raise OSError("lost the connection")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "replace_partitions", fail_after_partial_write)
        harness.deliver(*map(numbered_row, range(20, 30)))
    harness.deliver(*map(numbered_row, range(10)))
    assert rows_of(harness.warehouse.read(result_table).selectExpr(count_expr)) == [
        (30,)
    ]


def test_older_version_never_overwrites_newer_version(feed_for):
    harness = feed_for(AMENDMENTS, amendments.track_latest)
    latest_version = make_amendment(5, "2025-06-01T10:00", "a", 1, None, canal=None)
    harness.deliver(make_amendment(1, "2025-06-01T10:00", None))
    harness.deliver(latest_version, make_amendment(2, "2025-03-01T10:00", "b"))
    older_versions = [
        make_amendment(9, "2025-02-01T10:00", "a", 1, None),
        make_amendment(4, "2025-06-01T10:00", "a", "01", "x"),
    ]
    harness.deliver(
        *older_versions, make_amendment(3, "2025-03-01T10:00", "b", canal="R")
    )
    harness.replay_last_batch()
    latest_df = amendments.latest_amendments(harness.warehouse)
    assert rows_of(latest_df, "despacho_cifrado", "amendment_id", "canal") == [
        ("a", 5, None),
        ("b", 3, "R"),
    ]


def test_daily_counts_deduplicate_amendments_regardless_of_lateness(feed_for):
    harness = feed_for(AMENDMENTS, amendments.track_daily_counts)
    red_channel_row = make_amendment(1, "2025-02-28T23:59:59.999999", canal="R")
    harness.deliver(
        red_channel_row,
        red_channel_row,
        make_amendment(2, "2025-03-01T00:00", None, aduana=None),
    )
    harness.deliver(make_amendment(3, "2026-01-01T12:00"))
    harness.deliver(red_channel_row, make_amendment(4, "2025-02-28T00:00", canal="r"))
    harness.replay_last_batch()
    assert rows_of(
        amendments.daily_counts(harness.warehouse),
        "issue_day",
        "aduana",
        "amendments",
        "red_channel",
    ) == [
        (date(2025, 2, 28), "PUERTO", 2, 1),
        (date(2025, 3, 1), None, 1, 0),
        (date(2026, 1, 1), "PUERTO", 1, 0),
    ]
