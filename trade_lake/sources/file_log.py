"""Track which source files are loaded in a warehouse to prevent duplicate loads."""

from __future__ import annotations

import uuid
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by

from trade_lake import storage
from trade_lake.operators.shaping import union_by_name


class FileLog:
    """Spark-readable event log of fact table overwrites and file additions, backfills and withdrawals."""

    def __init__(self, journal: storage.Journal) -> None:
        self._journal = journal

    def replaced(self, files_df: DataFrame | None = None) -> None:
        """Record that the fact table was overwritten and now contains only the given files (`archivo`), if any."""
        listing_id = None if files_df is None else uuid.uuid4().hex
        if listing_id:
            files_df.select("archivo").write.parquet(self._listing_path(listing_id))
        self._journal.append(
            event="replaced", since=self._journal.count(), listing=listing_id
        )

    def added(self, file_name: str, **figures: Any) -> None:
        self._record("added", file_name, **figures)

    def backfilled(self, file_name: str) -> None:
        self._record("backfilled", file_name)

    def withdrawn(self, file_name: str) -> None:
        self._record("withdrawn", file_name)

    def loaded(self) -> DataFrame:
        """Return the files (`archivo`) currently loaded in the fact table."""
        event_dfs = [self._events()]
        if listing_id := self._journal.last().get("listing"):
            files_df = self._journal.spark.read.schema("archivo string").parquet(
                self._listing_path(listing_id)
            )
            event_dfs.append(
                files_df.selectExpr("archivo", "'replaced' AS event", "-1 AS number")
            )
        latest_events_df = (
            union_by_name(event_dfs)
            .groupBy("archivo")
            .agg(max_by("event", "number").alias("event"))
        )
        return latest_events_df.where("event <> 'withdrawn'").select("archivo")

    def holds(self, file_name: str) -> bool:
        return not self.loaded().where(col("archivo") == file_name).isEmpty()

    def additions(self, figures: str) -> DataFrame:
        """Return the files added since the last overwrite, with the metrics named in the DDL schema `figures`."""
        return self._events(figures).where("event = 'added'").drop("number", "event")

    def _record(self, event: str, file_name: str, **figures: Any) -> None:
        """Append an event, carrying forward the last overwrite's metadata so it can be read from the latest entry."""
        last_entry = self._journal.last()
        overwrite_metadata = {
            "since": last_entry.get("since", 0),
            "listing": last_entry.get("listing"),
        }
        self._journal.append(
            event=event, archivo=file_name, **overwrite_metadata, **figures
        )

    def _events(self, *figures: str) -> DataFrame:
        entries_df = self._journal.table(
            ", ".join(["event string, archivo string", *figures])
        )
        return entries_df.where(
            f"event <> 'replaced' AND number >= {self._journal.last().get('since', 0)}"
        )

    def _listing_path(self, listing_id: str) -> str:
        return f"{self._journal.folder}-listings/{listing_id}"
