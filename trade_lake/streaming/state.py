"""Streaming state tables whose update cost scales with the batch size rather than the table size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from trade_lake.model import Table
from trade_lake.sources.warehouse import Warehouse, list_partitions
from trade_lake.storage import checkpointed

INITIAL_BUCKET_COUNT = 8
ROWS_PER_BUCKET = 500_000


class AffectedBuckets:
    """The state table buckets that a batch's declarations hash to. No other bucket is listed, read or written.

    The table is partitioned by `bucket`, a hash of the declaration number. When buckets exceed `ROWS_PER_BUCKET`,
    the table is rehashed into more buckets, at an amortised cost of about one extra write per row.
    """

    def __init__(self, warehouse: Warehouse, table: Table, batch: DataFrame) -> None:
        self._warehouse, self._table = warehouse, table
        self._count = warehouse.finish_rewrite(table).get(
            "buckets", INITIAL_BUCKET_COUNT
        )
        self.arrived = checkpointed(_with_bucket(batch, self._count))
        self._touched = list_partitions(self.arrived, table)
        self.stored = warehouse.read_partitions(table, self._touched)

    def merge(self, deduplicate: Callable[[DataFrame], DataFrame]) -> None:
        """Union stored and incoming rows, apply `deduplicate` and rewrite the buckets. The rewrite is crash-safe."""
        if not self._touched:
            return
        warehouse, table = self._warehouse, self._table
        merged = deduplicate(self.stored.unionByName(self.arrived))
        warehouse.rewrite(
            table,
            merged.hint("rebalance", "bucket"),
            self._touched,
            buckets=self._count,
        )

        # Count the full table only if the affected buckets are oversized, which may just be skew from one large declaration.
        if warehouse.read_partitions(
            table, self._touched
        ).count() > ROWS_PER_BUCKET * len(self._touched):
            rows = warehouse.read(table)
            if doublings := (
                rows.count() // (ROWS_PER_BUCKET * self._count)
            ).bit_length():
                num_buckets = self._count << doublings
                warehouse.rewrite(
                    table,
                    _with_bucket(rows, num_buckets).hint("rebalance", "bucket"),
                    buckets=num_buckets,
                )


def _with_bucket(rows: DataFrame, num_buckets: int) -> DataFrame:
    return rows.withColumn("bucket", pmod(F.hash("despacho_cifrado"), lit(num_buckets)))


def is_batch_pending(warehouse: Warehouse, totals_table: Table, number: int) -> bool:
    """Return whether batch `number` is not yet applied to `totals_table`, whose rewrites must record `batch=number`."""
    return warehouse.finish_rewrite(totals_table).get("batch", -1) < number
