"""DataFrame helpers shared by the corpus operators: deduplication, column pass-through and sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
    xxhash64,
)

from trade_lake.operators.joins import SizedFrame, materialise_with_size

ROW_STRUCT_COLUMN = "_row"

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(df: DataFrame) -> None:
    """Cap the Arrow batches sent to Python workers at `BATCH_BYTES`, unless the session already sets a limit.

    Spark's default of 10,000 rows is tens of megabytes of text, and each task holds several copies off-heap.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, BATCH_BYTES)


def sanitise_text(column: str = "text") -> Column:
    """Make a text column safe for Python workers: nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def pack_columns(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Pack all input columns into one struct alongside `working_columns` to avoid name collisions."""
    return df.select(
        struct("*").alias(ROW_STRUCT_COLUMN),
        *[column.alias(name) for name, column in working_columns.items()],
    )


def unpack_columns(df: DataFrame, **result_columns: Column) -> DataFrame:
    """Reverse `pack_columns`. Each of `result_columns` replaces the column of the same name or is appended."""
    columns = [
        (
            result_columns.pop(name.lower()).alias(name.lower())
            if name.lower() in result_columns
            else col(ROW_STRUCT_COLUMN)[name].alias(name)
        )
        for name in df.schema[ROW_STRUCT_COLUMN].dataType.names
    ]
    return df.select(
        *columns, *[column.alias(name) for name, column in result_columns.items()]
    )


def join_on_unique_key(
    df: DataFrame, lookup: SizedFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on a unique key, which needs no skew handling. Broadcast `lookup` if its measured size is small enough."""
    return df.join(
        broadcast(lookup.rows) if lookup.fits_broadcast else lookup.rows, key, how
    )


def find_duplicate_ids(df: DataFrame, key: str) -> SizedFrame:
    """Return the non-null `key` values that occur more than once, in a column named `id`."""
    counts_df = df.select(col(key).alias("id")).dropna().groupBy("id").count()
    return materialise_with_size(counts_df.where("count > 1").select("id"))


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Deduplicate on `key`, keeping the row with the greatest `content_column`. Rows with a null key are all kept.

    Ids are counted first, so the full rows are not shuffled when every id is already unique.
    """
    duplicate_ids = find_duplicate_ids(df, key)
    if not duplicate_ids.count:
        return df
    packed_df = pack_columns(df, id=col(key))
    max_row = max_by(
        ROW_STRUCT_COLUMN,
        struct(col(ROW_STRUCT_COLUMN)[content_column], to_json(ROW_STRUCT_COLUMN)),
    ).alias(ROW_STRUCT_COLUMN)
    deduplicated_df = (
        join_on_unique_key(packed_df, duplicate_ids, "id", "semi")
        .groupBy("id")
        .agg(max_row)
    )
    return unpack_columns(
        join_on_unique_key(packed_df, duplicate_ids, "id", "anti").unionByName(
            deduplicated_df
        )
    )


def get_texts_by_id(docs_df: DataFrame) -> DataFrame:
    """Return one (doc_id, text) row per non-null id, keeping the lexicographically greatest text."""
    return deduplicate_by_id(
        docs_df.select("doc_id", sanitise_text().alias("text")).where(
            "doc_id IS NOT NULL"
        )
    )


def take_bounded_sample(
    df: DataFrame, key: str, sample_size: int, total_rows: int
) -> DataFrame:
    """Return a deterministic sample of at most `sample_size` rows, selected by the hash of `key`.

    A pre-filter reduces the input to about twice the sample size, which bounds the final sort.
    """
    hash_fraction = xxhash64(key) / 2.0**64 + 0.5
    return (
        df.where(hash_fraction <= (2 * sample_size + 100) / max(total_rows, 1))
        .orderBy(hash_fraction, key)
        .limit(sample_size)
    )
