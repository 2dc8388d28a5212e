"""Detect benchmark items in documents, either verbatim or with substituted numbers, names and units.

Items and documents are tokenized twice: as plain words and as templates (see `templates`). Their n-gram
windows are then joined on their hashes. A template match counts only if its slot values are consistent: each
value in the item maps to one value in the document, and distinct names or units remain distinct.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    isnotnull,
    size,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from trade_lake import storage
from trade_lake.llm import frames
from trade_lake.llm.arrays import (
    lengths_to_offsets,
    make_list_array,
    rebatch_by_bytes,
    concat_ranges,
    hash_spans,
)
from trade_lake.llm.templates import NUMBER, Canonicaliser
from trade_lake.llm.words import Words
from trade_lake.operators.joins import lookup_join

log = logging.getLogger("trade_lake")

# A Bloom filter prunes non-matching document windows before the join. It uses 4 to 8 64-bit words per
# benchmark window, capped at 32 MB; reaching the cap only raises the false positive rate.
MOST_FILTER_WORDS = 1 << 22
_BLOOM_FILTER_SHIFTS = (46, 52, 58)

_ITEM_WINDOW_SCHEMA = "window long, verbatim boolean, item_position long, slots array<long>, whole long, whole_windows long"


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap thresholds for a leak: `window_words` consecutive words, or all of a shorter item.

    A match needs `min_fixed_words` fixed (non-slot) words, from windows that each have at least half that many.
    An item with too many slots to qualify must match in full, and needs only `min_fixed_in_whole`. Items shorter
    than `min_fixed_words` are indistinguishable from ordinary prose; see `find_short_items`.
    """

    window_words: int = 10
    min_fixed_words: int = 6
    min_fixed_in_whole: int = 3


def flag_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
) -> DataFrame:
    """Match documents (doc_id, text) against a benchmark (item_id, text), adding `leaks` and `contaminated`.

    Each leak has `start` and `end` (exclusive) character offsets, the `item_id`, and a `verbatim` flag that
    ignores case and punctuation. A window shared by several items is attributed to the smallest id.

    Null texts and items too short for a window never match. Every row is returned and evaluated on its own
    text, even if its id is null or duplicated. The two output columns replace existing ones of the same name.
    """
    frames.limit_arrow_batch_size(docs_df)
    packed_df = frames.pack_columns(
        docs_df,
        doc_id=col("doc_id"),
        version=xxhash64("text"),
        text=frames.sanitise_text(),
    )
    leaks_df = _find_leaks(
        packed_df.drop(frames.ROW_STRUCT_COLUMN), benchmark_df, overlap
    )
    sorted_leaks = sort_array(
        collect_set(struct("start", "end", "item_id", "verbatim"))
    )
    # A verbatim match also matches as a template, so drop template matches contained in a verbatim one.
    is_redundant = "exists(leaks, plain -> plain.verbatim AND plain.start <= leak.start AND leak.end <= plain.end)"
    doc_leaks_df = leaks_df.groupBy("doc_id", "version").agg(
        sorted_leaks.alias("leaks")
    )
    doc_leaks_df = doc_leaks_df.withColumn(
        "leaks", expr(f"filter(leaks, leak -> leak.verbatim OR NOT {is_redundant})")
    )
    flagged_df = lookup_join(
        packed_df.drop("text"),
        doc_leaks_df,
        ["doc_id", "version"],
        spread_by=spark_partition_id(),
    )
    return frames.unpack_columns(
        flagged_df, contaminated=isnotnull("leaks"), leaks=coalesce("leaks", array())
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
) -> DataFrame:
    """Drop the rows that `flag_leaks` marks as contaminated, leaving the rest unchanged."""
    packed_df = frames.pack_columns(docs_df, doc_id=col("doc_id"), text=col("text"))
    return frames.unpack_columns(
        flag_leaks(packed_df, benchmark_df, overlap).where("NOT contaminated")
    )


def find_short_items(
    benchmark_df: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the items (item_id, text) that are too short for template matching.

    `sought_verbatim` indicates whether an item is still eligible for verbatim matching.
    """
    items_df = benchmark_df.select("item_id", "text", xxhash64("text").alias("version"))
    texts_df = items_df.select("version", frames.sanitise_text().alias("text"))
    windows_df = texts_df.mapInArrow(
        partial(_extract_item_windows, overlap), f"version long, {_ITEM_WINDOW_SCHEMA}"
    )
    match_modes_df = windows_df.groupBy("version").agg(
        bool_and("verbatim").alias("only_verbatim")
    )
    short_items_df = items_df.join(match_modes_df, "version", "left").where(
        "only_verbatim IS NOT FALSE"
    )
    return short_items_df.select(
        "item_id", "text", isnotnull("only_verbatim").alias("sought_verbatim")
    )


def _find_leaks(
    texts_df: DataFrame, benchmark_df: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return one row per item occurrence with consistent slot values, grouping matches by text-to-item offset."""
    items_df = benchmark_df.select(
        col("item_id").cast("long"), frames.sanitise_text().alias("text")
    )
    item_windows_df = storage.checkpointed(
        items_df.mapInArrow(
            partial(_extract_item_windows, overlap),
            f"item_id long, {_ITEM_WINDOW_SCHEMA}",
        )
    )
    widths, window_count = item_windows_df.agg(
        collect_set(size("slots")), count("*")
    ).first()
    short_count, skipped_count = (
        find_short_items(items_df, overlap)
        .agg(count("*"), count_if(~col("sought_verbatim")))
        .first()
    )
    if short_count:
        log.warning(
            "%d benchmark items are not sought with other values, %d of them not at all",
            short_count,
            skipped_count,
        )
    bloom_filter = texts_df.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows_df, window_count)
    )

    window_schema = "window long, verbatim boolean, position long, start long, end long, fillings array<long>"
    text_windows_df = texts_df.mapInArrow(
        partial(_extract_text_windows, widths, bloom_filter),
        f"{texts_df.drop('text').schema.toDDL()}, {window_schema}",
    )
    min_item = expr(
        "min(struct(item_id, item_position, whole, whole_windows)) AS owner"
    )
    # An item that must match in full keeps all its windows, including those shared with other items.
    lookup_df = item_windows_df.groupBy(
        "window", "verbatim", "slots", "whole", expr("sign(whole) * item_position")
    ).agg(min_item)
    lookup_df = lookup_df.groupBy("window", "verbatim").agg(
        collect_list(struct("owner.*", "slots")).alias("owners")
    )
    matches_df = lookup_join(
        storage.checkpointed(text_windows_df),
        lookup_df,
        ["window", "verbatim"],
        spread_by="doc_id",
        how="inner",
    )
    matches_df = matches_df.selectExpr("*", "inline(owners)").withColumn(
        "offset", expr("position - item_position")
    )

    slot_value_pairs = "filter(arrays_zip(slots, fillings), pair -> pair.slots <> 0)"
    fixed_positions = "array_compact(transform(slots, (slot, place) -> if(slot = 0, position + place, NULL)))"
    occurrences_df = matches_df.groupBy(
        "doc_id", "version", "item_id", "verbatim", "offset", "whole"
    ).agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        expr(f"array_distinct(flatten(collect_set({slot_value_pairs}))) AS pairs"),
        expr(
            f"size(array_distinct(flatten(collect_list({fixed_positions})))) AS fixed_words"
        ),
        expr("size(collect_set(item_position)) = max(whole_windows) AS is_whole"),
    )
    occurrences_df = occurrences_df.where(
        col("is_whole") | (col("fixed_words") >= overlap.min_fixed_words)
    )
    occurrences_df = occurrences_df.withColumn(
        "named", expr("filter(pairs, pair -> pair.slots > 0)")
    )
    has_one_value_per_slot = "size(array_distinct(pairs.slots)) = size(pairs)"
    return occurrences_df.where(has_one_value_per_slot).where(
        "size(array_distinct(named.fillings)) = size(named)"
    )


def _build_bloom_filter(windows_df: DataFrame, window_count: int) -> np.ndarray:
    """Build a blocked Bloom filter. A hash's low bits select a 64-bit word; its high bits select three bits to set."""
    words = np.zeros(min(4 << window_count.bit_length(), MOST_FILTER_WORDS), np.int64)
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(window, {shift}) & 63))"
        for shift in _BLOOM_FILTER_SHIFTS
    )
    bitmasks_df = windows_df.groupBy(expr(f"window & {len(words) - 1} AS word")).agg(
        expr(f"bit_or({bitmask}) AS bits")
    )
    indices, values = bitmasks_df.toArrow().columns
    words[indices.to_numpy()] = values.to_numpy()
    return words


def _bloom_might_contain(
    window_hashes: np.ndarray, bloom_filter: np.ndarray
) -> np.ndarray:
    words = bloom_filter[window_hashes & (len(bloom_filter) - 1)]
    candidates = np.flatnonzero(words)
    for shift in _BLOOM_FILTER_SHIFTS:
        candidates = candidates[
            words[candidates] >> (window_hashes[candidates] >> shift & 63) & 1 == 1
        ]
    return candidates


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, bool, Words, np.ndarray]]:
    """Yield (non-text columns, verbatim flag, tokens, slot values) per batch, first verbatim and then templated."""
    canonicaliser = Canonicaliser()
    for batch in rebatch_by_bytes(batches):
        keys = batch.drop_columns("text")
        words = canonicaliser.words(batch["text"].to_pylist())
        yield keys, True, words, np.zeros(len(words.hashes), np.int64)
        yield keys, False, *canonicaliser.template(words)


def _append_columns(
    keys: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch({**dict(zip(keys.column_names, keys.columns)), **columns})


def _extract_item_windows(
    overlap: OverlapConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the n-gram windows of each benchmark item.

    `slots` holds an id for each distinct value in an item; ids are negative for numbers, and fixed words get 0.
    For an item that must match in full, `whole` is its template hash and `whole_windows` is its window count.
    Both are 0 for other items.
    """
    for keys, verbatim, tokens, slot_values in _tokenize_batches(batches):
        if verbatim:
            is_long_enough = tokens.counts >= overlap.min_fixed_words
        item_slot_ids = [
            pd.factorize(np.append(0, item_values))[0][1:]
            for item_values in np.split(slot_values, tokens.bounds[1:-1])
        ]
        slots = np.concatenate(item_slot_ids) * np.where(tokens.hashes == NUMBER, -1, 1)
        item_widths = np.minimum(tokens.counts, overlap.window_words)
        windows = tokens.windows(item_widths)
        item_indices = windows.texts_of(np.arange(len(windows.firsts)))
        fixed_cumsum = lengths_to_offsets(slots == 0)
        fixed_counts = (
            fixed_cumsum[windows.firsts + item_widths[item_indices]]
            - fixed_cumsum[windows.firsts]
        )
        window_mask = 2 * fixed_counts >= overlap.min_fixed_words
        is_covered = np.zeros(len(slots), bool)
        is_covered[
            concat_ranges(
                windows.firsts[window_mask], item_widths[item_indices[window_mask]]
            )
        ] = True
        needs_full_match = (
            np.diff(lengths_to_offsets(is_covered & (slots == 0))[tokens.bounds])
            < overlap.min_fixed_words
        )
        is_eligible = is_long_enough & (
            ~needs_full_match
            | (np.diff(fixed_cumsum[tokens.bounds]) >= overlap.min_fixed_in_whole)
        )
        template_hashes = hash_spans(
            tokens.hashes + (slots << 2).view(np.uint64),
            tokens.bounds[:-1],
            tokens.bounds[1:],
        )
        window_mask = (window_mask | needs_full_match[item_indices]) & is_eligible[
            item_indices
        ]
        item_indices = item_indices[window_mask]
        window_starts = windows.firsts[window_mask]
        yield _append_columns(
            keys.take(item_indices),
            window=windows.hashes[window_mask].view(np.int64),
            verbatim=np.full(len(item_indices), verbatim),
            item_position=window_starts - tokens.bounds[item_indices],
            slots=make_list_array(
                slots[concat_ranges(window_starts, item_widths[item_indices])],
                lengths_to_offsets(item_widths[item_indices]),
            ),
            whole=np.where(needs_full_match, template_hashes.view(np.int64), 0)[
                item_indices
            ],
            whole_windows=np.where(needs_full_match, np.diff(windows.bounds), 0)[
                item_indices
            ],
        )


def _extract_text_windows(
    widths: list[int], sieve: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for keys, verbatim, tokens, slot_values in _tokenize_batches(batches):
        for width in widths:
            windows = tokens.windows(width)
            candidates = _bloom_might_contain(
                windows.hashes.view(np.int64), sieve.value
            )
            text_indices = windows.texts_of(candidates)
            window_starts = windows.firsts[candidates]
            lengths = np.full(len(candidates), width)
            yield _append_columns(
                keys.take(text_indices),
                window=windows.hashes[candidates].view(np.int64),
                verbatim=np.full(len(candidates), verbatim),
                position=window_starts - tokens.bounds[text_indices],
                start=tokens.starts[window_starts] - tokens.origins[text_indices],
                end=tokens.ends[window_starts + width - 1]
                - tokens.origins[text_indices],
                fillings=make_list_array(
                    slot_values[concat_ranges(window_starts, lengths)],
                    lengths_to_offsets(lengths),
                ),
            )
