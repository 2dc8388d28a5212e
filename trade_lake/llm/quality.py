"""A document classifier: a small byte-level convolutional network, implemented in numpy.

Each text is split into overlapping chunks that cover all of it. The bytes of each chunk are embedded,
convolved and max-pooled, then passed through a hidden layer. The hidden activations are averaged over
the chunks to represent the document, and a logistic output turns that into one probability. The network
operates on raw bytes, so it needs no tokenizer and accepts any language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col
from pyspark.sql.types import ArrayType, ShortType

from trade_lake.llm import frames
from trade_lake.llm.arrays import (
    lengths_to_offsets,
    make_list_array,
    rebatch_by_bytes,
    concat_ranges,
)

CHUNK_BYTES, CHUNK_OVERLAP = 256, 16
FILTER_WIDTH = 4
EMBEDDING_SIZE = 8
FILTERS = 48
HIDDEN_UNITS = 24

# Token ID used to pad texts that are shorter than a chunk.
PADDING_ID = 256

# The activations for this many chunks fit in the CPU cache.
CHUNKS_PER_MATMUL = 8


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and sampling limits.

    Training uses at most `max_rows` labelled documents. Each contributes at most `max_chunks` chunks, evenly
    spaced across its text, which bounds the data collected to the driver: 64 MB with the defaults.
    """

    max_rows: int = 4000
    max_chunks: int = 32
    steps: int = 500
    rows_per_step: int = 32
    chunks_per_row: int = 3
    learning_rate: float = 0.01
    seed: int = 0


class Network(NamedTuple):
    """The model weights, about 5,000 parameters. Save them with `numpy.savez(path, **network._asdict())`."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution activations, with shape (position, chunk, filter)."""
        windows = sliding_window_view(chunks.T, FILTER_WIDTH, axis=0)
        embedded = self.embedding.take(windows, axis=0).reshape(
            -1, FILTER_WIDTH * EMBEDDING_SIZE
        )
        return (embedded @ self.filters).reshape(len(windows), len(chunks), FILTERS)

    def features(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.hidden + self.hidden_bias)

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        chunks, offsets = chunk_texts(texts)
        pooled = np.concatenate(
            [self.responses(batch).max(axis=0) for batch in _batch_chunks(chunks)]
        )
        logits = (
            self.features(pooled.astype(np.float64)) @ self.output + self.output_bias
        )
        # Round away floating-point differences that depend on how the texts were batched.
        return _sigmoid(np.add.reduceat(logits, offsets[:-1]) / np.diff(offsets)).round(
            7
        )


def chunk_texts(
    texts: Sequence[bytes], max_chunks: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return chunks covering each text (or at most `max_chunks` evenly spaced ones) and per-text chunk offsets."""
    lengths = np.array([len(text) for text in texts])
    max_starts = np.maximum(lengths - CHUNK_BYTES, 0)
    counts = (1 + -(-max_starts // (CHUNK_BYTES - CHUNK_OVERLAP))).clip(1, max_chunks)
    text_idx = np.repeat(np.arange(len(texts)), counts)
    starts = (
        concat_ranges(np.zeros_like(counts), counts)
        * max_starts[text_idx]
        // np.maximum(counts - 1, 1)[text_idx]
    )
    token_ids = np.frombuffer(b"".join([*texts, bytes(CHUNK_BYTES)]), np.uint8)
    chunks = sliding_window_view(token_ids, CHUNK_BYTES)[
        lengths_to_offsets(lengths)[text_idx] + starts
    ].astype(np.int16)
    chunks[np.arange(CHUNK_BYTES) >= lengths[text_idx, None]] = PADDING_ID
    return chunks, lengths_to_offsets(counts)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> Network:
    """Train a classifier on the texts in `docs` and the 0/1 column `label_col` of `labels`, joined on `doc_id`.

    Other label values, null IDs and documents with conflicting labels are excluded. Unless both classes are
    present, the model predicts the smoothed positive rate for every text, or 0.5 if there are no examples.
    The result is deterministic for the same rows, regardless of partitioning.
    """
    frames.limit_arrow_batch_size(docs)
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).where("label IN (0, 1)")
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .where("label IN (0, 1)")
    )
    matched_labels = consistent_labels.join(docs.select("doc_id"), "doc_id", "semi")
    sample = frames.take_bounded_sample(
        matched_labels, "doc_id", training.max_rows, matched_labels.count()
    )

    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            chunks, offsets = chunk_texts(
                batch["text"].cast(pa.binary()).to_pylist(), training.max_chunks
            )
            yield batch.drop_columns("text").append_column(
                "chunks", make_list_array(chunks.ravel(), offsets * CHUNK_BYTES)
            )

    texts = docs.select("doc_id", frames.sanitise_text().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    texts = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    schema = texts.drop("text").schema.add("chunks", ArrayType(ShortType()))
    network = _fit_network(
        texts.mapInArrow(extract_chunks, schema).toArrow().sort_by("doc_id"), training
    )
    # Arrow's memory pool would otherwise retain the training data's memory through all subsequent jobs.
    pa.default_memory_pool().release_unused()
    return network


def score(docs: DataFrame, network: Network) -> DataFrame:
    """Add `score`, the probability of label 1 given the full `text`, and `predicted`: 1 if score >= 0.5, else 0.

    Null text is scored as an empty string. Rows are scored independently, without a shuffle. Existing
    columns with either name are overwritten.
    """

    @arrow_udf("double")
    def predict_probability(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_bytes([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [
                    [],
                    *[
                        network.probabilities(batch["text"].to_pylist())
                        for batch in batches
                    ],
                ]
            )
        )

    frames.limit_arrow_batch_size(docs)
    scored = docs.withColumn(
        "score", predict_probability(frames.sanitise_text().cast("binary"))
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def filter_by_quality(docs: DataFrame, network: Network) -> DataFrame:
    """Return the rows for which `score` predicts label 1, with their columns unchanged."""
    return frames.unpack_columns(
        score(frames.pack_columns(docs, text=col("text")), network).where(
            "predicted = 1"
        )
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _batch_chunks(chunks: np.ndarray) -> list[np.ndarray]:
    return [
        chunks[start : start + CHUNKS_PER_MATMUL]
        for start in range(0, len(chunks), CHUNKS_PER_MATMUL)
    ]


def init_network(rng: np.random.Generator) -> Network:
    """Initialise a network with random weights and a zero output layer, so every text scores 0.5."""

    def sample_weights(num_rows: int, num_cols: int, scale: float) -> np.ndarray:
        return rng.normal(0, scale, (num_rows, num_cols)).astype(np.float32)

    return Network(
        embedding=sample_weights(PADDING_ID + 1, EMBEDDING_SIZE, 0.3),
        filters=sample_weights(
            FILTER_WIDTH * EMBEDDING_SIZE,
            FILTERS,
            (FILTER_WIDTH * EMBEDDING_SIZE) ** -0.5,
        ),
        hidden=sample_weights(FILTERS, HIDDEN_UNITS, FILTERS**-0.5),
        hidden_bias=np.zeros(HIDDEN_UNITS, np.float32),
        output=np.zeros(HIDDEN_UNITS, np.float32),
        output_bias=np.zeros(1, np.float32),
    )


def compute_gradients(
    network: Network, chunks: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute the gradients of the mean log loss. Each document must have the same number of consecutive chunks."""
    max_positions = np.concatenate(
        [network.responses(batch).argmax(axis=0) for batch in _batch_chunks(chunks)]
    )
    token_ids = chunks[
        np.arange(len(chunks))[:, None, None],
        max_positions[:, :, None] + np.arange(FILTER_WIDTH),
    ]
    windows = network.embedding[token_ids].reshape(len(chunks), FILTERS, -1)
    pooled = np.einsum("cfw,wf->cf", windows, network.filters)
    features = network.features(pooled)
    logits = (features @ network.output + network.output_bias).reshape(len(labels), -1)

    grad_logits = (
        np.repeat(_sigmoid(logits.mean(axis=1)) - labels, logits.shape[1]) / logits.size
    )
    grad_hidden = np.outer(grad_logits, network.output) * (1 - features**2)
    grad_pooled = grad_hidden @ network.hidden.T
    grad_embedded = (grad_pooled[:, :, None] * network.filters.T).reshape(
        -1, EMBEDDING_SIZE
    )
    return Network(
        embedding=np.column_stack(
            [
                np.bincount(token_ids.ravel(), column, PADDING_ID + 1)
                for column in grad_embedded.T
            ]
        ),
        filters=np.einsum("cfw,cf->wf", windows, grad_pooled),
        hidden=pooled.T @ grad_hidden,
        hidden_bias=grad_hidden.sum(axis=0),
        output=grad_logits @ features,
        output_bias=grad_logits.sum(keepdims=True),
    )


def _fit_network(examples: pa.Table, training: TrainingConfig) -> Network:
    chunk_lists = examples["chunks"].combine_chunks()
    chunks = chunk_lists.flatten().to_numpy().reshape(-1, CHUNK_BYTES)
    offsets = lengths_to_offsets(chunk_lists.value_lengths().to_numpy() // CHUNK_BYTES)
    return _optimise_with_adam(chunks, offsets, examples["label"].to_numpy(), training)


def _optimise_with_adam(
    chunks: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    training: TrainingConfig,
) -> Network:
    """Train with Adam on class-balanced batches, then add the prior log-odds to the output bias."""
    rng = np.random.default_rng(training.seed)
    network = init_network(rng)
    negatives = np.flatnonzero(labels == 0)
    positives = np.flatnonzero(labels == 1)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in (
        range(1, training.steps + 1) if len(negatives) and len(positives) else ()
    ):
        row_idx = np.concatenate(
            [
                rng.choice(indices, training.rows_per_step // 2)
                for indices in (negatives, positives)
            ]
        )
        chunk_idx = rng.integers(
            offsets[row_idx, None],
            offsets[row_idx + 1, None],
            (len(row_idx), training.chunks_per_row),
        )
        learning_rate = training.learning_rate * min(1, 2 * (1 - step / training.steps))
        gradients = compute_gradients(
            network, chunks[chunk_idx.ravel()], labels[row_idx]
        )
        for weights, grad, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            )
    return network._replace(
        output_bias=network.output_bias
        + math.log((len(positives) + 1) / (len(negatives) + 1))
    )
