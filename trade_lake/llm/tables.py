"""Table schemas for a corpus directory. Read the tables with `trade_lake.sources.tables.read_input`."""

from __future__ import annotations

from trade_lake.model import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)

# Binary (0 or 1) labels for a subset of the documents.
LABELS = Table("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})

# Evaluation items, which must not leak into the training data.
BENCHMARK = Table("benchmark", {"item_id": "bigint", "text": "string"})

PAGES = Table("pages", {"page_id": "bigint", "url": "string", "html": "string"})

EMBEDDINGS = Table("embeddings", {"vec_id": "bigint", "embedding": "array<float>"})
