"""String helpers that are independent of locale and collation."""

from __future__ import annotations

import json
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    length,
    lit,
    regexp_extract,
    sha2,
    substring,
    to_json,
    translate,
    unhex,
    when,
)


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's `trim` only removes ASCII spaces."""
    return regexp_extract(text, r"(?s)\P{IsWhite_Space}(?:.*\P{IsWhite_Space})?", 0)


def ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: Column) -> Column:
    return translate(text, ascii_lowercase, ascii_uppercase)


def truncate_label(text: Column, width: int, ellipsis: str = "...") -> Column:
    """Truncate a chart label to `width` characters, appending an ellipsis if it was longer."""
    truncated = concat(substring(text, 1, width), lit(ellipsis))
    return when(length(text) > width, truncated).otherwise(text)


def fingerprint(*columns: str) -> Column:
    """Hash string columns with SHA-256. JSON array encoding keeps distinct rows distinct, even with nulls."""
    return unhex(sha2(to_json(array(*columns)), 256))


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal, passing it to Spark in one call rather than one per element."""
    return from_json(lit(json.dumps(list(values))), "array<string>")
