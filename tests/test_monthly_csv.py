"""Check monthly CSV parsing against Python's CSV reader. Malformed files are synthetic."""

from __future__ import annotations

import csv
import io
import re
import time
from collections import defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from tests.samples import rows_of
from trade_lake.model import SOURCE_FIELDS
from trade_lake.plans.jobs import bronze_csv_ingest, bronze_file_check
from trade_lake.sources.tables import RAW_RECORDS, input_path

FIELDS = ["item", "mercaderia", "iva"]
HEADER = b"ITEM,MERCADERIA,IVA"


def read_with_python(data_dir):
    """Yield the file name, normalised header and data records (as lists of fields) for each CSV file."""
    records_by_file = defaultdict(list)
    for record in (
        pq.read_table(input_path(data_dir, RAW_RECORDS)).sort_by("line_id").to_pylist()
    ):
        if record["archivo"].endswith(".csv"):
            records_by_file[record["archivo"]].append(
                next(csv.reader([record["contenido"].decode("cp1252")]))
            )
    for file_name, (header, *records) in records_by_file.items():
        yield file_name, [
            re.sub("[^a-z0-9_]", "", column.strip().lower().replace(" ", "_"))
            for column in header
        ], records


def test_file_check_matches_python_csv_reader(spark, medium_dir):
    expected = []
    for file_name, header, records in read_with_python(medium_dir):
        num_columns, field_counts = len(header), [len(record) for record in records]
        schema_diff = sorted(set(SOURCE_FIELDS) - set(header)), sorted(
            set(header) - set(SOURCE_FIELDS)
        )
        record_counts = (
            field_counts.count(0),
            field_counts.count(num_columns),
            sum(0 < n < num_columns for n in field_counts),
            sum(n > num_columns for n in field_counts),
        )
        expected.append(
            (file_name, num_columns, num_columns == 1, *schema_diff, *record_counts)
        )
    assert rows_of(bronze_file_check(spark, medium_dir)) == sorted(expected)
