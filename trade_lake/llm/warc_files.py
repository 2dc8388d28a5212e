"""Read plain or gzipped WARC files into a DataFrame of raw records for the `warc` module to parse."""

from __future__ import annotations

import gzip
import io
import logging
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

BATCH_BYTES = 1 << 24

_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\nContent-Length:\s*([0-9]{1,10})\s", re.IGNORECASE
)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all `*.warc` and `*.warc.gz` files under `path` into rows of `file` and binary `record`.

    Spark lists the files and assigns them to tasks by size. Tasks stream them in small batches of records, so
    the path must also be readable by pyarrow. Bytes between records are skipped. For a truncated or corrupt
    file, the records before the error are returned, and the executor logs a warning.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return files.select("_metadata.file_path").mapInArrow(
        _read_files, "file string, record binary"
    )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file_uri in (
        file_uri for batch in batches for file_uri in batch["file_path"].to_pylist()
    ):
        file_system, file_path = FileSystem.from_uri(file_uri)
        with io.BufferedReader(
            file_system.open_input_stream(file_path, compression=None)
        ) as stream:
            records, buffered_bytes = [], 0
            for record in _records(
                gzip.open(stream) if file_uri.endswith(".gz") else stream, file_uri
            ):
                records.append(record)
                buffered_bytes += len(record)
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.record_batch(
                        {"file": [file_uri] * len(records), "record": records}
                    )
                    records, buffered_bytes = [], 0
            if records:
                yield pa.record_batch(
                    {"file": [file_uri] * len(records), "record": records}
                )


def _records(stream: BinaryIO, file_uri: str) -> Iterator[bytes]:
    header_lines: list[bytes] = []
    try:
        for line in stream:
            if header_lines or line.startswith(b"WARC/"):
                header_lines.append(line)
            if header_lines and not line.strip():
                length_match = _CONTENT_LENGTH_PATTERN.search(b"".join(header_lines))
                yield b"".join(
                    [
                        *header_lines,
                        stream.read(int(length_match[1]) if length_match else 0),
                    ]
                )
                header_lines = []
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        logging.getLogger(__name__).warning(
            "%s is damaged, and the rest of it is lost: %s", file_uri, error
        )
