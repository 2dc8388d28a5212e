"""Shared storage utilities: scratch directories, intermediate tables and small journals.

All I/O goes through the Hadoop FileSystem API, so a path may be local, on HDFS or in
an object store. Nothing is stored on executors, so results survive executor loss.
"""

from __future__ import annotations

import atexit
import json
import tempfile
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

CONCURRENT_JOBS = 8

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_same_location(spark: SparkSession, path_a: str, path_b: str) -> bool:
    """Return whether two paths resolve to the same fully qualified path."""
    first, second = (
        fs.makeQualified(hadoop_path)
        for fs, hadoop_path in (_resolve(spark, p) for p in (path_a, path_b))
    )
    return first.equals(second)


def publish(spark: SparkSession, temp_path: str, path: str) -> None:
    """Rename a completed file or directory to `path`, which must not exist and must be on the same file system."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve(spark, temp_path)[1], hadoop_path
    ):
        raise OSError(f"Could not create {path}; is another load writing there?")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names.

    Only a local session may leave it unset. It then gets a temporary folder that lasts as long as the program.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="trade-lake-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory, grouped by application ID for easy cleanup."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{get_checkpoint_dir(spark)}/trade_lake/{app_id}/{purpose}-{uuid.uuid4().hex}"
    )


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage. Unlike a cache, the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = get_checkpoint_dir(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


def store(
    rows: DataFrame,
    path: str | None = None,
    mode: str = "errorifexists",
    **options: str,
) -> DataFrame:
    """Write `rows` as a Parquet table at `path`, or in a new scratch directory, and read it back.

    This costs more than a checkpoint, but enables column pruning and gives the optimiser accurate size statistics.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "table")
    rows.write.options(**options).parquet(path, mode)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_folder(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> Iterator[str]:
    """Yield a directory for large intermediate tables under `parent` or the checkpoint directory; delete it on exit."""
    scratch_dir = (
        f"{parent}/{purpose}-{uuid.uuid4().hex}"
        if parent
        else new_scratch_path(spark, purpose)
    )
    fs, hadoop_path = _resolve(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield scratch_dir
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files after each action instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that small writes don't leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


class Journal:
    """An append-only log of a job's completed work, stored as one small JSON file per entry.

    Appends are atomic: each entry is written to a temporary file and then renamed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def count(self) -> int:
        """Count the entries by exponential search, which relies on them being numbered without gaps."""
        bound = 1
        while self._has(bound - 1):
            bound *= 2
        return bisect_left(
            range(bound - 1),
            True,
            lo=bound // 2,
            key=lambda number: not self._has(number),
        )

    def append(self, **entry: Any) -> None:
        """Append an entry, assigning it the next zero-based `number`."""
        number = self.count()
        temp_path = f"{self.folder}/_{uuid.uuid4().hex}.draft"
        fs, hadoop_path = _resolve(self.spark, temp_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(
                bytearray(json.dumps({**entry, "number": number}, default=str), "ascii")
            )
        publish(self.spark, temp_path, self._path(number))

    def entries(self) -> list[dict[str, Any]]:
        """Return all entries, oldest first."""
        return [self._read(number) for number in range(self.count())]

    def last(self) -> dict[str, Any]:
        """Return the latest entry, or an empty dict if there is none."""
        return self._read(count - 1) if (count := self.count()) else {}

    def table(self, schema_ddl: str) -> DataFrame:
        """Return the entries as a DataFrame with `number` and the columns in `schema_ddl`."""
        return self.spark.read.json(
            [self.folder] if self._has(0) else [], f"number int, {schema_ddl}"
        )

    def _path(self, number: int) -> str:
        return f"{self.folder}/{number:09d}.json"

    def _has(self, number: int) -> bool:
        return exists(self.spark, self._path(number))

    def _read(self, number: int) -> dict[str, Any]:
        fs, hadoop_path = _resolve(self.spark, self._path(number))
        with closing(fs.open(hadoop_path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))
