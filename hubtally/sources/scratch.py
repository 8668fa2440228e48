"""Store intermediate results in the shared checkpoint directory, where they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from hubtally.sources.files import Folder
from hubtally.sources.warehouse import CATALOG_PREFIX

_CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
# Each open writer buffers a row group, so cap them. At the limit, a task falls back to sorting its remaining rows.
_MAX_CONCURRENT_WRITERS = 4
# The limit is a session-wide config. The lock stops one thread from restoring it during another thread's write.
_concurrent_writers_lock = threading.Lock()

_enclosing_scratch: ContextVar[ScratchSpace | None] = ContextVar(
    "enclosing_scratch", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hubtally-"))
    return sc.getCheckpointDir()


def resolve_output_path(spark: SparkSession, target: str | None, prefix: str) -> str:
    """Return `target`, defaulting to a unique path under the checkpoint directory. Catalog targets are rejected."""
    if str(target).startswith(CATALOG_PREFIX):
        raise ValueError(f"this job needs a folder as its target, not {target}")
    return (
        str(target)
        if target
        else f"{get_checkpoint_dir(spark)}/hubtally/{prefix}-{uuid.uuid4().hex}"
    )


def write_partitioned(df: DataFrame, partition_col: str, path: str) -> None:
    """Write `df` as Parquet, partitioned by the low-cardinality column `partition_col`.

    Each task keeps a writer open per value. Otherwise Spark would sort all the task's rows, uncompressed, by
    `partition_col`.
    """
    conf = df.sparkSession.conf
    with _concurrent_writers_lock:
        previous_limit = conf.get(_CONCURRENT_WRITERS_CONF)
        conf.set(_CONCURRENT_WRITERS_CONF, str(_MAX_CONCURRENT_WRITERS))
        try:
            df.write.partitionBy(partition_col).parquet(path)
        finally:
            conf.set(_CONCURRENT_WRITERS_CONF, previous_limit)


class ScratchSpace:
    """Temporary storage for intermediate results, cleaned up when the `with` block or the application exits."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = Folder(spark, f"{get_checkpoint_dir(spark)}/hubtally/scratch")
        self._made: list[str] = []

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard(keep=0)

    def new_path(self) -> str:
        """Return a unique temporary path for the caller to write to."""
        self._made.append(uuid.uuid4().hex)
        return f"{self._folder.path}/{self._made[-1]}"

    def save(self, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and read it back, which truncates its lineage and provides size statistics."""
        path = self.new_path()
        df.write.parquet(path)
        self._folder.remove_at_exit(self._made[-1])
        return self._spark.read.schema(df.schema).parquet(path)

    def save_parts(self, df: DataFrame, partition_col: str) -> DataFrame:
        """Like `save`, but partition by the low-cardinality `partition_col` to enable partition pruning."""
        path = self.new_path()
        write_partitioned(df, partition_col, path)
        self._folder.remove_at_exit(self._made[-1])
        return self._spark.read.schema(df.schema).parquet(path)

    def discard(self, keep: int) -> None:
        """Delete all but the `keep` most recent results in this scratch space."""
        while len(self._made) > keep:
            self._folder.remove(self._made.pop(0))


@contextmanager
def self_contained(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Open a scope whose materialised results are deleted on exit. Its DataFrames must not be used outside it."""
    with ScratchSpace(spark) as scratch:
        token = _enclosing_scratch.set(scratch)
        try:
            yield scratch
        finally:
            _enclosing_scratch.reset(token)


def materialise(df: DataFrame) -> DataFrame:
    """Compute `df` once and store it until the enclosing `self_contained` block or the application exits."""
    return (_enclosing_scratch.get() or ScratchSpace(df.sparkSession)).save(df)
