"""Shared scratch storage that is accessible to all executors and survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillworks.sources.files import HadoopPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SaveFn = Callable[[DataFrame], DataFrame]

_cleanup_lock = Lock()
_cleanup_users: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/tillworks-{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to a new shared directory and read it back, truncating its lineage."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def intermediates(spark: SparkSession) -> Iterator[SaveFn]:
    """Yield a ``materialize`` function whose output files are deleted when the block succeeds.

    Each DataFrame's shuffle files are removed as soon as it is written, so a multi-step job only
    needs enough shuffle disk space for its largest step rather than for all steps combined.
    """
    with HadoopPath.working_folder(spark, _get_checkpoint_dir(spark)) as temp_dir:

        def save(df: DataFrame) -> DataFrame:
            with _shuffle_cleanup(spark):
                return materialize(df, f"{temp_dir}/{uuid.uuid4().hex}")

        yield save


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the block exits. Lost partitions are recomputed from lineage."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for the duration of the block.

    Session config is shared across threads, so the last thread to exit restores the original value.
    """
    with _cleanup_lock:
        previous_values = _cleanup_users.setdefault(spark, [])
        previous_values.append(spark.conf.get(SHUFFLE_CLEANUP_KEY))
        spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_values.pop())


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return _get_local_scratch_dir()


@cache
def _get_local_scratch_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tillworks-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"
