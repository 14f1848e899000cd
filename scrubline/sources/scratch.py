"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate data holds the very lines and values that are being erased, so all of it is removed:
when the innermost scope that was open at its making ends, and at the latest with the application.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from tempfile import TemporaryDirectory

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from scrubline.sources.files import ManagedFolder

_scope: ContextVar[str | None] = ContextVar("scratch scope", default=None)


@cache
def _local_temp_folder() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="scrubline-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate data, which must be configured except in local mode."""
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_temp_folder().name


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Create a folder that is deleted on application exit, unless the caller deletes it earlier."""
    folder = ManagedFolder(spark, get_shared_folder(spark), "scrubline")
    folder.remove_at_exit()
    return folder


def create_session_folder(spark: SparkSession) -> str:
    """Create a folder that lasts until application exit, for files that a result reads lazily."""
    return create_scratch_folder(spark).path


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new folder that is deleted when the block exits."""
    folder = create_scratch_folder(spark)
    try:
        yield folder.path
    finally:
        folder.remove()


@contextmanager
def use_checkpoint_folder(folder: str) -> Iterator[None]:
    """Write checkpoints created inside the block to ``folder``."""
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete checkpoints created inside the block when it exits."""
    with temporary_folder(spark) as folder, use_checkpoint_folder(folder):
        yield


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared folder so that it survives executor loss.

    ``DataFrame.checkpoint`` is avoided because its files would outlive the application.
    """
    folder = _scope.get() or create_session_folder(df.sparkSession)
    return materialize(df, f"{folder}/{uuid.uuid4().hex}")


def attach_observation(
    df: DataFrame, *aggregates: str
) -> tuple[DataFrame, Observation]:
    """Return ``df`` with an observation that holds the aggregate values once ``df`` is written.

    Do not shuffle between the observation and the write: only in the final stage does Spark count
    each partition exactly once when tasks are retried.
    """
    observation = Observation()
    metrics = (
        expr(f"{sql} AS measure_{index}") for index, sql in enumerate(aggregates)
    )
    return df.observe(observation, *metrics), observation


def checkpoint_with_metrics(df: DataFrame, *aggregates: str) -> tuple[DataFrame, list]:
    """Return a :func:`checkpoint` of ``df`` and the aggregate values computed in the same pass."""
    df, observation = attach_observation(df, *aggregates)
    return checkpoint(df), list(observation.get.values())
