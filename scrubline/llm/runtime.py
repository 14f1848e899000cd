"""Runtime support for corpus operators: session config, code distribution and scratch tables."""

import io
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from zipfile import ZipFile

from pyspark.sql import DataFrame, SparkSession

from scrubline.sources.files import qualify_path, write_file
from scrubline.sources.scratch import (
    create_session_folder,
    materialize,
    temporary_folder,
)

StoreFn = Callable[[DataFrame], DataFrame]

_DEFAULTS = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Texts are long, so limit batches by bytes rather than rows to bound Python worker memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 1024 * 1024),
}
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shipped_app_ids: set[str] = set()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the operators' default config without overriding values already set on the session."""
    for key, value in _DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def prepare_workers(spark: SparkSession) -> SparkSession:
    """Configure the session and ship this package so that Python workers need not install it."""
    sc = spark.sparkContext
    if sc.applicationId not in _shipped_app_ids:
        package_dir = Path(__file__).parents[1]
        archive = io.BytesIO()
        with ZipFile(archive, "w") as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = qualify_path(
            spark, f"{create_session_folder(spark)}/{package_dir.name}-workers.zip"
        )
        write_file(spark, path, archive.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)
    return prepare_session(spark)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _write_and_clean_shuffle(df: DataFrame, path: str) -> DataFrame:
    """Materialize ``df`` and clean up its shuffle files, which will not be read again."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(df, path)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[StoreFn]:
    """Yield a function that materializes DataFrames in shared storage until the context exits.

    A materialized table survives executor loss. It also has a known size and no partitioning, so
    Spark broadcasts it only if it is small, and can apply skew join optimization to it.
    """
    with temporary_folder(prepare_session(spark)) as folder:
        table_ids = count()
        yield lambda df: _write_and_clean_shuffle(df, f"{folder}/{next(table_ids)}")


def materialize_for_session(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in shared storage until the application ends, for use by lazy results."""
    return _write_and_clean_shuffle(
        df, f"{create_session_folder(df.sparkSession)}/rows"
    )
