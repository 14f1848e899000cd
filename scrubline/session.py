"""Spark session configuration and helpers for running actions concurrently."""

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 6

INLINE_CRITERIA_KEY = "spark.scrubline.maxInlineCriteria"
BROADCAST_BYTES_KEY = "spark.scrubline.maxBroadcastBytes"
FILTER_BYTES_KEY = "spark.scrubline.maxBloomFilterBytes"

_REQUIRED_SETTINGS = {
    # Without this, JSON with duplicate keys would fail to parse and its line would not be erased.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The library's SQL uses escape sequences for tabs and quotes. This is Spark's default.
    "spark.sql.parser.escapedStringLiterals": "false",
}

_DEFAULTS = {
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing costs far more than opening a file, so spread even small inputs across all cores.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
}

_checked_app_ids: set[str] = set()


def _require_unicode_json(spark: SparkSession) -> None:
    """Raise if the JVMs do not default to UTF-8, since non-ASCII JSON values would fail to match.

    Spark 4.1 decodes variant strings with the JVM's default charset, which depends on the locale
    before Java 18. The constant expression is evaluated during planning, the other on an executor.
    """
    app_id = spark.sparkContext.applicationId
    if app_id not in _checked_app_ids:
        probe_exprs = ("""'"é"'""", """concat('"é"', space(int(id)))""")
        decoded_df = spark.range(0, 1, 1, 1).selectExpr(
            *(f"string(parse_json({expr}))" for expr in probe_exprs)
        )
        if set(decoded_df.collect()[0]) != {"é"}:
            raise RuntimeError(
                "Spark's JVMs do not default to UTF-8. Start them in a UTF-8 locale, such as "
                "LANG=C.UTF-8, or add -Dfile.encoding=UTF-8 to the extraJavaOptions of all of them."
            )
        _checked_app_ids.add(app_id)


def prepare_session(spark: SparkSession) -> SparkSession:
    """Validate the session, apply the required settings and set defaults for unset keys."""
    _require_unicode_json(spark)
    for key, value in _REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in _DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone the session with config overrides that are isolated from concurrent actions."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        is_hadoop_key = not key.startswith("spark.")
        if inherited_conf.get(key) != value and (
            is_hadoop_key or spark.conf.isModifiable(key)
        ):
            session.conf.set(key, value)
    return session


def with_settings(df: DataFrame, overrides: Mapping[str, str]) -> DataFrame:
    """Bind ``df`` to a cloned session so that the config overrides apply only to its actions."""
    spark = df.sparkSession
    view_name = f"scrubline_{uuid.uuid4().hex}"
    global_temp_db = spark.conf.get("spark.sql.globalTempDatabase")
    df.createGlobalTempView(view_name)
    try:
        return clone_session(spark, overrides).table(f"{global_temp_db}.{view_name}")
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def max_inline_criteria(spark: SparkSession) -> int:
    """Return the maximum number of criteria to inline as literals in the query plan."""
    return int(spark.conf.get(INLINE_CRITERIA_KEY, "2000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that the library will broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(128 * 1024 * 1024)))


def max_filter_bytes(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, of a Bloom filter that the library will send to tasks."""
    return int(spark.conf.get(FILTER_BYTES_KEY, str(64 * 1024 * 1024)))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently to improve cluster utilization.

    Waits for all actions to finish, then returns their results or raises the first error in
    submission order.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        thread_targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]
