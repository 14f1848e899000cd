"""Streaming job queries that replay tables in three deliveries, restarting before the last."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from scrubline.jobs.erasure import MATCHING, NON_MATCHING
from scrubline.operators.criteria import valid_criteria
from scrubline.sources.scratch import create_session_folder, temporary_folder
from scrubline.sources.tables import Warehouse
from scrubline.streaming.base import StreamJob
from scrubline.streaming.episodes import ReappearanceEpisodes
from scrubline.streaming.feeds import ReplayedFeed, replay
from scrubline.streaming.filtering import FeedErasure, ReplayBlocker, store_erased_ids
from scrubline.streaming.monitoring import HourlyMatchRate
from scrubline.streaming.run_guard import RunGuard
from scrubline.streaming.sweeping import (
    CriteriaSweep,
    FeedSweep,
    union_feed_with_criteria,
)

_DELIVERIES_BY_RUN = ((0, 1), (2,))
_DELIVERY_COUNT = sum(map(len, _DELIVERIES_BY_RUN))


def _replay_into(
    job: StreamJob, source_df: DataFrame, time_column: str = "arrived_at"
) -> None:
    with temporary_folder(job.spark) as folder:
        feed = ReplayedFeed(source_df, time_column, folder, _DELIVERY_COUNT)
        replay([feed], lambda: job.start(feed.stream), _DELIVERIES_BY_RUN)


def _extended_criteria(warehouse: Warehouse) -> DataFrame:
    return valid_criteria(warehouse.criteria_list("extended"))


def stream_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the feed by the ``extended`` list and return deduplicated records with their side."""
    warehouse = Warehouse(spark, tables_dir)
    job = FeedErasure(
        spark, create_session_folder(spark), _extended_criteria(warehouse)
    )
    _replay_into(job, warehouse.incoming)
    matching_df, non_matching_df = (
        sink.read().select("record_id", lit(side).alias("side"), "raw_line")
        for side, sink in ((MATCHING, job.matching), (NON_MATCHING, job.non_matching))
    )
    return matching_df.union(non_matching_df)


def stream_run_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish or hold each feed run based on a 10% guard threshold and return its outcome."""
    warehouse = Warehouse(spark, tables_dir)
    job = RunGuard(
        spark, create_session_folder(spark), _extended_criteria(warehouse), maximum=0.1
    )
    _replay_into(job, warehouse.incoming)
    job.close_runs()
    published_counts = (
        job.published.read().groupBy("run_id").agg(count("*").alias("published_lines"))
    )
    return (
        job.verdicts()
        .join(published_counts, "run_id", "left")
        .fillna({"published_lines": 0})
    )


def stream_match_rate_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the feed's match rate per hourly event-time window, alerting at 10% or above."""
    warehouse = Warehouse(spark, tables_dir)
    job = HourlyMatchRate(
        spark,
        create_session_folder(spark),
        _extended_criteria(warehouse),
        timedelta(hours=24),
    )
    _replay_into(job, warehouse.incoming)
    return job.hours(maximum=0.1)


def stream_reappearance_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessionize events tracked after a user filed for erasure, with a 30-minute inactivity gap."""
    warehouse = Warehouse(spark, tables_dir)
    criteria = valid_criteria(warehouse.backlog)
    job = ReappearanceEpisodes(
        spark, create_session_folder(spark), criteria, timedelta(minutes=30)
    )
    _replay_into(job, warehouse.incoming)
    return job.episodes()


def stream_replayed_erased_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return feed records that replay an event the ``extended`` list erases from the archive."""
    warehouse = Warehouse(spark, tables_dir)
    criteria = _extended_criteria(warehouse)
    folder = create_session_folder(spark)
    erased_ids = store_erased_ids(warehouse.archive, criteria, f"{folder}/erased_ids")
    job = ReplayBlocker(spark, folder, criteria, erased_ids)
    _replay_into(job, warehouse.incoming)
    replayed_df = job.replayed.read()
    return replayed_df.selectExpr(
        "record_id", "event_id", "erased_copies", "matched AS still_matches"
    )


def stream_criteria_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply backlog criteria to an archive copy as they arrive and return the deletion log."""
    warehouse = Warehouse(spark, tables_dir)
    job = CriteriaSweep(spark, create_session_folder(spark))
    job.stores.retained.append(warehouse.archive)
    _replay_into(job, warehouse.backlog, "filed_at")
    job.settle()
    return job.log.read().selectExpr(
        "line_id", "run_id", "criterion_id", "filed_at AS due_since"
    )


def stream_criteria_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter the feed as backlog criteria arrive, marking each record kept, blocked or recalled."""
    warehouse = Warehouse(spark, tables_dir)
    job = FeedSweep(spark, create_session_folder(spark))
    with temporary_folder(spark) as folder:
        record_feed = ReplayedFeed(
            warehouse.incoming, "arrived_at", f"{folder}/feed", _DELIVERY_COUNT
        )
        criteria_feed = ReplayedFeed(
            warehouse.backlog, "filed_at", f"{folder}/criteria", _DELIVERY_COUNT
        )
        stream = union_feed_with_criteria(record_feed.stream, criteria_feed.stream)
        replay(
            [record_feed, criteria_feed], lambda: job.start(stream), _DELIVERIES_BY_RUN
        )
    job.settle()
    return job.verdicts()
