"""Hourly match rate monitoring for the live feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from scrubline.functions.times import add_duration, utc_hour
from scrubline.operators.matching import Matcher
from scrubline.sources.layered import LayeredTable
from scrubline.streaming.base import RecordJob

_HOURLY_COUNT_COLUMNS = ("record_count", "matching_records", "late_records")


def _sum_hourly_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start").agg(
        *(F.sum(name).alias(name) for name in _HOURLY_COUNT_COLUMNS)
    )


class HourlyMatchRate(RecordJob):
    """Counts well-formed records per event-time hour; late records update their original window."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        criteria: DataFrame,
        late_after: timedelta,
    ):
        super().__init__(spark, folder)
        self._matcher = Matcher(criteria)
        self._late_after = late_after
        counts_schema = ", ".join(f"{name} bigint" for name in _HOURLY_COUNT_COLUMNS)
        path = f"{folder}/hours"
        schema = f"window_start timestamp, {counts_schema}"
        self._hours = LayeredTable(
            spark, path, schema, ["window_start"], _sum_hourly_counts, buckets=1
        )

    def judge(self, batch: DataFrame) -> DataFrame:
        """Return the hourly window and count increments for each record with an event time."""
        lines = batch.withColumnRenamed("record_id", "line_id")
        events = self._matcher.judge(lines, "run_id", "arrived_at", "collector_tstamp")
        is_late = col("arrived_at") > expr(
            add_duration("collector_tstamp", self._late_after)
        )
        return events.filter("collector_tstamp IS NOT NULL").select(
            col("line_id").alias("record_id"),
            "run_id",
            expr(utc_hour("collector_tstamp")).alias("window_start"),
            lit(1).alias("record_count"),
            col("matched").cast("int").alias("matching_records"),
            is_late.cast("int").alias("late_records"),
        )

    def store(self, records: DataFrame, batch_id: int) -> None:
        """Upsert the count increments into the hourly aggregates."""
        self._hours.upsert(records, change_id=f"batch-{batch_id}")

    def hours(self, maximum: float) -> DataFrame:
        """Return hourly counts with ``proportion`` and an ``alert`` if it reaches ``maximum``."""
        proportion = col("matching_records") / col("record_count")
        rate_columns = {"proportion": proportion, "alert": proportion >= maximum}
        return self._hours.read().withColumns(rate_columns)
