"""Streaming jobs that filter erased data subjects out of the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from scrubline.operators.events import parse_events
from scrubline.operators.lookup import Lookup
from scrubline.operators.matching import Matcher
from scrubline.sources.batches import BatchLog
from scrubline.sources.scratch import materialize
from scrubline.sources.tables import SCHEMAS
from scrubline.streaming.base import RecordJob

_RECORD_SCHEMA = SCHEMAS["incoming_lines"]


class FeedErasure(RecordJob):
    """Routes incoming records to a matching or non-matching sink with exactly-once semantics."""

    def __init__(self, spark: SparkSession, folder: str, criteria: DataFrame):
        super().__init__(spark, folder)
        self._matcher = Matcher(criteria)
        self.matching = BatchLog(spark, f"{folder}/matching", _RECORD_SCHEMA)
        self.non_matching = BatchLog(spark, f"{folder}/non_matching", _RECORD_SCHEMA)

    def judge(self, batch: DataFrame) -> DataFrame:
        """Add a ``matched`` flag to each record."""
        return self._matcher.flag(batch)

    def store(self, records: DataFrame, batch_id: int) -> None:
        """Append each record to the matching or non-matching sink."""
        self.matching.write(records.filter("matched"), batch_id)
        self.non_matching.write(records.filter("NOT matched"), batch_id)


def store_erased_ids(lines: DataFrame, criteria: DataFrame, folder: str) -> DataFrame:
    """Count matching lines per event, persisting only ``event_id`` and ``erased_copies``."""
    events = (
        Matcher(criteria).matching(lines, "event_id").filter("event_id IS NOT NULL")
    )
    return materialize(
        events.groupBy("event_id").agg(count("*").alias("erased_copies")), folder
    )


class ReplayBlocker(RecordJob):
    """Quarantines replays of erased events, even if they no longer carry the subject identifier."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        criteria: DataFrame,
        erased_ids: DataFrame,
    ):
        super().__init__(spark, folder)
        self._matcher = Matcher(criteria)
        self._erased_ids = Lookup(erased_ids, ["event_id"])
        audit_schema = "event_id string, erased_copies bigint, matched boolean"
        self.replayed = BatchLog(
            spark, f"{folder}/replayed", f"{_RECORD_SCHEMA}, {audit_schema}"
        )
        self.passed = BatchLog(spark, f"{folder}/passed", _RECORD_SCHEMA)

    def judge(self, batch: DataFrame) -> DataFrame:
        """Add ``event_id`` and ``erased_copies``, which is null unless the event was erased."""
        return self._erased_ids.join(parse_events(batch, "event_id"), "left")

    def store(self, records: DataFrame, batch_id: int) -> None:
        """Append replays and other records to separate sinks, flagging replays that still match."""
        replayed = records.filter("erased_copies IS NOT NULL")
        self.replayed.write(self._matcher.flag(replayed), batch_id)
        self.passed.write(records.filter("erased_copies IS NULL"), batch_id)
