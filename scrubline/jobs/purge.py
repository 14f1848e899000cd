"""Permanently delete the backup of erased lines once their request can no longer be withdrawn."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from scrubline.functions.times import add_duration
from scrubline.jobs.restore import LINE_SCHEMA
from scrubline.operators.criteria import RULE_COLUMNS
from scrubline.operators.lookup import Lookup
from scrubline.operators.requests import get_verified_requests
from scrubline.operators.rule_index import RuleIndex
from scrubline.operators.upserts import insert_missing
from scrubline.sources.partitioned import PartitionedTable
from scrubline.sources.scratch import scratch_scope

_LINE_KEYS = ("line_id", "run_id")
_LOG_SCHEMA = "line_id bigint, request_id bigint, due_at timestamp, purged_at timestamp, run_id string"


def _get_earliest_due(df: DataFrame, *keys: str) -> DataFrame:
    earliest = F.min(struct("due_at", "request_id")).alias("earliest")
    return (
        df.groupBy(*keys)
        .agg(earliest)
        .select(*keys, "earliest.request_id", "earliest.due_at")
    )


def build_purge_schedule(
    criteria: DataFrame, changes: DataFrame, grace: timedelta
) -> DataFrame:
    """Return each rule's earliest verified request, due ``grace`` after its verification."""
    due_at = f"{add_duration('changed_at', grace)} AS due_at"
    requests = Lookup(
        get_verified_requests(changes).selectExpr("request_id", due_at), ["request_id"]
    )
    return _get_earliest_due(requests.join(criteria), *RULE_COLUMNS)


class RemovedLineStore:
    """Backup of erased lines, with a purge log that contains only IDs and timestamps."""

    def __init__(self, spark: SparkSession, folder: str):
        self.store = PartitionedTable(spark, f"{folder}/removed", LINE_SCHEMA, "run_id")
        self.log = PartitionedTable(spark, f"{folder}/purge_log", _LOG_SCHEMA, "run_id")

    def due_times(self, schedule: DataFrame) -> DataFrame:
        """Return ``request_id`` and ``due_at`` for each stored line that the schedule covers."""
        return _get_earliest_due(
            RuleIndex(schedule).hits(self.store.read(), *_LINE_KEYS), *_LINE_KEYS
        )

    def purge(self, schedule: DataFrame, as_of: datetime) -> None:
        """Permanently delete the lines that are due at or before ``as_of``.

        Lines are logged before they are deleted. If a purge is interrupted in between, the next one
        completes it regardless of the request's current status, without duplicating log entries.
        """
        store = self.store
        store.recover()
        with scratch_scope(store.spark):
            due_lines = self.due_times(schedule.filter(col("due_at") <= as_of))
            log_entries = self.log.prepared(
                due_lines.withColumn("purged_at", lit(as_of))
            )
            insert_missing(self.log, *log_entries, ["line_id"])
            logged = (
                store.read()
                .select(*_LINE_KEYS)
                .join(self.log.read(), "line_id", "left_semi")
            )
            logged = Lookup(logged, ["line_id"], [store.partition_set])
            (run_ids,) = logged.summary
            store.replace(run_ids, logged.unpartnered(store.read(run_ids)))
