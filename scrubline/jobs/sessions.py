"""A session table derived from the archive and kept in sync with its erasures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, expr, lit, sort_array

from scrubline.functions.fields import extract_field
from scrubline.functions.times import utc_date
from scrubline.layout import FIELD_BY_NAME
from scrubline.operators.events import well_formed_events
from scrubline.operators.lookup import Lookup
from scrubline.sources.partitioned import PartitionedTable
from scrubline.sources.scratch import checkpoint, scratch_scope

_SESSION_KEY = "domain_sessionid"
_SCHEMA = (
    f"{_SESSION_KEY} string, line_count bigint, started_at timestamp, ended_at timestamp, "
    "user_ids array<string>, corrected boolean, start_day date"
)


def _aggregate_sessions(lines: DataFrame, corrected: bool) -> DataFrame:
    return (
        well_formed_events(lines, _SESSION_KEY, "collector_tstamp", "user_id")
        .filter(f"{_SESSION_KEY} IS NOT NULL")
        .groupBy(_SESSION_KEY)
        .agg(
            count("*").alias("line_count"),
            F.min("collector_tstamp").alias("started_at"),
            F.max("collector_tstamp").alias("ended_at"),
            sort_array(collect_set("user_id")).alias("user_ids"),
        )
        .withColumns(
            {"corrected": lit(corrected), "start_day": expr(utc_date("started_at"))}
        )
    )


class SessionTable:
    """A table with one row per session, partitioned by start date."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = PartitionedTable(spark, folder, _SCHEMA, "start_day")

    def build(self, lines: DataFrame) -> None:
        """Aggregate and write the archive's sessions, unless the table is already built."""
        self._table.recover()
        self._table.add(
            self._table.clustered(_aggregate_sessions(lines, corrected=False)),
            "archive",
        )

    def apply_erasure(self, erased: DataFrame, retained: DataFrame) -> None:
        """Recompute the sessions affected by ``erased``, and delete those with no remaining lines.

        Only the ``retained`` lines of those sessions are parsed. Only changed partitions are
        rewritten, leaving no copy of the old rows, so a rerun writes nothing. The affected sessions
        grow with the archive, so joins use a Bloom filter and a shuffle instead of a broadcast.
        """
        table = self._table
        table.recover()
        with scratch_scope(table.spark):
            affected = well_formed_events(erased, _SESSION_KEY).dropna().distinct()
            affected = Lookup(affected, [_SESSION_KEY], may_broadcast=False)
            keyed = retained.withColumn(
                _SESSION_KEY,
                expr(extract_field("raw_line", FIELD_BY_NAME[_SESSION_KEY])),
            )
            recomputed = _aggregate_sessions(
                affected.candidates(keyed).select("raw_line"), corrected=True
            )
            recomputed = checkpoint(affected.join(recomputed, "left_semi"))

            existing = affected.join(table.read(), "left_semi")
            stale = existing.join(
                recomputed.hint("merge"), [_SESSION_KEY, "line_count"], "left_anti"
            )
            stale = stale.select(_SESSION_KEY, "start_day")
            stale = Lookup(
                stale, [_SESSION_KEY], [table.partition_set], may_broadcast=False
            )
            corrections = stale.join(recomputed, "left_semi")
            partitions = set(*stale.summary).union(table.partitions_of(corrections))
            updated = stale.unpartnered(table.read(partitions)).unionByName(corrections)
            table.replace(partitions, table.clustered(updated))

    def read(self) -> DataFrame:
        """Return all sessions; ``corrected`` flags those that had lines erased."""
        return self._table.read().drop("start_day")
