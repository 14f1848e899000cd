"""Detect data subjects who are still being tracked after their criteria were filed."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    sort_array,
    unix_micros,
)

from scrubline.functions.text import digest
from scrubline.operators.criteria import RULE_COLUMNS, with_rule_id
from scrubline.operators.lookup import Lookup
from scrubline.operators.rule_index import RuleIndex
from scrubline.sources.layered import LayeredTable
from scrubline.streaming.base import RecordJob

_SCHEMA = "request_id bigint, episode_start timestamp, episode_end timestamp, record_count bigint"

# The aggregate function applied to each column when merging time spans.
_EPISODE_AGGREGATES = {
    "episode_start": F.min,
    "episode_end": F.max,
    "record_count": F.sum,
}


def _merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    return spans.groupBy(*keys).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in _EPISODE_AGGREGATES.items())
    )


class ReappearanceEpisodes(RecordJob):
    """Sessionizes events that match a request's criteria after their filing time into episodes.

    An episode ends after inactivity longer than ``gap``. Late records may extend or merge episodes.

    A bot may have millions of records and match thousands of requests, so the two are not joined
    directly. Records matching the same rules form a *cohort*. Within one *slot*, a tumbling window of
    length ``gap``, they always share an episode and are pre-aggregated into one span for the join.
    """

    def __init__(
        self, spark: SparkSession, folder: str, criteria: DataFrame, gap: timedelta
    ):
        super().__init__(spark, folder)
        by_rule = criteria.filter("request_id IS NOT NULL").groupBy(
            "request_id", *RULE_COLUMNS
        )
        filings = with_rule_id(by_rule.agg(F.min("filed_at").alias("filed_at")))
        self._filings = Lookup(filings, ["rule_id"])
        self._index = RuleIndex(
            self._filings.rows.select("rule_id", *RULE_COLUMNS).distinct()
        )
        self._gap_micros = gap // timedelta(microseconds=1)
        path = f"{folder}/episodes"
        self._episodes = LayeredTable(
            spark, path, _SCHEMA, ["request_id"], self._joined
        )

    def judge(self, batch_df: DataFrame) -> DataFrame:
        """Return matched records that have an event time, with their ``rules`` and ``cohort``."""
        record_cols = ("record_id", "run_id", "collector_tstamp")
        matches = self._index.hits(batch_df, *record_cols).filter(
            "collector_tstamp IS NOT NULL"
        )
        matched_records = matches.groupBy(*record_cols).agg(
            sort_array(collect_set("rule_id")).alias("rules")
        )
        return matched_records.withColumn("cohort", expr(digest("to_json(rules)")))

    def store(self, records: DataFrame, batch_id: int) -> None:
        """Upsert the reappearances found in ``records`` into the episodes table."""
        self._episodes.upsert(self._spans(records), change_id=f"batch-{batch_id}")

    def episodes(self) -> DataFrame:
        """Return all episodes so far, including those that may still be extended."""
        return self._episodes.read()

    def _slot(self, time_column: str) -> Column:
        return floor(unix_micros(time_column) / self._gap_micros)

    def _spans(self, records: DataFrame) -> DataFrame:
        """Aggregate records after the filing time into one span per request, cohort and slot."""
        cohort_rules = records.select(
            "cohort", explode("rules").alias("rule_id")
        ).distinct()
        by_request = self._filings.join(cohort_rules).groupBy("cohort", "request_id")
        filings = Lookup(
            by_request.agg(F.min("filed_at").alias("filed_at")), ["cohort"]
        )
        timestamp_spans = records.groupBy(
            "cohort", col("collector_tstamp").alias("episode_start")
        ).agg(
            F.max("collector_tstamp").alias("episode_end"),
            count("*").alias("record_count"),
        )

        slot_spans = _merge_spans(
            timestamp_spans.withColumn("slot", self._slot("episode_start")),
            "cohort",
            "slot",
        )
        later_slot_spans = filings.join(slot_spans).filter(
            col("slot") > self._slot("filed_at")
        )

        # In the slot containing a request's filing time, only include records after that time.
        timeline = timestamp_spans.unionByName(filings.rows, allowMissingColumns=True)
        timeline = timeline.withColumn("time", coalesce("episode_start", "filed_at"))
        desc_window = Window.partitionBy("cohort", "slot").orderBy(
            desc("time"), "record_count"
        )
        filing_slot_spans = (
            timeline.withColumn("slot", self._slot("time"))
            .withColumns(
                {
                    name: agg_fn(name).over(desc_window)
                    for name, agg_fn in _EPISODE_AGGREGATES.items()
                }
            )
            .filter("request_id IS NOT NULL AND record_count > 0")
        )
        return later_slot_spans.unionByName(filing_slot_spans.drop("time"))

    def _joined(self, spans: DataFrame) -> DataFrame:
        """Sessionize spans into episodes. Each request's window has at most one row per slot."""
        spans_with_slot = spans.withColumn("slot", self._slot("episode_start"))
        spans = _merge_spans(spans_with_slot, "request_id", "slot")
        window = Window.partitionBy("request_id").orderBy("slot")
        previous_end = F.max("episode_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        inactivity_micros = unix_micros("episode_start") - unix_micros(previous_end)
        flagged_spans = spans.withColumn("opens", inactivity_micros > self._gap_micros)
        sessionized_spans = flagged_spans.withColumn(
            "episode", count_if("opens").over(window)
        )
        return _merge_spans(sessionized_spans, "request_id", "episode")
