"""Streaming jobs that apply newly filed criteria to a stored archive and to a live feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scrubline.jobs.restore import LINE_SCHEMA, SplitStores
from scrubline.operators.criteria import RULE_COLUMNS, invalid_criteria, valid_criteria
from scrubline.operators.deliveries import deduplicate_records
from scrubline.operators.lookup import Lookup
from scrubline.operators.precedence import FilingIndex, earliest_filing
from scrubline.operators.upserts import insert_missing, move_rows
from scrubline.session import run_concurrently
from scrubline.sources.batches import BatchLog
from scrubline.sources.layered import LayeredTable
from scrubline.sources.scratch import (
    use_checkpoint_folder,
    create_scratch_folder,
    scratch_scope,
)
from scrubline.sources.tables import SCHEMAS
from scrubline.streaming.base import StreamJob

_LOG_SCHEMA = "line_id bigint, criterion_id bigint, filed_at timestamp, run_id string"
_LINE_KEY_COLUMNS = ("line_id", "run_id")


def _get_earliest_per_line(entries: DataFrame) -> DataFrame:
    return earliest_filing(entries, *_LINE_KEY_COLUMNS)


class CriteriaSweep(StreamJob):
    """Reads a stream of criterion lines and removes the stored lines that match them.

    Each batch only soft-deletes lines by logging them, which immediately hides them from
    :meth:`retained_lines`. :meth:`settle` then moves them to the removed store, rewriting each
    affected run once regardless of the number of batches.

    The log records the earliest filed criterion that matches each line. Criteria may arrive out of
    filing order, so each batch is also matched against the removed lines. Every batch scans the
    full archive, so use a trigger interval of hours or days rather than seconds.
    """

    def __init__(
        self, spark: SparkSession, folder: str, line_schema: str = LINE_SCHEMA
    ):
        super().__init__(spark, folder)
        self.stores = SplitStores(spark, folder, line_schema)
        self.log = LayeredTable(
            spark, f"{folder}/log", _LOG_SCHEMA, ["line_id"], _get_earliest_per_line
        )
        quarantine_schema = f"{SCHEMAS['criteria_backlog']}, error_kind string"
        self.quarantine = BatchLog(spark, f"{folder}/quarantine", quarantine_schema)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Quarantine invalid criteria and log the stored lines that match the valid ones."""
        quarantine_invalid = partial(
            self.quarantine.write, invalid_criteria(batch), batch_id
        )
        run_concurrently(
            self.spark,
            [quarantine_invalid, partial(self._sweep, valid_criteria(batch), batch_id)],
        )

    def retained_lines(self) -> DataFrame:
        """Return the lines not matched so far, whether or not the matched lines have been moved."""
        return self.stores.retained.read().join(self.log.read(), "line_id", "left_anti")

    def settle(self) -> None:
        """Move logged lines out of the retained store. Call this whenever the stream stops."""
        removed = self.stores.removed
        retained = self.stores.retained
        retained.recover()
        self.log.recover()
        with scratch_scope(self.spark):
            pending = (
                self.log.read()
                .select(*_LINE_KEY_COLUMNS)
                .join(retained.read(), "line_id", "left_semi")
            )
            pending = Lookup(pending, ["line_id"], [retained.partition_set])
            move_rows(pending, *pending.summary, retained, removed)

    def _stored_lines(self) -> DataFrame:
        self.stores.retained.recover()
        return self.stores.retained.read().union(self.stores.removed.read())

    def _sweep(self, criteria: DataFrame, batch_id: int) -> None:
        if self.stores.retained.folders() or self.stores.removed.folders():
            matches = FilingIndex(criteria).first_hits(
                self._stored_lines(), *_LINE_KEY_COLUMNS
            )
            self.log.upsert(matches, f"criteria-{batch_id}")


def union_feed_with_criteria(feed: DataFrame, criterion_lines: DataFrame) -> DataFrame:
    """Union both streams for :class:`FeedSweep` so that they share a single checkpoint."""
    return feed.unionByName(criterion_lines, allowMissingColumns=True)


class FeedSweep(CriteriaSweep):
    """Filters the feed by the criteria read so far and applies later criteria retroactively."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, f"arrived_at timestamp, {LINE_SCHEMA}")
        rule_schema = ", ".join(f"{name} string" for name in RULE_COLUMNS)
        self._criteria = BatchLog(
            spark,
            f"{folder}/criteria",
            f"criterion_id bigint, filed_at timestamp, {rule_schema}",
        )
        self._index: FilingIndex | None = None
        self._index_folder = create_scratch_folder(spark)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply new criteria to the stored records, then all criteria to the new records."""
        criterion_lines = batch.filter("criterion_id IS NOT NULL")
        if not criterion_lines.isEmpty():
            self._index = None
            write_criteria = partial(
                self._criteria.write, valid_criteria(criterion_lines), batch_id
            )
            apply_criteria = partial(super().process_batch, criterion_lines, batch_id)
            run_concurrently(self.spark, [write_criteria, apply_criteria])
        self._take_in(batch.filter("record_id IS NOT NULL"), batch_id)

    def verdicts(self) -> DataFrame:
        """Label each record ``kept``, ``blocked`` (criterion filed by arrival) or ``recalled``."""
        records = self._stored_lines().select("line_id", "arrived_at").distinct()
        verdict_expr = """
            CASE WHEN criterion_id IS NULL THEN 'kept' WHEN filed_at <= arrived_at THEN 'blocked'
            ELSE 'recalled' END AS verdict"""
        joined = records.join(self.log.read(), "line_id", "left")
        return joined.selectExpr("line_id AS record_id", verdict_expr, "criterion_id")

    def _index_of_all_criteria(self) -> FilingIndex:
        """Return the criteria index, which is cached across batches until new criteria arrive."""
        if self._index is None:
            self._index_folder.remove()
            self._index_folder = create_scratch_folder(self.spark)
            with use_checkpoint_folder(self._index_folder.path):
                self._index = FilingIndex(self._criteria.read())
        return self._index

    def _take_in(self, new_records: DataFrame, batch_id: int) -> None:
        removed = self.stores.removed
        retained = self.stores.retained
        lines = deduplicate_records(new_records).withColumnRenamed(
            "record_id", "line_id"
        )
        records, run_ids = retained.prepared(lines.select(*retained.schema.names))
        if not run_ids:
            return
        matches = Lookup(
            self._index_of_all_criteria().first_hits(records, *_LINE_KEY_COLUMNS),
            ["line_id"],
        )
        writes = [
            partial(self.log.upsert, matches.rows, f"records-{batch_id}"),
            partial(
                insert_missing,
                removed,
                matches.join(records, "left_semi"),
                run_ids,
                ["line_id"],
            ),
            partial(
                insert_missing,
                retained,
                matches.unpartnered(records),
                run_ids,
                ["line_id"],
            ),
        ]
        run_concurrently(self.spark, writes)
