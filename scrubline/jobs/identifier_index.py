"""An inverted index from identifiers to the runs containing them, used to avoid full scans."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, expr, sort_array

from scrubline.layout import IDENTIFIER_FIELDS
from scrubline.operators.criteria import with_path_steps
from scrubline.operators.deliveries import DeliveryLedger, filter_new_records
from scrubline.operators.events import (
    unpivot_identifiers,
    parse_events,
    well_formed_events,
)
from scrubline.operators.lookup import Lookup
from scrubline.sources import files
from scrubline.sources.layered import LayeredTable
from scrubline.sources.scratch import checkpoint_with_metrics, scratch_scope

_EVENT_COLUMNS = ("collector_tstamp", *IDENTIFIER_FIELDS)
_KEYS = ("field_name", "identifier_text")
_SCHEMA = (
    "field_name string, identifier_text string, line_count bigint, run_ids array<string>, "
    "last_seen timestamp"
)


def _build_index_entries(events: DataFrame) -> DataFrame:
    return (
        unpivot_identifiers(events, "run_id", "collector_tstamp")
        .groupBy(*_KEYS)
        .agg(
            F.count("*").alias("line_count"),
            sort_array(collect_set("run_id")).alias("run_ids"),
            F.max("collector_tstamp").alias("last_seen"),
        )
    )


def _merge_index_entries(entries: DataFrame) -> DataFrame:
    """Merge each identifier's entries, at most one per layer, into a single entry."""
    return entries.groupBy(*_KEYS).agg(
        F.sum("line_count").alias("line_count"),
        expr("sort_array(array_distinct(flatten(collect_list(run_ids)))) AS run_ids"),
        F.max("last_seen").alias("last_seen"),
    )


class IdentifierIndex:
    """An index of the line count, run IDs and last-seen timestamp of each identifier."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._attempts = f"{folder}/attempts"
        self._ledger = DeliveryLedger(spark, f"{folder}/merged_records")
        self.table = LayeredTable(
            spark, f"{folder}/entries", _SCHEMA, _KEYS, _merge_index_entries
        )

    def build(self, lines: DataFrame) -> None:
        """Build the initial index from an archive."""
        if self.table.applied_changes():
            raise ValueError("the index is built already")
        self.table.upsert(
            _build_index_entries(well_formed_events(lines, "run_id", *_EVENT_COLUMNS))
        )

    def merge_records(self, records: DataFrame) -> None:
        """Upsert feed records as a new layer, skipping any that have already been merged.

        Ledger entries from attempts that never committed to the index are ignored, so a crash
        between the two writes neither loses nor double-counts a record.
        """
        attempt_ids = set(files.list_names(self._spark, self._attempts))
        failed_ids = attempt_ids.difference(self.table.applied_changes())
        processed = self._ledger.taken(records, ~col("batch").isin(failed_ids))
        identifiers = parse_events(records, *_EVENT_COLUMNS).select(
            "record_id", "run_id", *_EVENT_COLUMNS
        )
        with scratch_scope(self._spark):
            new_records, (count,) = checkpoint_with_metrics(
                filter_new_records(identifiers, processed), "count(*)"
            )
            if count:
                change_id = uuid.uuid4().hex
                files.touch(self._spark, f"{self._attempts}/{change_id}")
                self._ledger.enter(new_records, change_id)
                self.table.upsert(_build_index_entries(new_records), change_id)

    def entries(self) -> DataFrame:
        """Return all index entries."""
        return self.table.read()

    def plan_scans(self, criteria: DataFrame) -> DataFrame:
        """Return, per ``request_id``, the ``run_ids`` matching its criteria on identifier fields.

        ``needs_full_scan`` is true if the request also has criteria on non-indexed fields.
        Only the buckets of the requested identifiers are read.
        """
        usable_criteria = with_path_steps(criteria).filter(
            "request_id IS NOT NULL AND steps IS NOT NULL"
        )
        identifiers = usable_criteria.selectExpr(
            "request_id", "field_name", "match_value AS identifier_text"
        )
        identifiers = Lookup(identifiers.distinct(), _KEYS, [self.table.bucket_set])
        matched_entries = identifiers.join(self.table.read(*identifiers.summary))
        return (
            matched_entries.selectExpr(
                "request_id", "field_name", "explode(run_ids) AS run_id"
            )
            .unionByName(
                identifiers.rows.select("request_id", "field_name"),
                allowMissingColumns=True,
            )
            .groupBy("request_id")
            .agg(
                sort_array(collect_set("run_id")).alias("run_ids"),
                bool_or(~col("field_name").isin(*IDENTIFIER_FIELDS)).alias(
                    "needs_full_scan"
                ),
            )
        )
