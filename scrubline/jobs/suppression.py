"""A persistent table of active erasure rules, updated incrementally with each load."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from scrubline.operators.criteria import RULE_COLUMNS, invalid_criteria, valid_criteria
from scrubline.operators.lookup import Lookup
from scrubline.operators.requests import get_latest_changes, with_revoked
from scrubline.session import run_concurrently
from scrubline.sources.layered import LayeredTable
from scrubline.sources.scratch import checkpoint, scratch_scope

_RULE_SCHEMA = ", ".join(f"{name} string" for name in RULE_COLUMNS)
_FILING_SCHEMA = "criterion_id bigint, request_id bigint, filed_at timestamp"
_REQUEST_SCHEMA = (
    "request_id bigint, changed_at timestamp, change_id bigint, request_status string"
)
_REVISION_SCHEMA = (
    "revision int, filings bigint, first_filed_at timestamp, last_filed_at timestamp"
)


def _get_latest_revisions(rules: DataFrame) -> DataFrame:
    latest = F.max(struct("revision", "filings", "first_filed_at", "last_filed_at"))
    per_rule = rules.groupBy(*RULE_COLUMNS).agg(latest.alias("latest"))
    return per_rule.select(*RULE_COLUMNS, "latest.*")


def _deduplicate(rows: DataFrame) -> DataFrame:
    return rows.distinct()


class SuppressionList:
    """Active rules, along with the filings and request statuses they are derived from.

    A rule is active while any of its criteria has a request that is not withdrawn or rejected. A
    load writes new revisions only for affected rules; a revision with no filings is a tombstone.
    Every step is keyed, so loads are idempotent and safe to rerun after success or a crash.
    """

    def __init__(self, spark: SparkSession, folder: str):
        def open_table(name: str, *table_args: object) -> LayeredTable:
            return LayeredTable(spark, f"{folder}/{name}", *table_args)

        quarantine_schema = f"{_FILING_SCHEMA}, raw_line string, error_kind string"
        self._spark = spark
        self.quarantine = open_table(
            "quarantine", quarantine_schema, ["error_kind"], _deduplicate
        )
        self._filings = open_table(
            "filings", f"{_FILING_SCHEMA}, {_RULE_SCHEMA}", RULE_COLUMNS, _deduplicate
        )
        self._requests = open_table(
            "requests", _REQUEST_SCHEMA, ["request_id"], get_latest_changes
        )
        self._rules = open_table(
            "rules",
            f"{_RULE_SCHEMA}, {_REVISION_SCHEMA}",
            RULE_COLUMNS,
            _get_latest_revisions,
        )

    def rules(self) -> DataFrame:
        """Return active rules with the count and first and last times of their active filings."""
        return self._rules.read().filter("filings > 0").drop("revision")

    def apply_load(self, criterion_lines: DataFrame, changes: DataFrame) -> None:
        """Ingest new criterion lines and request changes, then update the affected rules."""
        with scratch_scope(self._spark):
            new_filings = checkpoint(valid_criteria(criterion_lines).drop("raw_line"))
            upserts = [
                partial(self.quarantine.upsert, invalid_criteria(criterion_lines)),
                partial(self._filings.upsert, new_filings),
                partial(self._requests.upsert, changes),
            ]
            run_concurrently(self._spark, upserts)
            affected_filings = self._filings.read().join(
                changes, "request_id", "left_semi"
            )
            self._revise(
                new_filings.unionByName(affected_filings)
                .select(*RULE_COLUMNS)
                .distinct()
            )

    def _revise(self, rules: DataFrame) -> None:
        """Insert, update or delete the given rules based on their active filings."""
        affected_rules = Lookup(rules, RULE_COLUMNS, [self._filings.bucket_set])
        filings = affected_rules.join(
            self._filings.read(*affected_rules.summary), "left_semi"
        )
        active_filed_at = when(~col("revoked"), col("filed_at"))
        revisions = (
            with_revoked(filings, self._requests.read())
            .groupBy(*RULE_COLUMNS)
            .agg(
                lit(len(self._rules.applied_changes())).alias("revision"),
                count(active_filed_at).alias("filings"),
                F.min(active_filed_at).alias("first_filed_at"),
                F.max(active_filed_at).alias("last_filed_at"),
            )
        )
        self._rules.upsert(revisions)
