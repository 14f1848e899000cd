"""Restore erased lines when their erasure request is withdrawn or rejected."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr

from scrubline.operators.criteria import distinct_rules
from scrubline.operators.lookup import Lookup
from scrubline.operators.matching import Matcher
from scrubline.operators.requests import with_revoked
from scrubline.operators.rule_index import RuleIndex
from scrubline.operators.upserts import move_rows
from scrubline.session import run_concurrently
from scrubline.sources.partitioned import PartitionedTable
from scrubline.sources.scratch import checkpoint

LINE_SCHEMA = "line_id bigint, raw_line string, run_id string"


class SplitStores:
    """An archive's removed and retained lines, stored as two tables partitioned by run."""

    def __init__(self, spark: SparkSession, folder: str, schema: str = LINE_SCHEMA):
        self.removed = PartitionedTable(spark, f"{folder}/removed", schema, "run_id")
        self.retained = PartitionedTable(spark, f"{folder}/retained", schema, "run_id")

    def fill(self, lines: DataFrame, criteria: DataFrame) -> None:
        """Append matching lines to the removed table and all others to the retained table."""
        matching = Lookup(Matcher(criteria).matching(lines), ["line_id"])
        writes = [
            partial(self.removed.append, matching.join(lines, "left_semi")),
            partial(self.retained.append, matching.unpartnered(lines)),
        ]
        run_concurrently(lines.sparkSession, writes)

    def restore(self, criteria: DataFrame, changes: DataFrame) -> DataFrame:
        """Move removed lines that match only revoked criteria back to the retained table.

        Returns each removed line that matches a revoked criterion, with ``blocking_criterion_id``:
        the lowest ID of an active criterion that still matches it, if any. The retained lines are
        not parsed.
        """
        self.removed.recover()
        rules = distinct_rules(
            with_revoked(criteria, changes),
            bool_or("revoked").alias("revoked"),
            expr("min(criterion_id) FILTER (WHERE NOT revoked) AS standing_id"),
        )
        line_keys = ("line_id", "run_id")
        affected_lines = checkpoint(
            RuleIndex(rules)
            .hits(self.removed.read(), *line_keys)
            .groupBy(*line_keys)
            .agg(
                bool_or("revoked").alias("revoked"),
                F.min("standing_id").alias("blocking_criterion_id"),
            )
            .filter("revoked")
        )
        unblocked = affected_lines.filter("blocking_criterion_id IS NULL").select(
            *line_keys
        )
        to_restore = Lookup(unblocked, ["line_id"], [self.removed.partition_set])
        move_rows(to_restore, *to_restore.summary, self.removed, self.retained)
        return affected_lines.select("line_id", "blocking_criterion_id")
