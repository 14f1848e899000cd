"""Process a criteria backlog that is too large to pass the guard in a single erasure."""

import json
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_min,
    col,
    collect_set,
    expr,
    lit,
    sort_array,
)

from scrubline.errors import GuardViolationError
from scrubline.functions.times import utc_date
from scrubline.jobs.erasure import require_new_folders
from scrubline.operators.criteria import RULE_COLUMNS
from scrubline.operators.guard import passes_guard
from scrubline.operators.lookup import Lookup
from scrubline.operators.ordering import with_running_total
from scrubline.operators.precedence import FilingIndex
from scrubline.operators.rule_index import RuleIndex
from scrubline.session import run_concurrently
from scrubline.sources.scratch import checkpoint, materialize, temporary_folder


@dataclass(frozen=True)
class WeeklyErasure:
    """Result of applying the criteria filed in one week."""

    week_start: date
    criteria_count: int
    input_lines: int
    matching_lines: int
    outcome: str
    retained_lines: int


def erase_week_by_week(
    lines: DataFrame,
    criteria: DataFrame,
    removed_folder: str,
    retained_folder: str,
    maximum: float,
) -> list[WeeklyErasure]:
    """Apply each week's criteria, subject to the guard, to the lines retained by earlier weeks.

    A week that fails the guard removes nothing, and its criteria are not carried forward. Removed
    lines are partitioned by ``week_start``. Lines are parsed once for all weeks: each is assigned
    to the earliest matching week that passes the guard, so the guard can be evaluated on a small
    table of line counts per combination of matching weeks.
    """
    require_new_folders(lines.sparkSession, [removed_folder, retained_folder])
    week_expr = f"trunc({utc_date('filed_at')}, 'week') AS week"
    weekly_rules = checkpoint(criteria.selectExpr(*RULE_COLUMNS, week_expr))
    matches = RuleIndex(weekly_rules.distinct()).hits(lines, "line_id")
    line_weeks = checkpoint(
        matches.groupBy("line_id").agg(collect_set("week").alias("weeks"))
    )
    week_set_counts = checkpoint(
        line_weeks.groupBy(sort_array("weeks").alias("weeks")).count()
    )

    remaining = lines.count()
    report: list[WeeklyErasure] = []
    applied_weeks: list[date] = []
    for week_start, criteria_count in sorted(
        weekly_rules.groupBy("week").count().collect()
    ):
        is_new_match = (
            array_contains("weeks", week_start)
            & _earliest_matching_week(applied_weeks).isNull()
        )
        matching = (
            week_set_counts.filter(is_new_match).agg(F.sum("count")).collect()[0][0]
            or 0
        )
        outcome = GuardViolationError.outcome
        retained = remaining
        if passes_guard(matching, remaining, maximum):
            outcome, retained = "done", remaining - matching
            applied_weeks.append(week_start)
        report.append(
            WeeklyErasure(
                week_start, criteria_count, remaining, matching, outcome, retained
            )
        )
        remaining = retained

    removals = line_weeks.select(
        "line_id", _earliest_matching_week(applied_weeks).alias("week_start")
    ).dropna()
    removal_lookup = Lookup(removals, ["line_id"])
    writes = [
        partial(
            removal_lookup.join(lines).write.partitionBy("week_start").parquet,
            removed_folder,
        ),
        partial(removal_lookup.unpartnered(lines).write.parquet, retained_folder),
    ]
    run_concurrently(lines.sparkSession, writes)
    return report


def _earliest_matching_week(weeks: list[date]) -> Column:
    return array_min(array_intersect("weeks", lit(weeks).cast("array<date>")))


@dataclass(frozen=True)
class _BatchBoundary:
    """A batch's first criterion, identified by the running line totals before and including it."""

    before: int
    through: int
    over_limit: bool


def _find_batch_boundaries(
    queue: DataFrame, total_lines: int, one_in: int
) -> list[_BatchBoundary]:
    """Return, in order, the boundaries at which a batch would exceed the guard limit.

    Each iteration fetches one row from a sorted table. Any two consecutive boundaries remove at
    least the allowed proportion of the remaining lines, so the number of boundaries is logarithmic
    in the archive size.
    """

    def is_within_limit(line_count: int, removed: int) -> bool:
        return line_count * one_in < total_lines - removed

    boundaries, removed = [], 0
    with temporary_folder(queue.sparkSession) as folder:
        ranges = queue.filter("charged_lines > 0").select("before", "through")
        ranges = materialize(ranges, f"{folder}/spans")
        while removed < total_lines:
            limit = removed + (total_lines - removed - 1) // one_in
            overflow = ranges.filter(
                f"before <= {limit} AND through > {limit}"
            ).collect()
            if not overflow:
                break
            before, through = overflow[0]
            boundaries.append(
                _BatchBoundary(
                    before, through, not is_within_limit(through - before, before)
                )
            )
            removed = through if boundaries[-1].over_limit else before
    return boundaries


def assign_batches(lines: DataFrame, criteria: DataFrame, one_in: int) -> DataFrame:
    """Split criteria, in filing order, into sequential batches that pass a ``1 / one_in`` guard.

    Each matching line is attributed to the first criterion that matches it. A batch is the longest
    sequence of criteria that passes the guard on the lines retained by earlier batches. A criterion
    that fails the guard by itself gets its own batch, flagged ``over_limit``. The output columns
    are ``criterion_id``, ``raw_line``, ``charged_lines``, ``batch_no`` and ``over_limit``.
    """
    criteria = checkpoint(criteria)
    line_counts = (
        FilingIndex(criteria)
        .first_hits(lines, "line_id")
        .groupBy("criterion_id")
        .count()
    )
    queue = criteria.join(line_counts, "criterion_id", "left").selectExpr(
        "criterion_id", "filed_at", "raw_line", "coalesce(count, 0) AS charged_lines"
    )
    queue = with_running_total(
        queue, "through", "charged_lines", ["filed_at", "criterion_id"]
    )
    queue = checkpoint(queue.withColumn("before", expr("through - charged_lines")))
    boundaries = _find_batch_boundaries(queue, lines.count(), one_in)

    # (before, through) is non-decreasing along the queue, so it can identify where batches start:
    # at the first criterion, at each boundary, and after each over-limit criterion.
    over_limit_ends = [b.through for b in boundaries if b.over_limit]
    start_rows = (
        queue.filter(col("before").isin(0, *over_limit_ends))
        .groupBy("before")
        .agg(F.min("through"))
    )
    starts = {(b.before, b.through) for b in boundaries} | set(
        map(tuple, start_rows.collect())
    )
    starts_expr = f"from_json('{json.dumps(sorted(starts))}', 'array<array<bigint>>')"
    return queue.select(
        "criterion_id",
        "raw_line",
        "charged_lines",
        expr(
            f"size(filter({starts_expr}, mark -> mark <= array(before, through))) AS batch_no"
        ),
        ((col("charged_lines") > 0) & col("through").isin(over_limit_ends)).alias(
            "over_limit"
        ),
    )


def write_batches(batches: DataFrame, folder: str) -> None:
    """Write one ``batch_no=<n>`` folder of criterion lines per batch, ready for the erasure job."""
    lines = batches.select("raw_line", "batch_no").hint("rebalance", "batch_no")
    lines.write.partitionBy("batch_no").text(folder)
