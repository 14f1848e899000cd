"""Erasures that extend the criteria to hashed values and to lines linked by shared cookies."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr

from scrubline.jobs.erasure import require_new_folders
from scrubline.layout import COOKIE_FIELDS
from scrubline.operators.criteria import TARGET_COLUMNS
from scrubline.operators.graph import shortest_distances
from scrubline.operators.guard import check_guard
from scrubline.operators.lookup import Lookup
from scrubline.operators.matching import Matcher
from scrubline.operators.rule_index import RuleIndex
from scrubline.plans.identity import as_node, unpivot_nodes
from scrubline.session import run_concurrently
from scrubline.sources.scratch import checkpoint


def match_with_hashes(lines: DataFrame, criteria: DataFrame) -> DataFrame:
    """Return the lines that match a criterion's value or its hex-encoded SHA-256 hash.

    ``matched_by`` is ``plain``, ``hashed`` or ``both``.
    """
    variants = "stack(2, 'plain', match_value, 'hashed', sha2(match_value, 256))"
    rules = criteria.selectExpr(
        *TARGET_COLUMNS, f"{variants} AS (form, match_value)"
    ).distinct()
    matched_by = """
        CASE WHEN bool_and(form = 'plain') THEN 'plain' WHEN bool_and(form = 'hashed') THEN 'hashed'
        ELSE 'both' END AS matched_by"""
    return (
        RuleIndex(rules).hits(lines, "line_id").groupBy("line_id").agg(expr(matched_by))
    )


def match_with_linked(lines: DataFrame, criteria: DataFrame) -> DataFrame:
    """Return matching lines and the anonymous lines transitively linked to them by shared cookies.

    ``round_no`` is 0 for a direct match, otherwise the shortest path length. Lines from other
    signed-in users are neither returned nor traversed. The graph search runs over distinct cookie
    pairs rather than individual lines.
    """
    events = checkpoint(
        Matcher(criteria)
        .judge(lines, "user_id", *COOKIE_FIELDS)
        .selectExpr(
            "line_id", "matched", as_node("user_id"), *map(as_node, COOKIE_FIELDS)
        )
        .filter("matched OR user_id IS NULL")
        .drop("user_id")
    )
    matching = events.filter("matched")
    anonymous = events.filter("NOT matched")
    edges = anonymous.select(*COOKIE_FIELDS).toDF("node", "neighbour")
    distances = Lookup(
        shortest_distances(edges, unpivot_nodes(matching, COOKIE_FIELDS)), ["node"]
    )
    cookies = anonymous.select("line_id", explode(array(*COOKIE_FIELDS)).alias("node"))
    linked = (
        distances.join(cookies)
        .groupBy("line_id")
        .agg(expr("min(hops) + 1 AS round_no"))
    )
    return matching.selectExpr("line_id", "0 AS round_no").unionByName(linked)


def erase_selected(
    lines: DataFrame,
    selected: DataFrame,
    erased_folder: str,
    retained_folder: str,
    max_proportion: float,
) -> None:
    """Split ``lines`` into new erased and retained Parquet tables according to ``selected``.

    ``selected`` must have one row per ``line_id``; its other columns are added to the erased table.
    Nothing is written unless the selection passes the guard.
    """
    selection = Lookup(selected, ["line_id"])
    check_guard(selection.count, lines.count(), max_proportion)
    require_new_folders(lines.sparkSession, [erased_folder, retained_folder])
    writes = [
        partial(selection.join(lines).write.parquet, erased_folder),
        partial(selection.unpartnered(lines).write.parquet, retained_folder),
    ]
    run_concurrently(lines.sparkSession, writes)
