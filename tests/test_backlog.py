"""Test iterative erasure jobs against plain Python reference implementations."""

from collections import Counter, defaultdict
from datetime import timedelta
from functools import cache

import pytest

from scrubline.jobs.backlog import (
    WeeklyErasure,
    assign_batches,
    erase_week_by_week,
    write_batches,
)
from scrubline.jobs.widened import match_with_linked
from scrubline.layout import COOKIE_FIELDS
from scrubline.operators.criteria import valid_criteria
from scrubline.queries import variants
from scrubline.sources.tables import Warehouse
from tests import brute_force
from tests.support import (
    create_criteria_df,
    event_line,
    create_lines_df,
    pojo_criterion,
    read_text,
    collect_sorted_rows,
)
from tests.warehouses import read_table


@cache
def load_archive_and_backlog(tables_dir):
    """Return lines by ID and valid criteria in filing order, each with its matching line IDs."""
    lines = {
        row["line_id"]: row["raw_line"]
        for row in read_table(tables_dir, "archive_lines")
    }
    backlog = [
        row
        | {"hits": {n for n in lines if brute_force.hits(row["raw_line"], lines[n])}}
        for row in read_table(tables_dir, "criteria_backlog")
        if brute_force.is_valid(row["raw_line"])
    ]
    return lines, sorted(
        backlog, key=lambda row: (row["filed_at"], row["criterion_id"])
    )


def reference_weeks(tables_dir, max_proportion):
    lines, backlog = load_archive_and_backlog(tables_dir)
    hits_by_week = defaultdict(list)
    for row in backlog:
        hits_by_week[
            row["filed_at"].date() - timedelta(row["filed_at"].weekday())
        ].append(row["hits"])
    remaining_ids, weeks = set(lines), []
    for week_start, hits in hits_by_week.items():
        input_count = len(remaining_ids)
        matching_ids = remaining_ids & set().union(*hits)
        outcome = (
            "guard_violated"
            if len(matching_ids) / input_count >= max_proportion
            else "done"
        )
        remaining_ids -= matching_ids if outcome == "done" else set()
        weeks.append(
            (
                week_start,
                len(hits),
                input_count,
                len(matching_ids),
                outcome,
                len(remaining_ids),
            )
        )
    return weeks, remaining_ids


def reference_batches(line_count, hits_by_criterion, one_in):
    erased_ids, rows = set(), []
    remaining = line_count
    batch_no = 0
    batch_hits = 0
    exceeds_guard = True
    for criterion_id, hits in hits_by_criterion:
        new_hits = len(hits - erased_ids)
        erased_ids |= hits
        if exceeds_guard or 0 < remaining <= (batch_hits + new_hits) * one_in:
            remaining = remaining - batch_hits
            batch_no = batch_no + 1
            batch_hits = 0
        exceeds_guard = 0 < remaining <= new_hits * one_in
        batch_hits += new_hits
        rows.append((criterion_id, new_hits, batch_no, exceeds_guard))
    return sorted(rows, key=repr)


def reference_warehouse_batches(tables_dir, one_in):
    lines, backlog = load_archive_and_backlog(tables_dir)
    hits = [(row["criterion_id"], row["hits"]) for row in backlog]
    return reference_batches(len(lines), hits, one_in)


def reference_linked_erasures(tables_dir):
    lines, backlog = load_archive_and_backlog(tables_dir)
    events = {
        n: event
        for n, line in lines.items()
        if (event := brute_force.parse_event(line))
    }
    cookies = {
        n: {(f, events[n][f]) for f in COOKIE_FIELDS if f in events[n]} for n in events
    }
    anonymous_ids = {
        n for n in events if events[n].get("user_id") in (None, "undefined", "null")
    }
    distance_by_id, distance = {}, 0
    frontier = set().union(*(row["hits"] for row in backlog))
    while frontier:
        distance_by_id |= dict.fromkeys(frontier, distance)
        known_cookies = set().union(*(cookies[n] for n in distance_by_id))
        frontier = {
            n
            for n in anonymous_ids - distance_by_id.keys()
            if cookies[n] & known_cookies
        }
        distance += 1
    return sorted(distance_by_id.items(), key=repr)


def test_weekly_erasure_carries_lines_forward_on_guard_violation(
    spark, odd_warehouse, tmp_path
):
    warehouse = Warehouse(spark, odd_warehouse)
    expected, remaining_ids = reference_weeks(odd_warehouse, 0.05)
    assert {week[4] for week in expected} == {"done", "guard_violated"}

    removed_dir = f"{tmp_path}/removed"
    retained_dir = f"{tmp_path}/retained"
    criteria = valid_criteria(warehouse.backlog)
    weeks = erase_week_by_week(
        warehouse.archive, criteria, removed_dir, retained_dir, 0.05
    )
    assert weeks == [WeeklyErasure(*week) for week in expected]
    assert {
        row.line_id for row in spark.read.parquet(retained_dir).collect()
    } == remaining_ids
    removed_counts = dict(
        spark.read.parquet(removed_dir).groupBy("week_start").count().collect()
    )
    expected_counts = {
        week.week_start: week.input_lines - week.retained_lines for week in weeks
    }
    assert Counter(removed_counts) == Counter(expected_counts)


@pytest.mark.parametrize("one_in", [100, 25])
def test_assigns_largest_batches_that_pass_guard(
    spark, odd_warehouse, tmp_path, one_in
):
    warehouse = Warehouse(spark, odd_warehouse)
    batches = assign_batches(
        warehouse.archive, valid_criteria(warehouse.backlog), one_in
    )
    assert collect_sorted_rows(batches.drop("raw_line")) == reference_warehouse_batches(
        odd_warehouse, one_in
    )

    write_batches(batches, f"{tmp_path}/batches")
    second_batch = Counter(
        row.raw_line for row in batches.filter("batch_no = 2").collect()
    )
    assert read_text(tmp_path / "batches/batch_no=2") == second_batch


@pytest.mark.parametrize(
    "charges", [[0, 0], [0, 4, 0, 0], [3, 3, 0, 1, 0], [1, 0, 9, 0, 1, 1]]
)
def test_assigns_batches_when_criteria_match_entire_archive(spark, charges):
    user_indices = [index for index, count in enumerate(charges) for _ in range(count)]
    lines = create_lines_df(
        spark, [event_line(user_id=f"u{index}") for index in user_indices]
    )
    criterion_lines = [
        pojo_criterion("user_id", f"u{index}") for index in range(len(charges))
    ]
    hits = [{(index, n) for n in range(count)} for index, count in enumerate(charges)]
    batches = assign_batches(
        lines, create_criteria_df(spark, *criterion_lines), one_in=2
    )
    assert collect_sorted_rows(batches.drop("raw_line")) == reference_batches(
        len(user_indices), enumerate(hits), 2
    )


def test_follows_cookie_links_transitively(spark, odd_warehouse):
    warehouse = Warehouse(spark, odd_warehouse)
    expected = reference_linked_erasures(odd_warehouse)
    assert max(distance for _, distance in expected) > 1
    linked_df = match_with_linked(warehouse.archive, valid_criteria(warehouse.backlog))
    assert collect_sorted_rows(linked_df) == expected


def test_queries_match_reference_on_sample_data(spark, sample_data):
    sample_dir = str(sample_data / "sf0.001")
    weeks = sorted(
        collect_sorted_rows(variants.erase_in_weekly_rounds(spark, sample_dir))
    )
    assert weeks == reference_weeks(sample_dir, 0.03)[0]
    assert collect_sorted_rows(
        variants.guard_sized_batches(spark, sample_dir)
    ) == reference_warehouse_batches(sample_dir, 100)
    assert collect_sorted_rows(
        variants.erase_linked_anonymous_events(spark, sample_dir)
    ) == reference_linked_erasures(sample_dir)
