"""Tests for derived sessions, masking, purging and republishing. All event lines are synthetic."""

import json
import re
from collections import Counter
from datetime import timedelta
from urllib.parse import quote

import pytest

from scrubline.jobs.masking import mask_addresses
from scrubline.jobs.purge import RemovedLineStore, build_purge_schedule
from scrubline.jobs.republish import read_complete_runs, republish
from scrubline.jobs.sessions import SessionTable
from scrubline.queries import aftercare
from scrubline.sources.literals import create_literal_df
from scrubline.sources.partitioned import PartitionedTable
from scrubline.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import (
    BASE_TIME,
    SimulatedCrash,
    crash_before,
    create_criteria_df,
    event_line,
    create_lines_df,
    read_parquet_values,
    pojo_criterion,
    collect_sorted_rows,
    read_visible_files,
    write_text,
)
from tests.warehouses import generate_edge_case_tables, raw_lines

ERASE_ADA = pojo_criterion("user_id", "ada")


def test_erasure_updates_only_affected_sessions_and_is_idempotent(spark, tmp_path):
    def make_event(session_id, day, user_id=""):
        timestamp = f"2024-03-0{day} 12:00:00.000"
        return event_line(
            domain_sessionid=session_id, collector_tstamp=timestamp, user_id=user_id
        )

    erased_df = create_lines_df(
        spark, [make_event("thinned", 1, "ada"), make_event("gone", 1, "ada")]
    )
    retained_df = create_lines_df(
        spark,
        [
            make_event("thinned", 2, "bob"),
            make_event("beside", 2),
            make_event("apart", 3),
        ],
    )
    sessions = SessionTable(spark, str(tmp_path))
    sessions.build(erased_df.union(retained_df))
    unaffected_files = read_visible_files(tmp_path / "start_day=2024-03-03")

    sessions.apply_erasure(erased_df, retained_df)
    summary_exprs = ("domain_sessionid", "day(started_at)", "user_ids", "corrected")
    summary_df = sessions.read().selectExpr(*summary_exprs)
    expected = [
        ("apart", 3, [], False),
        ("beside", 2, [], False),
        ("thinned", 2, ["bob"], True),
    ]
    assert collect_sorted_rows(
        summary_df
    ) == expected and "ada" not in read_parquet_values(tmp_path)
    assert read_visible_files(tmp_path / "start_day=2024-03-03") == unaffected_files
    files_after_erasure = read_visible_files(tmp_path)
    sessions.apply_erasure(erased_df, retained_df)
    assert read_visible_files(tmp_path) == files_after_erasure


def test_masking_replaces_whole_matching_strings_only(spark):
    original_json = r'{ "a@b" : 1.50, "x":"to a@b", "x": ["a@c", "a%40b"]}'
    masked_json = r'{ "[erased]" : 1.50, "x":"[erased]", "x": ["a@c", "[erased]"]}'
    expected = {
        event_line(contexts=original_json): (event_line(contexts=masked_json), 3),
        event_line(se_label="xa@by"): (event_line(se_label="[erased]"), 1),
        event_line(contexts='["a\\u0040b"]'): (event_line(contexts='["[erased]"]'), 1),
        'cut\t{"to": "a@b"}\ta\\u0040b': ("cut\t[erased]\ta\\u0040b", 1),
        event_line(page_url="A@B a%40B"): (event_line(page_url="A@B a%40B"), 0),
        "": ("", 0),
    }
    criteria_df = create_criteria_df(spark, pojo_criterion("user_id", "a@b"))
    masked_df = mask_addresses(create_lines_df(spark, expected), criteria_df)
    actual = sorted(masked_df.select("line_id", "raw_line", "masked_texts").collect())
    assert [row[1:] for row in actual] == list(expected.values())


def test_masking_matches_python_reference(spark, odd_warehouse):
    criterion_lines = raw_lines("criteria_backlog")
    values = {
        brute_force.parse_criterion(line)[2]
        for line in criterion_lines
        if brute_force.is_valid(line)
    }
    search_terms = {
        variant
        for value in values
        if "@" in value
        for variant in (value, quote(value, safe=""))
    }

    def mask_if_matched(text, decoded, replacement):
        return replacement if any(term in decoded for term in search_terms) else text

    def mask_field(text, type_code):
        if type_code == "J":
            string_pattern = re.compile(r'"(?:[^"\\]|\\.)*"')
            return string_pattern.sub(
                lambda m: mask_if_matched(m[0], json.loads(m[0]), '"[erased]"'), text
            )
        return mask_if_matched(text, text, "[erased]")

    expected = {}
    for line_id, _, _, line in generate_edge_case_tables()["archive_lines"]:
        if not brute_force.matches(criterion_lines, line):
            fields = line.split("\t")
            is_malformed = brute_force.parse_event(line) is None
            type_codes = (
                "S" * len(fields)
                if is_malformed
                else brute_force.FIELD_TYPE_CODES.values()
            )
            line = "\t".join(map(mask_field, fields, type_codes))
            expected[line_id] = (line, line.count("[erased]"))
    actual = aftercare.mask_retained_addresses(spark, odd_warehouse).collect()
    assert {row.line_id: row[1:] for row in actual} == expected


def test_purge_deletes_due_lines_and_logs_exactly_once_after_crash(
    spark, tmp_path, scratch
):
    users = ["ada", "bob", "eve"]
    criteria_df = create_criteria_df(
        spark, *(pojo_criterion("user_id", user) for user in users)
    )
    statuses = [(0, "verified"), (1, "verified"), (0, "received")]
    changes = [
        (n, n, BASE_TIME + timedelta(day), status, None)
        for n, (day, status) in enumerate(statuses)
    ]
    changes = create_literal_df(spark, changes, SCHEMAS["request_changes"])
    schedule_df = build_purge_schedule(criteria_df, changes, grace=timedelta(30))
    removed_lines = RemovedLineStore(spark, f"{tmp_path}/store")
    removed_lines.store.append(
        create_lines_df(spark, [event_line(user_id=user) for user in users])
    )

    with crash_before(PartitionedTable, "replace"), pytest.raises(SimulatedCrash):
        removed_lines.purge(schedule_df, as_of=BASE_TIME + timedelta(30))
    for _ in range(2):
        removed_lines.purge(schedule_df, as_of=BASE_TIME + timedelta(30, hours=5))
    log_df = removed_lines.log.read().selectExpr(
        "line_id", "request_id", "due_at = purged_at"
    )
    assert collect_sorted_rows(log_df) == [(0, 0, True)]
    assert collect_sorted_rows(removed_lines.store.read().select("line_id")) == [
        (1,),
        (2,),
    ]
    assert "ada" not in read_parquet_values(tmp_path) + read_parquet_values(scratch)


def test_partially_republished_run_is_skipped_by_readers_and_completed_on_rerun(
    spark, tmp_path
):
    first_line, second_line = (
        event_line(etl_tstamp=f"2024-03-0{day} 02:00:00.500") for day in (1, 2)
    )
    run_id_by_line = {first_line: "2024-03-01-02-00-00"}
    run_id_by_line |= dict.fromkeys(
        [second_line, second_line[:40]], "2024-03-02-02-00-00"
    )
    run_id_by_line |= dict.fromkeys(
        ["", event_line(etl_tstamp="2024-02-30 02:00:00.000")], "unknown"
    )
    for name in ("part-0", "part-1"):
        write_text(tmp_path / "flat" / name, run_id_by_line)
    flat_dir = f"{tmp_path}/flat"
    archive_dir = tmp_path / "out/archive"

    assert not republish(spark, flat_dir, str(archive_dir), max_files=3)
    assert len(read_visible_files(archive_dir / "run=2024-03-02-02-00-00")) == 1
    assert (
        collect_sorted_rows(read_complete_runs(spark, str(archive_dir)))
        == [(run_id_by_line[first_line], first_line)] * 2
    )
    existing_files = read_visible_files(archive_dir)

    assert republish(spark, flat_dir, str(archive_dir)) and republish(
        spark, flat_dir, str(archive_dir)
    )
    actual = Counter(collect_sorted_rows(read_complete_runs(spark, str(archive_dir))))
    assert actual == {(run_id, line): 2 for line, run_id in run_id_by_line.items()}
    assert existing_files.items() <= read_visible_files(archive_dir).items()
