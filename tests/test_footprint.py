"""Test the disk, memory and network usage of jobs. All lines are synthetic."""

import gzip
import random
from collections import Counter
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from scrubline.functions.text import normalise_text
from scrubline.jobs.erasure import ErasureConfig, run_erasure
from scrubline.jobs.in_place import TypedEventTable
from scrubline.layout import get_fields_by_name
from scrubline.operators import lookup
from scrubline.operators.rule_index import RuleIndex
from scrubline.operators.sieve import TextBloomFilter
from scrubline.queries.catalog import QUERIES
from scrubline.sources import partitioned, text
from scrubline.sources.scratch import materialize
from tests.support import (
    ACCOUNT_SCHEMA_PREFIX,
    LARGE_DATA_CONF,
    LONG_CRITERIA_LIST_CONF,
    BASE_TIME,
    create_criteria_df,
    entity,
    event_line,
    json_criterion,
    create_lines_df,
    plan_nodes,
    pojo_criterion,
    collect_sorted_rows,
    override_conf,
    read_visible_files,
    assert_no_spills,
    wrap_in_envelope,
    write_text,
)
from tests.warehouses import generate_edge_case_tables, write_warehouse

ADA = event_line(user_id="ada")
BOB = event_line(user_id="bob")
LARGE_EVENT_LINES = [
    event_line(event_id=f"wordy-{n}", page_title="lorem ipsum " * 500)
    for n in range(300)
]

TEXT_QUERIES = [
    "erase_configured_runs",
    "erase_with_quarantine",
    "erase_new_runs",
    "erase_during_live_loads",
    "erase_archive",
    "erase_archive_retained_only",
    "erase_archive_long_list",
    "erase_mixed_schema_criteria",
    "erase_archive_restart",
    "erase_archive_no_overwrite",
    "republish_retained_runs",
    "erase_runs_in_place",
]

RUN_WRITING_QUERIES = [
    "erase_archive",
    "erase_during_live_loads",
    "erase_archive_retained_only",
    "erase_archive_long_list",
    "erase_mixed_schema_criteria",
    "erase_archive_no_overwrite",
]

BACKLOG_QUERIES = [
    "erase_archive_long_list",
    "erase_mixed_schema_criteria",
]


def bytes_written(spark):
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(scheme_stats.getBytesWritten() for scheme_stats in statistics)


@pytest.fixture(scope="module")
def wordy_warehouse(tmp_path_factory):
    lines = [
        (n, f"r{n % 2}", "part-0", line) for n, line in enumerate(LARGE_EVENT_LINES)
    ]
    tables = {
        **generate_edge_case_tables(),
        "archive_lines": lines,
        "incoming_lines": [],
    }
    return write_warehouse(tmp_path_factory.mktemp("wordy"), tables)


@pytest.mark.parametrize("name", TEXT_QUERIES)
def test_query_writes_less_than_uncompressed_archive_size(spark, wordy_warehouse, name):
    bytes_before = bytes_written(spark)
    assert QUERIES[name](spark, wordy_warehouse).collect()
    assert (
        0 < bytes_written(spark) - bytes_before < sum(map(len, LARGE_EVENT_LINES)) / 2
    )


@pytest.mark.parametrize("name", RUN_WRITING_QUERIES)
def test_archive_larger_than_sort_buffer_does_not_spill(spark, wordy_warehouse, name):
    with assert_no_spills(spark, rows_per_sort=len(LARGE_EVENT_LINES) // 3):
        assert QUERIES[name](spark, wordy_warehouse).collect()


@pytest.mark.parametrize("open_files", [2, 10])
def test_write_runs_preserves_lines_of_interleaved_runs(
    spark, tmp_path, monkeypatch, open_files
):
    monkeypatch.setattr(text, "_OPEN_FILES_PER_TASK", open_files)
    lines = spark.range(0, 90, 1, 1).selectExpr(
        "string(id % 5) run_id", "string(id % 7) raw_line"
    )
    original_conf = spark.conf.getAll
    text.write_runs(lines, f"{tmp_path}/runs", text.SCRATCH_COMPRESSION)
    assert collect_sorted_rows(
        text.read_runs(spark, f"{tmp_path}/runs")
    ) == collect_sorted_rows(lines)
    assert spark.conf.getAll == original_conf
    assert not spark.catalog.listTables("global_temp", "scrubline_*")


@pytest.mark.parametrize("name", BACKLOG_QUERIES)
def test_query_writes_less_than_uncompressed_backlog_size(spark, tmp_path, name):
    line = pojo_criterion("user_id", "ada")
    backlog = [(n, n, BASE_TIME, line) for n in range(5000)]
    archive = [(n, "r1", "part-0", event) for n, event in enumerate([ADA, BOB, BOB])]
    warehouse = write_warehouse(
        tmp_path, {"criteria_backlog": backlog, "archive_lines": archive}
    )
    bytes_before = bytes_written(spark)
    assert len(QUERIES[name](spark, warehouse).collect()) == 2
    assert 0 < bytes_written(spark) - bytes_before < len(backlog) * len(line) / 2


def test_outputs_use_input_compression_codec(spark, tmp_path):
    (tmp_path / "events.gz").write_bytes(gzip.compress(f"{ADA}\n{BOB}\n".encode()))
    config = ErasureConfig(
        removal_criteria=write_text(
            tmp_path / "criteria", [pojo_criterion("user_id", "ada")]
        ),
        input_directory=f"{tmp_path}/events.gz",
        matching_output_directory=f"{tmp_path}/erased",
        non_matching_output_directory=f"{tmp_path}/kept",
        maximum_matching_proportion=1,
    )
    run_erasure(spark, config)
    for folder, line in (("erased", ADA), ("kept", BOB)):
        contents = read_visible_files(tmp_path / folder).values()
        assert [*map(gzip.decompress, contents)] == [f"{line}\n".encode()]


def test_compressed_files_respect_line_limit_without_data_loss(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(text, "_LINES_PER_COMPRESSED_FILE", 3)
    lines = [
        ADA,
        random.Random(1).randbytes(400_000).hex(),
        "",
        "é 😀\t\t",
        BOB,
        BOB,
        "",
    ]
    folder = tmp_path / "lines"
    text.write_lines(
        create_lines_df(spark, lines).coalesce(1), str(folder), text.SCRATCH_COMPRESSION
    )
    actual = Counter(
        row.raw_line for row in text.read_lines(spark, str(folder)).collect()
    )
    assert actual == Counter(lines) and len(read_visible_files(folder)) == 3


def test_normalising_index_does_not_copy_bloom_filter_into_rows(spark, tmp_path):
    lines = materialize(
        create_lines_df(spark, [event_line(user_id=" ZOE\u0308"), BOB]),
        f"{tmp_path}/lines",
    )
    criteria = create_criteria_df(spark, pojo_criterion("user_id", "zoë")).drop(
        "raw_line"
    )
    with override_conf(
        spark, LONG_CRITERIA_LIST_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        hits = RuleIndex(criteria, normalise_text).hits(lines, "line_id")
        assert [hit.found_text for hit in hits.collect()] == [" ZOE\u0308"]
    assert not any("sieve" in str(node.output()) for node in plan_nodes(hits))


def rows_per_file(folder):
    return [
        pq.read_metadata(folder / path).num_rows for path in read_visible_files(folder)
    ]


def test_single_partition_day_is_sorted_and_written_by_multiple_tasks(spark, tmp_path):
    lines = spark.range(0, 8000, 1, 1).selectExpr(
        "id AS line_id", f"'{BOB}' AS raw_line"
    )
    with override_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        TypedEventTable(spark, str(tmp_path)).load(lines)
    assert sum(rows_per_file(tmp_path)) == 8000 and max(rows_per_file(tmp_path)) < 5000


def test_partition_overwrite_limits_bytes_per_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partitioned, "_PUBLISHED_BYTES_PER_TASK", 64 * 1024)
    table = partitioned.PartitionedTable(
        spark, str(tmp_path), "text string, day int", "day"
    )
    df = spark.range(0, 8000, 1, 1).selectExpr(
        "sha2(string(id), 256) AS text", "1 AS day"
    )
    original_conf = spark.conf.getAll
    table.replace(["1"], df)
    assert sum(rows_per_file(tmp_path)) == 8000 and max(rows_per_file(tmp_path)) < 2000
    assert spark.conf.getAll == original_conf and spark.getActiveSession() is spark


def test_session_correction_does_not_broadcast_line_digests_or_sessions(
    spark, odd_warehouse
):
    with patch.object(lookup.F, "broadcast", wraps=lookup.F.broadcast) as broadcast:
        sessions = QUERIES["erase_derived_sessions"](spark, odd_warehouse).collect()
    assert any(session.corrected for session in sessions)
    broadcast_columns = {
        name for call in broadcast.call_args_list for name in call.args[0].columns
    }
    assert not broadcast_columns & {"line_digests", "domain_sessionid"}


def test_prefilter_skips_parsing_lines_that_cannot_match(spark):
    blank_note = event_line(
        contexts=wrap_in_envelope([entity(f"{ACCOUNT_SCHEMA_PREFIX}/1-0-0", note="")])
    )
    lines = create_lines_df(spark, [event_line(user_id="ada-lovelace"), blank_note])
    rules = [pojo_criterion("user_id", "ada-lovelace"), pojo_criterion("user_id", "")]
    with override_conf(spark, LONG_CRITERIA_LIST_CONF):
        index = RuleIndex(create_criteria_df(spark, *rules).drop("raw_line"))
        occurrences = index.sightings(
            lines, get_fields_by_name(["user_id", "contexts"]), "line_id"
        )
        assert [row.line_id for row in occurrences.collect()] == [0]
        rules.append(
            json_criterion("contexts", f"{ACCOUNT_SCHEMA_PREFIX}/1-0-0", "$.note", "")
        )
        hits = RuleIndex(create_criteria_df(spark, *rules).drop("raw_line")).hits(
            lines, "line_id"
        )
        assert sorted(hit.line_id for hit in hits.collect()) == [0, 1]


def test_saturated_bloom_filter_still_filters_by_length(spark):
    texts = spark.range(1100).selectExpr("string(id) AS text")
    with override_conf(spark, LARGE_DATA_CONF):
        bloom_filter = TextBloomFilter(texts.filter("length(text) = 3"), 900)
    candidates = bloom_filter.passed(texts, ["text"]).collect()
    assert sorted(int(row.text) for row in candidates) == [*range(100, 1000)]
