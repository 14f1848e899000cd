"""Tests for jobs that modify stored data: rewrite scope and crash recovery."""

import gzip
from collections import Counter
from pathlib import Path

import pytest

from scrubline.errors import BadArgumentsError, GuardViolationError
from scrubline.jobs.evidence import export_events, read_export
from scrubline.jobs.identifier_index import IdentifierIndex
from scrubline.jobs.in_place import TypedEventTable, erase_runs
from scrubline.jobs.incremental import IncrementalErasure
from scrubline.jobs.live import LiveArchive
from scrubline.jobs.restore import SplitStores
from scrubline.jobs.suppression import SuppressionList
from scrubline.jobs.widened import erase_selected
from scrubline.operators.criteria import valid_criteria
from scrubline.operators.deliveries import DeliveryLedger
from scrubline.operators.matching import Matcher
from scrubline.sources import files
from scrubline.sources.batches import BatchLog
from scrubline.sources.layered import LayeredTable
from scrubline.sources.literals import create_literal_df
from scrubline.sources.partitioned import PartitionedTable
from scrubline.sources.scratch import temporary_folder
from scrubline.sources.tables import SCHEMAS, Warehouse
from tests.support import (
    BASE_TIME,
    SimulatedCrash,
    crash_after,
    crash_before,
    crash_within_folder_rename,
    create_criteria_df,
    create_criterion_lines_df,
    event_line,
    create_lines_df,
    pojo_criterion,
    read_text,
    collect_sorted_rows,
    read_visible_files,
    write_text,
)

ADA = event_line(user_id="ada")
BOB = event_line(user_id="bob")
ERASE_ADA = pojo_criterion("user_id", "ada")
RUNS = {"mixed": [ADA, BOB, BOB, ""], "emptied": [ADA], "clean": [BOB]}


def create_changes_df(spark, *changes):
    """Create a request changes DataFrame from (change_id, request_id, status) tuples."""
    rows = [
        (change_id, request_id, BASE_TIME, status, None)
        for change_id, request_id, status in changes
    ]
    return create_literal_df(spark, rows, SCHEMAS["request_changes"])


def read_stored_bytes(folder):
    return b"".join(
        path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    )


@pytest.fixture
def archive(tmp_path):
    for run_id, lines in RUNS.items():
        write_text(tmp_path / f"archive/run={run_id}/part-0", lines)
    return tmp_path / "archive"


def assert_ada_is_erased(archive):
    for run_id, lines in RUNS.items():
        assert read_text(archive / f"run={run_id}") == Counter(lines) - Counter([ADA])
    assert ADA.encode() not in read_stored_bytes(archive)


def test_in_place_erasure_rewrites_only_affected_runs(spark, archive):
    criteria_df = create_criteria_df(spark, ERASE_ADA)
    files_before = read_visible_files(archive)
    with pytest.raises(GuardViolationError):
        erase_runs(spark, str(archive), criteria_df, 2 / 6)
    assert read_visible_files(archive) == files_before

    assert erase_runs(spark, str(archive), criteria_df, 0.5).rewritten == [
        "emptied",
        "mixed",
    ]
    assert_ada_is_erased(archive)
    assert read_visible_files(archive).keys() & files_before.keys() == {
        Path("run=clean/part-0")
    }
    assert erase_runs(spark, str(archive), criteria_df, 0.5).rewritten == []


def test_run_rewrite_preserves_folder_names_with_special_characters(spark, archive):
    folders = ["run=2024-03-01T10:00", "run=a%20b", "run=[1]"]
    for folder in folders:
        write_text(archive / folder / "part-0", [ADA, BOB, BOB])
    original_paths = sorted(archive.iterdir())
    criteria_df = create_criteria_df(spark, ERASE_ADA)
    assert len(erase_runs(spark, str(archive), criteria_df, 0.5).rewritten) == 5
    assert_ada_is_erased(archive)
    assert [read_text(archive / folder) for folder in folders] == [{BOB: 2}] * 3
    assert sorted(archive.glob("run=*")) == original_paths
    assert erase_runs(spark, str(archive), criteria_df, 0.5).rewritten == []

    write_text(archive / "run=a b/part-0", [ADA])
    with pytest.raises(BadArgumentsError, match="same run id"):
        erase_runs(spark, str(archive), criteria_df, 0.5)


def test_run_rewrite_preserves_marker_files_and_compression(spark, archive):
    marker = Path(write_text(archive / "run=packed/_LOADED", ["by the nightly load"]))
    (marker.parent / "part-0.gz").write_bytes(gzip.compress(f"{ADA}\n{BOB}\n".encode()))
    erase_runs(spark, str(archive), create_criteria_df(spark, ERASE_ADA), 0.5)
    assert marker.read_text() == "by the nightly load\n"
    assert [*map(gzip.decompress, read_visible_files(marker.parent).values())] == [
        f"{BOB}\n".encode()
    ]


@pytest.mark.parametrize("folder", ["run=mixed", "misspelt"])
def test_in_place_erasure_rejects_path_without_run_folders(spark, archive, folder):
    with pytest.raises(BadArgumentsError):
        erase_runs(
            spark, str(archive / folder), create_criteria_df(spark, ERASE_ADA), 0.5
        )


def test_run_folder_is_recovered_after_interrupted_replacement(spark, archive):
    criteria_df = create_criteria_df(spark, ERASE_ADA)
    with crash_after(files, "write_note"), pytest.raises(SimulatedCrash):
        erase_runs(spark, str(archive), criteria_df, 0.5)
    (archive / "run=mixed/part-0").unlink()
    with pytest.raises(RuntimeError, match="middle of a replacement"):
        PartitionedTable(
            spark, str(archive), "raw_line string, run string", "run", "text"
        ).read()

    erase_runs(spark, str(archive), criteria_df, 0.5)
    assert_ada_is_erased(archive)


def test_typed_table_erasure_rewrites_only_affected_partitions(spark, tmp_path):
    def event_on_day(day, **fields):
        return event_line(collector_tstamp=f"2024-03-0{day} 23:59:59.999", **fields)

    lines = [
        event_on_day(1, se_value="6.4e1"),
        event_on_day(2, user_id="ada"),
        event_on_day(2),
        event_on_day(3),
        ADA,
        BOB,
    ]
    table = TypedEventTable(spark, str(tmp_path))
    table.load(create_lines_df(spark, [*lines, "malformed"]))
    unaffected_files = read_visible_files(tmp_path / "event_day=2024-03-03")

    table.erase(
        create_criteria_df(spark, ERASE_ADA, pojo_criterion("se_value", "64.0")), 0.6
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path)).select("line_id")) == [
        (2,),
        (3,),
        (5,),
    ]
    assert read_visible_files(tmp_path / "event_day=2024-03-03") == unaffected_files


def test_incremental_pass_is_retried_after_crash_before_ledger_write(
    spark, archive, tmp_path
):
    erasure = IncrementalErasure(spark, f"{tmp_path}/erased")
    sources = {"archive": str(archive)}
    matcher = Matcher(create_criteria_df(spark, ERASE_ADA))
    with crash_before(BatchLog, "write"), pytest.raises(SimulatedCrash):
        erasure.run_pass(sources, matcher, 1)
    assert erasure.run_pass(sources, matcher, 2) == 3

    write_text(archive / "run=clean/not-read-again", [BOB])
    write_text(archive / "run=new/part-0", [ADA])
    assert [erasure.run_pass(sources, matcher, pass_no) for pass_no in (3, 4)] == [1, 0]
    counts_by_side = dict(erasure.lines().groupBy("side").count().collect())
    assert counts_by_side == {"matching": 3, "non_matching": 4}


def test_live_archive_erasure_is_atomic_for_readers(spark, tmp_path):
    archive = LiveArchive(spark, str(tmp_path))
    matcher = Matcher(create_criteria_df(spark, ERASE_ADA))

    def count_lines(snapshot):
        return Counter(row.raw_line for row in archive.read(snapshot).collect())

    archive.load(
        create_lines_df(spark, [ADA, BOB]).union(create_lines_df(spark, [ADA], "r2")),
        "first",
    )
    initial_snapshot = archive.snapshot()
    archive.load(create_lines_df(spark, [ADA, ""]), "mean/while")
    with crash_after(files, "write_note"), pytest.raises(SimulatedCrash):
        archive.erase(initial_snapshot, matcher, 1)
    assert count_lines(archive.snapshot()) == {ADA: 3, BOB: 1, "": 1}

    archive.erase(initial_snapshot, matcher, 1)
    assert count_lines(initial_snapshot) == {ADA: 2, BOB: 1}
    assert count_lines(archive.snapshot()) == {ADA: 1, BOB: 1, "": 1}
    with pytest.raises(FileExistsError):
        archive.erase(initial_snapshot, matcher, 1)

    archive.erase(archive.snapshot().since(initial_snapshot), matcher, 1)
    assert count_lines(archive.snapshot()) == {BOB: 1, "": 1}
    assert sum(read_text(folder)[ADA] for folder in archive.superseded()) == 3

    assert LiveArchive(spark, str(tmp_path)).retire() == archive.superseded() != []
    assert archive.retire() == [] and ADA.encode() not in read_stored_bytes(tmp_path)
    assert count_lines(archive.snapshot()) == {BOB: 1, "": 1}


def test_erase_selected_splits_input_into_erased_and_retained(spark, tmp_path):
    lines_df = create_lines_df(spark, [ADA, BOB, BOB, ""])
    selected_df = spark.sql("SELECT 1L AS line_id")
    erase_selected(
        lines_df, selected_df, f"{tmp_path}/erased", f"{tmp_path}/retained", 0.5
    )
    output_dfs = [
        spark.read.parquet(f"{tmp_path}/{side}") for side in ("erased", "retained")
    ]
    actual = [
        collect_sorted_rows(df.select("line_id", "raw_line")) for df in output_dfs
    ]
    assert actual == [[(1, BOB)], [(0, ADA), (2, BOB), (3, "")]]


def test_restore_recovers_from_crash_between_copy_and_delete(spark, tmp_path):
    criteria_df = create_criteria_df(spark, ERASE_ADA, pojo_criterion("app_id", "shop"))
    withdrawal_df = create_changes_df(spark, (1, 0, "withdrawn"))
    stores = SplitStores(spark, str(tmp_path))
    stores.fill(
        create_lines_df(spark, [ADA, event_line(user_id="ada", app_id="shop"), BOB]),
        criteria_df,
    )

    with crash_after(PartitionedTable, "append"), pytest.raises(SimulatedCrash):
        stores.restore(criteria_df, withdrawal_df)
    assert collect_sorted_rows(stores.restore(criteria_df, withdrawal_df)) == [
        (0, None),
        (1, 1),
    ]
    assert collect_sorted_rows(stores.restore(criteria_df, withdrawal_df)) == [(1, 1)]
    assert collect_sorted_rows(
        stores.retained.read().select("line_id", "raw_line")
    ) == [(0, ADA), (2, BOB)]
    assert collect_sorted_rows(stores.removed.read().select("line_id")) == [(1,)]


@pytest.mark.parametrize("step", [(DeliveryLedger, "enter"), (files, "write_note")])
def test_retried_index_merge_counts_each_record_once(spark, tmp_path, step):
    index = IdentifierIndex(spark, str(tmp_path))
    index.build(create_lines_df(spark, [ADA]))
    records_df = create_literal_df(
        spark, [(7, "r2", BASE_TIME, ADA)] * 2, SCHEMAS["incoming_lines"]
    )
    with crash_after(*step), pytest.raises(SimulatedCrash):
        index.merge_records(records_df)
    index.merge_records(records_df)
    assert collect_sorted_rows(index.entries()) == [
        ("user_id", "ada", 2, ["r1", "r2"], None)
    ]


def test_small_merge_does_not_rewrite_existing_index_files(spark, tmp_path):
    lines = [event_line(user_id=f"user-{n}") for n in range(500)]
    index = IdentifierIndex(spark, str(tmp_path))
    index.build(create_lines_df(spark, lines))
    files_before = read_visible_files(tmp_path / "entries")
    records = [(n, "r2", BASE_TIME, line) for n, line in enumerate(lines[:20])]
    index.merge_records(create_literal_df(spark, records, SCHEMAS["incoming_lines"]))
    assert files_before.items() < read_visible_files(tmp_path / "entries").items()
    assert dict(index.entries().groupBy("line_count").count().collect()) == {
        1: 480,
        2: 20,
    }


def test_layered_table_compacts_periodically_and_preserves_bucket_count(
    spark, tmp_path
):
    def open_totals_table(buckets):
        def sum_by_key(df):
            return df.groupBy("key").sum("total").toDF("key", "total")

        schema = "key bigint, total bigint"
        return LayeredTable(spark, str(tmp_path), schema, ["key"], sum_by_key, buckets)

    for change_id in [*range(9), 3]:
        increments_df = spark.range(20).selectExpr("id AS key", "1L AS total")
        open_totals_table(buckets=2 + change_id).upsert(
            increments_df, f"change-{change_id}"
        )
    assert collect_sorted_rows(
        open_totals_table(buckets=99).read().select("total").distinct()
    ) == [(9,)]
    assert sorted(path.parts[0] for path in read_visible_files(tmp_path)) == [
        "bucket=0",
        "bucket=1",
    ]


def test_partially_written_batch_is_invisible_until_retried(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint")
    batch_df = spark.range(0, 30, 1, 3)
    with crash_within_folder_rename(), pytest.raises(SimulatedCrash):
        log.write(batch_df, 0)
    assert read_visible_files(tmp_path) and log.read().isEmpty()
    log.write(batch_df, 0)
    assert collect_sorted_rows(log.read()) == collect_sorted_rows(batch_df)


def test_withdrawal_deactivates_rule_and_later_change_reactivates_it(spark, tmp_path):
    suppression = SuppressionList(spark, str(tmp_path))
    loads = [([ERASE_ADA, "{"], "received"), ([], "withdrawn"), ([], "verified")]
    active_rule_counts = []
    for change_id, (criterion_lines, status) in enumerate(loads):
        changes_df = create_changes_df(spark, (change_id, 0, status))
        suppression.apply_load(
            create_criterion_lines_df(spark, criterion_lines), changes_df
        )
        active_rule_counts.append(suppression.rules().count())
    assert active_rule_counts == [1, 0, 1]
    assert collect_sorted_rows(suppression.quarantine.read().select("raw_line")) == [
        ("{",)
    ]


def test_read_export_filters_by_request_id(spark, odd_warehouse, tmp_path, scratch):
    warehouse = Warehouse(spark, odd_warehouse)
    export_dir = f"{tmp_path}/export"
    criteria_df = valid_criteria(warehouse.backlog)
    export_events(warehouse.archive, criteria_df, warehouse.request_changes, export_dir)
    assert not any(scratch.iterdir())
    all_rows = collect_sorted_rows(read_export(spark, export_dir))
    request_id = all_rows[0][0]
    request_rows = [row for row in all_rows if row[0] == request_id]
    assert (
        collect_sorted_rows(read_export(spark, export_dir, request_id))
        == request_rows
        != all_rows
    )


def test_temporary_folder_is_isolated_within_shared_scratch_dir(spark, scratch):
    other_job_file = write_text(scratch / "of-another-job", ["not to be touched"])
    with temporary_folder(spark) as folder:
        assert Path(folder).parent == scratch and Path(folder).is_dir()
    assert Path(other_job_file).exists() and not Path(folder).exists()
