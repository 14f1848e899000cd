"""Tests for streaming jobs with late, duplicate and out-of-order data, and mid-batch crashes."""

from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from scrubline.operators.criteria import valid_criteria
from scrubline.sources import files
from scrubline.sources.batches import BatchLog
from scrubline.sources.literals import create_literal_df
from scrubline.sources.partitioned import PartitionedTable
from scrubline.sources.tables import SCHEMAS
from scrubline.streaming import sweeping
from scrubline.streaming.episodes import ReappearanceEpisodes
from scrubline.streaming.feeds import read_feed
from scrubline.streaming.filtering import FeedErasure, ReplayBlocker, store_erased_ids
from scrubline.streaming.monitoring import HourlyMatchRate
from scrubline.streaming.run_guard import RunGuard
from scrubline.streaming.sweeping import (
    CriteriaSweep,
    FeedSweep,
    union_feed_with_criteria,
)
from tests.support import (
    BASE_TIME,
    SimulatedCrash,
    crash_after,
    create_criteria_df,
    event_line,
    create_lines_df,
    read_parquet_values,
    pojo_criterion,
    collect_sorted_rows,
    read_visible_files,
)

ERASE_ADA = pojo_criterion("user_id", "ada")


class Feed:
    """A file-based streaming source that tests can append rows to."""

    def __init__(self, spark, folder, table_name):
        folder.mkdir()
        self._spark = spark
        self._folder = str(folder)
        self._schema = SCHEMAS[table_name]
        self.stream = read_feed(spark, self._folder, self._schema)

    def deliver(self, *rows):
        batch_df = create_literal_df(self._spark, rows, self._schema).coalesce(1)
        batch_df.write.mode("append").parquet(self._folder)
        return self.stream


@pytest.fixture
def records(spark, tmp_path):
    return Feed(spark, tmp_path / "records", "incoming_lines")


@pytest.fixture
def filings(spark, tmp_path):
    return Feed(spark, tmp_path / "filings", "criteria_backlog")


def make_record(record_id, user_id, event_time="10:00", run_id="r1", arrival_day=1):
    line = event_line(
        user_id=user_id, collector_tstamp=f"2024-03-01 {event_time}:00.000"
    )
    return record_id, run_id, BASE_TIME + timedelta(days=arrival_day), line


def make_criterion_row(criterion_id, day, line=ERASE_ADA):
    return criterion_id, None, BASE_TIME + timedelta(days=day), line


def run_available_now(job, stream):
    job.start(stream, availableNow=True).awaitTermination()


def crash_and_restart(job, stream, target, attribute):
    with crash_after(target, attribute), pytest.raises(
        StreamingQueryException, match="SimulatedCrash"
    ):
        run_available_now(job, stream)
    run_available_now(job, stream)


def ids(table, column="record_id"):
    return sorted(row[column] for row in table.read().collect())


def test_records_are_written_exactly_once_after_crash_and_redelivery(
    spark, tmp_path, records
):
    job = FeedErasure(spark, f"{tmp_path}/job", create_criteria_df(spark, ERASE_ADA))
    stream = records.deliver(
        make_record(1, "ada"), make_record(2, "bob"), make_record(2, "bob")
    )
    crash_and_restart(job, stream, BatchLog, "write")
    run_available_now(
        job, records.deliver(make_record(1, "ada"), make_record(3, "bob"))
    )
    assert (ids(job.matching), ids(job.non_matching)) == ([1], [2, 3])


def test_late_record_is_counted_once_in_its_event_time_window(spark, tmp_path, records):
    criteria_df = create_criteria_df(spark, ERASE_ADA)
    job = HourlyMatchRate(
        spark, f"{tmp_path}/job", criteria_df, late_after=timedelta(days=1)
    )
    run_available_now(
        job, records.deliver(make_record(1, "bob"), make_record(2, "bob", "11:00"))
    )
    late_stream = records.deliver(make_record(3, "ada", "10:59", arrival_day=40))
    crash_and_restart(job, late_stream, PartitionedTable, "add")
    hourly_df = job.hours(maximum=0.5).selectExpr(
        "hour(window_start)", "* EXCEPT (window_start)"
    )
    assert collect_sorted_rows(hourly_df) == [
        (10, 2, 1, 1, 0.5, True),
        (11, 1, 0, 0, 0.0, False),
    ]


def test_late_record_merges_two_episodes(spark, tmp_path, records):
    criteria_df = create_criteria_df(spark, ERASE_ADA)
    job = ReappearanceEpisodes(
        spark, f"{tmp_path}/job", criteria_df, timedelta(minutes=30)
    )
    initial_records = [
        make_record(n, "ada", time)
        for n, time in enumerate(["10:00", "11:00", "11:31"])
    ]
    run_available_now(job, records.deliver(*initial_records))
    assert job.episodes().count() == 3
    crash_and_restart(
        job, records.deliver(make_record(9, "ada", "10:30")), files, "write_note"
    )
    assert collect_sorted_rows(job.episodes().select("record_count")) == [(1,), (3,)]


def test_episodes_count_only_events_strictly_after_request_filing_time(
    spark, tmp_path, records
):
    minute_offsets = [-1, 0, 10, 20, 40]
    criterion_rows = [
        (n, n, BASE_TIME + timedelta(hours=10, minutes=n), ERASE_ADA)
        for n in minute_offsets
    ]
    criteria_df = valid_criteria(
        create_literal_df(spark, criterion_rows, SCHEMAS["criteria_backlog"])
    )
    job = ReappearanceEpisodes(
        spark, f"{tmp_path}/job", criteria_df, timedelta(minutes=30)
    )
    event_times = ["10:00", "10:10", "10:20", "10:20", "10:40"]
    run_available_now(
        job,
        records.deliver(
            *(make_record(n, "ada", time) for n, time in enumerate(event_times))
        ),
    )
    episodes_df = job.episodes().selectExpr(
        "request_id", "minute(episode_start)", "record_count"
    )
    assert sorted(collect_sorted_rows(episodes_df)) == [
        (-1, 0, 5),
        (0, 10, 4),
        (10, 20, 3),
        (20, 40, 1),
    ]


def test_late_records_can_move_run_between_published_and_held(spark, tmp_path, records):
    job = RunGuard(
        spark, f"{tmp_path}/job", create_criteria_df(spark, ERASE_ADA), maximum=0.5
    )
    run_available_now(
        job, records.deliver(make_record(1, "bob"), make_record(9, "bob", run_id="r2"))
    )
    assert (ids(job.published), ids(job.held)) == ([1], [])
    run_available_now(job, records.deliver(make_record(2, "ada")))
    assert (ids(job.published), ids(job.held)) == ([], [1, 2])
    crash_and_restart(
        job, records.deliver(make_record(3, "bob")), PartitionedTable, "append"
    )
    job.close_runs()
    assert (ids(job.published), ids(job.held)) == ([1, 3, 9], [])


def test_sweep_logs_earliest_criterion_despite_out_of_order_arrival(
    spark, tmp_path, filings
):
    job = CriteriaSweep(spark, f"{tmp_path}/job")
    job.stores.retained.append(
        create_lines_df(spark, [event_line(user_id="ada"), event_line()])
    )
    stream = filings.deliver(
        make_criterion_row(1, day=5), make_criterion_row(2, day=5, line="no criterion")
    )
    crash_and_restart(job, stream, PartitionedTable, "add")
    with crash_after(PartitionedTable, "append"), pytest.raises(SimulatedCrash):
        job.settle()
    job.settle()
    run_available_now(job, filings.deliver(make_criterion_row(3, day=2)))
    assert collect_sorted_rows(job.log.read().select("line_id", "criterion_id")) == [
        (0, 3)
    ]
    assert (
        ids(job.stores.removed, "line_id"),
        ids(job.stores.retained, "line_id"),
    ) == ([0], [1])
    assert ids(job.quarantine, "criterion_id") == [2]


def test_verdicts_depend_on_timestamps_not_processing_order(
    spark, tmp_path, records, filings
):
    job = FeedSweep(spark, f"{tmp_path}/job")
    combined_stream = union_feed_with_criteria(records.stream, filings.stream)
    records.deliver(
        make_record(1, "ada"),
        make_record(2, "ada", arrival_day=3),
        make_record(3, "bob"),
    )
    run_available_now(job, combined_stream)
    assert ids(job.stores.retained, "line_id") == [1, 2, 3]
    filings.deliver(make_criterion_row(7, day=3))
    records.deliver(make_record(1, "ada"))
    run_available_now(job, combined_stream)
    assert collect_sorted_rows(job.verdicts()) == [
        (1, "recalled", 7),
        (2, "blocked", 7),
        (3, "kept", None),
    ]


def test_replay_blocker_blocks_only_replayed_events(spark, tmp_path, records):
    criteria_df = create_criteria_df(spark, ERASE_ADA)
    archive_lines = [event_line(event_id="e", user_id="ada")]
    erased_ids = store_erased_ids(
        create_lines_df(spark, archive_lines), criteria_df, f"{tmp_path}/ids"
    )
    job = ReplayBlocker(spark, f"{tmp_path}/job", criteria_df, erased_ids)
    lines = [
        event_line(event_id="e"),
        event_line(event_id="other"),
        event_line(),
        "cut",
    ]
    run_available_now(
        job,
        records.deliver(*((n, "r1", BASE_TIME, line) for n, line in enumerate(lines))),
    )
    assert ids(job.replayed) == [0]
    assert (
        collect_sorted_rows(job.passed.read().select("record_id", "raw_line"))
        == [*enumerate(lines)][1:]
    )


def test_run_guard_stores_records_once_and_purges_withheld_on_close(
    spark, tmp_path, records
):
    job = RunGuard(
        spark, f"{tmp_path}/job", create_criteria_df(spark, ERASE_ADA), maximum=0.5
    )

    def get_stored_ids():
        return [
            ids(table) for table in (job.intake, job.published, job.withheld, job.held)
        ]

    run_available_now(
        job,
        records.deliver(
            make_record(1, "ada"), make_record(2, "bob"), make_record(3, "bob")
        ),
    )
    assert get_stored_ids() == [[1, 2, 3], [], [], []]
    run_available_now(
        job, records.deliver(make_record(2, "bob"), make_record(9, "bob", run_id="r2"))
    )
    assert get_stored_ids() == [[9], [2, 3], [1], []]
    job.close_runs(["r1"])
    run_available_now(
        job,
        records.deliver(
            *(make_record(n, "ada") for n in (1, 4, 5, 6)), make_record(7, "bob")
        ),
    )
    assert get_stored_ids() == [[9], [2, 3, 7], [], []]
    assert "ada" not in read_parquet_values(tmp_path / "job")


@pytest.mark.parametrize("name", ["erasure", "replays", "guard", "sweep"])
def test_micro_batch_cleans_up_scratch_files(
    spark, tmp_path, records, filings, scratch, name
):
    criteria_df = create_criteria_df(spark, ERASE_ADA)
    job_dir = f"{tmp_path}/job"
    empty_ids_df = create_literal_df(spark, [], "event_id string, erased_copies bigint")
    job = {
        "erasure": lambda: FeedErasure(spark, job_dir, criteria_df),
        "replays": lambda: ReplayBlocker(spark, job_dir, criteria_df, empty_ids_df),
        "guard": lambda: RunGuard(spark, job_dir, criteria_df, maximum=0.9),
        "sweep": lambda: FeedSweep(spark, job_dir),
    }[name]()
    combined_stream = union_feed_with_criteria(records.stream, filings.stream)
    stream = combined_stream if name == "sweep" else records.stream
    filings.deliver(make_criterion_row(1, day=0))
    scratch_listings = []
    for record_id in (0, 2):
        records.deliver(
            make_record(record_id, "ada"), make_record(record_id + 1, "bob")
        )
        run_available_now(job, stream)
        scratch_listings.append(sorted(scratch.rglob("*")))
    assert scratch_listings[0] == scratch_listings[
        1
    ] and "2024-03-01 10:00" not in read_parquet_values(scratch)


def test_sweep_hides_lines_immediately_and_defers_partition_rewrite(
    spark, tmp_path, filings
):
    job = CriteriaSweep(spark, f"{tmp_path}/job")
    lines_df = create_lines_df(
        spark, [event_line(user_id=user) for user in ("ada", "bob", "eve", "kim")]
    )
    job.stores.retained.append(
        lines_df.withColumn("run_id", (lines_df.line_id == 3).cast("string"))
    )
    files_before = read_visible_files(tmp_path / "job/retained")
    for criterion_id, user in enumerate(["ada", "bob"]):
        run_available_now(
            job,
            filings.deliver(
                make_criterion_row(criterion_id, 1, pojo_criterion("user_id", user))
            ),
        )
    assert collect_sorted_rows(job.retained_lines().select("line_id")) == [(2,), (3,)]
    assert read_visible_files(tmp_path / "job/retained") == files_before

    job.settle()
    unchanged_paths = (
        files_before.keys() & read_visible_files(tmp_path / "job/retained").keys()
    )
    assert {path.parts[0] for path in unchanged_paths} == {"run_id=true"}
    assert ids(job.stores.retained, "line_id") == [2, 3]
    assert "ada" not in read_parquet_values(tmp_path / "job/retained")


def test_criteria_index_is_rebuilt_only_when_new_criteria_arrive(
    spark, tmp_path, records, filings
):
    job = FeedSweep(spark, f"{tmp_path}/job")
    combined_stream = union_feed_with_criteria(records.stream, filings.stream)
    filings.deliver(make_criterion_row(7, day=0))
    with patch.object(sweeping, "FilingIndex", wraps=sweeping.FilingIndex) as index_spy:
        for record_id in (1, 2):
            records.deliver(make_record(record_id, "ada"))
            run_available_now(job, combined_stream)
    assert index_spy.call_count == 1 and ids(job.stores.removed, "line_id") == [1, 2]
