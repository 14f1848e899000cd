"""Queries for in-place, incremental, weekly and expanded-match erasure, and for restoring data."""

from contextlib import suppress
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, octet_length

from scrubline.errors import GuardViolationError
from scrubline.jobs.backlog import assign_batches, erase_week_by_week, write_batches
from scrubline.jobs.erasure import MATCHING, NON_MATCHING
from scrubline.jobs.in_place import TypedEventTable, erase_runs
from scrubline.jobs.incremental import IncrementalErasure
from scrubline.jobs.live import LiveArchive, Snapshot
from scrubline.jobs.restore import SplitStores
from scrubline.jobs.widened import erase_selected, match_with_hashes, match_with_linked
from scrubline.operators.criteria import valid_criteria
from scrubline.operators.deliveries import deduplicate_records
from scrubline.operators.matching import Matcher
from scrubline.queries.staging import stage_runs, stage_text_tables
from scrubline.session import run_concurrently
from scrubline.sources.literals import create_literal_df
from scrubline.sources.scratch import (
    checkpoint,
    create_session_folder,
    temporary_folder,
)
from scrubline.sources.tables import Warehouse
from scrubline.sources.text import SCRATCH_COMPRESSION, read_runs


def erase_runs_in_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase ``routine`` matches in place from a text copy of the archive, with a 1% guard.

    Returns one row per run: whether it was rewritten, its line counts before and after, and its
    remaining size in bytes.
    """
    with stage_text_tables(spark, tables_dir) as staged:
        criteria = valid_criteria(staged.warehouse.criteria_list("routine"))
        rewritten_run_ids = []
        with suppress(GuardViolationError):
            rewritten_run_ids = erase_runs(
                spark, staged.archive(), criteria, 0.01
            ).rewritten
        before_df = staged.warehouse.archive.groupBy("run_id").agg(
            col("run_id").isin(rewritten_run_ids).alias("rewritten"),
            count("*").alias("lines_before"),
        )
        lines_by_run = read_runs(spark, staged.archive()).groupBy("run_id")
        total_bytes = F.sum(octet_length("raw_line"))
        after_df = lines_by_run.agg(
            count("*").alias("lines_after"), total_bytes.alias("bytes_after")
        )
        return checkpoint(before_df.join(after_df, "run_id", "left").fillna(0))


def erase_typed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the archive into a typed table, delete ``extended`` matches and return the rest."""
    warehouse = Warehouse(spark, tables_dir)
    table = TypedEventTable(spark, f"{create_session_folder(spark)}/events")
    table.load(warehouse.archive)
    with suppress(GuardViolationError):
        table.erase(valid_criteria(warehouse.criteria_list("extended")), 0.5)
    return table.read().select("line_id", "event_day", "event_id", "user_id")


def erase_during_live_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase backlog matches from a live archive copy during a feed load, then from the new data.

    Both passes use a 50% guard threshold. Returns three line counts per ``load_name`` and run:
    lines visible in the pre-erasure snapshot, lines visible in the latest snapshot, and lines
    stored across all versions after the old folders are cleaned up.
    """
    warehouse = Warehouse(spark, tables_dir)
    matcher = Matcher(valid_criteria(warehouse.backlog))
    incoming_df = deduplicate_records(warehouse.incoming).hint("rebalance", "run_id")
    with temporary_folder(spark) as folder:
        archive = LiveArchive(spark, folder)

        def erase(snapshot: Snapshot) -> None:
            with suppress(GuardViolationError):
                archive.erase(snapshot, matcher, 0.5)

        def load(lines: DataFrame, load_name: str) -> None:
            archive.load(lines, load_name, SCRATCH_COMPRESSION)

        load(warehouse.archive, "archive")
        initial_snapshot = archive.snapshot()
        run_concurrently(
            spark,
            [lambda: erase(initial_snapshot), lambda: load(incoming_df, "incoming")],
        )
        incremental_snapshot = archive.snapshot().since(initial_snapshot)
        erase(incremental_snapshot)

        def count_lines_per_run(lines: DataFrame, count_column: str) -> DataFrame:
            return lines.groupBy("load_name", "run_id").agg(
                count("*").alias(count_column)
            )

        pre_erasure_df = archive.read(initial_snapshot).union(
            archive.read(incremental_snapshot)
        )
        before_df = checkpoint(count_lines_per_run(pre_erasure_df, "lines_before"))
        archive.retire()
        after_df = count_lines_per_run(archive.read(archive.snapshot()), "lines_after")
        stored_df = count_lines_per_run(archive.stored_lines(), "lines_stored")
        join_keys = ["load_name", "run_id"]
        return checkpoint(
            before_df.join(after_df, join_keys, "left")
            .join(stored_df, join_keys, "left")
            .fillna(0)
        )


def erase_new_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incrementally erase ``extended`` matches: once on the archive, then twice with the feed too.

    Returns the final ledger with matching and non-matching line counts per run.
    """
    with stage_text_tables(spark, tables_dir) as staged:
        archive_only = {"archive": staged.archive()}
        all_sources = {**archive_only, "incoming": f"{staged.folder}/records"}
        incoming_df = deduplicate_records(staged.warehouse.incoming)
        stage_runs(incoming_df.hint("rebalance", "run_id"), all_sources["incoming"])

        matcher = Matcher(valid_criteria(staged.warehouse.criteria_list("extended")))
        erasure = IncrementalErasure(spark, f"{staged.folder}/erased")
        for pass_no, sources in enumerate(
            (archive_only, all_sources, all_sources), start=1
        ):
            erasure.run_pass(sources, matcher, pass_no)

        join_keys = ["source_name", "run_id"]
        sides = (MATCHING, NON_MATCHING)
        count_exprs = (
            expr(f"count_if(side = '{side}') AS {side}_lines") for side in sides
        )
        counts = erasure.lines().groupBy(*join_keys).agg(*count_exprs)
        return checkpoint(
            erasure.ledger.read().join(counts, join_keys, "left").fillna(0)
        )


def erase_in_weekly_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Process the backlog by filing week, each with a 3% guard, and return one row per week."""
    warehouse = Warehouse(spark, tables_dir)
    criteria = valid_criteria(warehouse.backlog)
    with temporary_folder(spark) as folder:
        output_paths = f"{folder}/removed", f"{folder}/retained"
        weekly_reports = erase_week_by_week(
            warehouse.archive, criteria, *output_paths, maximum=0.03
        )
    schema = (
        "week_start date, criteria_count bigint, input_lines bigint, matching_lines bigint, "
        "outcome string, retained_lines bigint"
    )
    return create_literal_df(
        spark, [astuple(report) for report in weekly_reports], schema
    )


def guard_sized_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the backlog as criteria batches that each pass a 1% guard when run in order.

    Returns the batch assigned to each criterion.
    """
    warehouse = Warehouse(spark, tables_dir)
    batches = assign_batches(
        warehouse.archive, valid_criteria(warehouse.backlog), one_in=100
    )
    write_batches(batches, f"{create_session_folder(spark)}/batches")
    return batches.drop("raw_line")


def _erase_selection(lines: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Erase the selected lines and read back the erased rows, or none if the 50% guard fails."""
    spark = lines.sparkSession
    with temporary_folder(spark) as folder, suppress(GuardViolationError):
        erase_selected(
            lines, selected_df, f"{folder}/erased", f"{folder}/retained", 0.5
        )
        return checkpoint(
            spark.read.schema(selected_df.schema).parquet(f"{folder}/erased")
        )
    return create_literal_df(spark, [], selected_df.schema)


def erase_hashed_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase lines matching backlog values or their SHA-256 hashes and return how each matched."""
    warehouse = Warehouse(spark, tables_dir)
    lines = warehouse.archive
    return _erase_selection(
        lines, match_with_hashes(lines, valid_criteria(warehouse.backlog))
    )


def erase_linked_anonymous_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase backlog matches and cookie-linked anonymous lines, returning each line's hop count."""
    warehouse = Warehouse(spark, tables_dir)
    lines = warehouse.archive
    return _erase_selection(
        lines, match_with_linked(lines, valid_criteria(warehouse.backlog))
    )


def restore_withdrawn_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the archive using the full backlog, then roll back withdrawn and rejected requests.

    Returns each line those requests matched, with whether it was restored to the retained store
    and the criterion blocking it, if any.
    """
    warehouse = Warehouse(spark, tables_dir)
    criteria = checkpoint(valid_criteria(warehouse.backlog).drop("raw_line"))
    with temporary_folder(spark) as folder:
        stores = SplitStores(spark, folder)
        stores.fill(warehouse.archive, criteria)
        affected_df = stores.restore(criteria, warehouse.request_changes)
        retained_df = stores.retained.read().selectExpr("line_id", "true AS restored")
        status_df = affected_df.join(retained_df, "line_id", "left").fillna(
            {"restored": False}
        )
        return checkpoint(
            status_df.select("line_id", "restored", "blocking_criterion_id")
        )
