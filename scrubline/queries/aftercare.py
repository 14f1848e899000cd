"""Post-erasure tasks: update derived tables, mask addresses, purge copies and republish runs."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, octet_length

from scrubline.functions.fields import is_well_formed
from scrubline.jobs.masking import write_masked_retained
from scrubline.jobs.purge import RemovedLineStore, build_purge_schedule
from scrubline.jobs.republish import read_complete_runs, republish
from scrubline.jobs.sessions import SessionTable
from scrubline.operators.criteria import valid_criteria
from scrubline.operators.matching import Matcher
from scrubline.sources.scratch import (
    checkpoint,
    scratch_scope,
    create_session_folder,
    temporary_folder,
)
from scrubline.sources.tables import Warehouse
from scrubline.sources.text import SCRATCH_COMPRESSION, write_lines


def erase_derived_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the session table from the archive and apply the backlog's erasure to it twice."""
    warehouse = Warehouse(spark, tables_dir)
    sessions = SessionTable(spark, create_session_folder(spark))
    sessions.build(warehouse.archive)
    with scratch_scope(spark):
        matcher = Matcher(valid_criteria(warehouse.backlog))
        flagged = matcher.flag(warehouse.archive, may_broadcast=False)
        for _ in range(2):
            sessions.apply_erasure(
                flagged.filter("matched"), flagged.filter("NOT matched")
            )
    return sessions.read()


def mask_retained_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return all retained lines with the backlog's email addresses masked."""
    warehouse = Warehouse(spark, tables_dir)
    criteria = valid_criteria(warehouse.backlog)
    output_dir = f"{create_session_folder(spark)}/masked"
    masked = write_masked_retained(warehouse.archive, criteria, output_dir)
    return masked.select("line_id", "raw_line", "masked_texts")


def purge_removed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the lines erased by the backlog and purge them 30 days after verification.

    Runs the purge once as of 1 May 2024 and twice as of 8 May. Returns each line's due time, the
    associated request, and the time it was purged.
    """
    warehouse = Warehouse(spark, tables_dir)
    criteria = checkpoint(valid_criteria(warehouse.backlog).drop("raw_line"))
    removed = RemovedLineStore(spark, create_session_folder(spark))
    with scratch_scope(spark):
        removed.store.append(
            Matcher(criteria).flag(warehouse.archive).filter("matched")
        )
    schedule = checkpoint(
        build_purge_schedule(criteria, warehouse.request_changes, timedelta(days=30))
    )
    for day in (1, 8, 8):
        removed.purge(schedule, as_of=datetime(2024, 5, day, tzinfo=UTC))
    remaining_ids = removed.store.read().select("line_id")
    pending = remaining_ids.join(removed.due_times(schedule), "line_id", "left")
    return (
        removed.log.read().unionByName(pending, allowMissingColumns=True).drop("run_id")
    )


def republish_retained_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Republish the flat output of ``extended`` as run folders and return per-run statistics.

    The job is stopped partway through and then resumed.
    """
    warehouse = Warehouse(spark, tables_dir)
    matcher = Matcher(valid_criteria(warehouse.criteria_list("extended")))
    archive_dir = f"{create_session_folder(spark)}/archive"
    with temporary_folder(spark) as temp_dir:
        retained = matcher.flag(warehouse.archive).filter("NOT matched")
        write_lines(retained, f"{temp_dir}/flat", SCRATCH_COMPRESSION)
        for max_files in (3, None):
            republish(spark, f"{temp_dir}/flat", archive_dir, max_files)
    return (
        read_complete_runs(spark, archive_dir)
        .groupBy("run_id")
        .agg(
            count("*").alias("line_count"),
            F.sum(octet_length("raw_line")).alias("total_bytes"),
            count_if(~expr(is_well_formed("raw_line"))).alias("unjudged_lines"),
        )
    )
