"""Dry-run queries that assess the impact of an erasure."""

from pyspark.sql import DataFrame, SparkSession

from scrubline.jobs.summaries import estimate_visitors, sketch_erased_visitors
from scrubline.operators.criteria import valid_criteria
from scrubline.plans import impact
from scrubline.sources.scratch import create_session_folder
from scrubline.sources.tables import Warehouse


def match_proportion_dry_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count matching lines per curated criteria list and check them against a 1% guard."""
    warehouse = Warehouse(spark, tables_dir)
    return impact.dry_run_lists(
        warehouse.archive, warehouse.table("criteria_files"), maximum=0.01
    )


def match_proportion_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each curated criteria list's match rate from a 10% random sample of the archive."""
    warehouse = Warehouse(spark, tables_dir)
    return impact.estimate_lists(
        warehouse.archive, warehouse.table("criteria_files"), fraction=0.1
    )


def criterion_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the lines each backlog criterion would erase and report where and when they occur."""
    warehouse = Warehouse(spark, tables_dir)
    return impact.count_hits(warehouse.archive, valid_criteria(warehouse.backlog))


def shared_identifier_collateral(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find backlog criteria that would also erase other signed-in users' events."""
    warehouse = Warehouse(spark, tables_dir)
    return impact.find_collateral(warehouse.archive, valid_criteria(warehouse.backlog))


def affected_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the impact of the ``routine`` list per archive file to identify files to rewrite."""
    warehouse = Warehouse(spark, tables_dir)
    criteria = valid_criteria(warehouse.criteria_list("routine"))
    return impact.impact_by_file(warehouse.archive, criteria)


def erasure_impact_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how the backlog erasure would change daily events, visitors and revenue per app."""
    warehouse = Warehouse(spark, tables_dir)
    return impact.impact_by_day(warehouse.archive, valid_criteria(warehouse.backlog))


def criteria_list_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the lines whose match status would change if ``extended`` replaced ``routine``."""
    warehouse = Warehouse(spark, tables_dir)
    old_criteria, new_criteria = (
        valid_criteria(warehouse.criteria_list(name))
        for name in ("routine", "extended")
    )
    return impact.diff_lists(warehouse.archive, old_criteria, new_criteria)


def erased_visitor_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct visitors the backlog affects, per run and overall, from stored sketches."""
    warehouse = Warehouse(spark, tables_dir)
    criteria = valid_criteria(warehouse.backlog)
    folder = f"{create_session_folder(spark)}/sketches"
    return estimate_visitors(
        sketch_erased_visitors(warehouse.archive, criteria, folder)
    )
