"""Queries for identifier indexing, frequency analysis and identity resolution."""

from pyspark.sql import DataFrame, SparkSession

from scrubline.jobs.identifier_index import IdentifierIndex
from scrubline.jobs.summaries import find_candidate_files, summarise_files
from scrubline.operators.criteria import valid_criteria
from scrubline.plans import footprints, identity
from scrubline.sources.scratch import create_session_folder
from scrubline.sources.tables import Warehouse


def identifier_index_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index the archive, merge the same feed twice and return the final index."""
    warehouse = Warehouse(spark, tables_dir)
    index = IdentifierIndex(spark, create_session_folder(spark))
    index.build(warehouse.archive)
    index.merge_records(warehouse.incoming)
    index.merge_records(warehouse.incoming)
    return index.entries()


def request_scan_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the runs to scan for each request, using only the identifier index."""
    warehouse = Warehouse(spark, tables_dir)
    index = IdentifierIndex(spark, create_session_folder(spark))
    index.build(warehouse.archive)
    return index.plan_scans(valid_criteria(warehouse.backlog))


def file_skip_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find candidate files per ``extended`` identifier criterion, using only file summaries."""
    warehouse = Warehouse(spark, tables_dir)
    summaries = summarise_files(
        warehouse.archive, f"{create_session_folder(spark)}/summaries"
    )
    return find_candidate_files(
        summaries, valid_criteria(warehouse.criteria_list("extended"))
    )


def heavy_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find identifiers that would each exceed a 1% guard, e.g. bots, gateways and placeholders."""
    return footprints.find_heavy_identifiers(
        Warehouse(spark, tables_dir).archive, maximum=0.01
    )


def identifier_footprint_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the p50, p90 and p99 line counts per identifier for each field."""
    return footprints.footprint_quantiles(
        Warehouse(spark, tables_dir).archive, (50, 90, 99)
    )


def identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group archive user IDs and cookies into connected components linked by shared events."""
    return identity.cluster_identifiers(Warehouse(spark, tables_dir).archive)


def linked_identifier_expansion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the user IDs and cookies within three hops of each request's identifiers."""
    warehouse = Warehouse(spark, tables_dir)
    criteria = valid_criteria(warehouse.backlog)
    return identity.expand_requests(warehouse.archive, criteria, max_hops=3)
