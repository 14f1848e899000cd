"""Queries that parse, compile and validate the criteria backlog."""

from pyspark.sql import DataFrame, SparkSession

from scrubline.jobs import criteria_files
from scrubline.operators.criteria import MEMBER_NAMES, parse_criteria, valid_criteria
from scrubline.plans import criteria_checks
from scrubline.plans.conformance import check_conformance
from scrubline.schemas import load_published_schemas
from scrubline.sources.scratch import create_session_folder
from scrubline.sources.tables import Warehouse


def criteria_parsing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each backlog line, returning its fields or its first validation error."""
    parsed = parse_criteria(Warehouse(spark, tables_dir).backlog)
    return parsed.select("criterion_id", "error_kind", "kind", *MEMBER_NAMES)


def criteria_registry_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each backlog line's violations of the published JSON Schema it declares."""
    results = check_conformance(
        Warehouse(spark, tables_dir).backlog, load_published_schemas()
    )
    return results.select("criterion_id", "declared_schema", "is_valid", "messages")


def criteria_value_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one value set per target and return each target with the size of its set."""
    criteria = valid_criteria(Warehouse(spark, tables_dir).backlog)
    return criteria_files.compile_value_sets(
        criteria, f"{create_session_folder(spark)}/value_sets"
    )


def dead_criteria(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find valid criteria that can never match, silently leaving their requests unfulfilled."""
    unmatchable = criteria_checks.find_unmatchable_criteria(
        valid_criteria(Warehouse(spark, tables_dir).backlog)
    )
    return unmatchable.select("criterion_id", "field_name", "reason")


def redundant_criteria(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the backlog with duplicate and subsumed criteria removed.

    Returns each removed criterion with the criterion that covers it.
    """
    criteria = valid_criteria(Warehouse(spark, tables_dir).backlog)
    return criteria_files.prune_criteria(
        criteria, f"{create_session_folder(spark)}/criteria"
    )


def schema_version_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report which schema versions in the archive each schema criterion accepts or misses."""
    warehouse = Warehouse(spark, tables_dir)
    return criteria_checks.version_coverage(
        warehouse.archive, valid_criteria(warehouse.backlog)
    )


def json_path_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve the criteria's JSON paths against the archive; only string values can match."""
    warehouse = Warehouse(spark, tables_dir)
    return criteria_checks.resolve_paths(
        warehouse.archive, valid_criteria(warehouse.backlog)
    )
