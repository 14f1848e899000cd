"""Audit queries for personal data that would remain after applying the entire erasure backlog."""

from pyspark.sql import DataFrame, SparkSession

from scrubline.operators.criteria import valid_criteria
from scrubline.plans import leaks
from scrubline.sources.tables import Warehouse


def malformed_line_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find identifiers in malformed lines, which are retained without being evaluated."""
    warehouse = Warehouse(spark, tables_dir)
    return leaks.find_in_malformed_lines(
        warehouse.archive, valid_criteria(warehouse.backlog)
    )


def residual_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find identifiers left in retained events, in fields or paths that no criterion covers."""
    warehouse = Warehouse(spark, tables_dir)
    return leaks.find_residual_identifiers(
        warehouse.archive, valid_criteria(warehouse.backlog)
    )


def criteria_for_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Propose criteria that would erase the residual identifiers, for review and submission."""
    warehouse = Warehouse(spark, tables_dir)
    return leaks.propose_closing_criteria(
        warehouse.archive, valid_criteria(warehouse.backlog)
    )


def embedded_address_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find email addresses embedded in URLs, notes and other text that criteria cannot match."""
    warehouse = Warehouse(spark, tables_dir)
    return leaks.find_embedded_addresses(
        warehouse.archive, valid_criteria(warehouse.backlog)
    )


def near_miss_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find events retained only because an identifier differs in case, padding or Unicode form."""
    warehouse = Warehouse(spark, tables_dir)
    return leaks.find_near_misses(warehouse.archive, valid_criteria(warehouse.backlog))


def schema_gate_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find events that contain a criterion's value under a schema or version it does not accept."""
    warehouse = Warehouse(spark, tables_dir)
    return leaks.find_schema_misses(
        warehouse.archive, valid_criteria(warehouse.backlog)
    )


def split_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find duplicate event IDs where one copy is erased and a differing copy is retained."""
    warehouse = Warehouse(spark, tables_dir)
    return leaks.find_partly_erased_events(
        warehouse.archive, valid_criteria(warehouse.backlog)
    )


def partly_erased_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find partially erased sessions, such as those that retain page views from before sign-in."""
    warehouse = Warehouse(spark, tables_dir)
    return leaks.find_partly_erased_sessions(
        warehouse.archive, valid_criteria(warehouse.backlog)
    )
