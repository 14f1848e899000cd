"""Queries for processing data subject erasure requests."""

from pyspark.sql import DataFrame, SparkSession

from scrubline.jobs.criteria_files import write_missing_criteria
from scrubline.jobs.evidence import export_events, read_export, write_receipts
from scrubline.jobs.suppression import SuppressionList
from scrubline.operators.criteria import valid_criteria
from scrubline.sources.scratch import create_session_folder
from scrubline.sources.tables import Warehouse

_SECOND_LOAD_START = "TIMESTAMP '2024-03-25 00:00:00Z'"


def missing_criteria_for_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the criteria required by verified requests but missing from the backlog."""
    warehouse = Warehouse(spark, tables_dir)
    criteria = valid_criteria(warehouse.backlog)
    folder = f"{create_session_folder(spark)}/criteria"
    return write_missing_criteria(warehouse.request_changes, criteria, folder)


def subject_access_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export each verified request's events chronologically before erasure and return them."""
    warehouse = Warehouse(spark, tables_dir)
    criteria = valid_criteria(warehouse.backlog)
    folder = f"{create_session_folder(spark)}/export"
    export_events(warehouse.archive, criteria, warehouse.request_changes, folder)
    return read_export(spark, folder)


def request_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return a receipt per request recording what the backlog erasure removes for it."""
    warehouse = Warehouse(spark, tables_dir)
    folder = f"{create_session_folder(spark)}/receipts"
    return write_receipts(
        warehouse.archive, warehouse.backlog, warehouse.request_changes, folder
    )


def suppression_list_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert two loads split at 2024-03-25, replay the second and return the active rules."""
    warehouse = Warehouse(spark, tables_dir)
    suppression_list = SuppressionList(spark, create_session_folder(spark))
    for comparison in ("<", ">=", ">="):
        suppression_list.apply_load(
            warehouse.backlog.filter(f"filed_at {comparison} {_SECOND_LOAD_START}"),
            warehouse.request_changes.filter(
                f"changed_at {comparison} {_SECOND_LOAD_START}"
            ),
        )
    return suppression_list.rules()
