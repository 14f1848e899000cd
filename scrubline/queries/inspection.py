"""Queries for validating and profiling an archive before writing erasure criteria."""

from pyspark.sql import DataFrame, SparkSession

from scrubline.plans import inspection
from scrubline.sources.tables import Warehouse


def line_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether each line can be evaluated for erasure, with the validation error if not."""
    return inspection.validate_lines(Warehouse(spark, tables_dir).archive)


def entity_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explode the self-describing JSON of all events into one row per entity."""
    return inspection.list_entities(Warehouse(spark, tables_dir).archive)


def field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile each field to show whether its values identify individuals or match too broadly."""
    return inspection.profile_fields(Warehouse(spark, tables_dir).archive)


def payload_path_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List every schema and JSON path in the archive to help locate identifiers."""
    return inspection.catalog_paths(Warehouse(spark, tables_dir).archive)
