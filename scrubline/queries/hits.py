"""Read-only queries that match criteria against the archive."""

from pyspark.sql import DataFrame, SparkSession

from scrubline.operators.criteria import valid_criteria
from scrubline.operators.matching import Matcher
from scrubline.plans import hits
from scrubline.sources.tables import Warehouse


def match_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag whether each line is well-formed and which types of ``extended`` criteria match it."""
    warehouse = Warehouse(spark, tables_dir)
    return Matcher(valid_criteria(warehouse.criteria_list("extended"))).judge(
        warehouse.archive
    )


def string_field_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return backlog criteria matches on string fields, such as user IDs, addresses and cookies."""
    warehouse = Warehouse(spark, tables_dir)
    return hits.hits_on_strings(warehouse.archive, valid_criteria(warehouse.backlog))


def typed_field_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return ``extended`` criteria matches on integer, double and timestamp fields."""
    warehouse = Warehouse(spark, tables_dir)
    criteria = valid_criteria(warehouse.criteria_list("extended"))
    return hits.hits_on_typed_fields(warehouse.archive, criteria)


def event_payload_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return backlog criteria matches on event payloads, such as email notifications and forms."""
    warehouse = Warehouse(spark, tables_dir)
    return hits.hits_on_event_payloads(
        warehouse.archive, valid_criteria(warehouse.backlog)
    )


def context_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return backlog criteria matches on the context entities attached to events."""
    warehouse = Warehouse(spark, tables_dir)
    return hits.hits_on_contexts(warehouse.archive, valid_criteria(warehouse.backlog))
