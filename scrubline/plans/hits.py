"""Match criteria against archive lines, with one function per field category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by

from scrubline.functions import fields
from scrubline.functions.sql import is_in
from scrubline.layout import FIELD_BY_NAME, NORMALISED_FIELDS, STRING_FIELDS
from scrubline.operators.criteria import RULE_COLUMNS
from scrubline.operators.rule_index import RuleIndex


def _index(criteria: DataFrame, *field_names: str) -> RuleIndex:
    field_criteria = criteria.filter(is_in("field_name", field_names))
    return RuleIndex(field_criteria.select("criterion_id", *RULE_COLUMNS))


def hits_on_strings(lines: DataFrame, criteria: DataFrame) -> DataFrame:
    """Return the (criterion, line) pairs where a string field equals the criterion's value."""
    hits = _index(criteria, *STRING_FIELDS).hits(lines, "line_id")
    return hits.select("criterion_id", "line_id", "field_name")


def hits_on_typed_fields(lines: DataFrame, criteria: DataFrame) -> DataFrame:
    """Return hits on integer, double and timestamp fields, with each field's raw text."""
    positions = ", ".join(
        f"'{name}', {FIELD_BY_NAME[name].position}" for name in NORMALISED_FIELDS
    )
    raw_text = f"get({fields.split_line('raw_line')}, map({positions})[field_name])"
    hits = _index(criteria, *NORMALISED_FIELDS).hits(lines, "line_id", "raw_line")
    return hits.selectExpr(
        "criterion_id", "line_id", "field_name", f"{raw_text} AS raw_text"
    )


def hits_on_event_payloads(lines: DataFrame, criteria: DataFrame) -> DataFrame:
    """Return hits on ``unstruct_event``, with the schema key of the first matching entity."""
    hits = _index(criteria, "unstruct_event").hits(lines, "line_id")
    first_schema_key = min_by("schema_key", "entity_index").alias("schema_key")
    return hits.groupBy("criterion_id", "line_id").agg(first_schema_key)


def hits_on_contexts(lines: DataFrame, criteria: DataFrame) -> DataFrame:
    """Return hits on both context fields, with the count and first index of matching entities."""
    hits = _index(criteria, "contexts", "derived_contexts").hits(lines, "line_id")
    return hits.groupBy("criterion_id", "line_id", "field_name").agg(
        count("*").cast("int").alias("entities_hit"),
        F.min("entity_index").alias("first_entity_index"),
    )
