"""Parse and validate criterion lines.

A criterion is one line of JSON. Kind ``pojo`` specifies an event field and a value; kind ``json``
specifies a JSON field, a schema criterion, a path and a value. A criterion's *rule* is its match
condition, independent of who submitted it and how the line is formatted.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, to_json

from scrubline.errors import InvalidCriteriaError, InvalidSchemaCriterionError
from scrubline.functions import documents, paths, schema_keys
from scrubline.functions.sql import array, full_match, is_in, let, literal, struct
from scrubline.functions.text import digest
from scrubline.layout import COMPARABLE_FIELDS, JSON_FIELDS
from scrubline.session import prepare_session
from scrubline.sources.scratch import create_session_folder, materialize

# The schema that a criterion line must declare, unless the caller specifies others.
CRITERIA_SCHEMA = "iglu:example.privacy/removal_criteria/jsonschema/1-0-0"

# Maps column names to the JSON keys of a criterion. Kind pojo uses only the first two.
MEMBER_NAMES = {
    "field_name": "fieldName",
    "match_value": "valueForWhichEventWillBeDeleted",
    "schema_criterion": "schemaCriterion",
    "json_path": "jsonPath",
}
_JSON_ONLY_COLUMNS = ("schema_criterion", "json_path")

TARGET_COLUMNS = ("kind", "field_name", "schema_criterion", "json_path")
RULE_COLUMNS = (*TARGET_COLUMNS, "match_value")

_MAX_REPORTED_LINES = 1000


def _read_criterion(document: str, schemas: Collection[str]) -> str:
    """Build a SQL struct of the criterion fields in a parsed line, whether or not it is valid."""
    declared_schema = documents.string_value(f"try_variant_get({document}, '$.schema')")
    member_exprs = {
        column: documents.string_value(
            f"coalesce(bodies.pojo, bodies.json)['{member}']"
        )
        for column, member in MEMBER_NAMES.items()
    }
    for column in _JSON_ONLY_COLUMNS:
        member_exprs[column] = f"IF(bodies.pojo IS NULL, {member_exprs[column]}, NULL)"
    criterion = struct(
        is_object=f"{documents.object_members(document)} IS NOT NULL",
        has_schema=f"{is_in(declared_schema, schemas)} IS TRUE",
        kind="IF(bodies.pojo IS NULL, IF(bodies.json IS NULL, NULL, 'json'), 'pojo')",
        **member_exprs,
    )
    bodies = {
        kind: documents.object_members(document, f"$.data.{kind}")
        for kind in ("pojo", "json")
    }
    return let("bodies", struct(**bodies), criterion)


def parse_criteria(lines: DataFrame, *schemas: str) -> DataFrame:
    """Parse ``raw_line`` and add ``error_kind``, ``kind`` and the criterion's member columns.

    ``error_kind`` is null for a valid criterion. Otherwise it names the first failed check, and the
    other new columns are null. A line may declare any of the ``schemas``, which default to
    :data:`CRITERIA_SCHEMA`.
    """
    error_kind = f"""
        CASE
            WHEN NOT found.is_object THEN 'not_json_object'
            WHEN NOT found.has_schema THEN 'wrong_schema'
            WHEN found.kind IS NULL THEN 'no_variant'
            WHEN found.field_name IS NULL OR found.match_value IS NULL THEN 'bad_member'
            WHEN found.kind = 'pojo' THEN NULL
            WHEN found.schema_criterion IS NULL OR found.json_path IS NULL THEN 'bad_member'
            WHEN NOT {full_match("found.schema_criterion", schema_keys.CRITERION_PATTERN)}
                THEN 'bad_schema_criterion'
        END"""
    column_exprs = {
        name: f"IF(failed IS NULL, found.{name}, NULL)"
        for name in ("kind", *MEMBER_NAMES)
    }
    parsed = let("failed", error_kind, struct(error_kind="failed", **column_exprs))
    parsed = let(
        "found", _read_criterion("document", schemas or [CRITERIA_SCHEMA]), parsed
    )
    parsed = let("document", documents.parse_document("raw_line"), parsed)
    prepare_session(lines.sparkSession)
    return lines.selectExpr("*", f"inline(array({parsed}))")


def valid_criteria(lines: DataFrame, *schemas: str) -> DataFrame:
    """Return valid lines with their rule columns. Schema criterion and path are '' for kind pojo."""
    valid = (
        parse_criteria(lines, *schemas).filter("error_kind IS NULL").drop("error_kind")
    )
    return valid.fillna("", list(_JSON_ONLY_COLUMNS))


def invalid_criteria(lines: DataFrame, *schemas: str) -> DataFrame:
    """Return invalid lines with their ``error_kind``."""
    invalid = parse_criteria(lines, *schemas).filter("error_kind IS NOT NULL")
    return invalid.select(*lines.columns, "error_kind")


def count_by_validity(lines: DataFrame, key: str) -> DataFrame:
    """Count ``valid_criteria`` and ``invalid_criteria``, grouped by the ``key`` column."""
    valid_count = F.count("kind").alias("valid_criteria")
    invalid_count = F.count("error_kind").alias("invalid_criteria")
    return parse_criteria(lines).groupBy(key).agg(valid_count, invalid_count)


def require_valid(lines: DataFrame, *schemas: str) -> DataFrame:
    """Return the parsed criteria, or raise if any line is invalid.

    Skipping a bad line would silently drop an erasure request, so the whole list is rejected with a
    single :class:`CriteriaError` that reports every invalid line. The report is materialized so
    that it does not change while the list is being fixed.
    """
    invalid = invalid_criteria(lines, *schemas).select("raw_line", "error_kind")
    if invalid.isEmpty():
        return valid_criteria(lines, *schemas)
    report_path = f"{create_session_folder(lines.sparkSession)}/invalid_criteria"
    invalid = materialize(invalid, report_path)
    counts = dict(sorted(invalid.groupBy("error_kind").count().collect()))
    total = sum(counts.values())
    sample_rows = invalid.take(_MAX_REPORTED_LINES)
    summary = ", ".join(f"{count} {kind}" for kind, count in counts.items())
    message = [
        f"the criteria list has {total} invalid line(s) ({summary}), all in {report_path}:"
    ]
    message += [f"{row.error_kind}: {row.raw_line}" for row in sample_rows]
    if total > len(sample_rows):
        message.append(f"... and {total - len(sample_rows)} more")
    has_bad_pattern = "bad_schema_criterion" in counts
    error_type = (
        InvalidSchemaCriterionError if has_bad_pattern else InvalidCriteriaError
    )
    raise error_type("\n".join(message), invalid, report_path, counts)


def with_path_steps(criteria: DataFrame) -> DataFrame:
    """Add each criterion's normalised path as ``steps``, which is empty for kind pojo.

    ``steps`` is null if the field does not exist or is not supported for the kind, or if the path
    is not a payload path.
    """
    steps = f"""
        CASE
            WHEN kind = 'pojo' THEN IF({is_in("field_name", COMPARABLE_FIELDS)}, '', NULL)
            WHEN {is_in("field_name", JSON_FIELDS)} AND {paths.is_payload_path("json_path")}
                THEN {paths.normalise_path("json_path")}
        END AS steps"""
    return criteria.selectExpr("*", steps)


def distinct_rules(criteria: DataFrame, *aggregates: Column) -> DataFrame:
    """Deduplicate criteria to one row per rule, with optional aggregates over each rule's criteria.

    Matching on rules instead of criteria avoids join fan-out when the same value was submitted
    many times.
    """
    if not aggregates:
        return criteria.select(*RULE_COLUMNS).distinct()
    return criteria.groupBy(*RULE_COLUMNS).agg(*aggregates)


def with_rule_id(df: DataFrame) -> DataFrame:
    """Add ``rule_id``, a digest that uniquely identifies the rule, to criteria or rules."""
    rule_json = f"to_json({array(RULE_COLUMNS)})"
    return df.selectExpr("*", f"{digest(rule_json)} AS rule_id")


def criterion_line(schema: str = CRITERIA_SCHEMA) -> Column:
    """Serialise a row's rule columns as a single-line JSON criterion."""
    body = {
        member: (
            f"IF(kind = 'json', {column}, NULL)"
            if column in _JSON_ONLY_COLUMNS
            else column
        )
        for column, member in MEMBER_NAMES.items()
    }
    line = struct(schema=literal(schema), data=f"map(kind, {struct(**body)})")
    return to_json(expr(line), {"ignoreNullFields": "true"})
