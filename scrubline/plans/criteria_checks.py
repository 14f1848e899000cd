"""Preflight checks for a criteria list: what it covers and which criteria can never match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import countDistinct

from scrubline.functions import documents, fields, paths, schema_keys
from scrubline.functions.sql import is_in, alias_without_pushdown
from scrubline.layout import (
    COMPARABLE_FIELDS,
    FIELD_BY_NAME,
    JSON_FIELDS,
    NORMALISED_TYPES,
    field_names,
)
from scrubline.operators.criteria import RULE_COLUMNS, distinct_rules
from scrubline.operators.events import entity_rows
from scrubline.operators.lookup import Lookup


def find_unmatchable_criteria(criteria: DataFrame) -> DataFrame:
    """Return the valid criteria that can never match, each with the first applicable ``reason``."""
    non_canonical_cases = " ".join(
        f"""WHEN {is_in("field_name", field_names(field_type))}
            AND NOT {fields.is_canonical_text(field_type, "match_value")} THEN 'not_canonical'"""
        for field_type in NORMALISED_TYPES
    )
    reason = f"""
        CASE
            WHEN NOT {is_in("field_name", FIELD_BY_NAME)} THEN 'unknown_field'
            WHEN kind = 'pojo' AND NOT {is_in("field_name", COMPARABLE_FIELDS)}
                OR kind = 'json' AND NOT {is_in("field_name", JSON_FIELDS)} THEN 'wrong_field_type'
            WHEN kind = 'json' THEN IF({paths.is_definite("json_path")}, NULL, 'indefinite_path')
            WHEN match_value = '' THEN 'empty_value'
            {non_canonical_cases}
        END"""
    return criteria.selectExpr("*", alias_without_pushdown(reason, "reason")).filter(
        "reason IS NOT NULL"
    )


def _generalize_rules(df: DataFrame) -> DataFrame:
    """Explode each rule into the rules that would cover it: at most eight, including itself."""
    broader = f"IF(kind = 'json', {schema_keys.covering_criteria('own_schema')}, array(own_schema))"
    renamed = df.withColumnRenamed("schema_criterion", "own_schema")
    return renamed.selectExpr("*", f"explode({broader}) AS schema_criterion")


def find_covering_criteria(criteria: DataFrame) -> DataFrame:
    """Map each ``criterion_id`` to ``covered_by``, the smallest non-redundant ID that covers it.

    A criterion is redundant if another has a broader schema criterion for the same target and
    value, or if it duplicates one with a smaller ID. A non-redundant criterion maps to itself.
    Covering rules are looked up by key, avoiding pairwise comparison of criteria with equal values.
    """
    min_id = F.min("criterion_id").alias("covered_by")
    rules = Lookup(distinct_rules(criteria, min_id), RULE_COLUMNS)
    strictly_broader = _generalize_rules(rules.rows).filter(
        "schema_criterion <> own_schema"
    )
    redundant = rules.join(strictly_broader, "left_semi").select("covered_by")
    non_redundant = Lookup(
        rules.rows.join(redundant, "covered_by", "left_anti"), RULE_COLUMNS
    )
    covering = non_redundant.join(
        _generalize_rules(criteria.select("criterion_id", *RULE_COLUMNS))
    )
    return covering.groupBy("criterion_id").agg(F.min("covered_by").alias("covered_by"))


def _json_targets(criteria: DataFrame, *columns: str) -> DataFrame:
    family = f"{schema_keys.schema_family('schema_criterion')} AS family"
    return criteria.filter("kind = 'json'").selectExpr(*columns, family).distinct()


def _keyed_entities(lines: DataFrame) -> DataFrame:
    entities = entity_rows(lines).filter("schema_key IS NOT NULL")
    return entities.selectExpr(
        "*", f"{schema_keys.schema_family('schema_key')} AS family"
    )


def version_coverage(lines: DataFrame, criteria: DataFrame) -> DataFrame:
    """For each schema criterion, report which archived schema keys in its family it accepts."""
    schema_counts = _keyed_entities(lines).groupBy("family", "schema_key").count()
    pairs = Lookup(schema_counts, ["family"]).join(
        _json_targets(criteria, "schema_criterion")
    )
    accepted = schema_keys.accepts_version("schema_criterion", "schema_key")
    return pairs.selectExpr(
        "schema_criterion",
        "schema_key",
        f"{accepted} AS accepted",
        "count AS entity_count",
    )


def resolve_paths(lines: DataFrame, criteria: DataFrame) -> DataFrame:
    """For each JSON target, count the node types its path resolves to in the entities it accepts.

    A path is evaluated once per entity, however many schema criteria in the family share it.
    """
    target_cols = ["field_name", "schema_criterion", "json_path"]
    path_expr = f"IF({paths.is_payload_path('json_path')}, json_path, NULL)"
    keys = ["field_name", "family", "json_path"]
    targets = Lookup(
        _json_targets(criteria, *target_cols),
        keys,
        [paths.most_frequent_paths(path_expr)],
    )
    family_paths = targets.rows.selectExpr(*keys, f"{path_expr} AS followed").distinct()
    nested_node = paths.node_at("entity", "followed", *targets.summary)
    node = f"IF(json_path = '$', {documents.payload('entity')}, {nested_node})"
    node_counts = (
        _keyed_entities(lines)
        .join(targets.hinted(family_paths), ["field_name", "family"])
        .selectExpr(*keys, "schema_key", alias_without_pushdown(node, "node"))
        .selectExpr(
            "*", alias_without_pushdown(documents.node_kind("node"), "node_kind")
        )
        .selectExpr("*", "IF(node_kind = 'string', CAST(node AS STRING), NULL) AS text")
        .groupBy(*keys, "schema_key", "node_kind", "text")
        .count()
    )
    return (
        targets.join(node_counts)
        .filter(schema_keys.accepts_version("schema_criterion", "schema_key"))
        .groupBy(*target_cols, "node_kind")
        .agg(
            F.sum("count").alias("entity_count"),
            countDistinct("text").alias("distinct_strings"),
        )
    )
