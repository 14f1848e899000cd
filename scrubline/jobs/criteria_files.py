"""Jobs that compile criteria, prune them, or generate them from data subject requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from scrubline.functions import schema_keys
from scrubline.functions.sql import literal
from scrubline.operators.criteria import (
    RULE_COLUMNS,
    TARGET_COLUMNS,
    criterion_line,
    distinct_rules,
)
from scrubline.operators.requests import get_verified_requests
from scrubline.plans.criteria_checks import find_covering_criteria
from scrubline.sources.scratch import checkpoint, materialize
from scrubline.sources.text import write_lines

# Maps a request's subject identifiers (array expressions) to their event target (TARGET_COLUMNS).
SUBJECT_TARGETS = {
    "array(subject.user_id)": ("pojo", "user_id", "", ""),
    "subject.cookies": ("pojo", "domain_userid", "", ""),
    "array(subject.email)": (
        "json",
        "contexts",
        "iglu:example.shop/account/jsonschema/*-*-*",
        "$.email",
    ),
}


def compile_value_sets(criteria: DataFrame, folder: str) -> DataFrame:
    """Write the distinct values of each target and return one summary row per target.

    Values are stored one per row because a single target may account for most of the criteria,
    which can number in the millions.
    """
    values = distinct_rules(criteria, count("*").alias("filings"))
    values = materialize(values.sortWithinPartitions(*RULE_COLUMNS), folder)
    target_counts = values.groupBy(*TARGET_COLUMNS).agg(
        F.sum("filings").alias("criteria_count"), count("*").alias("value_count")
    )
    schema_parts = schema_keys.parts("IF(kind = 'json', schema_criterion, NULL)")
    return target_counts.selectExpr(
        *TARGET_COLUMNS, *schema_parts, "criteria_count", "value_count"
    )


def prune_criteria(criteria: DataFrame, folder: str) -> DataFrame:
    """Write all but the duplicate and subsumed criteria, and return those with ``covered_by``."""
    criteria = checkpoint(criteria)
    redundant = checkpoint(
        find_covering_criteria(criteria).filter("covered_by <> criterion_id")
    )
    write_lines(criteria.join(redundant, "criterion_id", "left_anti"), folder)
    return redundant


def write_missing_criteria(
    changes: DataFrame, criteria: DataFrame, folder: str
) -> DataFrame:
    """Write the criteria missing from verified requests and return them with ``request_id``."""
    stack_args = ", ".join(
        ", ".join([values, *map(literal, target)])
        for values, target in SUBJECT_TARGETS.items()
    )
    existing_rules = criteria.select("request_id", *RULE_COLUMNS).distinct()
    missing = checkpoint(
        get_verified_requests(changes, "subject")
        .selectExpr(
            "request_id",
            f"stack({len(SUBJECT_TARGETS)}, {stack_args}) AS (given, {', '.join(TARGET_COLUMNS)})",
        )
        .selectExpr(
            "request_id",
            *TARGET_COLUMNS,
            "explode(array_distinct(given)) AS match_value",
        )
        .filter("match_value <> ''")
        .join(existing_rules, existing_rules.columns, "left_anti")
        .select(
            "request_id",
            "field_name",
            "match_value",
            criterion_line().alias("criterion_line"),
        )
    )
    write_lines(missing.withColumnRenamed("criterion_line", "raw_line"), folder)
    return missing
