"""Erasure impact analysis by criteria list, criterion, file and day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    count_if,
    expr,
    lit,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

from scrubline.functions import documents
from scrubline.functions.times import utc_date
from scrubline.operators.criteria import (
    RULE_COLUMNS,
    count_by_validity,
    distinct_rules,
    valid_criteria,
    with_rule_id,
)
from scrubline.operators.lookup import Lookup
from scrubline.operators.matching import Matcher
from scrubline.operators.rule_index import RuleIndex


def _count_per_list(lines: DataFrame, raw_criteria: DataFrame) -> DataFrame:
    """Count the criteria and ``matching_lines`` of every list in a single pass over the lines."""
    criteria_counts = count_by_validity(raw_criteria, "list_name")
    rules = valid_criteria(raw_criteria).select("list_name", *RULE_COLUMNS).distinct()
    hits = RuleIndex(rules).hits(lines, "line_id")
    match_counts = hits.groupBy("list_name").agg(
        countDistinct("line_id").alias("matching_lines")
    )
    return criteria_counts.join(match_counts, "list_name", "left").fillna(0)


def dry_run_lists(
    lines: DataFrame, raw_criteria: DataFrame, maximum: float
) -> DataFrame:
    """Report counts and whether the job would run, for each ``list_name`` of unparsed criteria."""
    total = lines.count()
    proportion = try_divide("matching_lines", lit(total))
    is_below_limit = proportion.isNull() | (proportion < maximum)
    return _count_per_list(lines, raw_criteria).withColumns(
        {
            "non_matching_lines": total - col("matching_lines"),
            "proportion": proportion,
            "would_run": (col("invalid_criteria") == 0) & is_below_limit,
        }
    )


def estimate_lists(
    lines: DataFrame, raw_criteria: DataFrame, fraction: float
) -> DataFrame:
    """Estimate the matching proportion per ``list_name`` from one random sample of the lines.

    Sampling uses a hash of ``line_id``, so it is independent of partitioning and task retries.
    Only sampled lines are parsed.
    """
    uniform_hash = shiftrightunsigned(xxhash64("line_id"), 11) / 2**53
    in_sample = uniform_hash < fraction
    total, sample_size = lines.agg(count("*"), count_if(in_sample)).collect()[0]
    return _count_per_list(lines.filter(in_sample), raw_criteria).selectExpr(
        "list_name",
        f"{total}L AS total_lines",
        f"{sample_size}L AS sampled_lines",
        f"try_divide(matching_lines, {sample_size}) AS estimate",
    )


def impact_by_schema(lines: DataFrame, criteria: DataFrame) -> DataFrame:
    """Count the criteria and the distinct lines they match for each ``declared_schema``."""
    document = documents.parse_document("raw_line")
    schema_expr = (
        f"try_variant_get({document}, '$.schema', 'string') AS declared_schema"
    )
    rules = criteria.selectExpr(*RULE_COLUMNS, schema_expr).groupBy(
        *RULE_COLUMNS, "declared_schema"
    )
    index = RuleIndex(rules.count())
    criteria_counts = index.rules.groupBy("declared_schema").agg(
        F.sum("count").alias("criteria_count")
    )
    hits = index.hits(lines, "line_id").groupBy("declared_schema")
    hit_counts = hits.agg(countDistinct("line_id").alias("hit_lines"))
    return criteria_counts.join(hit_counts, "declared_schema", "left").fillna(0)


def _join_to_criteria(
    rule_stats: DataFrame, criteria: DataFrame, how: str
) -> DataFrame:
    """Join per-rule statistics back to every criterion that defines the rule."""
    criterion_ids = with_rule_id(criteria).select("rule_id", "criterion_id")
    return Lookup(rule_stats, ["rule_id"]).join(criterion_ids, how).drop("rule_id")


def count_hits(lines: DataFrame, criteria: DataFrame) -> DataFrame:
    """Report matched lines, exclusively matched lines, run count and time range per criterion."""
    rules = with_rule_id(distinct_rules(criteria, count("*").alias("filings")))
    line_columns = ("line_id", "run_id", "collector_tstamp")
    rule_stats = (
        RuleIndex(rules)
        .hits(lines, *line_columns)
        .select(*line_columns, "rule_id", "filings")
        .repartition("line_id")
        .distinct()
        .selectExpr("*", "sum(filings) OVER (PARTITION BY line_id) = 1 AS is_sole")
        .groupBy("rule_id")
        .agg(
            count("*").alias("hit_lines"),
            count_if("is_sole").alias("sole_lines"),
            countDistinct("run_id").alias("run_count"),
            F.min("collector_tstamp").alias("first_seen"),
            F.max("collector_tstamp").alias("last_seen"),
        )
    )
    return _join_to_criteria(rule_stats, criteria, "left").fillna(0)


def find_collateral(lines: DataFrame, criteria: DataFrame) -> DataFrame:
    """Find criteria that match lines from multiple user IDs, with a breakdown of those lines."""
    user_counts = (
        RuleIndex(with_rule_id(distinct_rules(criteria)))
        .hits(lines, "line_id", "user_id")
        .groupBy("rule_id", "user_id")
        .agg(countDistinct("line_id").alias("lines"))
    )
    user_filter = "FILTER (WHERE user_id IS NOT NULL)"
    rule_stats = user_counts.groupBy("rule_id").agg(
        F.sum("lines").alias("hit_lines"),
        count("user_id").alias("user_ids"),
        expr(f"min_by(user_id, struct(-lines, user_id)) {user_filter} AS top_user_id"),
        expr(
            f"sum(lines) {user_filter} - max(lines) {user_filter} AS other_user_lines"
        ),
        expr("sum(IF(user_id IS NULL, lines, 0)) AS anonymous_lines"),
    )
    return _join_to_criteria(rule_stats.filter("user_ids >= 2"), criteria, "inner")


def impact_by_file(lines: DataFrame, criteria: DataFrame) -> DataFrame:
    """Count the lines and bytes that would be erased per ``run_id`` and ``file_name``."""
    lines_with_size = lines.selectExpr("*", "octet_length(raw_line) AS line_bytes")
    return (
        Matcher(criteria)
        .judge(lines_with_size, "run_id", "file_name", "line_bytes")
        .groupBy("run_id", "file_name")
        .agg(
            count("*").alias("line_count"),
            expr("count_if(NOT well_formed) AS malformed_lines"),
            count_if("matched").alias("matching_lines"),
            expr("sum(IF(matched, line_bytes, 0)) AS matching_bytes"),
        )
        .selectExpr(
            "*",
            "matching_lines / line_count AS proportion",
            "matching_lines > 0 AS needs_rewrite",
        )
    )


def impact_by_day(lines: DataFrame, criteria: DataFrame) -> DataFrame:
    """Aggregate the events, visitors and revenue that would be erased per UTC day and app.

    ``erased_revenue`` is null if an amount or the sum overflows ``DECIMAL(38, 2)``.
    """

    def sum_or_null(amount: str) -> Column:
        return expr(f"IF(count({amount}) = count(*), try_sum({amount}), NULL)")

    revenue = "try_cast(IF(matched, coalesce(tr_total, 0), 0) AS DECIMAL(38, 2))"
    event_day = expr(utc_date("collector_tstamp")).alias("event_day")
    visitor_stats = (
        Matcher(criteria)
        .judge(lines, "collector_tstamp", "app_id", "domain_userid", "tr_total")
        .filter("well_formed")
        .groupBy(event_day, "app_id", "domain_userid")
        .agg(
            count("*").alias("lines"),
            count_if("matched").alias("erased"),
            sum_or_null(revenue).alias("revenue"),
        )
    )
    return visitor_stats.groupBy("event_day", "app_id").agg(
        F.sum("lines").alias("line_count"),
        F.sum("erased").alias("erased_lines"),
        count("domain_userid").alias("visitors"),
        expr("count_if(domain_userid IS NOT NULL AND erased = lines) AS visitors_lost"),
        sum_or_null("revenue").alias("erased_revenue"),
    )


def diff_lists(
    lines: DataFrame, old_criteria: DataFrame, new_criteria: DataFrame
) -> DataFrame:
    """Return lines matched by exactly one of two lists, with the lowest matching criterion ID."""
    all_criteria = old_criteria.selectExpr(
        *RULE_COLUMNS, "criterion_id AS old_id"
    ).unionByName(
        new_criteria.selectExpr(*RULE_COLUMNS, "criterion_id AS new_id"),
        allowMissingColumns=True,
    )
    min_ids = [F.min(name).alias(name) for name in ("old_id", "new_id")]
    return (
        RuleIndex(distinct_rules(all_criteria, *min_ids))
        .hits(lines, "line_id")
        .groupBy("line_id")
        .agg(*min_ids)
        .filter("old_id IS NULL OR new_id IS NULL")
        .selectExpr(
            "line_id",
            "IF(old_id IS NULL, 'newly_matched', 'released') AS verdict_change",
            "coalesce(old_id, new_id) AS criterion_id",
        )
    )
