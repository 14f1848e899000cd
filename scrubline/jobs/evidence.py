"""Event exports and receipts for data subjects who requested erasure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count

from scrubline.operators.criteria import (
    RULE_COLUMNS,
    count_by_validity,
    distinct_rules,
    valid_criteria,
    with_rule_id,
)
from scrubline.operators.lookup import Lookup
from scrubline.operators.ordering import with_row_number
from scrubline.operators.reach import count_reached_items
from scrubline.operators.requests import get_latest_changes, get_verified_requests
from scrubline.operators.rule_index import RuleIndex
from scrubline.sources.scratch import checkpoint, scratch_scope, materialize

_EXPORT_SCHEMA = (
    "request_id bigint, event_no bigint, raw_line string, copies bigint, bucket int"
)
_MEASURES = ("erased_lines", "erased_events", "shared_lines")
_EXPORT_BUCKETS = 16


def _bucket_expr(request_id: str) -> str:
    return f"int(pmod(xxhash64({request_id}), {_EXPORT_BUCKETS}))"


def _filings(criteria: DataFrame) -> DataFrame:
    """Return the distinct rules for each request."""
    request_rules = criteria.filter("request_id IS NOT NULL").select(
        "request_id", *RULE_COLUMNS
    )
    return checkpoint(with_rule_id(request_rules.distinct()))


def export_events(
    lines: DataFrame, criteria: DataFrame, changes: DataFrame, folder: str
) -> None:
    """Write the distinct lines matching each verified request, numbered chronologically.

    The output is hash-partitioned and sorted by request ID, for lookups by :func:`read_export`.
    """
    with scratch_scope(lines.sparkSession):
        numbered_events = _number_events(lines, criteria, changes)
        sorted_events = numbered_events.sortWithinPartitions(
            "bucket", "request_id", "event_no"
        )
        sorted_events.drop("collector_tstamp").write.partitionBy("bucket").parquet(
            folder
        )


def _number_events(
    lines: DataFrame, criteria: DataFrame, changes: DataFrame
) -> DataFrame:
    verified_lookup = Lookup(
        get_verified_requests(changes).select("request_id"), ["request_id"]
    )
    request_rules = _filings(verified_lookup.join(criteria, "left_semi"))
    line_cols = ["raw_line", "collector_tstamp"]
    # Duplicate lines produce identical matches, so the count for any one match is the copy count.
    matches = (
        RuleIndex(request_rules.drop("request_id").distinct())
        .hits(lines, *line_cols)
        .groupBy("rule_id", "entity_index", *line_cols)
        .agg(count("*").alias("copies"))
    )
    request_lookup = Lookup(request_rules.select("rule_id", "request_id"), ["rule_id"])
    events = (
        request_lookup.join(matches)
        .select("request_id", *line_cols, "copies")
        .distinct()
    )
    return with_row_number(
        events.selectExpr("*", f"{_bucket_expr('request_id')} AS bucket"),
        "event_no",
        group=["bucket", "request_id"],
        order=[asc_nulls_last("collector_tstamp"), "raw_line"],
    )


def read_export(
    spark: SparkSession, folder: str, request_id: int | None = None
) -> DataFrame:
    """Read the full export, or one request's rows with the scan pruned to its bucket."""
    export = spark.read.schema(_EXPORT_SCHEMA).parquet(folder)
    if request_id is not None:
        id_expr = f"bigint({request_id:d})"
        export = export.filter(
            f"bucket = {_bucket_expr(id_expr)} AND request_id = {id_expr}"
        )
    return export.drop("bucket")


def _count_erased_per_request(lines: DataFrame, criteria: DataFrame) -> DataFrame:
    request_rules = _filings(criteria)
    rules = distinct_rules(
        request_rules,
        F.min("request_id").alias("low_request"),
        F.max("request_id").alias("high_request"),
    )
    window = "OVER (PARTITION BY line_id)"
    matches = checkpoint(
        RuleIndex(with_rule_id(rules))
        .hits(lines, "line_id", "event_id", "collector_tstamp")
        .selectExpr(
            "rule_id",
            "collector_tstamp",
            "string(line_id) AS erased_lines",
            "event_id AS erased_events",
            f"""IF(min(low_request) {window} < max(high_request) {window}, string(line_id), NULL)
                AS shared_lines""",
        )
    )
    request_rules = request_rules.select("request_id", "rule_id")
    items = matches.unpivot("rule_id", list(_MEASURES), "measure", "item").dropna()
    counts = (
        count_reached_items(request_rules, items)
        .groupBy("request_id")
        .pivot("measure", list(_MEASURES))
    )
    max_timestamp = F.max("collector_tstamp").alias("collector_tstamp")
    last_event_times = (
        Lookup(matches.groupBy("rule_id").agg(max_timestamp), ["rule_id"])
        .join(request_rules)
        .groupBy("request_id")
        .agg(max_timestamp.alias("last_event_at"))
    )
    return counts.sum("reached").join(last_event_times, "request_id")


def write_receipts(
    lines: DataFrame, criterion_lines: DataFrame, changes: DataFrame, folder: str
) -> DataFrame:
    """Write and return a receipt for every known request, with counts and timestamps but no PII."""
    requests = get_latest_changes(changes).select(
        "request_id", "request_status", "opened_at"
    )
    criteria_counts = count_by_validity(
        criterion_lines.filter("request_id IS NOT NULL"), "request_id"
    )
    erased_counts = _count_erased_per_request(lines, valid_criteria(criterion_lines))
    receipts = requests.join(
        criteria_counts.join(erased_counts, "request_id", "left"), "request_id", "full"
    )
    return materialize(receipts.fillna(0), folder)
