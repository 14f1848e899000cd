"""Audits that detect personal data left in the archive after its subjects' erasure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    count,
    countDistinct,
    explode,
    expr,
    isnull,
    split,
    when,
)

from scrubline.functions import fields, paths, schema_keys
from scrubline.functions.sightings import OccurrenceSearch
from scrubline.functions.sql import is_in
from scrubline.functions.text import normalise_text
from scrubline.layout import (
    FIELD_BY_NAME,
    JSON_FIELDS,
    STRING_FIELDS,
    get_fields_by_name,
)
from scrubline.operators.addresses import (
    find_addresses,
    may_contain_escaped_address,
    may_contain_address,
)
from scrubline.operators.criteria import (
    RULE_COLUMNS,
    criterion_line,
    distinct_rules,
    with_rule_id,
)
from scrubline.operators.events import search_events, well_formed_events
from scrubline.operators.lookup import Lookup
from scrubline.operators.matching import Matcher
from scrubline.operators.rule_index import RuleIndex
from scrubline.sources.scratch import checkpoint

# Shorter values, such as "plus" or "4096", produce too many false positives.
_IS_IDENTIFIER = "length(match_value) >= 8"

_TEXT_FIELDS = (*STRING_FIELDS, *JSON_FIELDS)


def _build_identifier_lookup(criteria: DataFrame) -> Lookup:
    identifiers = criteria.filter(_IS_IDENTIFIER)
    min_ids = identifiers.groupBy("match_value").agg(
        F.min("criterion_id").alias("criterion_id")
    )
    return Lookup(min_ids, ["match_value"])


def find_in_malformed_lines(lines: DataFrame, criteria: DataFrame) -> DataFrame:
    """Find criterion values in malformed lines by splitting on tabs and double quotes."""
    identifier_lookup = _build_identifier_lookup(criteria)
    tokens = lines.filter(f"NOT {fields.is_well_formed('raw_line')}").select(
        "line_id", explode(split("raw_line", '[\t"]')).alias("match_value")
    )
    return (
        identifier_lookup.join(tokens)
        .groupBy("line_id", "match_value")
        .agg(
            count("*").cast("int").alias("occurrences"),
            F.min("criterion_id").alias("criterion_id"),
        )
    )


def _find_residual_occurrences(
    lines: DataFrame, criteria: DataFrame, value_filter: str
) -> DataFrame:
    """Find criterion values that satisfy ``value_filter`` in the strings of retained lines.

    The value found is returned as ``match_value``. A single search across all fields both locates
    the values and determines which lines the criteria match.
    """
    index = RuleIndex(distinct_rules(criteria), also_sought=value_filter)
    search_fields = get_fields_by_name(
        [*_TEXT_FIELDS, *(field.name for field in index.fields)]
    )
    occurrences = checkpoint(index.sightings(lines, search_fields, "line_id"))
    texts = occurrences.filter(is_in("field_name", _TEXT_FIELDS))
    value_lookup = Lookup(
        index.rules.select("match_value").filter(value_filter), ["match_value"]
    )
    findings = value_lookup.join(
        texts.withColumnRenamed("found_text", "match_value"), "left_semi"
    )
    return findings.join(
        index.meet(occurrences).filter("is_hit").select("line_id"),
        "line_id",
        "left_anti",
    )


def find_residual_identifiers(lines: DataFrame, criteria: DataFrame) -> DataFrame:
    """Find criterion values that equal a string field or JSON string leaf in a retained line."""
    return (
        _find_residual_occurrences(lines, criteria, _IS_IDENTIFIER)
        .groupBy("line_id", "field_name", "leaf_path", "match_value")
        .agg(count("*").cast("int").alias("occurrences"))
    )


def propose_closing_criteria(lines: DataFrame, criteria: DataFrame) -> DataFrame:
    """Propose rules to erase residual identifiers, with the number of lines each would remove.

    Every finding is reported. Payload rules cover all versions of their schema. If no rule can
    target a location, ``criterion_line`` is null and ``obstacle`` is ``no_schema_key`` or
    ``quote_in_member_name``. ``is_short`` flags values that may be false positives.
    """
    is_plain = "steps = ''"
    wildcard_schema = f"concat({schema_keys.schema_family(schema_keys.valid_key_or_null('schema_key'))}, '/*-*-*')"
    unsupported_reason = f"""
        CASE
            WHEN kind = 'pojo' THEN NULL
            WHEN schema_criterion IS NULL THEN 'no_schema_key'
            WHEN NOT {paths.is_definite("json_path")} THEN 'quote_in_member_name'
        END AS obstacle"""
    return (
        _find_residual_occurrences(lines, criteria, "true")
        .selectExpr(
            "*",
            f"IF({is_plain}, 'pojo', 'json') AS kind",
            f"IF({is_plain}, '', {wildcard_schema}) AS schema_criterion",
            f"IF({is_plain}, '', concat('$', steps)) AS json_path",
        )
        .groupBy(*RULE_COLUMNS)
        .agg(countDistinct("line_id").alias("line_count"))
        .selectExpr("*", f"NOT {_IS_IDENTIFIER} AS is_short", unsupported_reason)
        .withColumn("criterion_line", when(isnull("obstacle"), criterion_line()))
    )


def find_embedded_addresses(lines: DataFrame, criteria: DataFrame) -> DataFrame:
    """Find criterion values containing ``@`` embedded in longer strings of retained lines.

    URL-encoded occurrences are included.
    """
    index = RuleIndex(distinct_rules(criteria))
    search = OccurrenceSearch(
        get_fields_by_name(_TEXT_FIELDS), may_contain_address, may_contain_address
    )
    texts = search_events(
        lines.filter(may_contain_escaped_address("raw_line")), search, "line_id"
    ).selectExpr(
        "line_id",
        "field_name",
        "found_text AS text",
        "octet_length(found_text) AS text_bytes",
    )
    findings = Lookup(
        find_addresses(texts, index.rules)
        .filter("text_bytes > octet_length(match_value)")
        .groupBy("line_id", "field_name", "match_value")
        .agg(bool_and("is_encoded").alias("only_encoded")),
        ["line_id"],
    )
    erased_line_ids = index.hits(findings.candidates(lines), "line_id").select(
        "line_id"
    )
    return findings.rows.join(erased_line_ids, "line_id", "left_anti")


def _filter_to_retained_lines(findings: DataFrame, hit_condition: str) -> DataFrame:
    """Keep findings only from lines where no finding satisfies ``hit_condition``."""
    flagged = findings.selectExpr(
        "*", f"bool_or({hit_condition}) OVER (PARTITION BY line_id) AS matched"
    )
    return flagged.filter("NOT matched")


def find_near_misses(lines: DataFrame, criteria: DataFrame) -> DataFrame:
    """Find retained lines that match a criterion after normalising case, padding and Unicode form.

    Every exact match is also a normalised match, so a single pass finds both the near misses and
    the erased lines.
    """
    hits = RuleIndex(with_rule_id(distinct_rules(criteria)), normalise_text).hits(
        lines, "line_id"
    )
    near_misses = (
        _filter_to_retained_lines(hits, "found_text = match_value")
        .groupBy("line_id", "rule_id")
        .agg(F.min("found_text").alias("found_text"))
    )
    criteria_lookup = Lookup(
        with_rule_id(criteria).select("rule_id", "criterion_id"), ["rule_id"]
    )
    return criteria_lookup.join(near_misses).select(
        "criterion_id", "line_id", "found_text"
    )


def find_schema_misses(lines: DataFrame, criteria: DataFrame) -> DataFrame:
    """Count retained lines matching on value and path but not schema, per criterion and schema key."""
    index = RuleIndex(with_rule_id(distinct_rules(criteria)))
    candidates = index.meet(index.sightings(lines, index.fields, "line_id"))
    schema_key = expr(
        f"coalesce({schema_keys.valid_key_or_null('schema_key')}, '') AS schema_key"
    )
    misses = (
        _filter_to_retained_lines(candidates, "is_hit")
        .groupBy("rule_id", schema_key)
        .agg(
            countDistinct("line_id").alias("line_count"),
            F.min("line_id").alias("first_line_id"),
        )
    )
    reason = f"""
        CASE {schema_keys.schema_family("schema_key")}
            WHEN '' THEN 'unreadable_key'
            WHEN {schema_keys.schema_family("schema_criterion")} THEN 'other_version'
            ELSE 'other_schema'
        END AS reason"""
    criterion_misses = Lookup(misses, ["rule_id"]).join(with_rule_id(criteria))
    return criterion_misses.selectExpr(
        "criterion_id", "schema_key", reason, "line_count", "first_line_id"
    )


def _find_retained_sharing_key(
    lines: DataFrame, criteria: DataFrame, join_key: str
) -> DataFrame:
    """Return retained events that share ``join_key`` with matching events, with match statistics.

    Other lines are neither parsed nor shuffled for the join.
    """
    matching = Lookup(
        Matcher(criteria).matching(lines, join_key, "collector_tstamp"), ["line_id"]
    )
    erased_by_key = matching.rows.filter(f"{join_key} IS NOT NULL").groupBy(join_key)
    erased_by_key = Lookup(
        erased_by_key.agg(
            count("*").alias("matching_lines"),
            F.min("collector_tstamp").alias("first_match_at"),
            F.max("collector_tstamp").alias("last_match_at"),
        ),
        [join_key],
    )
    keyed_lines = lines.selectExpr(
        "*",
        f"{fields.extract_field('raw_line', FIELD_BY_NAME[join_key])} AS {join_key}",
    )
    events = well_formed_events(
        erased_by_key.candidates(keyed_lines), "line_id", join_key, "collector_tstamp"
    )
    return erased_by_key.join(matching.join(events, "left_anti"))


def find_partly_erased_events(lines: DataFrame, criteria: DataFrame) -> DataFrame:
    """Find event IDs that appear in both erased and retained lines."""
    return (
        _find_retained_sharing_key(lines, criteria, "event_id")
        .groupBy("event_id", "matching_lines")
        .agg(
            count("*").alias("retained_lines"),
            F.min("line_id").alias("first_retained_line_id"),
        )
    )


def find_partly_erased_sessions(lines: DataFrame, criteria: DataFrame) -> DataFrame:
    """Find partially erased sessions, counting retained lines before and after the erased range."""
    return (
        _find_retained_sharing_key(lines, criteria, "domain_sessionid")
        .groupBy("domain_sessionid", "matching_lines")
        .agg(
            count("*").alias("retained_lines"),
            F.min("first_match_at").alias("first_match_at"),
            F.max("last_match_at").alias("last_match_at"),
            expr("count_if(collector_tstamp < first_match_at) AS retained_before"),
            expr("count_if(collector_tstamp > last_match_at) AS retained_after"),
        )
    )
