"""Predict which payload paths contain personal data from the format and usage of their values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, count, expr

from scrubline.functions import documents, schema_keys
from scrubline.functions.sql import full_match, literal
from scrubline.layout import IDENTIFIER_FIELDS
from scrubline.models.scoring import with_score
from scrubline.operators.events import entity_rows

PATH_COLUMNS = ("schema_vendor", "entity_name", "leaf_path")

# Value formats; the first matching pattern is used. The model learns how to weight each one.
_VALUE_PATTERNS = {
    "uuid": r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    "digest": r"[0-9a-f]{32,}",
    "phone": r"\+[0-9 ]{7,}",
    "digits": r"[0-9]{6,}",
    "network_address": r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}|[0-9a-f]*+:[0-9a-f]*+:[0-9a-f:]++",
    "hex": r"[0-9a-f]+",
    "code": r"[a-z]++-?[0-9a-f]{6,}",
    "word": r"\p{L}+",
    "proper_name": r"\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++)++",
    "street": r"[0-9]++ \p{L}.*",
    "mail": r"[^@ ]++@[^@ ]++",
}

# Keywords in a JSON key that suggest personal data.
_PII_KEYWORDS = (
    "mail|phone|mobile|user|login|owner|member|recipient|contact|street|name"
)

_PAGE_FIELDS = ("page_title", "page_urlpath")


def _value_counts(lines: DataFrame) -> DataFrame:
    """Count occurrences per path and value, and matches with the event's identifier or page fields.

    Also flag values that occur for only one visitor.
    """
    leaves = (
        entity_rows(lines, *IDENTIFIER_FIELDS, *_PAGE_FIELDS)
        .filter("schema_key IS NOT NULL")
        .selectExpr("*", *schema_keys.parts("schema_key")[:2])
        .selectExpr("*", f"{documents.extract_leaves('entity')} AS leaves")
        .selectExpr("*", "inline_outer(leaves)")
        .filter("leaf_path IS NOT NULL")
    )
    matches_page = " OR ".join(
        f"startswith({name}, leaf_text)" for name in _PAGE_FIELDS
    )
    visitor_hash = "xxhash64(coalesce(user_id, domain_userid, user_ipaddress))"
    return leaves.groupBy(*PATH_COLUMNS, "leaf_text").agg(
        count("*").alias("leaves"),
        expr(
            f"count_if(leaf_text IN ({', '.join(IDENTIFIER_FIELDS)})) AS as_identifier"
        ),
        expr(f"count_if({matches_page}) AS as_page"),
        expr(f"min({visitor_hash}) = max({visitor_hash}) AS has_one_visitor"),
    )


def _build_path_features(lines: DataFrame) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN {full_match('leaf_text', pattern)} THEN '{name}'"
        for name, pattern in _VALUE_PATTERNS.items()
    )
    distinct_ratio = "count(leaf_text) / sum(leaves)"
    features = {
        "strings": "sum(IF(leaf_text IS NULL, 0, leaves)) / sum(leaves)",
        "variety": distinct_ratio,
        "as_identifier": "sum(as_identifier) / sum(leaves)",
        "as_page": "sum(as_page) / sum(leaves)",
        "repeats_of_one_visitor": "sum(IF(has_one_visitor, leaves - 1, 0)) / (sum(leaves - 1) + 1)",
        "personal_word": f"int(lower(leaf_path) RLIKE {literal(_PII_KEYWORDS)})",
    }
    for name in _VALUE_PATTERNS:
        # Low-cardinality email or IP addresses are the company's own; high-cardinality are personal.
        features[name] = f"sum(IF(shape = '{name}', leaves, 0)) / sum(leaves)"
        features[f"varied_{name}"] = f"{features[name]} * {distinct_ratio}"
    return (
        _value_counts(lines)
        .selectExpr("*", f"CASE {when_clauses} END AS shape")
        .groupBy(*PATH_COLUMNS)
        .agg(*(expr(f"{sql} AS {name}_feature") for name, sql in features.items()))
    )


def score_paths(lines: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Return each payload path in the archive with ``label_use`` and a personal-data ``score``.

    ``labels`` has the path columns and ``is_personal``. A path is excluded from training and
    reserved for evaluation if ``held_out`` is true for any of its labels.
    """
    path_labels = (
        labels.filter("is_personal IS NOT NULL")
        .groupBy(*PATH_COLUMNS)
        .agg(
            bool_or(held_out).alias("held_out"),
            bool_or("is_personal").alias("is_personal"),
        )
        .selectExpr(
            *PATH_COLUMNS,
            "IF(held_out, 'held_out', 'train') AS label_use",
            "IF(held_out, NULL, is_personal) AS label",
        )
    )
    features = _build_path_features(lines)
    examples = features.join(path_labels, list(PATH_COLUMNS), "left")
    examples = examples.fillna({"label_use": "unlabelled"})
    scored = with_score(examples, features.columns[len(PATH_COLUMNS) :])
    return scored.select(*PATH_COLUMNS, "label_use", "score")
