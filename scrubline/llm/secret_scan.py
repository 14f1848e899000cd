"""Detect and redact credentials with a trigram inverted index, using column expressions."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_join,
    ceil,
    col,
    collect_set,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from scrubline.llm import spans
from scrubline.llm.columns import bind_once, text_or_empty, enrich_from_lookup
from scrubline.llm.runtime import materialize_for_session, prepare_session
from scrubline.llm.trigram_queries import (
    MATCH_ALL,
    AllOf,
    Query,
    build_trigram_query,
    collect_trigrams,
)

FINDINGS_TYPE = "array<struct<kind: string, start: int, end: int>>"

_CHUNK_BYTES = 512
_MAX_SUBSTRINGS = 200


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret as leftmost, non-overlapping Java regex matches.

    The pattern must not match the empty string. A match whose capture ``group`` is shorter than
    ``min_length`` characters is discarded, and its span is not searched again.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Publicly documented formats of private keys, access tokens and passwords in URLs.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("forge_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:[^\s/@]{3,128}@"),
)
RULES = BASE_RULES + FORMAT_RULES


def build_trigram_postings(
    docs: DataFrame,
    trigrams: Collection[str] | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Build an inverted index from each ``trigram`` of the lowercased text to its ``document`` key.

    A trigram is three bytes. If ``trigrams`` is given, all other postings are filtered out before
    the shuffle. A full index can be stored and passed to :func:`find_secrets` with any rules.
    """
    # Split into short overlapping chunks to avoid copying a long text once per position.
    chunks = bind_once(
        lower(text_or_empty(text_column)).cast("binary"),
        lambda text: transform(
            sequence(lit(1), greatest(length(text), lit(1)), lit(_CHUNK_BYTES)),
            lambda start: substring(text, start, _CHUNK_BYTES + 2),
        ),
    )
    positions = sequence(lit(1), length("stretch") - 2)
    postings = (
        docs.select(_document_key(id_column, text_column), chunks.alias("stretches"))
        .select("document", explode_outer("stretches").alias("stretch"))
        .filter(length("stretch") >= 3)
        .select("document", "stretch", explode(positions).alias("at"))
        .select(
            substring("stretch", "at", 3).cast("string").alias("trigram"), "document"
        )
    )
    if trigrams is not None:
        postings = postings.filter(col("trigram").isin(sorted(trigrams)))
    return postings.distinct()


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    id_column: str = "doc_id",
    text_column: str = "text",
    index: DataFrame | None = None,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and exclusive ``end`` of every match.

    Each rule's trigram query is evaluated against the index, and its regex runs only on candidate
    documents. A rule with no required trigram runs on all documents. Positions are zero-based code
    point offsets. Findings are sorted by start, then by rule, and may overlap across rules.
    ``index`` is a stored result of :func:`build_trigram_postings` for the same documents.

    Every row is returned, and its findings depend only on its text, even if its id is null or
    duplicated. Null or empty text has no secrets. An existing ``secrets`` column is replaced.
    """
    prepare_session(docs.sparkSession)
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    query_trigrams = sorted(set().union(*map(collect_trigrams, queries)))
    if index is None:
        index = build_trigram_postings(docs, query_trigrams, id_column, text_column)
    doc_trigrams = (
        index.filter(col("trigram").isin(query_trigrams))
        .groupBy("document")
        .agg(collect_set("trigram").alias("held"))
    )
    candidate_flags = [
        lit(query != MATCH_ALL) & _satisfies_query(col("held"), query)
        for query in queries
    ]
    candidates = doc_trigrams.select(
        "document", array(*candidate_flags).cast("array<boolean>").alias("rules")
    )
    candidates = materialize_for_session(
        candidates.filter(array_contains("rules", True))
    )

    def verify_candidate(candidate: Column) -> dict[str, Column]:
        text = text_or_empty(text_column)
        rule_matches = [
            when(
                candidate["rules"][rule_idx] | (query == MATCH_ALL),
                _find_rule_matches(text, rule, rule_idx),
            )
            for rule_idx, (rule, query) in enumerate(zip(rules, queries))
        ]
        sorted_matches = sort_array(flatten(array_compact(array(*rule_matches))))
        findings = transform(
            sorted_matches, lambda m: struct(m["kind"], m["start"], m["end"])
        )
        return {"secrets": (findings if rules else array()).cast(FINDINGS_TYPE)}

    join_keys = {"document": _document_key(id_column, text_column)}
    return enrich_from_lookup(
        docs, join_keys, candidates, verify_candidate, for_few=True
    )


def redacted(text: Column, secrets: Column, placeholder: str = "[REDACTED]") -> Column:
    """Replace each contiguous span of ``text`` covered by ``secrets`` with ``placeholder``."""

    def join_gaps(extract_gap: Callable[[Column], Column]) -> Column:
        gaps = bind_once(
            spans.merge_spans(secrets),
            lambda merged: spans.find_gaps(merged, length(text)),
        )
        return array_join(transform(gaps, extract_gap), placeholder)

    def redact_string(full_text: Column) -> Column:
        return join_gaps(
            lambda gap: full_text.substr(gap["start"] + 1, spans.span_length(gap))
        )

    def redact_char_array(characters: Column) -> Column:
        return join_gaps(
            lambda gap: array_join(spans.slice_by_span(characters, gap), "")
        )

    # Each substring call scans from the start, so with many secrets it is cheaper to split once.
    return (
        when(
            size(secrets) > _MAX_SUBSTRINGS,
            bind_once(split(text, ""), redact_char_array),
        )
        .when(size(secrets) > 0, bind_once(text, redact_string))
        .otherwise(text)
    )


def _document_key(id_column: str, text_column: str) -> Column:
    """Return a row's index key. Hash collisions only add false-positive candidates."""
    return xxhash64(id_column, text_column).alias("document")


def _satisfies_query(trigrams: Column, query: Query) -> Column:
    if isinstance(query, str):
        return array_contains(trigrams, query)
    terms = [_satisfies_query(trigrams, term) for term in query.terms]
    return (
        reduce(and_, terms, lit(True))
        if isinstance(query, AllOf)
        else reduce(or_, terms)
    )


def _find_rule_matches(text: Column, rule: SecretRule, rule_idx: int) -> Column:
    """Return the findings for one rule, or null if its pattern does not match.

    Spark returns the matches and the text between them, but not their positions, so each end offset
    is computed as the cumulative length of the gaps and matches up to that point.
    """

    def locate_matches(parts: Column) -> Column:
        gaps = parts[0]
        matches = parts[1]
        groups = parts[2]
        offset_deltas = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        findings = transform(
            _prefix_sums(offset_deltas, size(matches)),
            lambda end, i: struct(
                (end - length(matches[i])).alias("start"),
                lit(rule_idx).alias("rule"),
                end.alias("end"),
                lit(rule.kind).alias("kind"),
            ),
        )
        return F.filter(findings, lambda _, i: length(groups[i]) >= rule.min_length)

    pattern = lit(rule.pattern)
    parts = array(
        split(text, pattern),
        regexp_extract_all(text, pattern, 0),
        regexp_extract_all(text, pattern, rule.group),
    )
    return when(text.rlike(rule.pattern), bind_once(parts, locate_matches))


def _prefix_sums(values: Column, count: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan, which avoids one array copy per element."""

    def scan_step(sums: Column, stride: Column) -> Column:
        return transform(sums, lambda x, i: x + zeroifnull(get(sums, i - stride)))

    exponents = sequence(lit(0), ceil(log2(count)).cast("int"))
    return aggregate(
        transform(exponents, lambda e: F.pow(2, e).cast("int")), values, scan_step
    )
