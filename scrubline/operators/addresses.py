"""Search text for the email addresses in criteria, in plain or URL-encoded form."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scrubline.functions.sql import any_of, let, literal
from scrubline.functions.text import percent_encode
from scrubline.operators.substrings import find_needles

_AT = "@"
_ENCODED_AT = "%40"


def _contains_any(text: str, *substrings: str) -> str:
    return let(
        "haystack",
        text,
        any_of(f"contains(haystack, {literal(substring)})" for substring in substrings),
    )


def may_contain_address(text: str) -> str:
    """Build a SQL predicate that checks ``text`` for a plain or URL-encoded ``@``."""
    return _contains_any(text, _AT, _ENCODED_AT)


def may_contain_escaped_address(text: str) -> str:
    """Like :func:`may_contain_address`, for text whose JSON escapes are not decoded yet."""
    return _contains_any(text, _AT, _ENCODED_AT, "\\u")


def find_addresses(texts: DataFrame, criteria: DataFrame) -> DataFrame:
    """Return one row per occurrence in ``text`` of a criterion ``match_value`` containing ``@``.

    Each row has the other columns of ``texts``, the ``match_value``, and ``is_encoded``, which is
    true if the occurrence is URL-encoded.
    """
    addresses = criteria.select("match_value").filter(col("match_value").contains(_AT))
    encodings = f"stack(2, '{_AT}', match_value, '{_ENCODED_AT}', {percent_encode('match_value')})"
    needles = addresses.distinct().selectExpr(
        "match_value", f"{encodings} AS (anchor, needle)"
    )
    matches = find_needles(texts, needles, [_AT, _ENCODED_AT])
    return matches.withColumn("is_encoded", col("anchor") == _ENCODED_AT).drop(
        "anchor", "needle"
    )
