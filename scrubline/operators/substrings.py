"""Multi-pattern substring search using equi-joins, for search strings (needles) with an anchor.

For example, the ``@`` of an email address must align with an ``@`` in the text. The few characters
before each anchor in the text determine the possible needle lengths at that position; only
substrings of those lengths are extracted and looked up. Similar needles share their lengths, so the
work per anchor does not grow with the number of needles.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from scrubline.functions.sql import literal
from scrubline.operators.lookup import Lookup

_PREFIX_LENGTH = 8


def _extract_after_anchors(
    text: str, anchors: Sequence[str], patterns: Sequence[str], length: int
) -> str:
    """Return SQL extracting up to ``length`` characters after each of a row's anchor matches."""
    cases = (
        f"WHEN {literal(anchor)} THEN regexp_extract_all("
        f"{text}, {literal(f'(?s){re.escape(pattern)}(?=(.{{0,{length}}}))')}, 1)"
        for anchor, pattern in zip(anchors, patterns)
    )
    return f"CASE anchor {' '.join(cases)} END"


def find_needles(
    texts: DataFrame, needles: DataFrame, anchors: Sequence[str]
) -> DataFrame:
    """Return one row per occurrence of a ``needle`` in a ``text``, with the other columns of both.

    Each needle must contain its ``anchor``, which is one of ``anchors``; an anchor must not be
    able to overlap itself.
    """
    extra_cols = [name for name in texts.columns if name != "text"]
    lookup = Lookup(needles, ["anchor", "needle"])
    layouts = lookup.rows.selectExpr(
        "*", "substring_index(needle, anchor, 1) AS head"
    ).selectExpr(
        "anchor",
        f"right(head, {_PREFIX_LENGTH}) AS lead",
        "length(head) AS head_length",
        "length(needle) - length(head) - length(anchor) AS tail_length",
    )
    length_metrics = [
        "collect_set(length(lead))",
        "max(head_length)",
        "max(tail_length)",
    ]
    layouts = Lookup(layouts.distinct(), ["anchor", "lead"], length_metrics)
    prefix_lengths, max_head_length, max_tail_length = layouts.summary

    reversed_anchors = [anchor[::-1] for anchor in anchors]
    before = _extract_after_anchors(
        "reverse(text)", anchors, reversed_anchors, max_head_length or 0
    )
    after = _extract_after_anchors("text", anchors, anchors, max_tail_length or 0)
    prefixes = ", ".join(f"right(before, {length})" for length in prefix_lengths or [0])
    anchor_contexts = (
        texts.selectExpr(
            "*", f"explode(array({', '.join(map(literal, anchors))})) AS anchor"
        )
        .filter("contains(text, anchor)")
        .selectExpr(
            *extra_cols,
            "anchor",
            f"inline(arrays_zip(reverse({before}), {after})) AS (b, a)",
        )
        .selectExpr(*extra_cols, "anchor", "reverse(b) AS before", "a AS after")
        .selectExpr("*", f"explode(array_distinct(array({prefixes}))) AS lead")
    )
    candidates = (
        layouts.join(anchor_contexts)
        .filter("head_length <= length(before) AND tail_length <= length(after)")
        .selectExpr(
            *extra_cols,
            "anchor",
            "concat(right(before, head_length), anchor, left(after, tail_length)) AS needle",
        )
    )
    return lookup.join(candidates)
