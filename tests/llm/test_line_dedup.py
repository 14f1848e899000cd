"""Tests for repeated line window removal against a brute-force reference."""

import random
import re
from collections import Counter

import pytest

from scrubline.llm.line_dedup import remove_repeated_lines
from tests.llm import brute_force
from tests.llm.support import (
    LARGE_DATA_CONF,
    create_docs_df,
    check_passthrough_columns,
    with_clashing_columns,
)
from tests.support import executed_plan, override_conf


@pytest.mark.parametrize("window", [1, 3])
def test_line_dedup_matches_sequential_reference(spark, window):
    rng = random.Random(window)
    lines = [
        "",
        " ",
        "a",
        "A",
        "ab",
        "b",
        "é 😀",
        "b\r",
        "menu\nlegal\ncontact",
        *"0123456",
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(400)]
    rows = list(zip(rng.sample(range(-999, 999), len(texts)), texts))
    with override_conf(spark, LARGE_DATA_CONF):
        cleaned_df = remove_repeated_lines(create_docs_df(spark, rows), window).select(
            "doc_id", "text"
        )
        assert not re.search("Python|Arrow|Pandas", executed_plan(cleaned_df))
        assert dict(cleaned_df.collect()) == brute_force.without_repeated_lines(
            rows, window
        )


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {n}" for n in range(30_000))
    cases = [
        ((1, None), (None, 0, [])),
        ((2, ""), ("", 1, [])),
        ((3, "a\nb\nc\nd"), ("a\nb\nc\nd", 4, [])),
        ((3, "a\nb\nc\nd"), ("a\nb\nc\nd", 4, [])),
        ((4, "a\nb"), ("a\nb", 2, [])),
        ((5, "x\na\nb\nc\nd\ny\nb\nc\nd"), ("x\ny", 9, [(1, 5), (6, 9)])),
        ((None, "a\nb\nc"), ("", 3, [(0, 3)])),
        ((6, "\n\n\n\n"), ("\n\n\n\n", 5, [])),
        ((7, "z\nz\nz\nz\nz"), ("z", 5, [(1, 5)])),
        ((8, long_text), (long_text, 30_000, [])),
        ((9, f"{long_text}\nnew"), ("new", 30_001, [(0, 30_000)])),
    ]
    docs_df = with_clashing_columns(
        create_docs_df(spark, [row for row, _ in cases]), "n_lines"
    )
    actual = check_passthrough_columns(remove_repeated_lines(docs_df).collect())
    assert Counter(
        (row.doc_id, row.text, row.n_lines, *map(tuple, row.removed_lines))
        for row in actual
    ) == Counter(
        (row[0], text, n_lines, *spans) for row, (text, n_lines, spans) in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(create_docs_df(spark, [])).collect() == []
