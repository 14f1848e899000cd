"""Tests for suffix arrays, maximal repeats and substring deduplication against brute force."""

import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, strategies
from hypothesis import settings as search

from scrubline.llm.kernels import arrays
from scrubline.llm.kernels.anchors import find_anchor_runs
from scrubline.llm.kernels.suffix_array import SuffixArray, build_repeat_tree
from scrubline.llm.substring_dedup import maximal_repeats, remove_repeated_substrings
from tests.llm import brute_force
from tests.llm.support import (
    LARGE_DATA_CONF,
    create_docs_df,
    apply_random_edits,
    check_passthrough_columns,
    random_text,
    with_clashing_columns,
)
from tests.support import override_conf

ITEMS = strategies.lists(
    strategies.text("ab\0", min_size=3, max_size=24).map(str.encode),
    min_size=1,
    max_size=6,
)
thorough_settings = search(
    max_examples=300, deadline=None, derandomize=True, database=None
)


@thorough_settings
@given(ITEMS)
def test_suffix_array_is_sorted_with_correct_lcp_lengths(items):
    suffix_array = SuffixArray(*arrays.text_bytes(pa.array(items)))
    suffixes = [item[pos:] for item in items for pos in range(len(item))]
    ordered = [suffixes[pos] for pos in suffix_array.order]
    assert ordered == sorted(suffixes)
    lcp_lengths = suffix_array.common_prefix(
        suffix_array.order[:-1], suffix_array.order[1:]
    ).tolist()
    assert lcp_lengths == [
        len(commonprefix(pair)) for pair in zip(ordered, ordered[1:])
    ]


@thorough_settings
@given(ITEMS, strategies.integers(1, 3))
def test_repeat_tree_contains_all_maximal_repeats_and_occurrences(items, min_length):
    doc_ids = np.arange(len(items)) * 3 % 4
    tree = build_repeat_tree(*arrays.text_bytes(pa.array(items)), doc_ids, min_length)
    locations = [
        (index, pos) for index, item in enumerate(items) for pos in range(len(item))
    ]
    actual = {}
    for interval in np.flatnonzero(tree.is_maximal):
        occurrences = [
            locations[pos]
            for pos in tree.suffixes[tree.begin[interval] : tree.end[interval]]
        ]
        actual[
            items[occurrences[0][0]][occurrences[0][1] :][: tree.length[interval]]
        ] = set(occurrences)
        assert tree.first_document[interval] == min(
            doc_ids[index] for index, _ in occurrences
        )
    assert actual == brute_force.find_maximal_repeats(items, doc_ids, min_length)


@pytest.mark.parametrize(
    ("window", "anchor_length"), [(1, 1), (5, 4), (20, 13), (50, 50)]
)
def test_each_window_has_one_anchor_shared_by_identical_windows(window, anchor_length):
    texts = [f"{random_text(n, n)} {random_text(0, 30)}".encode() for n in range(9)] + [
        b"a" * window
    ]
    runs = find_anchor_runs(pa.array(texts), window, anchor_length)
    anchors = {}
    count = 0
    for row, start, stop, anchor in zip(runs.row, runs.start, runs.stop, runs.anchor):
        for pos in range(start, stop):
            assert anchors.setdefault(texts[row][pos : pos + window], anchor) == anchor
            count += 1
    assert count == sum(len(text) - window + 1 for text in texts)


def assert_matches_brute_force(actual, input_rows, min_length):
    expected = brute_force.flag_repeated_bytes(input_rows, min_length)
    assert len(actual) == len(input_rows)
    for row in actual:
        flags, data = expected[row.doc_id, row.text], (row.text or "").encode()
        assert list(map(tuple, row.removed)) == brute_force.find_true_spans(flags)
        assert row.remaining == bytes(
            byte for byte, is_removed in zip(data, flags) if not is_removed
        )


@pytest.mark.parametrize("block_bytes", [4000, 1_000_000])
def test_removes_duplicates_and_shared_passages_regardless_of_block_size(
    spark, block_bytes
):
    rng = random.Random(1)
    original = random_text("original", 120)
    passage = random_text("passage", 25)
    texts = [original] * 40 + [apply_random_edits(rng, original, 3) for _ in range(40)]
    texts += [
        f"{random_text(n, 9)} {passage} {random_text(-n - 1, n % 5)}" for n in range(90)
    ]
    texts += [random_text(n + 0.5, 60) for n in range(30)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    with override_conf(spark, LARGE_DATA_CONF):
        actual = remove_repeated_substrings(
            create_docs_df(spark, rows), block_bytes=block_bytes
        ).collect()
    assert_matches_brute_force(actual, rows, 50)


def test_handles_edge_case_rows(spark):
    passage = "".join(map(chr, range(48, 98)))
    long_text = random_text("long", 12_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "short"),
        (4, "short"),
        (None, passage),
        (None, long_text[:80]),
    ]
    rows += [
        (5, passage),
        (5, passage),
        (5, f"{passage} & {passage}"),
        (6, passage[1:]),
        (7, f"é{passage}ß"),
    ]
    rows += [
        (8, f"©{passage}ü"),
        (9, passage[:25]),
        (10, passage[25:]),
        (11, long_text),
        (12, f"x{long_text}y"),
    ]
    rows += [(13, "ab" * 40_000), (14, "ba" * 45_000), (14, "ba" * 45_000)]
    docs_df = with_clashing_columns(create_docs_df(spark, rows), "removed")
    assert_matches_brute_force(
        check_passthrough_columns(remove_repeated_substrings(docs_df).collect()),
        rows,
        50,
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(create_docs_df(spark, [])).collect() == []


def test_repeat_groups_include_non_adjacent_occurrences(spark):
    passage = "a passage that four documents have"
    extension = "of which two go on alike"
    rows = [
        (1, f"<{passage}/{extension}>"),
        (2, f"[[{passage}/{extension}]"),
        (3, passage),
        (4, f"({passage})"),
    ]
    groups = maximal_repeats(create_docs_df(spark, rows), min_length=12).collect()
    texts = {doc_id: text.encode() for doc_id, text in rows}
    for substring, occurrences in groups:
        expected = {
            (doc_id, text.find(substring))
            for doc_id, text in texts.items()
            if substring in text
        }
        assert set(map(tuple, occurrences)) == expected
    shared_text = f"{passage}/{extension}".encode()
    windows = [shared_text[pos : pos + 12] for pos in range(len(shared_text) - 11)]
    assert all(
        any(window in substring for substring, _ in groups) for window in windows
    )
    assert {len(occurrences) for _, occurrences in groups} == {2, 4}
