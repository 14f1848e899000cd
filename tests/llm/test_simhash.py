"""Tests for SimHash fingerprints and Hamming neighbour search against brute-force references."""

import random
import re
from collections import Counter
from itertools import combinations, permutations

import pytest
from xxhash import xxh64_intdigest

from scrubline.llm.simhash import (
    compute_fingerprints,
    find_hamming_neighbours,
    table_masks,
    with_fingerprint,
)
from scrubline.sources.literals import create_literal_df
from tests.llm.support import (
    LARGE_DATA_CONF,
    create_docs_df,
    apply_random_edits,
    check_passthrough_columns,
    random_text,
    with_clashing_columns,
)
from tests.support import executed_plan, override_conf, shuffled_columns


def to_signed_int64(value):
    return value - 2**64 if value >= 2**63 else value


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text):
    words = [word.encode() for word in re.findall(r"[^ \t-\r]+", (text or "").lower())]
    votes = [0] * 64
    for i in range(len(words)):
        term_hash = 42
        weight = min(len(b"".join(words[i : i + 2])), 32)
        for word in words[i : i + 2]:
            term_hash = xxh64_intdigest(word, term_hash)
        for bit in range(64):
            votes[bit] += weight if term_hash >> bit & 1 else -weight
    return to_signed_int64(sum(2**bit for bit in range(64) if votes[bit] > 0))


def test_edge_case_fingerprints_match_reference(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "One"),
        (4, "tie a"),
        (4, "tie a"),
        (4, "other"),
    ]
    rows += [(5, "One\ttwo\r\nTHREE  é\v😀\f" + "x" * 99), (6, random_text(1, 8000))]
    actual = with_fingerprint(
        with_clashing_columns(create_docs_df(spark, rows), "fingerprint")
    ).collect()
    assert Counter(
        (row.doc_id, row.fingerprint) for row in check_passthrough_columns(actual)
    ) == Counter((doc_id, reference_fingerprint(text)) for doc_id, text in rows)


def test_fingerprints_preserve_similarity_without_shuffling_text_columns(spark):
    texts = [
        random_text(1, 1000),
        apply_random_edits(random.Random(1), random_text(1, 1000), 5),
        random_text(2, 1000),
    ]
    fingerprints_df = compute_fingerprints(
        create_docs_df(spark, enumerate(texts)), ["doc_id"]
    )
    assert not shuffled_columns(fingerprints_df) & {"text", "words", "hash"}
    assert not re.search("Python|Arrow|Pandas", executed_plan(fingerprints_df))
    actual = dict(fingerprints_df.collect())
    assert (
        hamming_distance(actual[0], actual[1]) <= 8
        and hamming_distance(actual[0], actual[2]) >= 20
    )


def test_bit_flips_within_radius_leave_at_least_one_table_key_unchanged():
    masks = table_masks(radius=3, blocks=6)
    for bits in combinations(range(64), 3):
        assert any(mask & sum(2**bit for bit in bits) == 0 for mask in masks)


@pytest.mark.parametrize(("radius", "blocks"), [(3, 6), (5, 6)])
def test_each_neighbour_within_the_radius_is_listed_once(spark, radius, blocks):
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    fingerprints = [
        to_signed_int64(
            rng.choice([centres[2], rng.choice(centres)])
            ^ sum(2**bit for bit in flipped_bits)
        )
        for flipped_bits in (
            rng.sample(range(64), rng.randrange(5)) for _ in range(400)
        )
    ]
    fingerprints_df = create_literal_df(
        spark, [(None,), *zip(fingerprints)], "fingerprint bigint"
    )
    with override_conf(spark, LARGE_DATA_CONF):
        actual = find_hamming_neighbours(
            fingerprints_df, radius, blocks, page_size=16
        ).collect()
    assert Counter(
        (fingerprint, neighbour)
        for fingerprint, neighbours in actual
        for neighbour in neighbours
    ) == Counter(
        pair
        for pair in permutations(set(fingerprints), 2)
        if hamming_distance(*pair) <= radius
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_hamming_neighbours(with_fingerprint(create_docs_df(spark, []))).collect()
        == []
    )
