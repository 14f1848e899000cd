"""Tests for SuperMinHash signatures and near-duplicate grouping against brute-force references."""

import random
from collections import Counter

import numpy as np
import pytest

from scrubline.llm import near_dedup, pools
from scrubline.llm.kernels import arrays, superminhash
from scrubline.llm.kernels.superminhash import SIGNATURE_SIZE
from scrubline.llm.near_dedup import group_near_duplicates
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


def signature_without_early_stopping(elements):
    signature = [2**64 - 1] * SIGNATURE_SIZE
    for element in elements:
        steps = np.arange(1, SIGNATURE_SIZE + 1, dtype=np.uint64)
        draws = arrays.mix64(element + arrays.GOLDEN_RATIO_64 * steps)
        order = list(range(SIGNATURE_SIZE))
        for level, draw in enumerate(draws.tolist()):
            swap_index = level + (draw >> 40) * (SIGNATURE_SIZE - level) // 2**24
            order[level], order[swap_index] = order[swap_index], order[level]
            signature[order[level]] = min(
                signature[order[level]], level * 2**40 + draw % 2**40
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    offsets = arrays.lengths_to_offsets(np.array([1, 0, 7, 900, 0, 60]))
    elements = arrays.mix64(np.arange(1, offsets[-1] + 1))
    assert superminhash.compute_signatures(elements, offsets).tolist() == [
        signature_without_early_stopping(elements[start:end])
        for start, end in zip(offsets, offsets[1:])
    ]


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    pairs = arrays.mix64(np.arange(1, 80 * 600 + 1)).reshape(600, 80)
    sets = np.hstack([pairs[:, :60], pairs[:, 20:]]).ravel()
    signatures = superminhash.compute_signatures(sets, np.arange(0, len(sets) + 1, 60))
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * (0.5 * 0.5 / SIGNATURE_SIZE)


@pytest.mark.parametrize(
    ("size", "percent", "block_weight"), [(3, 85, 9_000), (5, 80, 500_000)]
)
def test_groups_match_all_pairs_comparison(spark, size, percent, block_weight):
    rng = random.Random(size)
    original = random_text("original", 150)
    texts = [original] * 30 + [
        apply_random_edits(rng, original, rng.randrange(1, 8)) for _ in range(120)
    ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    texts += [
        apply_random_edits(rng, random_text("absent", 150), rng.randrange(1, 4))
        for _ in range(60)
    ]
    texts += [random_text(n, 100) for n in range(40)] + [
        apply_random_edits(rng, random_text(n, 100), 2) for n in range(20)
    ]
    rows = list(zip(rng.sample(range(-999, 999), len(texts)), texts))
    with override_conf(spark, LARGE_DATA_CONF):
        docs_df = create_docs_df(spark, rows)
        grouped_df = group_near_duplicates(
            docs_df, size, percent / 100, block_weight=block_weight
        )
        actual = grouped_df.collect()
    components = brute_force.jaccard_components(rows, size, percent)
    assert {
        row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in actual
    } == {
        doc_id: (
            len(brute_force.shingles(text, size)),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id, text in rows
    }


def test_templated_pages_are_grouped_without_pairwise_comparison(spark, monkeypatch):
    template = random_text("template", 150)
    pages = [f"{template} {random_text(n, 45)}" for n in range(150)]
    near_duplicates = [f"{page} again" for page in pages[:30]]
    short_pages = [f"{template} {random_text(n, 12 + n % 6)}" for n in range(200, 230)]
    rows = list(enumerate(pages + near_duplicates + short_pages))
    tiled_ids = set()

    def spy_open_tiles(members_df, *args):
        tiled_ids.update(row.id for row in members_df.collect())
        return pools.open_tiles(members_df, *args)

    monkeypatch.setattr(near_dedup, "open_tiles", spy_open_tiles)
    actual = group_near_duplicates(
        create_docs_df(spark, rows), 3, 0.85, block_weight=9_000
    ).collect()
    components = brute_force.jaccard_components(rows, 3, 85)
    assert {row.doc_id: row.component_id for row in actual} == components
    # Only a page that is a pool leader may need a tiled comparison with its near duplicate.
    assert tiled_ids and tiled_ids.isdisjoint(range(len(near_duplicates), len(pages)))
    assert (
        len(tiled_ids.intersection(range(len(near_duplicates))))
        < len(near_duplicates) / 2
    )


def test_handles_edge_case_rows(spark):
    def make_numbered_words(prefix, count):
        return " ".join(f"{prefix}{n}" for n in range(count))

    cases = [
        ((1, None), (0, 1)),
        ((2, ""), (0, 2)),
        ((3, " \t\n\v\f\r"), (0, 3)),
        ((4, "Two words"), (1, 4)),
        ((5, " two\nWORDS "), (1, 4)),
        ((5, " two\nWORDS "), (1, 4)),
        ((None, "two words"), (1, None)),
        ((6, "two"), (1, 6)),
        ((7, "two words"), (1, 7)),
        ((8, "É"), (1, 8)),
        ((9, "é"), (1, 9)),
        ((10, "la " * 50), (1, 10)),
        ((11, "la la"), (1, 11)),
        ((12, make_numbered_words("tie", 22)), (20, 12)),
        ((13, make_numbered_words("tie", 19)), (17, 12)),
        ((14, make_numbered_words("below", 23)), (21, 14)),
        ((15, make_numbered_words("below", 19)), (17, 15)),
        ((16, make_numbered_words("long", 90_002)), (90_000, 16)),
        ((17, make_numbered_words("long", 80_002)), (80_000, 16)),
    ]
    docs_df = with_clashing_columns(
        create_docs_df(spark, [row for row, _ in cases]), "kept"
    )
    actual = check_passthrough_columns(
        group_near_duplicates(docs_df, 3, 0.85).collect()
    )
    assert Counter(
        (r.doc_id, r.n_shingles, r.component_id, r.kept) for r in actual
    ) == Counter(
        (doc_id, count, component_id, doc_id == component_id)
        for (doc_id, _), (count, component_id) in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(create_docs_df(spark, [])).collect() == []
