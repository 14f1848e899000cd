"""Tests for near-duplicate embedding detection against a brute-force reference."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from scrubline.llm import embedding_dedup
from scrubline.llm.embedding_dedup import group_near_embeddings
from scrubline.llm.kernels import quantiser
from scrubline.llm.pools import open_tiles
from scrubline.sources.literals import create_literal_df
from tests.llm import brute_force
from tests.llm.support import (
    LARGE_DATA_CONF,
    check_passthrough_columns,
    with_clashing_columns,
)
from tests.support import override_conf

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def random_vectors_at_cosine(rng, vectors, cosine):
    """For each unit vector, return a random unit vector with exactly the given cosine similarity."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_degrees_and_components_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.standard_normal((60, 32)))
    cluster_specs = [(0, 0.991), (0, 0.9951), (0, 0.999), (2, 0.999), (2, 0.99)]
    clusters = np.vstack(
        [
            random_vectors_at_cosine(rng, np.tile(base[i], (30, 1)), cosine)
            for i, cosine in cluster_specs
        ]
    )
    chain = [base[1:2]]
    for _ in range(6):
        chain.append(random_vectors_at_cosine(rng, chain[-1], 0.985))
    vectors = np.vstack(
        [
            base,
            random_vectors_at_cosine(rng, base, 0.9801),
            random_vectors_at_cosine(rng, base, 0.9799),
            clusters,
            *chain,
        ]
    )
    rows = [(n, vector.tolist(), int(n % 7 == 3)) for n, vector in enumerate(vectors)]
    rows += [(1000 + n, rows[0][1], 0) for n in range(20)]

    with override_conf(spark, LARGE_DATA_CONF):
        df = create_literal_df(spark, rows, VECTORS_SCHEMA)
        options = dict(
            label_column="label", recall=0.999999, sample_size=100, block_size=32
        )
        actual = group_near_embeddings(df, **options).collect()
    edges = [
        (rows[a][0], rows[b][0]) for a, b in brute_force.find_cosine_pairs(rows, 0.98)
    ]
    degrees = Counter(node for edge in edges for node in edge)
    components = brute_force.find_connected_components([row[0] for row in rows], edges)
    assert {
        row.vec_id: (row.n_links, row.component_id, row.kept) for row in actual
    } == {
        node: (degrees[node], component_id, component_id == node)
        for node, component_id in components.items()
    }


def test_dense_cluster_links_are_counted_without_tiles(spark, monkeypatch):
    def assert_no_open_tiles(*args):
        tiles = open_tiles(*args)
        assert tiles.isEmpty()
        return tiles

    monkeypatch.setattr(embedding_dedup, "open_tiles", assert_no_open_tiles)
    rng = np.random.default_rng(5)
    cluster = random_vectors_at_cosine(
        rng,
        np.tile(normalize_vectors(rng.standard_normal((1, 16))), (3000, 1)),
        0.99999,
    )
    df = create_literal_df(
        spark,
        [(n, vector, 0) for n, vector in enumerate(cluster.tolist())],
        VECTORS_SCHEMA,
    )
    actual = group_near_embeddings(df, sample_size=50).select("n_links", "component_id")
    assert actual.distinct().collect() == [(2999, 0)]


def test_handles_edge_case_rows(spark):
    v = [1.0, 2.0, 3.0]
    cases = [
        ((5, v, 1), (3, 4, False)),
        ((5, v, 1), (3, 4, False)),
        ((4, [1e300 * c for c in v], 1), (3, 4, True)),
        ((6, [1e-300 * c for c in v], 1), (3, 4, False)),
        ((None, v, 1), (0, None, True)),
        ((10, v, None), (0, 10, True)),
        ((11, v, None), (0, 11, True)),
        ((12, v, 2), (0, 12, True)),
        ((13, [*v, 0.0], 1), (0, 13, True)),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [*v, None],
        [1.0, float("nan"), 3.0],
        [float("inf"), 2.0, 3.0],
    ]
    cases += [
        ((n, vector, 1), (0, n, True))
        for n, vector in enumerate(invalid_vectors * 2, start=20)
    ]
    df = create_literal_df(spark, [row for row, _ in cases], VECTORS_SCHEMA)
    df = with_clashing_columns(df, "kept")
    actual = check_passthrough_columns(
        group_near_embeddings(df, label_column="label").collect()
    )
    assert Counter(
        (r.vec_id, r.n_links, r.component_id, r.kept) for r in actual
    ) == Counter((row[0], *expected) for row, expected in cases)


def test_empty_input_returns_no_rows(spark):
    assert (
        group_near_embeddings(create_literal_df(spark, [], VECTORS_SCHEMA)).collect()
        == []
    )


@pytest.mark.parametrize(
    ("dimensions", "offset", "key_bits"), [(64, 0, 20), (200, 1, 36)]
)
def test_out_of_sample_pairs_at_threshold_share_a_hash_key(
    dimensions, offset, key_bits
):
    rng = np.random.default_rng(2)
    points = normalize_vectors(rng.standard_normal((5000, dimensions)) + offset)
    model = quantiser.fit(
        pa.array(points[:1000].tolist()), dimensions, key_bits, 0.98, 0.999, 0
    )
    keys, neighbor_keys = (
        model.keys(pa.array(p.tolist()))
        for p in (points, random_vectors_at_cosine(rng, points, 0.98))
    )
    assert (keys == neighbor_keys).any(axis=1)[1000:].mean() >= 0.99
    assert (keys[1:] == keys[:-1]).any(axis=1).mean() < 0.01


def test_learned_rotation_balances_bits_and_reduces_quantisation_error():
    points = np.random.default_rng(3).standard_normal((2000, 16)) * np.geomspace(
        4, 0.1, 16
    )
    initial_rotation = np.eye(16) + 0.01 * np.random.default_rng(4).standard_normal(
        (16, 16)
    )
    rotation = quantiser.learn_rotation(points, initial_rotation)
    rotated = points @ rotation
    assert np.allclose(rotation @ rotation.T, np.eye(16))
    assert np.abs((rotated > 0).mean(axis=0) - 0.5).max() < 0.05
    error_before, error_after = (
        np.square(np.sign(x) - x).sum() for x in (points, rotated)
    )
    assert error_after < 0.7 * error_before
