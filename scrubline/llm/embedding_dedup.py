"""Cluster near-duplicate embeddings using learned binary codes, LSH tables and exact reranking.

Each substring of a vector's code is the key for one hash table (Norouzi, Punjani and Fleet, 2012).
Codes whose Hamming distance is less than the number of tables always share a bucket, as do most at
greater distances. Vectors in each :mod:`pool <scrubline.llm.pools>` of buckets are compared by
cosine similarity, one bounded tile at a time. Each tile emits neighbour counts and a spanning
forest instead of all matching pairs.

Vectors within half the threshold angle of a common centre form a *leader cluster*. Every pair in
such a cluster meets the threshold, so its edges are counted without pairwise comparisons.
"""

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    forall,
    isnotnull,
    lit,
    min_by,
    pmod,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from scrubline.llm.columns import alias_columns, hash_128, enrich_from_lookup
from scrubline.llm.components import connected_components
from scrubline.llm.kernels import arrays, quantiser
from scrubline.llm.kernels.union_find import find_roots
from scrubline.llm.pools import open_tiles, assign_pools
from scrubline.llm.runtime import (
    StoreFn,
    materialize_for_session,
    prepare_workers,
    scratch_tables,
)

_POINT_KEYS = ["hash_high", "hash_low"]
# Key bits beyond those needed for the vector count, so that dissimilar vectors rarely collide.
_EXTRA_KEY_BITS = 4


def group_near_embeddings(
    rows: DataFrame,
    threshold: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
    recall: float = 0.999,
    sample_size: int = 4096,
    block_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate ``rows``, adding ``n_links``, ``component_id`` and ``kept`` columns.

    Two rows are linked if they have the same label and their double-precision cosine similarity is
    at least ``threshold``. There are no false positives. A pair exactly at the threshold is found
    with probability about ``recall``, and closer pairs with higher probability. ``component_id`` is
    the smallest id in the connected component, and ``kept`` marks rows with that id. Ids must be
    integers. The rotation is trained on at most ``sample_size`` vectors, but all are indexed.
    ``block_size`` limits how many vectors are compared at once, not the number of candidates.

    Every row is returned. A row has no links if its id or label is null, or its vector is null,
    zero or has a null or non-finite element. Rows with a null id have no component and are kept.
    Vectors of different lengths are not compared. Duplicate rows count as links to each other, and
    rows that share an id are one node. Existing columns with the output names are overwritten.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError("the threshold must be in (0, 1], and the recall in (0, 1)")
    row_id = col(id_column).cast("long")
    vector = col(vector_column).cast("array<double>")
    label = col(label_column) if label_column else lit(0)
    # Hash functions skip nulls, so also hash the vector size and whether the label is null.
    point_hash = hash_128(label.isNull(), label, array_size(vector), vector)
    blocking_key = xxhash64(label, array_size(vector))
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    valid_df = rows.filter(
        row_id.isNotNull()
        & label.isNotNull()
        & is_finite
        & exists(vector, lambda x: x != 0)
    ).select(
        *alias_columns(
            {"id": row_id, **point_hash, "kind": blocking_key, "vector": vector}
        )
    )

    with scratch_tables(prepare_workers(rows.sparkSession)) as store:
        by_point = valid_df.groupBy(*_POINT_KEYS, "kind", "vector")
        points_df = store(
            by_point.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        )
        keyed_df = store(
            _with_lsh_keys(points_df, threshold, recall, sample_size, seed).drop(
                "vector"
            )
        )
        pooled_df = store(
            _assign_leader_clusters(
                points_df, _build_candidate_pools(keyed_df, store), threshold, store
            )
        )
        members_df = pooled_df.withColumns({"pool": explode("pools"), "weight": lit(1)})
        tiled_df = open_tiles(
            members_df, ["kind", "pool"], col("hash_high"), block_size, store
        )
        matches_df = store(
            _rerank_candidates(tiled_df, threshold).unionByName(
                _link_within_clusters(pooled_df, store)
            )
        )

        neighbour_counts_df = matches_df.groupBy(*_POINT_KEYS).agg(
            F.sum("partners").alias("partners")
        )
        n_links = (col("copies") - 1 + zeroifnull("partners")).alias("n_links")
        totals_df = points_df.join(neighbour_counts_df, _POINT_KEYS, "left")
        totals_df = store(
            totals_df.select(*_POINT_KEYS, col("id").alias("root"), n_links)
        )
        link_counts_df = store(
            valid_df.select("id", *_POINT_KEYS).distinct().join(totals_df, _POINT_KEYS)
        )
        edges_df = matches_df.select("id", "root").union(
            link_counts_df.select("id", "root")
        )
        components_df = connected_components(
            edges_df.filter("id <> root").distinct(), store
        )
        lookup_df = materialize_for_session(
            link_counts_df.join(
                components_df.withColumnRenamed("node", "id"), "id", "left"
            )
        )

    def build_output_columns(lookup_row: Column) -> dict[str, Column]:
        component = coalesce(lookup_row["component"], row_id)
        return {
            "n_links": zeroifnull(lookup_row["n_links"]),
            "component_id": component,
            "kept": component.eqNullSafe(row_id),
        }

    return enrich_from_lookup(
        rows, {"id": row_id, **point_hash}, lookup_df, build_output_columns
    )


def _with_lsh_keys(
    points_df: DataFrame, threshold: float, recall: float, sample_size: int, seed: int
) -> DataFrame:
    """Fit a quantiser on a sample of ``points_df`` and add each point's LSH ``keys``."""
    count, dimensions = points_df.agg(F.count("*"), F.max(size("vector"))).first()
    # Downsample first to limit how many rows each partition contributes to the sample.
    downsampled_df = points_df.filter(
        pmod("hash_low", lit(max(1, count // (2 * sample_size)))) == 0
    )
    sample = (
        downsampled_df.orderBy(*_POINT_KEYS)
        .limit(sample_size)
        .select("vector")
        .toArrow()["vector"]
    )
    key_bits = count.bit_length() + _EXTRA_KEY_BITS
    model = quantiser.fit(sample, dimensions or 1, key_bits, threshold, recall, seed)
    broadcast_model = points_df.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("array<long>")
    def compute_lsh_keys(vectors: pa.Array) -> pa.Array:
        return arrays.matrix_to_list_array(broadcast_model.value.keys(vectors))

    return points_df.withColumn("keys", compute_lsh_keys("vector"))


def _build_candidate_pools(keyed_df: DataFrame, store: StoreFn) -> DataFrame:
    """Return the sorted ``pools`` of each point sharing a bucket with another of its ``kind``."""
    buckets = transform(
        "keys", lambda key, table_index: xxhash64("kind", table_index, key)
    )
    members_df = assign_pools(
        keyed_df.select(*_POINT_KEYS, "id", explode(buckets).alias("bucket")), store
    )
    return members_df.groupBy(*_POINT_KEYS).agg(
        sort_array(collect_list("pool")).alias("pools")
    )


def _assign_leader_clusters(
    points_df: DataFrame, pools_df: DataFrame, threshold: float, store: StoreFn
) -> DataFrame:
    """Assign each pooled point a ``group``: its first pool's leader if close, else a singleton."""
    # The epsilon prevents rounding errors from admitting a pair just below the threshold.
    half_angle_cosine = sqrt((1 + threshold) / 2) + 1e-12

    @arrow_udf("double")
    def cosine_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            (
                quantiser.normalise_vectors(left) * quantiser.normalise_vectors(right)
            ).sum(axis=1)
        )

    pooled_df = store(
        points_df.join(pools_df, _POINT_KEYS).withColumn("leader", col("pools")[0])
    )
    centres = pooled_df.groupBy("kind", col("id").alias("leader"))
    centres = store(centres.agg(min_by("vector", "hash_high").alias("centre")))
    is_near = (
        cosine_similarity("vector", coalesce("centre", "vector")) >= half_angle_cosine
    )
    cluster_id = when(isnotnull("centre") & is_near, col("leader")).otherwise(
        col("hash_high")
    )
    with_centre_df = pooled_df.join(centres, ["kind", "leader"], "left")
    return with_centre_df.withColumn("group", cluster_id).drop("centre", "leader")


def _link_within_clusters(pooled_df: DataFrame, store: StoreFn) -> DataFrame:
    """Return the in-cluster neighbour count and ``root`` for points in non-singleton clusters."""
    cluster_keys = ["kind", "group"]
    sizes_df = pooled_df.groupBy(*cluster_keys).agg(
        F.sum("copies").alias("size"), F.count("*").alias("points")
    )
    return pooled_df.join(store(sizes_df.filter("points > 1")), cluster_keys).select(
        *_POINT_KEYS,
        "id",
        expr("size - copies AS partners"),
        col("group").alias("root"),
    )


def _rerank_candidates(tiled_df: DataFrame, threshold: float) -> DataFrame:
    """Return the neighbour count and spanning tree ``root`` of each linked point, per tile."""

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = (
            tile for tile in arrays.iter_sorted_groups(batches, "tile") if len(tile) > 1
        )
        return arrays.coalesce_batches(
            filter(None, (_find_tile_edges(tile, threshold) for tile in tiles))
        )

    tile_keys = ["kind", "pool", "low", "high"]
    schema = ", ".join(
        f"{name} long" for name in [*_POINT_KEYS, "id", "partners", "root"]
    )
    sorted_df = tiled_df.repartition(*tile_keys).sortWithinPartitions(*tile_keys)
    return sorted_df.withColumn("tile", xxhash64(*tile_keys)).mapInArrow(rerank, schema)


def _find_tile_edges(
    tile: pa.RecordBatch, threshold: float
) -> dict[str, np.ndarray] | None:
    blocks = tile["block"].to_numpy()
    cluster_ids = tile["group"].to_numpy()
    low, high = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    vectors = quantiser.normalise_vectors(tile["vector"])
    is_edge = (vectors[low] @ vectors[high].T >= threshold) & (
        cluster_ids[low, None] != cluster_ids[high]
    )
    if np.array_equal(low, high):
        is_edge = np.triu(is_edge, 1)
    if not is_edge.any():
        return None
    # Count each pair only in the first pool that contains both points.
    earlier_pools = _earlier_pool_membership(tile)
    left, right = np.nonzero(
        is_edge & (earlier_pools[low] @ earlier_pools[high].T == 0)
    )
    left, right = low[left], high[right]

    copy_counts = tile["copies"].to_numpy()
    neighbour_counts = np.zeros(len(tile), np.int64)
    np.add.at(neighbour_counts, left, copy_counts[right])
    np.add.at(neighbour_counts, right, copy_counts[left])
    columns = {name: tile[name].to_numpy() for name in [*_POINT_KEYS, "id"]}
    columns |= {
        "partners": neighbour_counts,
        "root": columns["id"][find_roots(len(tile), left, right)],
    }
    return {name: values[neighbour_counts > 0] for name, values in columns.items()}


def _earlier_pool_membership(tile: pa.RecordBatch) -> np.ndarray:
    """Return a binary membership matrix for earlier pools shared by several points in the tile."""
    pools = tile["pools"].flatten().to_numpy()
    row_indices = np.repeat(
        np.arange(len(tile)), tile["pools"].value_lengths().to_numpy()
    )
    pool_ids, counts = np.unique(
        pools[pools < tile["pool"][0].as_py()], return_counts=True
    )
    shared_pools = pool_ids[counts > 1]
    matrix = np.zeros((len(tile), len(shared_pools)), np.float32)
    is_shared = np.isin(pools, shared_pools)
    matrix[row_indices[is_shared], np.searchsorted(shared_pools, pools[is_shared])] = 1
    return matrix
