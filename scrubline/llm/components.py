"""Connected components, computed by union-find over bounded chunks of edges."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from scrubline.llm.kernels.arrays import mix64
from scrubline.llm.kernels.union_find import find_roots
from scrubline.llm.runtime import StoreFn

EDGES_PER_CHUNK = 250_000


def connected_components(
    edges: DataFrame, store: StoreFn, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` in ``edges`` with ``component``, the smallest node ID in its component.

    ``edges`` must have two non-null integer columns. Each chunk is reduced to a spanning forest. A
    node with different roots in different chunks connects those roots, giving a contracted graph
    for the next iteration. Roots are chosen at random so that even long chains shrink
    geometrically. Edges are hashed to chunks on both endpoints to avoid skew from high-degree nodes.
    """
    edges = store(edges.toDF("left", "right"))
    contractions = []
    while (num_chunks := ceil(edges.count() / edges_per_chunk)) > 1:
        forests = store(
            _build_chunk_forests(edges, num_chunks, seed=len(contractions) + 1)
        )
        contractions.append(
            store(forests.groupBy("node").agg(F.min("root").alias("target")))
        )
        root_edges = forests.join(contractions[-1], "node").filter("root <> target")
        edges = store(
            root_edges.select("target", "root").distinct().toDF("left", "right")
        )

    roots = store(_build_chunk_forests(edges, 1, seed=0))
    if not contractions:
        return roots.toDF("node", "component")
    for contraction in reversed(contractions):
        joined = contraction.join(
            roots.withColumnRenamed("node", "target"), "target", "left"
        )
        roots = store(joined.select("node", coalesce("root", "target").alias("root")))
    component_ids = store(roots.groupBy("root").agg(F.min("node").alias("component")))
    return store(roots.join(component_ids, "root").select("node", "component"))


def _build_chunk_forests(edges: DataFrame, num_chunks: int, seed: int) -> DataFrame:
    chunk_id = pmod(xxhash64(lit(seed), "left", "right"), lit(num_chunks))
    grouped = edges.withColumn("chunk", chunk_id).groupBy("chunk")
    return grouped.applyInArrow(
        lambda table: _build_spanning_forest(table, seed), "node long, root long"
    )


def _build_spanning_forest(edges: pa.Table, seed: int) -> pa.Table:
    """Map each node to its tree's root: the smallest node if ``seed`` is 0, else a random one."""
    endpoints = np.concatenate([edges["left"].to_numpy(), edges["right"].to_numpy()])
    sort_keys = mix64(mix64(endpoints) + np.uint64(seed)) if seed else endpoints
    _, first_indices, inverse = np.unique(
        sort_keys, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    return pa.table(
        {"node": nodes, "root": nodes[find_roots(len(nodes), *np.split(inverse, 2))]}
    )
