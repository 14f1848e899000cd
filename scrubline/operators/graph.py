"""Connected components and distances in an undirected graph of (``node``, ``neighbour``) edges.

Every step is a join or a partial aggregate over edges. No step collects a node's neighbours, so a
bot linked to millions of cookies is only a skewed join key, which adaptive query execution splits.
"""

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, expr, lit

from scrubline.sources.scratch import (
    checkpoint,
    create_session_folder,
    materialize,
    temporary_folder,
)

_EDGES_PER_SLICE = 10_000


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges, dropping self-loops and edges with a null endpoint."""
    endpoints = (
        "least(node, neighbour) AS node",
        "greatest(node, neighbour) AS neighbour",
    )
    return edges.filter("node <> neighbour").selectExpr(*endpoints).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge with ``component``, its component's representative node.

    Randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020): every node merges into its lowest-hashing neighbour. Each step removes a constant
    fraction of the nodes in expectation, so even a long chain takes only O(log n) steps.
    """
    with temporary_folder(edges.sparkSession) as folder:
        edges = materialize(_simplify_edges(edges), f"{folder}/edges")
        merges = []
        while not edges.isEmpty():
            step = len(merges)
            rank = "named_struct('rank', xxhash64({step}, {end}), 'node', {end})".format
            min_rank = f"least({rank(step=step, end='node')}, {rank(step=step, end='neighbour')})"
            merge = (
                _symmetrize_edges(edges)
                .groupBy("node")
                .agg(expr(f"min({min_rank}).node AS target"))
            )
            merges.append(materialize(merge, f"{folder}/merge-{step}"))
            contracted = (
                edges.join(merges[-1], "node")
                .selectExpr("neighbour AS node", "target AS neighbour")
                .join(merges[-1], "node")
                .selectExpr("target AS node", "neighbour")
            )
            edges = materialize(_simplify_edges(contracted), f"{folder}/edges-{step}")

        # Compose the merges in reverse order, starting with the smallest table.
        components = edges.selectExpr("node", "node AS component")
        for merge in reversed(merges):
            target_components = components.withColumnRenamed("node", "target")
            components = merge.join(target_components, "target", "left").selectExpr(
                "node", "coalesce(component, target) AS component"
            )
        return checkpoint(components)


def _make_neighbour_join(
    edges: DataFrame, folder: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins a DataFrame to ``edges`` on ``node``.

    Many searches may reach the same high-degree node. Adaptive query execution detects skew from
    the join's input size and cannot predict this fan-out, so the edges of such hubs are salted to
    spread them across tasks.
    """
    salt_counts = edges.groupBy("node").agg(
        ceil(F.count("*") / _EDGES_PER_SLICE).alias("slices")
    )
    hubs = materialize(salt_counts.filter("slices > 1"), f"{folder}/hubs")
    if hubs.isEmpty():
        return lambda df: edges.join(df, "node")

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = df.join(hubs, "node", "left").fillna({"slices": 1})
        return with_salt_counts.selectExpr(*df.columns, f"{salt_expr} AS slice")

    num_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_edges = materialize(
        add_salt(edges, "pmod(xxhash64(neighbour), slices)"), f"{folder}/slices"
    )
    join_keys = ["node", "slice"]
    all_salts = "explode(sequence(0, slices - 1))"
    return lambda df: salted_edges.repartition(num_partitions, *join_keys).join(
        add_salt(df, all_salts), join_keys
    )


def shortest_distances(
    edges: DataFrame,
    start_nodes: DataFrame,
    group_columns: Sequence[str] = (),
    max_hops: int | None = None,
) -> DataFrame:
    """Return each ``node`` reachable from a start node, with its minimum number of ``hops``.

    A separate breadth-first search runs for each value of ``group_columns``. The search stops when
    it finds no new nodes, or after ``max_hops``, which must be at least 1.
    """
    folder = create_session_folder(edges.sparkSession)
    keys = [*group_columns, "node"]
    join_neighbours = _make_neighbour_join(
        _symmetrize_edges(materialize(_simplify_edges(edges), f"{folder}/edges")),
        folder,
    )
    frontier = prev_frontier = materialize(
        start_nodes.select(*keys).distinct(), f"{folder}/reached/hops=0"
    )
    for hops in count(1):
        neighbours = (
            join_neighbours(frontier)
            .selectExpr(*group_columns, "neighbour AS node")
            .distinct()
        )
        # In an undirected graph, an already visited neighbour must be in the last two layers.
        layer = neighbours.join(frontier.unionByName(prev_frontier), keys, "left_anti")
        if hops == max_hops or frontier.isEmpty():
            break
        prev_frontier = frontier
        frontier = materialize(layer, f"{folder}/reached/hops={hops}")
    # The final layer is by far the largest and no later step uses it, so it is not materialized.
    reader = edges.sparkSession.read.schema(f"{layer.schema.toDDL()}, hops int")
    return reader.parquet(f"{folder}/reached").union(
        layer.withColumn("hops", lit(hops))
    )
