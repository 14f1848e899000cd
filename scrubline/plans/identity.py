"""Identity resolution: link user IDs and cookies that occur in the same events.

Each identifier is a graph node of the form ``<field_name>:<identifier_text>``.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode

from scrubline.layout import COOKIE_FIELDS, USER_ID_PLACEHOLDERS
from scrubline.operators.events import well_formed_events
from scrubline.operators.graph import connected_components, shortest_distances
from scrubline.operators.lookup import Lookup
from scrubline.sources.scratch import checkpoint

_LINK_FIELDS = ("user_id", *COOKIE_FIELDS)

_NODE_PARTS = (
    "substring_index(node, ':', 1) AS field_name",
    "substr(node, instr(node, ':') + 1) AS identifier_text",
)


def as_node(field_name: str) -> str:
    """Build the select expression for an identifier's node; nulls and placeholders yield null."""
    value_expr = field_name
    if field_name == "user_id":
        value_expr = f"IF(user_id IN {USER_ID_PLACEHOLDERS}, NULL, user_id)"
    return f"concat('{field_name}:', {value_expr}) AS {field_name}"


def unpivot_nodes(events: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Unpivot :func:`as_node` columns into one row per non-null node, keeping duplicates."""
    return events.select(explode(array(*field_names)).alias("node")).dropna()


def _identifier_combinations(lines: DataFrame) -> DataFrame:
    """Return the distinct combinations of user ID and cookies, as nodes."""
    events = well_formed_events(lines, *_LINK_FIELDS)
    return checkpoint(events.selectExpr(*map(as_node, _LINK_FIELDS)).distinct())


def _build_edges(cooccurrences: DataFrame) -> DataFrame:
    pairs = [", ".join(pair) for pair in combinations(_LINK_FIELDS, 2)]
    return cooccurrences.selectExpr(
        f"stack({len(pairs)}, {', '.join(pairs)}) AS (node, neighbour)"
    )


def cluster_identifiers(lines: DataFrame) -> DataFrame:
    """Assign each identifier to a cluster: its connected component in the identity graph."""
    cooccurrences = _identifier_combinations(lines)
    members = checkpoint(
        unpivot_nodes(cooccurrences, _LINK_FIELDS)
        .distinct()
        .join(connected_components(_build_edges(cooccurrences)), "node", "left")
        .selectExpr("node", "coalesce(component, node) AS component")
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_label"),
        count("*").alias("cluster_size"),
        count_if(col("node").startswith("user_id:")).alias("cluster_user_ids"),
    )
    labelled = Lookup(clusters, ["component"]).join(members, "left")
    return labelled.selectExpr(*_NODE_PARTS, *clusters.columns[1:])


def expand_requests(lines: DataFrame, criteria: DataFrame, max_hops: int) -> DataFrame:
    """For each request, find the identifiers within ``max_hops`` of those in its criteria."""
    cooccurrences = _identifier_combinations(lines)
    request_nodes = criteria.filter(
        f"request_id IS NOT NULL AND kind = 'pojo' AND field_name IN {_LINK_FIELDS}"
    ).selectExpr("request_id", "concat(field_name, ':', match_value) AS node")
    seeds = Lookup(request_nodes, ["node"]).join(
        unpivot_nodes(cooccurrences, _LINK_FIELDS).distinct()
    )
    reachable = shortest_distances(
        _build_edges(cooccurrences), seeds, ["request_id"], max_hops
    )
    return reachable.selectExpr("request_id", *_NODE_PARTS, "hops")
