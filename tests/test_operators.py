"""Test generic operators against brute force on skewed data (one key has a third of the rows)."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from scrubline.operators.graph import connected_components, shortest_distances
from scrubline.operators.lookup import Lookup
from scrubline.operators.ordering import with_row_number, with_running_total
from scrubline.operators.reach import count_reached_items
from scrubline.operators.sieve import BloomFilter
from scrubline.operators.substrings import find_needles
from scrubline.session import BROADCAST_BYTES_KEY, FILTER_BYTES_KEY
from scrubline.sources.literals import create_literal_df
from tests.support import (
    LARGE_DATA_CONF,
    executed_plan,
    collect_sorted_rows,
    override_conf,
)


def random_skewed_key(rng, num_keys):
    return 0 if rng.random() < 1 / 3 else rng.randrange(num_keys)


@pytest.mark.parametrize(
    ("limit", "is_fine"), [(10**6, True), (10**4, True), (500, False)]
)
def test_bloom_filter_has_no_false_negatives(spark, limit, is_fine):
    with override_conf(spark, {BROADCAST_BYTES_KEY: limit, FILTER_BYTES_KEY: limit}):
        bloom_filter = BloomFilter(spark.range(2000), 2000)
    passed_ids = {
        row.id for row in bloom_filter.passed(spark.range(22000), ["id"]).collect()
    }
    rejected_ids = {
        row.id for row in bloom_filter.stopped(spark.range(22000), ["id"]).collect()
    }
    assert (
        passed_ids >= set(range(2000))
        and rejected_ids == set(range(22000)) - passed_ids
    )
    assert bloom_filter.is_fine == is_fine == (len(passed_ids) < 2100)


def test_lookup_follows_standard_join_semantics(spark, any_strategy):
    left_df = create_literal_df(spark, [(1,), (1,), (2,), (None,)], "key int")
    right_df = create_literal_df(
        spark, [(1, "one"), (3, "three"), (None, "none")], "key int, name string"
    )
    lookup = Lookup(right_df, ["key"], ["max(name)"])
    assert (lookup.count, lookup.summary) == (3, ["three"])
    assert collect_sorted_rows(lookup.join(left_df)) == [(1, "one")] * 2
    assert collect_sorted_rows(lookup.unpartnered(left_df)) == [(2,), (None,)]
    expected = [
        (1, "one", True),
        (1, "one", True),
        (2, None, False),
        (None, None, False),
    ]
    assert collect_sorted_rows(lookup.annotate(left_df, "found")) == expected


def test_lookup_broadcast_depends_on_byte_size_not_row_count(spark):
    for width, strategy in ((10, "BroadcastHashJoin"), (10_000, "SortMergeJoin")):
        with override_conf(spark, {BROADCAST_BYTES_KEY: 10_000}):
            lookup = Lookup(
                spark.range(5).selectExpr("id", f"repeat('x', {width}) AS x"), ["id"]
            )
            assert strategy in executed_plan(lookup.join(spark.range(100), "left"))


def test_large_lookup_uses_skew_join_for_hot_key(spark):
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
    }
    df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "sha(string(id)) AS text"
    )
    with override_conf(spark, LARGE_DATA_CONF | skew_conf):
        joined_df = Lookup(df.groupBy("key").count(), ["key"]).join(df)
        assert "skew=true" in executed_plan(
            joined_df.selectExpr("max(text)", "sum(count)")
        )


def test_row_numbers_and_running_totals_span_partitions(spark):
    rng = random.Random(2)
    rows = [(random_skewed_key(rng, 20), n, rng.randrange(5)) for n in range(900)]
    df = create_literal_df(
        spark, rng.sample(rows, len(rows)), "team int, n int, weight int"
    )
    with override_conf(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "9"}):
        row_numbers = (
            with_row_number(df, "number", ["team"], ["n"])
            .select("n", "number")
            .collect()
        )
        totals = (
            with_running_total(df, "total", "weight", ["n"])
            .select("n", "total")
            .collect()
        )
    teams = [team for team, _, _ in rows]
    assert dict(row_numbers) == {
        n: teams[: n + 1].count(team) for n, team in enumerate(teams)
    }
    assert dict(totals) == dict(enumerate(accumulate(weight for _, _, weight in rows)))


@pytest.fixture(scope="module")
def graph(spark):
    """Return the edges DataFrame and adjacency sets of a test graph.

    The graph has a hub, a long chain, isolated pairs, a self-loop and an edge with a null endpoint.
    """
    rng = random.Random(3)
    edges = [(random_skewed_key(rng, 900), rng.randrange(900)) for _ in range(300)]
    edges += [(n, n + 1) for n in range(1000, 1200)] + [(2000, 2000), (2001, None)]
    neighbours = defaultdict(set)
    for src, dst in edges:
        if dst not in (src, None):
            neighbours[src].add(dst)
            neighbours[dst].add(src)
    return create_literal_df(spark, edges, "node int, neighbour int"), dict(neighbours)


def bfs_distances(neighbours, start):
    hops, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours.get(node, set()) - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


def test_connected_components_match_bfs(graph):
    edges_df, neighbours = graph
    members = defaultdict(set)
    for node, component in connected_components(edges_df).collect():
        members[component].add(node)
    expected = {frozenset(bfs_distances(neighbours, node)) for node in neighbours}
    assert set(map(frozenset, members.values())) == expected


@pytest.mark.parametrize("per_slice", [7, 10_000])
def test_shortest_distances_match_bfs_from_each_start_node(
    spark, graph, monkeypatch, per_slice
):
    monkeypatch.setattr("scrubline.operators.graph._EDGES_PER_SLICE", per_slice)
    edges_df, neighbours = graph
    starts = [0, 5, 1100, 2000]
    starts_df = create_literal_df(
        spark, [(start, start) for start in starts], "start int, node int"
    )
    distances_df = shortest_distances(
        edges_df, starts_df, ["start"], max_hops=3
    ).select("start", "node", "hops")
    hops_by_start = {start: bfs_distances(neighbours, start) for start in starts}
    expected = [
        (start, *node_hops)
        for start in starts
        for node_hops in hops_by_start[start].items()
    ]
    assert sorted(collect_sorted_rows(distances_df)) == sorted(
        row for row in expected if row[2] <= 3
    )


@pytest.mark.parametrize("many_items", [5, 10_000])
def test_count_reached_items_counts_distinct_items_per_request(spark, many_items):
    rng = random.Random(4)
    request_rules = sorted(
        {(rng.randrange(30), random_skewed_key(rng, 15)) for _ in range(90)}
    )
    items = [
        (random_skewed_key(rng, 20), rng.choice("ab"), rng.randrange(60))
        for _ in range(200)
    ]
    request_items = {
        (request, *item[1:])
        for request, rule in request_rules
        for item in items
        if item[0] == rule
    }
    counts_df = count_reached_items(
        create_literal_df(spark, request_rules, "request_id int, rule_id int"),
        create_literal_df(spark, items, "rule_id int, measure string, item int"),
        many_items=many_items,
    )
    assert {row[:2]: row.reached for row in counts_df.collect()} == Counter(
        item[:2] for item in request_items
    )


def test_find_needles_returns_every_substring_occurrence(spark):
    rng = random.Random(5)

    def random_text(token_limit):
        tokens = ["a", "a", "b", "@", "%40", "😀", "\n"]
        return "".join(rng.choices(tokens, k=rng.randrange(token_limit)))

    anchors = ["@", "%40"]
    needles = {
        (anchor, random_text(12) + anchor + random_text(3)) for anchor in anchors * 60
    }
    texts = list(
        enumerate(
            [
                random_text(20) + needle + random_text(20)
                for _, needle in sorted(needles)
            ]
            + [""]
        )
    )
    matches_df = find_needles(
        create_literal_df(spark, texts, "id int, text string"),
        create_literal_df(spark, sorted(needles), "anchor string, needle string"),
        anchors,
    )
    assert Counter(
        collect_sorted_rows(matches_df.select("id", "anchor", "needle"))
    ) == Counter(
        (text_id, anchor, needle)
        for text_id, haystack in texts
        for anchor, needle in needles
        for start in range(len(haystack))
        if haystack.startswith(needle, start)
    )
