"""Tests for jump consistent hashing and slot assignment within shards."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from scrubline.llm.sharding import (
    assign_appended_shards,
    assign_shards,
    jump_hash,
    shard_for_key,
    write_shards,
)
from scrubline.sources.literals import create_literal_df
from tests.llm import brute_force
from tests.llm.support import (
    create_docs_df,
    check_passthrough_columns,
    with_clashing_columns,
)
from tests.support import executed_plan, collect_sorted_rows, override_conf


@pytest.mark.parametrize("shards", [1, 2, 40, 1024, 2**31 - 1])
def test_jump_hash_matches_published_algorithm(spark, shards):
    rng = random.Random(shards)
    keys = [
        0,
        1,
        -1,
        256,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(500)),
    ]
    keys_df = create_literal_df(spark, [*zip(keys)], "key bigint")
    actual = dict(keys_df.select("key", jump_hash(col("key"), shards)).collect())
    assert actual == {key: brute_force.jump_hash(key % 2**64, shards) for key in keys}


def test_shards_are_balanced_and_keys_move_only_to_new_shard(spark):
    assignments = collect_sorted_rows(
        spark.range(22_000).select(*(shard_for_key(col("id"), n) for n in (10, 11)))
    )
    assert all(after in (before, 10) for before, after in assignments)
    assert all(
        1800 < size < 2200
        for size in Counter(after for _, after in assignments).values()
    )


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    rows = [(n if n % 3 else None, f"text {n}") for n in range(900)]
    rows += [(1, None), (2, ""), (4, "long " * 50_000), *[(7, "again")] * 3]
    docs_df = with_clashing_columns(create_docs_df(spark, rows), "shard", "slot")
    results = []
    for num_partitions in (1, 64):
        with override_conf(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            sharded_df = assign_shards(docs_df, 5, tie_columns=["text"])
            assert not re.search(
                "Python|Arrow|Pandas|SinglePartition", executed_plan(sharded_df)
            )
            results.append(Counter(check_passthrough_columns(sharded_df.collect())))
    assert results[0] == results[1] and results[0].total() == len(rows)
    assert len({(row.doc_id, row.shard) for row in results[0]}) == len(dict(rows))
    for shard in range(5):
        slots = sorted(row.slot for row in results[0] if row.shard == shard)
        assert slots == list(range(len(slots)))


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(create_docs_df(spark, []), 3).collect() == []
    with pytest.raises(ValueError):
        assign_shards(create_docs_df(spark, []), 0)


def test_appending_shards_moves_only_rows_assigned_to_new_shards(spark):
    rows = [(n or None, f"text {n}") for n in range(1200)] + [
        (1, None),
        (2, ""),
        (2, ""),
    ]
    docs_df = with_clashing_columns(create_docs_df(spark, rows), "shard")
    moved_rows = check_passthrough_columns(
        assign_appended_shards(docs_df, 10, 12, tie_columns=["text"]).collect()
    )
    resharded_rows = assign_shards(docs_df, 12, tie_columns=["text"]).collect()
    assert Counter(moved_rows) == Counter(
        row for row in resharded_rows if row.shard >= 10
    )
    assert 160 < len(moved_rows) < 240
    assert assign_appended_shards(docs_df, 10, 10).isEmpty()
    assert assign_appended_shards(create_docs_df(spark, []), 1, 2).isEmpty()
    with pytest.raises(ValueError):
        assign_appended_shards(docs_df, 10, 9)


def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path):
    rows = [(n or None, f"text {n}") for n in range(300)] + [
        (1, None),
        (2, ""),
        (2, ""),
    ]
    sharded_df = assign_shards(create_docs_df(spark, rows), 3, tie_columns=["text"])
    path = tmp_path / "out"
    write_shards(sharded_df, str(path))
    written_df = spark.read.parquet(str(path)).select(*sharded_df.columns)
    assert Counter(written_df.collect()) == Counter(sharded_df.collect())
    assert {shard_dir.name for shard_dir in path.glob("shard=*")} == {
        "shard=0",
        "shard=1",
        "shard=2",
    }
    for file in path.rglob("*.parquet"):
        slots = pq.read_table(file)["slot"].to_pylist()
        assert slots == sorted(slots)
    with pytest.raises(AnalysisException):
        write_shards(sharded_df, str(path))
