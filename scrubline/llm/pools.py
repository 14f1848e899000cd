"""Partition hash bucket members into bounded comparison tasks without enumerating pairs.

Near-duplicates share many buckets, so buckets with the same minimum id are merged into a *pool*,
and each member is shuffled once per pool instead of once per bucket. A large pool is split into
*blocks*, and each task compares one pair of blocks, called a *tile*.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from scrubline.llm.columns import join_with_prefilter
from scrubline.llm.runtime import StoreFn


def assign_pools(postings: DataFrame, store: StoreFn) -> DataFrame:
    """Return one row per member and ``pool``, skipping singleton buckets.

    All columns of ``postings`` other than ``bucket`` describe the member and must include ``id``.
    ``crowd`` is the total size of the member's buckets in that pool.
    """
    buckets = postings.groupBy("bucket").agg(
        F.min("id").alias("pool"), count("*").alias("crowd")
    )
    pooled_postings = join_with_prefilter(
        postings, store(buckets.filter("crowd > 1")), ["bucket"]
    )
    member_columns = [name for name in postings.columns if name != "bucket"]
    return pooled_postings.groupBy(*member_columns, "pool").agg(
        F.sum("crowd").alias("crowd")
    )


def open_tiles(
    members: DataFrame,
    pool_keys: Sequence[str],
    member_hash: Column,
    block_weight: int,
    store: StoreFn,
) -> DataFrame:
    """Assign each member a ``block`` and replicate it to that block's (``low``, ``high``) tiles.

    Members have a ``weight`` and a ``group``; members of the same group need not be compared. The
    group with the largest total weight is the pool's core, and its blocks are paired only with
    non-core blocks. The cost of a large near-duplicate group is therefore proportional to its size
    times the number of outliers.
    """

    def count_blocks(weight: Column) -> Column:
        return ceil(weight / block_weight)

    group_weights = members.groupBy(*pool_keys, "group").agg(
        F.sum("weight").alias("weight")
    )
    layouts = group_weights.groupBy(*pool_keys).agg(
        F.max(struct("weight", "group"))["group"].alias("core"),
        count_blocks(F.max("weight")).alias("core_blocks"),
        count_blocks(F.sum("weight") - F.max("weight")).alias("open_blocks"),
    )
    is_core = col("group") == col("core")
    num_non_core_blocks = col("open_blocks")
    num_core_blocks = col("core_blocks")
    core_block = num_non_core_blocks + pmod(member_hash, num_core_blocks)
    num_tiles = when(is_core, num_non_core_blocks).otherwise(
        num_non_core_blocks + num_core_blocks
    )
    return (
        members.join(store(layouts.filter(num_non_core_blocks > 0)), list(pool_keys))
        .withColumn(
            "block",
            when(is_core, core_block).otherwise(pmod(member_hash, num_non_core_blocks)),
        )
        .withColumn("partner", explode(sequence(lit(0), num_tiles - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select(*members.columns, "block", "low", "high")
    )
