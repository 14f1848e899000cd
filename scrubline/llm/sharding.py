"""Stable sharding by jump consistent hashing (Lamping and Veach, 2014), as column expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    lit,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from scrubline.llm.columns import unique_column_name
from scrubline.llm.runtime import get_shuffle_partitions

# The multiplier of the published 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757
# Spark raises on multiplication overflow, so the state is kept in 32-bit halves. Treating the
# multiplier's low half as signed keeps every partial product within 63 bits.
_MULTIPLIER_LOW = (_MULTIPLIER + 2**31) % 2**32 - 2**31
_MULTIPLIER_HIGH = (_MULTIPLIER - _MULTIPLIER_LOW) >> 32
# A key jumps about ln(num_shards) times; the probability of exceeding this limit is below 1e-50.
_MAX_JUMPS = 128
_CELLS_PER_PARTITION = 8


def _low_32_bits(value: Column) -> Column:
    return value.bitwiseAND(2**32 - 1)


def _jump_state(high: Column, low: Column, shard: Column, target: Column) -> Column:
    fields = {"high": high, "low": low, "shard": shard, "target": target}
    return struct(*(value.cast("long").alias(name) for name, value in fields.items()))


def _jump_step(state: Column) -> Column:
    product = state["low"] * _MULTIPLIER_LOW + 1
    cross_terms = _low_32_bits(state["low"] * _MULTIPLIER_HIGH) + _low_32_bits(
        state["high"] * _MULTIPLIER_LOW
    )
    high = _low_32_bits(shiftright(product, 32) + cross_terms)
    target = floor((state["target"] + 1) * (float(2**31) / (shiftright(high, 1) + 1)))
    return _jump_state(high, _low_32_bits(product), state["target"], target)


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the shard for a 64-bit key, matching other jump consistent hash implementations."""
    if not 1 <= num_shards < 2**31:
        raise ValueError("the number of shards must be a positive 32-bit integer")
    return aggregate(
        sequence(lit(1), lit(min(num_shards, _MAX_JUMPS))),
        _jump_state(shiftrightunsigned(key, 32), _low_32_bits(key), lit(-1), lit(0)),
        lambda state, _: when(
            state["target"] < num_shards, _jump_step(state)
        ).otherwise(state),
        lambda state: state["shard"].cast("int"),
    )


def shard_for_key(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard for a key of any type, including null, hashed as a string.

    Adding a shard moves ``1 / (num_shards + 1)`` of the keys to it; no other key moves.
    """
    return jump_hash(xxhash64(key.cast("string")), num_shards)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key_column: str = "doc_id",
    tie_columns: Sequence[str] = (),
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, its contiguous zero-based index in the shard.

    Slots are ordered by a hash of the key and ``tie_columns``, giving a reproducible pseudorandom
    order. To avoid numbering a whole shard in one task, hash ranges (cells) are numbered separately
    and offset by the row count of preceding cells. ``tie_columns`` also salt hot keys across cells.

    Rows with equal keys, including null, share a shard. Rows that also match on ``tie_columns`` get
    adjacent slots. Existing ``shard`` and ``slot`` columns are replaced, all others pass through,
    and empty input gives empty output.
    """
    shard = shard_for_key(col(key_column), num_shards)
    sort_hash = xxhash64(lit("slot"), key_column, *tie_columns)
    target_cells = _CELLS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    cell_bits = (target_cells // num_shards).bit_length()
    bucketed = df.select(
        struct("*").alias("row"),
        shard.alias("shard"),
        shiftright(sort_hash, 63 - cell_bits).alias("cell"),
        sort_hash.alias("place"),
    )
    shard_window = Window.partitionBy("shard").orderBy("cell")
    offsets = (
        bucketed.groupBy("shard", "cell")
        .count()
        .withColumn("offset", F.sum("count").over(shard_window) - col("count"))
    )
    cell_window = Window.partitionBy("shard", "cell").orderBy(
        "place", col("row")[key_column]
    )
    slot = col("offset") + row_number().over(cell_window) - 1
    assignment_column = unique_column_name(df, "seat")
    assigned = bucketed.join(offsets, ["shard", "cell"]).select(
        "row.*", struct("shard", slot.alias("slot")).alias(assignment_column)
    )
    return assigned.withColumns(
        {name: col(assignment_column)[name] for name in ("shard", "slot")}
    ).drop(assignment_column)


def assign_appended_shards(
    df: DataFrame,
    num_shards: int,
    new_num_shards: int,
    key_column: str = "doc_id",
    tie_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the rows that move when resharding from ``num_shards`` to ``new_num_shards``.

    These are the rows :func:`assign_shards` would put in the added shards, with their new ``shard``
    and ``slot`` and the same edge-case handling. No other rows are shuffled.
    """
    if not 1 <= num_shards <= new_num_shards:
        raise ValueError("shards can only be appended, and to at least one")
    moved_rows = df.filter(shard_for_key(col(key_column), new_num_shards) >= num_shards)
    return assign_shards(moved_rows, new_num_shards, key_column, tie_columns)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write sharded rows as Parquet, with one ``shard=<number>`` partition per non-empty shard.

    Each file is sorted by ``slot``, with no additional shuffle. ``path`` must not already exist.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
