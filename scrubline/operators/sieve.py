"""Membership filters that exclude rows whose key is definitely not in a set, without a shuffle."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    collect_list,
    collect_set,
    expr,
    flatten,
    octet_length,
    sort_array,
    struct,
)

from scrubline.functions import bloom
from scrubline.functions.sql import is_in, let
from scrubline.session import max_filter_bytes

_BYTES_PER_BLOCK = 64
# Filters are overprovisioned up to this size, so that checking the first word rejects most keys.
_PREFERRED_MIN_BLOCKS = 4096
# At this load factor, a filter still rejects two thirds of the keys that are not in the set.
_MAX_LOAD_FACTOR = 4


class BloomFilter:
    """A Bloom filter over at most ``count`` keys, with few false positives and no false negatives.

    The filter is sent to tasks as the result of a scalar subquery. Unlike a broadcast join, this
    allows probing any number of keys per row. Its size is capped by the session's limit; if that
    overloads it, ``is_fine`` is false: it is still correct, but has more false positives.
    """

    def __init__(self, keys: DataFrame, count: int):
        spark = keys.sparkSession
        target_blocks = max(
            count // bloom.KEYS_PER_BLOCK, min(count, _PREFERRED_MIN_BLOCKS)
        )
        self._blocks = (
            min(target_blocks, max_filter_bytes(spark) // _BYTES_PER_BLOCK) + 1
        )
        load_factor = count / (self._blocks * bloom.KEYS_PER_BLOCK)
        self.is_fine = load_factor <= 1
        self.is_useful = load_factor <= _MAX_LOAD_FACTOR

        hashes = keys.selectExpr(f"{_hash_key(keys.columns)} AS key_hash")
        empty_blocks = spark.range(0, self._blocks, 1, 1).selectExpr(
            "id", "bigint(NULL)"
        )
        blocks = (
            hashes.selectExpr(
                f"{bloom.block_index('key_hash', self._blocks)} AS block", "key_hash"
            )
            .union(empty_blocks)
            .groupBy("block")
            .agg(expr(bloom.aggregate_block_words("key_hash")).alias("words"))
            .select("block", array("words.*").alias("words"))
        )
        sorted_blocks = sort_array(collect_list(struct("block", "words")))
        self._words = blocks.select(flatten(sorted_blocks["words"]))

    def holds(self, *key: str) -> str:
        """Return a SQL membership test for a key. Only valid within :meth:`with_column`."""
        offset = f"int({bloom.WORDS_PER_BLOCK} * {bloom.block_index('key_hash', self._blocks)})"
        has_bits = bloom.has_bits(
            lambda word: f"sieve_words[{offset} + {word}]", "key_hash"
        )
        return let("key_hash", _hash_key(key), has_bits)

    def with_column(self, df: DataFrame, name: str, expression: str) -> DataFrame:
        """Add a column computed from an expression that uses :meth:`holds`."""
        # Reference the column once, so Spark inlines the subquery instead of copying it per row.
        bound_expr = let("sieve_words", "sieve_filter", expression)
        with_filter = df.withColumn("sieve_filter", self._words.scalar())
        return with_filter.selectExpr(
            "* EXCEPT (sieve_filter)", f"{bound_expr} AS {name}"
        )

    def passed(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows that pass the filter. ``key`` has one expression per key column."""
        return (
            self.with_column(df, "passes", self.holds(*key))
            .filter("passes")
            .drop("passes")
        )

    def stopped(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows that the filter rejects, the exact complement of :meth:`passed`."""
        return (
            self.with_column(df, "passes", self.holds(*key))
            .filter("NOT passes")
            .drop("passes")
        )


class TextBloomFilter(BloomFilter):
    """A :class:`BloomFilter` for strings that skips hashing when no key has the same length."""

    def __init__(self, texts: DataFrame, count: int):
        super().__init__(texts, count)
        self._lengths = sorted(
            texts.agg(collect_set(octet_length(*texts.columns))).first()[0]
        )

    def holds(self, text: str) -> str:
        """Return a SQL membership test for a string. Only valid within :meth:`with_column`."""
        if not self._lengths:
            return "false"
        lengths = ", ".join(map(str, self._lengths))
        return f"(octet_length({text}) IN ({lengths}) AND {super().holds(text)})"


class InListFilter:
    """An alternative to :class:`BloomFilter` that inlines a few strings into the query plan.

    It is exact and avoids the Spark jobs that would build a Bloom filter for every action.
    """

    def __init__(self, texts: Collection[str]):
        self._texts = texts

    def holds(self, text: str) -> str:
        """Return SQL testing whether a string is in the list."""
        return is_in(text, self._texts)

    def with_column(self, df: DataFrame, name: str, expression: str) -> DataFrame:
        """Add a column computed from an expression that uses :meth:`holds`."""
        return df.selectExpr("*", f"{expression} AS {name}")


def _hash_key(key: Sequence[str]) -> str:
    return f"xxhash64({', '.join(key)})"
