"""Column expressions and join helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform, xxhash64

from scrubline.operators.sieve import BloomFilter


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often ``body`` uses it."""
    return transform(array(value), lambda x: body(x))[0]


def text_or_empty(name: str) -> Column:
    """Return the named column with nulls replaced by empty strings."""
    return coalesce(col(name), lit(""))


def hash_128(*values: Column | str) -> dict[str, Column]:
    """Return a 128-bit hash as two columns; a 64-bit hash would collide on a large corpus."""
    return {"hash_high": xxhash64(*values), "hash_low": xxhash64(lit(1), *values)}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its mapping key, for use in ``select``."""
    return [column.alias(name) for name, column in columns.items()]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def enrich_from_lookup(
    df: DataFrame,
    keys: Mapping[str, Column],
    lookup_df: DataFrame,
    derive_columns: Callable[[Column], dict[str, Column]],
    for_few: bool = False,
) -> DataFrame:
    """Left join ``df`` to a materialized lookup table and add columns derived from the match.

    ``keys`` maps columns of ``lookup_df`` to join expressions over ``df``; the join is null-safe.
    ``derive_columns`` receives the matching row as a struct, or null if there is none. New columns
    replace those of the same name; other column names in the two inputs cannot collide.

    The lookup table grows with the corpus and is never broadcast. Set ``for_few`` when few rows
    match: ``df`` is then scanned twice, so rows rejected by a Bloom filter can skip the shuffle.
    """
    match_col = unique_column_name(df, "fact")
    join_condition = reduce(
        and_, (col("key")[name].eqNullSafe(col(match_col)[name]) for name in keys)
    )
    keyed = df.select(
        struct("*").alias("row"), struct(*alias_columns(keys)).alias("key")
    )
    lookup_structs = lookup_df.select(struct("*").alias(match_col)).hint("merge")
    if for_few and (bloom_filter := _build_bloom_filter(lookup_df, keys)).is_useful:
        key_cols = [f"key.{name}" for name in keys]
        joined = bloom_filter.passed(keyed, key_cols).join(
            lookup_structs, join_condition, "left"
        )
        joined = joined.unionByName(
            bloom_filter.stopped(keyed, key_cols), allowMissingColumns=True
        )
    else:
        joined = keyed.join(lookup_structs, join_condition, "left")
    return (
        joined.select("row.*", match_col)
        .withColumns(derive_columns(col(match_col)))
        .drop(match_col)
    )


def join_with_prefilter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or semi join to a materialized table, using a Bloom filter to shuffle fewer rows."""
    if (bloom_filter := _build_bloom_filter(lookup_df, keys)).is_useful:
        df = bloom_filter.passed(df, keys)
    return df.join(lookup_df.hint("merge"), list(keys), how)


def _build_bloom_filter(df: DataFrame, keys: Iterable[str]) -> BloomFilter:
    return BloomFilter(df.select(*keys), df.count())
