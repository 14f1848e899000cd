"""SimHash fingerprinting and Hamming-distance neighbour search, using column expressions.

See Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007).
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    arrays_zip,
    bit_count,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    inline,
    inline_outer,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from scrubline.llm.columns import alias_columns, text_or_empty, enrich_from_lookup
from scrubline.llm.runtime import (
    materialize_for_session,
    prepare_session,
    scratch_tables,
)

BITS = 64

_MAX_TERM_WEIGHT = 32


def compute_fingerprints(
    df: DataFrame, keys: Sequence[str], text_column: str = "text", term_words: int = 2
) -> DataFrame:
    """Compute a 64-bit SimHash ``fingerprint`` of the text for each distinct value of ``keys``.

    A term is ``term_words`` consecutive lowercased words, or fewer at the end of the text. Each bit
    is a weighted majority vote over the hashes of all term occurrences. Terms are weighted by
    length, so common short words contribute least. Ties give 0, so a text with no words has
    fingerprint 0. Rows with equal keys are aggregated into one fingerprint.

    Votes are aggregated map-side, so only one row per key is shuffled.
    """
    normalized = lower(text_or_empty(text_column))
    for whitespace in "\t\n\v\f\r":
        normalized = replace(normalized, lit(whitespace), lit(" "))
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    tokenized = df.select(*keys, array_remove(split(normalized, " "), "")).toDF(
        *key_aliases, "words"
    )

    shifted_words = {
        f"word_{i}": F.slice("words", i + 1, size("words")) for i in range(term_words)
    }
    term_length = sum(zeroifnull(octet_length(word)) for word in shifted_words)
    terms = tokenized.select(
        *key_aliases,
        inline_outer(arrays_zip(*shifted_words.values())).alias(*shifted_words),
    ).select(
        *key_aliases,
        xxhash64(*shifted_words).alias("hash"),
        least(term_length, lit(_MAX_TERM_WEIGHT)).cast("long").alias("weight"),
    )
    bit_vote_sql = "if(2 * sum((shiftright(hash, {0}) & 1) * weight) > sum(weight), shiftleft(1L, {0}), 0L)"
    fingerprint = expr(" | ".join(bit_vote_sql.format(bit) for bit in range(BITS)))
    return (
        terms.groupBy(*key_aliases)
        .agg(fingerprint.alias("votes"))
        .toDF(*keys, "fingerprint")
    )


def with_fingerprint(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    term_words: int = 2,
) -> DataFrame:
    """Add a ``fingerprint`` column to ``docs``, as defined by :func:`compute_fingerprints`.

    Every row is returned, and its fingerprint depends only on its text, even if its id is null or
    duplicated. Null text is treated as empty. An existing ``fingerprint`` column is replaced.
    """
    prepare_session(docs.sparkSession)
    join_keys = {"id": col(id_column), "text_hash": xxhash64(text_column)}
    texts = docs.select(*alias_columns(join_keys), col(text_column).alias("text"))
    fingerprints = materialize_for_session(
        compute_fingerprints(texts, list(join_keys), term_words=term_words)
    )
    return enrich_from_lookup(
        docs, join_keys, fingerprints, lambda row: {"fingerprint": row["fingerprint"]}
    )


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints, about 0.5 for unrelated texts."""
    return 1 - bit_count(left.bitwiseXOR(right)) / BITS


def table_masks(radius: int, blocks: int) -> list[int]:
    """Return a signed 64-bit mask of the prefix bits for each permuted table.

    Fingerprints within Hamming distance ``radius`` differ in at most that many of the ``blocks``,
    so they share the prefix of at least one table.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError(
            "there must be more blocks than the radius, and at most one per bit"
        )
    boundaries = [BITS * i // blocks for i in range(blocks + 1)]
    block_masks = [2**high - 2**low for low, high in zip(boundaries, boundaries[1:])]
    masks = map(sum, combinations(block_masks, blocks - radius))
    return [mask - 2**BITS if mask >> (BITS - 1) else mask for mask in masks]


def find_hamming_neighbours(
    df: DataFrame, radius: int = 3, blocks: int = 6, page_size: int = 1024
) -> DataFrame:
    """Find the ``neighbours`` within Hamming distance ``radius`` of each distinct ``fingerprint``.

    The search is exact. Large buckets are split into pages of about ``page_size`` fingerprints, and
    pages are compared pairwise, so a fingerprint's neighbours may span several rows. Each neighbour
    is listed once. Self-matches, nulls and fingerprints with no neighbours are omitted.
    """
    masks = [lit(mask).cast("long") for mask in table_masks(radius, blocks)]
    bucket_keys = ["table", "prefix"]
    prefixes = array(*(col("fingerprint").bitwiseAND(mask) for mask in masks))

    def is_neighbour(left: Column, right: Column) -> Column:
        """Check that distinct fingerprints are within ``radius`` and match in no earlier table."""
        diff_bits = left.bitwiseXOR(right)
        prefix_matches = array(*(diff_bits.bitwiseAND(mask) == 0 for mask in masks))
        is_within_radius = (bit_count(diff_bits) <= radius) & (diff_bits != 0)
        return is_within_radius & (
            array_position(prefix_matches, True) == col("table") + 1
        )

    with scratch_tables(df.sparkSession) as store:
        fingerprints = store(df.select("fingerprint").dropna().distinct())
        entries = fingerprints.select(
            "fingerprint", posexplode(prefixes).alias(*bucket_keys)
        )
        candidate_buckets = entries.groupBy(*bucket_keys).count().filter("count > 1")
        candidate_buckets = store(
            candidate_buckets.select(
                *bucket_keys, ceil(col("count") / page_size).alias("pages")
            )
        )
        pages = store(
            entries.join(candidate_buckets, bucket_keys)
            .groupBy(
                *bucket_keys,
                "pages",
                pmod(xxhash64("fingerprint"), "pages").alias("page"),
            )
            .agg(collect_list("fingerprint").alias("members"))
        )
        probe_pages = pages.select(
            *bucket_keys,
            explode(sequence(lit(0), col("pages") - 1)).alias("page"),
            col("members").alias("visitors"),
        )
        results = transform(
            "visitors",
            lambda probe: struct(
                probe.alias("fingerprint"),
                F.filter(
                    "members", lambda candidate: is_neighbour(probe, candidate)
                ).alias("neighbours"),
            ),
        )
        matches = F.filter(results, lambda result: size(result["neighbours"]) > 0)
        return materialize_for_session(
            probe_pages.join(pages, [*bucket_keys, "page"]).select(inline(matches))
        )
