"""Compact summaries that contain no raw identifiers and can therefore be kept after an erasure."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    collect_set,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    log2,
    xxhash64,
)

from scrubline.layout import IDENTIFIER_FIELDS
from scrubline.operators.events import identifier_rows
from scrubline.operators.lookup import Lookup
from scrubline.operators.matching import Matcher
from scrubline.sources.scratch import materialize

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_SKETCH_PRECISION = 14

_FILE_KEYS = ("run_id", "file_name")
# A file's hash prefix space is 2^12 times its maximum number of identifiers.
_EXTRA_PREFIX_BITS = 12
_HASH_PREFIX_EXPR = "shiftrightunsigned(key_hash, 64 - bits) AS mark"


def sketch_erased_visitors(
    lines: DataFrame, criteria: DataFrame, folder: str
) -> DataFrame:
    """Write each run's count of matching lines and a HyperLogLog sketch of their visitors."""
    matching = Matcher(criteria).matching(lines, "run_id", "domain_userid")
    sketches = (
        matching.unionByName(lines.select("run_id"), allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            count("line_id").alias("matching_lines"),
            hll_sketch_agg("domain_userid", _SKETCH_PRECISION).alias("sketch"),
        )
    )
    return materialize(sketches, folder)


def estimate_visitors(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct erased visitors per run and across all runs."""
    per_run = sketches.selectExpr(
        "'run' AS scope", "run_id", "matching_lines", "sketch"
    )
    overall = sketches.selectExpr(
        "'all'", "''", "coalesce(sum(matching_lines), 0)", "hll_union_agg(sketch)"
    )
    visitors = coalesce(hll_sketch_estimate("sketch"), lit(0))
    return per_run.union(overall).withColumn("visitors", visitors).drop("sketch")


def summarise_files(lines: DataFrame, folder: str) -> DataFrame:
    """Write each file's identifier hash prefixes; ``mark`` holds the leading ``bits`` of a hash.

    Prefixes are just long enough to prune most files. Storing one row per distinct prefix makes
    the summary of a very large file as easy to build and probe as any other.
    """
    min_bits = ceil(log2(count("*") * len(IDENTIFIER_FIELDS))).cast("int")
    bit_widths = Lookup(
        lines.groupBy(*_FILE_KEYS).agg((min_bits + _EXTRA_PREFIX_BITS).alias("bits")),
        _FILE_KEYS,
    )
    hashes = identifier_rows(lines, *_FILE_KEYS).selectExpr(
        *_FILE_KEYS, "xxhash64(field_name, identifier_text) AS key_hash"
    )
    prefixes = (
        bit_widths.join(hashes, "left")
        .selectExpr(*_FILE_KEYS, "bits", _HASH_PREFIX_EXPR)
        .distinct()
    )
    return materialize(prefixes.sortWithinPartitions(*_FILE_KEYS, "mark"), folder)


def find_candidate_files(summaries: DataFrame, criteria: DataFrame) -> DataFrame:
    """Return the files that may match each plain criterion on an identifier field.

    There are no false negatives, and the false positive rate is at most about 1 in 4,000. The hash
    prefix is the join key, so a criterion is only ever paired with its candidate files.
    """
    bit_widths = summaries.agg(collect_set("bits")).collect()[0][0]
    probes = (
        criteria.filter(f"kind = 'pojo' AND field_name IN {IDENTIFIER_FIELDS}")
        .select(
            "criterion_id",
            xxhash64("field_name", "match_value").alias("key_hash"),
            explode(lit(bit_widths).cast("array<int>")).alias("bits"),
        )
        .selectExpr("criterion_id", "bits", _HASH_PREFIX_EXPR)
    )
    return (
        Lookup(probes, ["bits", "mark"])
        .join(summaries)
        .select("criterion_id", *_FILE_KEYS)
    )
