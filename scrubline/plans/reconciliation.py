"""Reconcile the outputs of a completed erasure against its input."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from scrubline.functions.text import digest
from scrubline.operators.matching import Matcher

_COUNT_COLUMNS = (
    "expected_matching",
    "expected_non_matching",
    "found_matching",
    "found_non_matching",
)


def reconcile(
    lines: DataFrame, criteria: DataFrame, matching: DataFrame, non_matching: DataFrame
) -> DataFrame:
    """Return one row per distinct line that is missing, duplicated, altered or in the wrong output.

    ``lines``, ``matching`` and ``non_matching`` only need a ``raw_line`` column. Lines are shuffled
    and reported as SHA-256 digests. The result is empty for a correct erasure.
    """
    dfs_by_category = {
        "IF(matched, 'expected_matching', 'expected_non_matching')": Matcher(
            criteria
        ).flag(lines),
        "'found_matching'": matching,
        "'found_non_matching'": non_matching,
    }
    digests = (
        df.selectExpr(
            f"{digest('raw_line')} AS line_digest", f"{category_expr} AS tally"
        )
        for category_expr, df in dfs_by_category.items()
    )
    return (
        reduce(DataFrame.union, digests)
        .groupBy("line_digest")
        .agg(
            *(expr(f"count_if(tally = '{name}') AS {name}") for name in _COUNT_COLUMNS)
        )
        .filter(
            "expected_matching <> found_matching OR expected_non_matching <> found_non_matching"
        )
        .selectExpr("lower(hex(line_digest)) AS line_sha256", *_COUNT_COLUMNS)
    )
