"""Attribute each line to the earliest filed matching criterion, breaking ties by smallest ID."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from scrubline.operators.criteria import RULE_COLUMNS
from scrubline.operators.rule_index import RuleIndex


def earliest_filing(df: DataFrame, *keys: str) -> DataFrame:
    """Return the minimum (``filed_at``, ``criterion_id``) pair for each key."""
    earliest = expr("min(struct(filed_at, criterion_id)) AS earliest")
    return df.groupBy(*keys).agg(earliest).select(*keys, "earliest.*")


class FilingIndex:
    """An index for finding the earliest filed criterion that matches a line."""

    def __init__(self, criteria: DataFrame):
        self._index = RuleIndex(earliest_filing(criteria, *RULE_COLUMNS))

    def first_hits(self, lines: DataFrame, *columns: str) -> DataFrame:
        """Return the earliest matching criterion per line. ``columns`` must form a unique key."""
        return earliest_filing(self._index.hits(lines, *columns), *columns)
