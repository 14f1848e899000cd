"""Join a large, possibly skewed table to a lookup table, choosing the strategy by measured size."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from scrubline.operators.sieve import BloomFilter
from scrubline.session import max_broadcast_bytes, prepare_session
from scrubline.sources.scratch import checkpoint_with_metrics

_BYTES_PER_ROW = 32
_BYTES_PER_COLUMN = 16


def _estimate_row_bytes(schema: StructType) -> str:
    terms = [f"{_BYTES_PER_ROW + _BYTES_PER_COLUMN * len(schema)}L"]
    for column in schema:
        if isinstance(column.dataType, StringType | BinaryType):
            terms.append(f"coalesce(octet_length({column.name}), 0)")
        elif not isinstance(column.dataType, AtomicType):
            raise TypeError(f"cannot measure the nested column {column.name}")
    return " + ".join(terms)


class Lookup:
    """The right side of an equi-join, checkpointed and measured in a single pass.

    The table is broadcast if it fits within the session's broadcast limit. Otherwise both sides are
    shuffled, after a Bloom filter has excluded the rows that cannot match. Because the table is
    materialised, adaptive query execution can also split the partition of a hot key, which Spark
    cannot do when the right side is an aggregate that is already partitioned.

    The join keys must have the same types on both sides. ``metric_exprs`` are extra aggregate
    expressions to compute during the checkpoint; their values are in ``summary``. A broadcast goes
    through the driver again for each action, so disable ``may_broadcast`` for a table that grows
    with the archive and is joined by many actions.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        metric_exprs: Sequence[str] = (),
        may_broadcast: bool = True,
    ):
        spark = prepare_session(rows.sparkSession)
        self.keys = list(keys)
        size_expr = f"coalesce(sum({_estimate_row_bytes(rows.schema)}), 0)"
        self.rows, metrics = checkpoint_with_metrics(
            rows, "count(*)", size_expr, *metric_exprs
        )
        self.count, size_bytes, *self.summary = metrics
        self.is_small = may_broadcast and size_bytes <= max_broadcast_bytes(spark)

    def hinted(self, rows: DataFrame) -> DataFrame:
        """Apply this table's join hint to ``rows``, which must be no larger than this table."""
        return broadcast(rows) if self.is_small else rows.hint("merge")

    def join(self, left: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``left`` to this table on the join keys."""
        if how in ("inner", "left_semi") and not self.is_small:
            left = self.candidates(left)
        return left.join(self.hinted(self.rows), self.keys, how)

    def candidates(self, left: DataFrame) -> DataFrame:
        """Return the rows of ``left`` that pass the Bloom filter, without a shuffle."""
        return self.sieve.passed(left, self.keys)

    def annotate(self, left: DataFrame, flag_col: str) -> DataFrame:
        """Left join to this table and add the boolean ``flag_col``, true for matched rows.

        Intended for a wide ``left`` that is cheap to scan: when this table is large, ``left`` is
        scanned twice so that only the candidates have to be shuffled.
        """
        right = self.hinted(self.rows.selectExpr("*", f"true AS {flag_col}"))
        if self.is_small:
            joined = left.join(right, self.keys, "left")
        else:
            joined = self.candidates(left).join(right, self.keys, "left")
            unmatched = self.sieve.stopped(left, self.keys)
            joined = joined.unionByName(unmatched, allowMissingColumns=True)
        return joined.selectExpr(
            f"* EXCEPT ({flag_col})", f"{flag_col} IS NOT NULL AS {flag_col}"
        )

    def unpartnered(self, left: DataFrame) -> DataFrame:
        """Anti join to this table. Like :meth:`annotate`, this may scan ``left`` twice."""
        if self.is_small:
            return self.join(left, "left_anti")
        unmatched = self.sieve.stopped(left, self.keys)
        return self.join(self.candidates(left), "left_anti").unionByName(unmatched)

    @cached_property
    def sieve(self) -> BloomFilter:
        """A Bloom filter over this table's join keys."""
        return BloomFilter(self.rows.select(*self.keys), self.count)
