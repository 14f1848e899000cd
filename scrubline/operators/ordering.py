"""Row numbers and running totals over groups of any size.

A window function would sort each group in a single task. Instead, the rows are range-partitioned
and numbered within each partition; only the partition totals are accumulated per group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from scrubline.operators.lookup import Lookup
from scrubline.sources.scratch import checkpoint


def _with_slice_offsets(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], weight: Column
) -> DataFrame:
    """Range-partition ``df`` and add the partition ID (``slice``) and per-group offsets.

    ``place`` is the row's zero-based index within its group and partition. ``weight_before`` is the
    group's total weight in all preceding partitions.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*group, *order)
        .sortWithinPartitions(*group, *order)
        .selectExpr(
            "*",
            "spark_partition_id() AS slice",
            "monotonically_increasing_id() AS place",
        )
    )
    totals = partitioned.groupBy(*group, "slice").agg(
        F.sum(weight).alias("weight"), F.min("place").alias("first_place")
    )
    running_total = F.sum("weight").over(Window.partitionBy(*group).orderBy("slice"))
    offsets = totals.withColumn("weight_before", running_total - col("weight")).drop(
        "weight"
    )
    with_offsets = Lookup(offsets, [*group, "slice"]).join(partitioned, "left")
    return with_offsets.withColumn("place", expr("place - first_place"))


def with_row_number(
    df: DataFrame, name: str, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add a row number that starts at 1 within each group."""
    with_offsets = _with_slice_offsets(df, group, order, lit(1))
    return with_offsets.selectExpr(*df.columns, f"weight_before + place + 1 AS {name}")


def with_running_total(
    df: DataFrame, name: str, weight: str, order: Sequence[str]
) -> DataFrame:
    """Add the cumulative sum of ``weight``, up to and including the current row."""
    partition_sum = f"sum({weight}) OVER (PARTITION BY slice ORDER BY place)"
    with_offsets = _with_slice_offsets(df, (), order, col(weight))
    return with_offsets.selectExpr(
        *df.columns, f"weight_before + {partition_sum} AS {name}"
    )
