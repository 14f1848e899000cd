"""Statistics on line counts per identifier, for choosing the maximum matching proportion."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, percentile_approx, try_divide

from scrubline.operators.events import identifier_rows


def _count_lines_per_identifier(lines: DataFrame) -> DataFrame:
    return identifier_rows(lines).groupBy("field_name", "identifier_text").count()


def find_heavy_identifiers(lines: DataFrame, maximum: float) -> DataFrame:
    """Return identifiers so frequent that one criterion would reach the ``maximum`` proportion."""
    total = lines.count()
    heavy_hitters = _count_lines_per_identifier(lines).filter(
        try_divide("count", lit(total)) >= maximum
    )
    return heavy_hitters.selectExpr(
        "field_name",
        "identifier_text",
        "count AS estimated_lines",
        f"{total}L AS total_lines",
    )


def footprint_quantiles(lines: DataFrame, percentile_ranks: Sequence[int]) -> DataFrame:
    """Return percentiles of lines per identifier for each field, accurate to 0.01% in rank."""
    ranks = f"array({', '.join(map(str, percentile_ranks))})"
    field_stats = (
        _count_lines_per_identifier(lines)
        .groupBy("field_name")
        .agg(
            count("*").alias("identifiers"),
            F.max("count").alias("max_lines"),
            percentile_approx("count", [rank / 100 for rank in percentile_ranks]).alias(
                "found"
            ),
        )
    )
    return field_stats.selectExpr(
        "*", "posexplode(found) AS (place, footprint_lines)"
    ).selectExpr(
        "field_name",
        f"{ranks}[place] AS percentile_rank",
        "identifiers",
        "max_lines",
        "footprint_lines",
    )
