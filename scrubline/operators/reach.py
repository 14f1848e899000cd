"""Count the distinct items matched by each request's rules.

Joining requests directly to their rules' items would fan out a bot's lines to every request that
names the bot. Heavy rules, those with both many requests and many items, are therefore counted once
per cohort (the ``crowd`` column): the requests that share the same set of heavy rules. Each request
then adds only the extra items matched by its remaining rules.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import countDistinct, expr

from scrubline.operators.lookup import Lookup


def count_reached_items(
    request_rules: DataFrame,
    items: DataFrame,
    many_requests: int = 4,
    many_items: int = 1000,
) -> DataFrame:
    """Return the distinct item count, ``reached``, per ``request_id`` and ``measure``.

    ``request_rules`` has distinct pairs of ``request_id`` and ``rule_id``; ``items`` has
    ``rule_id``, ``measure`` and ``item``. Both are scanned several times. The ``many_requests`` and
    ``many_items`` thresholds only affect performance.
    """
    popular = (
        request_rules.groupBy("rule_id").count().filter(f"count > {many_requests}")
    )
    high_volume = items.groupBy("rule_id").count().filter(f"count > {many_items}")
    heavy_rules = Lookup(
        popular.join(high_volume, "rule_id").select("rule_id"), ["rule_id"]
    )
    if not heavy_rules.count:
        grouped = (
            Lookup(request_rules, ["rule_id"])
            .join(items)
            .groupBy("request_id", "measure")
        )
        return grouped.agg(countDistinct("item").alias("reached"))

    request_rules = heavy_rules.annotate(request_rules, "is_heavy")
    hash_exprs = ", ".join(f"bit_xor(xxhash64({salt}, rule_id))" for salt in (1, 2))
    cohort_key = expr(f"concat_ws(':', {hash_exprs}) AS crowd")
    cohorts = Lookup(
        request_rules.filter("is_heavy").groupBy("request_id").agg(cohort_key),
        ["request_id"],
    )
    request_rules = cohorts.join(request_rules, "left")

    cohort_rules = (
        request_rules.filter("is_heavy").select("crowd", "rule_id").distinct()
    )
    shared = Lookup(cohort_rules, ["rule_id"]).join(items)
    shared = shared.select("crowd", "measure", "item").distinct()
    request_items = Lookup(request_rules.filter("NOT is_heavy"), ["rule_id"]).join(
        items
    )
    extra_counts = (
        request_items.join(shared, ["crowd", "measure", "item"], "left_anti")
        .groupBy("request_id", "measure")
        .agg(countDistinct("item").alias("count"))
    )
    shared_counts = Lookup(shared.groupBy("crowd", "measure").count(), ["crowd"]).join(
        cohorts.rows
    )
    return (
        extra_counts.unionByName(shared_counts.drop("crowd"))
        .groupBy("request_id", "measure")
        .agg(F.sum("count").alias("reached"))
    )
