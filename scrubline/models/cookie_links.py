"""Predict whether two browser cookies belong to the same person, without using sign-in data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    when,
)

from scrubline.models.scoring import with_score
from scrubline.operators.events import well_formed_events
from scrubline.operators.lookup import Lookup
from scrubline.sources.scratch import checkpoint

# Traits that two cookies may have in common, and the event fields that make up each.
_TRAIT_FIELDS = {
    "address": ("user_ipaddress",),
    "fingerprint": ("user_fingerprint",),
    "network_cookie": ("network_userid",),
    "position": ("geo_latitude", "geo_longitude"),
    "town": ("geo_city", "geo_country"),
    "provider": ("ip_isp",),
    "browser": ("useragent",),
    "screen": ("dvce_screenwidth", "dvce_screenheight"),
    "language": ("br_lang",),
    "time_zone": ("os_timezone",),
}

_PAIR_COLUMNS = ["low_cookie", "high_cookie"]


def _extract_traits(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the distinct traits of each cookie in ``pairs``, with their values hashed."""
    cookies = pairs.select(explode(array(*_PAIR_COLUMNS)).alias("cookie")).distinct()
    columns = [name for names in _TRAIT_FIELDS.values() for name in names]
    events = well_formed_events(lines, "domain_userid", *columns)
    stack_args = ", ".join(
        f"'{trait}', IF({names[0]} IS NULL, NULL, xxhash64({', '.join(names)}))"
        for trait, names in _TRAIT_FIELDS.items()
    )
    return (
        Lookup(cookies, ["cookie"])
        .join(events.withColumnRenamed("domain_userid", "cookie"))
        .selectExpr(
            "cookie", f"stack({len(_TRAIT_FIELDS)}, {stack_args}) AS (trait, value)"
        )
        .dropna()
        .distinct()
    )


def _build_pair_features(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Build shared-trait features for each pair in which both cookies have events.

    The join is driven by the cookie with fewer traits, so the cost of a pair is bounded by its
    smaller side even if the other is a bot with millions of traits.
    """
    traits = checkpoint(_extract_traits(lines, pairs))
    trait_counts = Lookup(traits.groupBy("cookie").count(), ["cookie"])
    ordered_pairs = (
        trait_counts.join(
            pairs.select(*_PAIR_COLUMNS, explode(array(*_PAIR_COLUMNS)).alias("cookie"))
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            expr("min(struct(count, cookie)).cookie AS cookie"),
            expr("max(struct(count, cookie)).cookie AS other"),
            count("*").alias("sides"),
        )
        .filter("sides = 2")
    )
    other_traits = traits.selectExpr(
        "cookie AS other", "trait", "value", "trait AS shared"
    )
    return (
        Lookup(ordered_pairs, ["cookie"])
        .join(traits)
        .join(other_traits, ["other", "trait", "value"], "left")
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            lit(1).alias("both_seen"),
            *(
                expr(f"max(int(shared = '{trait}')) AS same_{trait}")
                for trait in _TRAIT_FIELDS
            ),
        )
    )


def score_pairs(lines: DataFrame, pairs: DataFrame, held_out: Column) -> DataFrame:
    """Return each ``pair_id`` with ``label_use`` and its same-person probability as ``score``.

    ``pairs`` has ``cookie_a``, ``cookie_b`` and the nullable label ``same_person``. Labels for
    which ``held_out`` is true are excluded from training and reserved for evaluation.
    """
    label_use = when(col("same_person").isNull(), "unlabelled").when(
        held_out, "held_out"
    )
    labelled = pairs.select(
        "pair_id",
        least("cookie_a", "cookie_b").alias("low_cookie"),
        greatest("cookie_a", "cookie_b").alias("high_cookie"),
        label_use.otherwise("train").alias("label_use"),
        when(~held_out, col("same_person")).alias("label"),
    )
    features = Lookup(
        _build_pair_features(lines, labelled.select(*_PAIR_COLUMNS).distinct()),
        _PAIR_COLUMNS,
    )
    scored = with_score(
        features.join(labelled, "left"), features.rows.columns[len(_PAIR_COLUMNS) :]
    )
    return scored.select("pair_id", "label_use", "score")
