"""Test estimates against exact values and model ranking quality on held-out labels."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import bool_or, col, greatest, lit

from scrubline.jobs.summaries import find_candidate_files, summarise_files
from scrubline.layout import IDENTIFIER_FIELDS
from scrubline.models.cookie_links import score_pairs
from scrubline.models.personal_paths import PATH_COLUMNS, score_paths
from scrubline.queries import identifiers, impact, learning
from scrubline.sources.tables import Warehouse
from tests import brute_force
from tests.support import (
    create_criteria_df,
    event_line,
    create_lines_df,
    read_parquet_values,
    pojo_criterion,
    collect_sorted_rows,
)
from tests.warehouses import read_table


@pytest.fixture(params=["sample", "odd"])
def tables_dir(request, sample_data, odd_warehouse):
    return odd_warehouse if request.param == "odd" else str(sample_data / "sf0.01")


def extract_raw_lines(rows):
    return [row["raw_line"] for row in rows]


def test_match_proportion_estimates_are_within_sampling_error(spark, tables_dir):
    lines = extract_raw_lines(read_table(tables_dir, "archive_lines"))
    criteria_rows = read_table(tables_dir, "criteria_files")
    estimates = collect_sorted_rows(impact.match_proportion_estimate(spark, tables_dir))
    assert {row[0] for row in estimates} == {row["list_name"] for row in criteria_rows}
    for list_name, total, sample_size, estimate in estimates:
        criteria = extract_raw_lines(
            row for row in criteria_rows if row["list_name"] == list_name
        )
        exact = sum(brute_force.matches(criteria, line) for line in lines) / len(lines)
        assert (
            total == len(lines)
            and abs(sample_size - total / 10) <= 1.5 * math.sqrt(total) + 1
        )
        assert (
            abs(estimate - exact)
            <= 5 * math.sqrt(exact * (1 - exact) / sample_size) + 3 / sample_size
        )


def test_sketches_estimate_distinct_erased_visitors(spark, tables_dir):
    backlog = extract_raw_lines(read_table(tables_dir, "criteria_backlog"))
    cookies = defaultdict(list)
    for row in read_table(tables_dir, "archive_lines"):
        erased_cookies = []
        if brute_force.matches(backlog, row["raw_line"]):
            erased_cookies = [
                brute_force.parse_event(row["raw_line"]).get("domain_userid")
            ]
        cookies["run", row["run_id"]] += erased_cookies
        cookies["all", ""] += erased_cookies
    estimates = collect_sorted_rows(impact.erased_visitor_estimates(spark, tables_dir))
    assert {row[:2]: row[2] for row in estimates} == {
        key: len(cookies[key]) for key in cookies
    }
    for scope, run_id, _, visitors in estimates:
        assert visitors == pytest.approx(
            len(set(cookies[scope, run_id]) - {None}), rel=0.05
        )


def test_footprint_quantiles_are_within_rank_error(spark, tables_dir):
    lines = extract_raw_lines(read_table(tables_dir, "archive_lines"))
    events = [brute_force.parse_event(line) or {} for line in lines]
    counts_by_field = {
        name: sorted(Counter(event[name] for event in events if name in event).values())
        for name in IDENTIFIER_FIELDS
    }
    quantiles = collect_sorted_rows(
        identifiers.identifier_footprint_quantiles(spark, tables_dir)
    )
    assert len(quantiles) == 3 * sum(map(bool, counts_by_field.values()))
    for name, percentile, count, maximum, estimate in quantiles:
        sorted_counts = counts_by_field[name]
        tolerance = 0.005 * count + 1
        assert (count, maximum) == (
            len(sorted_counts),
            sorted_counts[-1],
        ) and estimate in sorted_counts
        min_rank = bisect_left(sorted_counts, estimate) + 1
        max_rank = bisect_right(sorted_counts, estimate)
        assert min_rank - tolerance <= percentile / 100 * count <= max_rank + tolerance


def test_file_summaries_have_no_false_negatives_and_few_false_positives(
    spark, tables_dir
):
    archive = read_table(tables_dir, "archive_lines")
    targets = [("pojo", name) for name in IDENTIFIER_FIELDS]
    is_hit = defaultdict(bool)
    for criterion_row in read_table(tables_dir, "criteria_files"):
        text = criterion_row["raw_line"]
        if (
            criterion_row["list_name"] == "extended"
            and brute_force.parse_criterion(text)[:2] in targets
        ):
            for row in archive:
                pair = criterion_row["criterion_id"], row["run_id"], row["file_name"]
                is_hit[pair] |= brute_force.hits(text, row["raw_line"])
    expected = {pair for pair in is_hit if is_hit[pair]}
    candidates = set(
        collect_sorted_rows(identifiers.file_skip_summaries(spark, tables_dir))
    )
    assert set() < expected <= candidates <= is_hit.keys()
    assert len(candidates - expected) <= 0.02 * (len(is_hit) - len(expected)) + 5


def test_many_criteria_yield_few_false_positive_files(spark, any_strategy, tmp_path):
    users = [f"made-up-user-{index}" for index in range(600)]
    lines = create_lines_df(spark, [event_line(user_id=user) for user in users])
    lines = lines.withColumn("file_name", greatest("line_id", lit(200)).cast("string"))
    summaries = summarise_files(lines, str(tmp_path / "summaries"))
    assert "made-up-user" not in read_parquet_values(tmp_path)

    criteria = create_criteria_df(
        spark, *(pojo_criterion("user_id", user) for user in users)
    )
    candidates = collect_sorted_rows(find_candidate_files(summaries, criteria))
    expected = {(index, "r1", str(max(index, 200))) for index in range(600)}
    assert (
        expected <= set(candidates)
        and len(set(candidates)) == len(candidates) < len(expected) + 30
    )


def area_under_curve(scored_df, label_column):
    held_out = (
        scored_df.filter("label_use = 'held_out'")
        .select(label_column, "score")
        .collect()
    )
    positives, negatives = (
        [s for label, s in held_out if label is target] for target in (True, False)
    )
    assert min(len(positives), len(negatives)) >= 10
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))


def test_personal_path_classifier_meets_auc_threshold_without_label_leakage(
    spark, sample_data
):
    sample_dir = str(sample_data / "sf0.01")
    warehouse = Warehouse(spark, sample_dir)
    is_held_out = col("label_id") % 4 == 0
    labels = warehouse.table("path_labels")
    scored_df = learning.personal_path_classifier(spark, sample_dir)
    path_labels = labels.groupBy(*PATH_COLUMNS).agg(
        bool_or("is_personal").alias("is_personal")
    )
    assert (
        area_under_curve(scored_df.join(path_labels, list(PATH_COLUMNS)), "is_personal")
        >= 0.8
    )

    flipped_df = labels.withColumn("is_personal", col("is_personal") != is_held_out)
    assert collect_sorted_rows(
        score_paths(warehouse.archive, flipped_df, is_held_out)
    ) == collect_sorted_rows(scored_df)


def test_cookie_link_model_meets_auc_threshold_without_label_leakage(
    spark, sample_data
):
    sample_dir = str(sample_data / "sf0.01")
    warehouse = Warehouse(spark, sample_dir)
    is_held_out = col("pair_id") % 4 == 0
    pairs = warehouse.table("cookie_pairs")
    scored_df = learning.cookie_link_model(spark, sample_dir)
    assert area_under_curve(scored_df.join(pairs, "pair_id"), "same_person") >= 0.75

    swapped_df = pairs.toDF("pair_id", "cookie_b", "cookie_a", "same_person")
    flipped_df = swapped_df.withColumn("same_person", col("same_person") != is_held_out)
    assert collect_sorted_rows(
        score_pairs(warehouse.archive, flipped_df, is_held_out)
    ) == collect_sorted_rows(scored_df)


@pytest.mark.parametrize(
    "model", [learning.personal_path_classifier, learning.cookie_link_model]
)
def test_models_score_edge_case_rows(spark, odd_warehouse, model):
    scores = [row.score for row in model(spark, odd_warehouse).collect()]
    assert scores and all(0 <= score <= 1 for score in scores)
