"""Test criteria parsing, validation and serialization. The malformed lines are synthetic."""

import pytest

from scrubline.errors import InvalidCriteriaError, InvalidSchemaCriterionError
from scrubline.jobs.criteria_files import write_missing_criteria, prune_criteria
from scrubline.operators.criteria import (
    CRITERIA_SCHEMA,
    MEMBER_NAMES,
    criterion_line,
    parse_criteria,
    require_valid,
    valid_criteria,
)
from scrubline.plans.conformance import check_conformance
from scrubline.queries.erasure import erase_mixed_schema_criteria
from scrubline.schemas import load_published_schemas
from scrubline.sources.tables import Warehouse
from scrubline.sources.text import read_lines
from tests import brute_force
from tests.support import (
    ACCOUNT_SCHEMA_PREFIX,
    criterion,
    create_criterion_lines_df,
    event_line,
    json_body,
    pojo_body,
    pojo_criterion,
    read_text,
    collect_sorted_rows,
    write_text,
)
from tests.warehouses import (
    INVALID_PATTERN_CRITERIA,
    INVALID_CRITERIA,
    raw_lines,
    write_warehouse,
)


def test_parsing_matches_reference_implementation(spark, odd_warehouse):
    for row in parse_criteria(Warehouse(spark, odd_warehouse).backlog).collect():
        members = tuple(
            row[name] for name in ("kind", *MEMBER_NAMES) if row[name] is not None
        )
        assert (row.error_kind or members) == brute_force.parse_criterion(row.raw_line)


def test_pojo_takes_precedence_over_json(spark):
    mixed_body = {
        "json": json_body("contexts", f"{ACCOUNT_SCHEMA_PREFIX}/1-0-0", "$.email", "b"),
        "pojo": pojo_body("user_id", "a"),
    }
    parsed_df = parse_criteria(
        create_criterion_lines_df(spark, [criterion(mixed_body)])
    )
    assert collect_sorted_rows(parsed_df.select("kind", *MEMBER_NAMES)) == [
        ("pojo", "user_id", "a", None, None)
    ]


def test_validation_error_reports_all_invalid_lines(spark):
    invalid_lines = INVALID_CRITERIA * 100
    with pytest.raises(
        InvalidCriteriaError, match=f"{len(invalid_lines)} invalid"
    ) as exc_info:
        require_valid(
            create_criterion_lines_df(
                spark, [pojo_criterion("user_id", "a"), *invalid_lines]
            )
        )
    assert sorted(
        row.raw_line for row in exc_info.value.invalid_lines.collect()
    ) == sorted(invalid_lines)


def test_error_report_is_readable_after_source_file_is_overwritten(spark, tmp_path):
    path = write_text(
        tmp_path / "criteria.json", [f"line {n}" for n in range(1199)] + ["{}"]
    )
    expected_summary = "1199 not_json_object, 1 wrong_schema"
    with pytest.raises(InvalidCriteriaError, match=expected_summary) as exc_info:
        require_valid(read_lines(spark, path))
    write_text(tmp_path / "criteria.json", [pojo_criterion("user_id", "a")])
    assert exc_info.value.invalid_lines.distinct().count() == 1200
    assert exc_info.value.report_path in str(exc_info.value)


def test_malformed_schema_criterion_raises_specific_error(spark):
    with pytest.raises(InvalidSchemaCriterionError):
        require_valid(
            create_criterion_lines_df(spark, ["", INVALID_PATTERN_CRITERIA[0]])
        )


def test_criteria_schema_is_configurable(spark):
    schema = "iglu:example.other/removal_criteria/jsonschema/1-0-0"
    lines = create_criterion_lines_df(
        spark, [criterion({"pojo": pojo_body("user_id", "a")}, schema)]
    )
    assert (valid_criteria(lines).count(), require_valid(lines, schema).count()) == (
        0,
        1,
    )


def test_mixed_schema_file_accepts_only_allowed_schemas(spark, tmp_path):
    schema_v2 = CRITERIA_SCHEMA.replace("1-0-0", "2-0-0")
    criteria = [
        ("ada", CRITERIA_SCHEMA),
        ("ada", schema_v2),
        ("bob", schema_v2),
        ("eve", f"{schema_v2}0"),
    ]
    criteria = [
        criterion({"pojo": pojo_body("user_id", user)}, schema)
        for user, schema in criteria
    ]
    with pytest.raises(InvalidCriteriaError, match="1 wrong_schema"):
        require_valid(
            create_criterion_lines_df(spark, criteria), CRITERIA_SCHEMA, schema_v2
        )

    lines = [
        *(event_line(user_id=user) for user in ("ada", "bob", "eve")),
        "",
        "cut\tada",
    ]
    tables = {
        "archive_lines": [(n, "r1", "part-0", line) for n, line in enumerate(lines)],
        "criteria_files": [(n, "draft", n, line) for n, line in enumerate(criteria)],
    }
    result_df = erase_mixed_schema_criteria(spark, write_warehouse(tmp_path, tables))
    assert collect_sorted_rows(result_df) == [
        (CRITERIA_SCHEMA, 1, 1, 2, 3, 2),
        (schema_v2, 2, 2, 2, 3, 2),
    ]


def test_criterion_serialization_round_trips(spark, odd_warehouse):
    criteria = valid_criteria(Warehouse(spark, odd_warehouse).backlog)
    for original, serialized in criteria.select("raw_line", criterion_line()).collect():
        assert brute_force.parse_criterion(serialized) == brute_force.parse_criterion(
            original
        )


def test_published_schema_agrees_with_job_validation(spark, odd_warehouse):
    conformance_df = check_conformance(
        Warehouse(spark, odd_warehouse).backlog, load_published_schemas()
    )
    for row in conformance_df.collect():
        assert row.is_valid == (not row.messages) == brute_force.is_valid(row.raw_line)


def test_conformance_reports_all_violations_per_line(spark):
    line = criterion(
        {"json": {"fieldName": 7, "schemaCriterion": "x", "jsonPath": "$"}}
    )
    conformance_df = check_conformance(
        create_criterion_lines_df(spark, [line]), load_published_schemas()
    )
    assert [
        message.partition(" ^")[0] for message in conformance_df.first().messages
    ] == [
        "$.data.json must have valueForWhichEventWillBeDeleted",
        "$.data.json.fieldName must be of type string",
        "$.data.json.schemaCriterion must match",
    ]


@pytest.mark.parametrize(
    ("types", "accepted"),
    [("integer", [5, 5.0]), (["number", "null"], [5, 5.0, 5.5, None])],
)
def test_conformance_supports_integer_and_union_types(spark, types, accepted):
    values = [5, 5.0, 5.5, "5", None, True, [5]]
    lines = create_criterion_lines_df(
        spark, [criterion(value, "any") for value in values]
    )
    valid_df = check_conformance(lines, {"any": {"type": types}}).filter("is_valid")
    assert [
        values[index]
        for (index,) in collect_sorted_rows(valid_df.select("criterion_id"))
    ] == accepted


def test_conformance_rejects_unsupported_keyword(spark):
    with pytest.raises(ValueError, match="maxLength"):
        check_conformance(
            create_criterion_lines_df(spark, []), {"any": {"maxLength": 3}}
        )


def test_pruned_criteria_match_same_lines(spark, odd_warehouse, tmp_path):
    criteria = valid_criteria(Warehouse(spark, odd_warehouse).backlog)
    dropped_count = prune_criteria(criteria, f"{tmp_path}/short").count()
    pruned = read_text(tmp_path / "short")
    original = raw_lines("criteria_backlog")
    assert dropped_count > 0 and pruned.total() == criteria.count() - dropped_count
    for line in raw_lines("archive_lines"):
        assert brute_force.matches(pruned, line) == brute_force.matches(original, line)


def test_no_criteria_are_missing_after_backfill(spark, odd_warehouse, tmp_path):
    warehouse = Warehouse(spark, odd_warehouse)
    changes = warehouse.request_changes
    backlog = warehouse.backlog.select("request_id", "raw_line")
    missing_df = write_missing_criteria(
        changes, valid_criteria(backlog), f"{tmp_path}/new"
    )
    assert (
        require_valid(read_lines(spark, f"{tmp_path}/new")).count()
        == missing_df.count()
        > 0
    )

    backfilled_df = valid_criteria(
        backlog.union(missing_df.select("request_id", "criterion_line"))
    )
    assert write_missing_criteria(changes, backfilled_df, f"{tmp_path}/again").isEmpty()
