"""Tests for splitting, validating and casting event lines. All corrupted inputs are synthetic."""

import json
import random
import struct

import pytest

from scrubline.functions import documents, fields, paths, schema_keys
from scrubline.functions.sql import literal
from scrubline.functions.text import normalise_text, percent_encode
from scrubline.layout import FIELDS, FieldType
from scrubline.operators.events import parse_events
from scrubline.plans.inspection import list_entities, validate_lines
from tests import brute_force
from tests.support import (
    ACCOUNT_SCHEMA_PREFIX,
    entity,
    evaluate,
    event_line,
    create_lines_df,
    collect_sorted_rows,
    override_conf,
    wrap_in_envelope,
)
from tests.warehouses import INVALID_TYPED_TEXTS, VALID_TYPED_TEXTS


def test_is_well_formed_matches_python_reference(spark):
    years = ("0000", "1900", "2000", "2023", "2024")
    days = [
        f"{y}-{m:02}-{d:02}"
        for y in years
        for m in range(14)
        for d in (0, 1, 29, 30, 31, 32)
    ]
    numbers = [
        "0",
        "-",
        "+0",
        "1999999999",
        "2000000000",
        "-2147483649",
        "0" * 30 + "1",
        "1e5",
    ]
    lines = [
        *(
            event_line(**{name: text})
            for name, texts in INVALID_TYPED_TEXTS.items()
            for text in texts
        ),
        *(
            event_line(**{name: text})
            for name, texts in VALID_TYPED_TEXTS.items()
            for text in texts
        ),
        *(event_line(etl_tstamp=f"{day} 12:00:00.000") for day in days),
        *(
            event_line(**{name: text})
            for name in ("doc_width", "tr_tax")
            for text in numbers
        ),
        *("\t" * tabs for tabs in (0, 129, 130, 131)),
    ]
    expected = [brute_force.parse_event(line) is not None for line in lines]
    assert evaluate(spark, fields.is_well_formed("raw_line"), lines) == expected


def test_validate_lines_counts_invalid_fields_and_reports_first(spark):
    lines = [
        "",
        event_line(),
        event_line(br_cookies="yes", contexts="{", doc_width="wide"),
    ]
    assert collect_sorted_rows(validate_lines(create_lines_df(spark, lines))) == [
        (0, 1, None, None, False),
        (1, 131, 0, None, True),
        (2, 131, 3, "contexts", False),
    ]


def test_parse_events_casts_fields_and_returns_nulls_for_malformed_lines(spark):
    line = event_line(txn_id="+007", se_value="6.4e1", br_cookies="1", user_id=" x ")
    field_names = ["txn_id", "se_value", "br_cookies", "user_id", "app_id"]
    events_df = parse_events(create_lines_df(spark, [line, line + "\t"]), *field_names)
    assert collect_sorted_rows(events_df.select("well_formed", *field_names)) == [
        (False, None, None, None, None, None),
        (True, 7, 64.0, True, " x ", None),
    ]


def test_timestamps_parse_as_utc_without_changing_session_time_zone(spark):
    # This hour does not exist in Berlin because of the DST transition.
    timestamp = "2024-03-31 02:30:00.007"
    tz_conf = {"spark.sql.session.timeZone": "Europe/Berlin"}
    with override_conf(spark, tz_conf):
        events_df = parse_events(
            create_lines_df(spark, [event_line(etl_tstamp=timestamp)]), "etl_tstamp"
        )
        format_expr = fields.format_field(FieldType.TIME, "etl_tstamp")
        actual = collect_sorted_rows(
            events_df.selectExpr("unix_millis(etl_tstamp)", format_expr)
        )
        assert actual == [(1711852200007, timestamp)]
        assert spark.conf.get("spark.sql.session.timeZone") == "Europe/Berlin"


def test_canonical_text_uses_shortest_double_representation(spark):
    rng = random.Random(1)
    random_doubles = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(2000)]
    numbers = [number for number in random_doubles if 1e-300 < abs(number) < 1e300]
    numbers += [
        float(f"{digits}e{power}") for digits in (1, 2, 125) for power in range(-25, 25)
    ]
    numbers += [rng.uniform(-180, 180) for _ in range(500)]
    actual = evaluate(
        spark, fields.canonical_text(FieldType.DOUBLE, "raw_line"), map(repr, numbers)
    )
    assert actual == [brute_force.format_double(number) for number in numbers]


def test_extract_field_handles_every_field_position(spark):
    field_names = [field.name for field in FIELDS]
    extract_exprs = ", ".join(
        fields.extract_field("raw_line", field) for field in FIELDS
    )
    assert evaluate(spark, f"array({extract_exprs})", ["\t".join(field_names)]) == [
        field_names
    ]


def test_literal_round_trips_special_characters(spark):
    text = 'it\'s \\n "${env:HOME}" \\u0041 % \t 😀'
    assert evaluate(spark, literal(text), [""]) == [text]


def test_list_entities_skips_non_objects_and_preserves_indexes(spark):
    elements = [
        7,
        entity(f"{ACCOUNT_SCHEMA_PREFIX}/1-0-12", a=1),
        None,
        {"schema": "x", "data": []},
    ]
    entities_df = list_entities(
        create_lines_df(spark, [event_line(contexts=wrap_in_envelope(elements))])
    )
    assert collect_sorted_rows(entities_df.drop("line_id", "field_name")) == [
        (1, "example.shop", "account", "jsonschema", 1, 0, 12, 1, '{"a":1}'),
        (3, *[None] * 8),
    ]


def test_unpaired_surrogate_becomes_replacement_character(spark):
    payload = r'{"\ud800": 1, "\uD801": "\ud83d\ude00 \\ud800 \udc00\ud800 \u00e9"}'
    line = event_line(contexts=f'{{"data": {{"data": {payload}}}}}')
    actual = list_entities(create_lines_df(spark, [line])).first().payload
    assert json.loads(actual.replace("\N{REPLACEMENT CHARACTER}", "#")) == {
        "#": "😀 \\ud800 ## é"
    }


def collect_json_leaves(spark, payload):
    expression = documents.extract_leaves("parse_json(raw_line)")
    (leaves,) = evaluate(spark, expression, [json.dumps({"data": payload})])
    return {(leaf.steps, leaf.leaf_path, leaf.leaf_text) for leaf in leaves}


def test_extract_leaves_returns_exact_and_wildcard_paths(spark):
    payload = {"a": [1, {"b c": "x>"}, [], {}], "it's": None}
    assert collect_json_leaves(spark, payload) == {
        ("['a'][0]", "$.a[*]", None),
        ("['a'][1]['b c']", "$.a[*].b c", "x>"),
        ("['it''s']", "$.it's", None),
    }


def test_extract_leaves_handles_deep_nesting(spark):
    payload = "bottom"
    for _ in range(150):
        payload = {"d": payload}
    assert collect_json_leaves(spark, payload) == {
        ("['d']" * 150, "$" + ".d" * 150, "bottom")
    }


def test_normalise_path_maps_equivalent_paths_to_same_steps(spark):
    expected = {
        "$.a.b[0]": "['a']['b'][0]",
        "$['a'].b[000]": "['a']['b'][0]",
        "$.a[010]": "['a'][10]",
        "$['x.y[01]']": "['x.y[01]']",
    }
    assert evaluate(spark, paths.normalise_path("raw_line"), expected) == list(
        expected.values()
    )


@pytest.mark.parametrize(
    ("version", "accepted"),
    [
        ("1-0-1", ["1-0-1"]),
        ("1-0-*", ["1-0-1", "1-0-10"]),
        ("*-*-1", ["1-0-1", "1-2-1", "11-0-1"]),
    ],
)
def test_schema_criterion_matches_whole_version_components(spark, version, accepted):
    versions = [
        "1-0-1",
        "1-0-10",
        "1-2-1",
        "11-0-1",
        "1-0-01",
        "0-0-1",
        "1-0-*",
        "1-0-1-1",
    ]
    accepts_expr = schema_keys.accepts(
        literal(f"{ACCOUNT_SCHEMA_PREFIX}/{version}"), "raw_line"
    )
    results = evaluate(
        spark, accepts_expr, [f"{ACCOUNT_SCHEMA_PREFIX}/{v}" for v in versions]
    )
    assert [v for v, is_accepted in zip(versions, results) if is_accepted] == accepted


def test_normalise_text_trims_lowercases_and_normalises_unicode(spark):
    expected = {
        "  MIXED Case ": "mixed case",
        " ZOE\u0308": "zo\u00eb",
        "\u212a": "k",
        "ΟΔΟΣ": "οδος",
        "\u0130": "i\u0307",
        "\u00a0x\t": "\u00a0x\t",
    }
    assert evaluate(spark, normalise_text("raw_line"), expected) == list(
        expected.values()
    )


def test_percent_encode_escapes_all_but_unreserved_characters(spark):
    encoded = evaluate(spark, percent_encode("raw_line"), ["a+b c*~-._%7E@é"])
    assert encoded == ["a%2Bb%20c%2A~-._%257E%40%C3%A9"]
