"""Test JSON that exceeds Spark's parser limits. All inputs, valid or malformed, are synthetic."""

import json

from scrubline.functions import documents
from scrubline.operators.criteria import parse_criteria
from scrubline.operators.matching import Matcher
from tests.support import (
    ACCOUNT_SCHEMA_PREFIX,
    create_criteria_df,
    create_criterion_lines_df,
    evaluate,
    event_line,
    json_criterion,
    create_lines_df,
    pojo_criterion,
)

SCHEMA_KEY = f"{ACCOUNT_SCHEMA_PREFIX}/1-0-0"
LONG_NAME = "n" * 50_001
LONG_NUMBER = "9" * 1001


def nest_in_arrays(inner, depth=1000):
    return "[" * depth + inner + "]" * depth


def event_line_with_payload(members, **fields):
    contexts = f'{{"data": [{{"schema": "{SCHEMA_KEY}", "data": {{{members}}}}}]}}'
    return event_line(contexts=contexts, **fields)


def test_validates_json_beyond_parser_limits(spark):
    valid = [
        nest_in_arrays(""),
        nest_in_arrays('"]]\\"[", {"a" : [1, {}]}\t', 2500),
        '{"a":' * 1100 + "null" + "}" * 1100,
        f"[{nest_in_arrays('1', 999)}, {nest_in_arrays('2', 1201)}]",
        f"-{LONG_NUMBER}.{LONG_NUMBER}e+{LONG_NUMBER}",
        json.dumps({LONG_NAME: LONG_NAME, "😀" * 25_001: 1}),
    ]
    invalid = [
        nest_in_arrays("")[:-1],
        nest_in_arrays("") + "]",
        nest_in_arrays("") + " 1",
        nest_in_arrays("1,"),
        nest_in_arrays("1 2"),
        nest_in_arrays("{]}["),
        nest_in_arrays('"open'),
        nest_in_arrays('"\\x"'),
        "[" * 200 + "1" + nest_in_arrays("") + "]" * 200,
        f"0{LONG_NUMBER}",
        f'{{"{LONG_NAME}\\x": 1}}',
        f'["{LONG_NAME}": 1]',
    ]
    results = evaluate(spark, documents.is_valid_json("raw_line"), valid + invalid)
    assert results == [True] * len(valid) + [False] * len(invalid)


def test_matches_lines_beyond_parser_limits(spark, any_strategy):
    oversized = [
        f'"deep": {nest_in_arrays("")}',
        f'"n": {LONG_NUMBER}',
        f'"{LONG_NAME}": 1',
    ]
    special_chars_value = f'say "{LONG_NUMBER}" \\ é'
    matching = [
        *(event_line_with_payload(members, user_id="ada") for members in oversized),
        *(
            event_line_with_payload(f'{members}, "email": "ada"')
            for members in oversized
        ),
        event_line_with_payload(
            f'"deep": {nest_in_arrays(json.dumps(special_chars_value), 1100)}'
        ),
        event_line_with_payload(f'"{LONG_NAME}": "ada"'),
    ]
    non_matching = [
        event_line_with_payload(f'{members}, "note": "ada"') for members in oversized
    ]
    criteria = create_criteria_df(
        spark,
        pojo_criterion("user_id", "ada"),
        json_criterion("contexts", SCHEMA_KEY, "$.email", "ada"),
        json_criterion(
            "contexts", SCHEMA_KEY, "$.deep" + "[0]" * 1100, special_chars_value
        ),
        json_criterion("contexts", SCHEMA_KEY, f"$.{LONG_NAME}", "ada"),
    )
    flagged_df = Matcher(criteria).flag(create_lines_df(spark, matching + non_matching))
    match_flags = dict(flagged_df.select("line_id", "matched").collect())
    assert [match_flags[n] for n in sorted(match_flags)] == [True] * len(matching) + [
        False
    ] * len(non_matching)


def test_rejects_injected_end_of_document_sentinel(spark):
    injected_texts = ['{},"~end of document~"] junk', '{},"~end of document~"']
    assert evaluate(spark, documents.is_valid_json("raw_line"), injected_texts) == [
        False,
        False,
    ]
    first, second = (pojo_criterion("user_id", name) for name in ("ada", "bob"))
    lines = create_criterion_lines_df(spark, [f'{first},"~end of document~",{second}'])
    assert parse_criteria(lines).first().error_kind == "not_json_object"
