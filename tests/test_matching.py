"""Tests for criteria matching under each execution strategy. All lines are synthetic."""

import re

import pytest

from scrubline.operators import matching
from scrubline.operators.matching import Matcher
from scrubline.operators.rule_index import RuleIndex
from scrubline.session import FILTER_BYTES_KEY
from scrubline.sources.scratch import materialize
from tests import brute_force
from tests.support import (
    ACCOUNT_SCHEMA_PREFIX,
    LARGE_DATA_CONF,
    LONG_CRITERIA_LIST_CONF,
    STRATEGY_CONFS,
    create_criteria_df,
    entity,
    event_line,
    executed_plan,
    json_criterion,
    create_lines_df,
    plan_nodes,
    pojo_criterion,
    override_conf,
    shuffled_columns,
    wrap_in_envelope,
)
from tests.warehouses import raw_lines

SCHEMA_KEY = f"{ACCOUNT_SCHEMA_PREFIX}/1-0-3"
EMAIL = "ada@mail.example"
SPECIAL_CHAR_VALUES = ['say "hi"', '"', "back\\slash", "new\nline"]


def contexts(*entities):
    return event_line(contexts=wrap_in_envelope(list(entities)))


CRITERIA = [
    pojo_criterion("user_id", "ada"),
    pojo_criterion("txn_id", "7"),
    pojo_criterion("doc_width", "007"),
    pojo_criterion("se_value", "1.25E7"),
    pojo_criterion("true_tstamp", "2024-03-01T10:00:00.000Z"),
    pojo_criterion("br_cookies", "1"),
    pojo_criterion("app_id", ""),
    pojo_criterion("page_title", SPECIAL_CHAR_VALUES[0]),
    *(
        json_criterion("contexts", f"{ACCOUNT_SCHEMA_PREFIX}/1-0-*", "$.email", v)
        for v in [EMAIL, "5", *SPECIAL_CHAR_VALUES]
    ),
    json_criterion("contexts", SCHEMA_KEY, "$.a.b[1]", EMAIL),
    json_criterion("contexts", SCHEMA_KEY, "$.all[*]", EMAIL),
    json_criterion("derived_contexts", SCHEMA_KEY, "$.note", ""),
]
MATCHING_CONTEXTS = contexts(entity(SCHEMA_KEY, email=EMAIL))
MATCHING = {
    "string field": event_line(user_id="ada"),
    "value in several fields": event_line(user_id="ada", page_title="ada"),
    "integer by its value": event_line(txn_id="+007"),
    "double by its value": event_line(se_value="12500000"),
    "time in its compared form": event_line(true_tstamp="2024-03-01 10:00:00.000"),
    "field with quotes": event_line(page_title=SPECIAL_CHAR_VALUES[0]),
    "entity": MATCHING_CONTEXTS,
    "later entity": contexts(
        7, entity(SCHEMA_KEY, email="bob"), entity(SCHEMA_KEY, email=EMAIL)
    ),
    "lone object": event_line(
        contexts=wrap_in_envelope(entity(SCHEMA_KEY, email=EMAIL))
    ),
    "nested path": contexts(entity(SCHEMA_KEY, a={"b": [0, EMAIL]})),
    "escapes": MATCHING_CONTEXTS.replace("@", "\\u0040").replace("/", "\\/"),
    "last repeated member": MATCHING_CONTEXTS.replace(
        '"email"', '"email": "bob", "email"'
    ),
    "very long field": contexts(
        *[entity(SCHEMA_KEY, email="bob")] * 900, entity(SCHEMA_KEY, email=EMAIL)
    ),
    "empty JSON string": event_line(
        derived_contexts=wrap_in_envelope([entity(SCHEMA_KEY, note="")])
    ),
    **{
        f"string {value!r}": contexts(entity(SCHEMA_KEY, email=value))
        for value in SPECIAL_CHAR_VALUES
    },
}
NOT_MATCHING = {
    "blank line": "",
    "empty fields": event_line(),
    "other case": event_line(user_id="Ada"),
    "padding": event_line(user_id="ada "),
    "value before a quote": event_line(user_id='ada"s', page_title='say "ho"'),
    "other field": event_line(page_title="ada"),
    "integer by its spelling": event_line(doc_width="007"),
    "boolean": event_line(br_cookies="1"),
    "extra field": event_line(user_id="ada") + "\t",
    "misfit elsewhere": event_line(user_id="ada", doc_height="tall"),
    "broken JSON elsewhere": event_line(user_id="ada", unstruct_event="{} {}"),
    "other version": contexts(entity(f"{ACCOUNT_SCHEMA_PREFIX}/1-1-0", email=EMAIL)),
    "schema and value apart": contexts(
        entity(SCHEMA_KEY, email="bob"), entity("other", email=EMAIL)
    ),
    "other JSON field": event_line(
        derived_contexts=wrap_in_envelope([entity(SCHEMA_KEY, email=EMAIL)])
    ),
    "number": contexts(entity(SCHEMA_KEY, email=5)),
    "array at the path": contexts(entity(SCHEMA_KEY, email=[EMAIL])),
    "wildcard path": contexts(entity(SCHEMA_KEY, all=[EMAIL])),
    "member named like steps": contexts(
        entity(SCHEMA_KEY, **{"a']['b": [0, EMAIL], "a.b": [0, EMAIL]})
    ),
    "value as a member name": contexts(entity(SCHEMA_KEY, **{EMAIL: "x"})),
    "overridden member": MATCHING_CONTEXTS.replace(
        f'"{EMAIL}"', f'"{EMAIL}", "email": "bob"'
    ),
}


def matched_ids(flagged_df):
    return sorted(
        row.line_id
        for row in flagged_df.select("line_id", "matched").collect()
        if row[1]
    )


def test_flags_only_matching_lines(spark, any_strategy):
    cases = MATCHING | NOT_MATCHING
    flagged_df = Matcher(create_criteria_df(spark, *CRITERIA)).flag(
        create_lines_df(spark, cases.values())
    )
    assert [list(cases)[line_id] for line_id in matched_ids(flagged_df)] == list(
        MATCHING
    )


def test_matcher_methods_match_python_reference(spark, any_strategy):
    texts = raw_lines("archive_lines")
    criteria = raw_lines("criteria_backlog")
    expected = [
        n for n, text in enumerate(texts) if brute_force.matches(criteria, text)
    ]
    matcher = Matcher(create_criteria_df(spark, *criteria))
    lines_df = create_lines_df(spark, texts)
    flagged_df = matcher.flag(lines_df)
    assert flagged_df.count() == len(texts)
    assert matched_ids(flagged_df) == matched_ids(matcher.judge(lines_df)) == expected
    assert (
        sorted(row.line_id for row in matcher.matching(lines_df).collect()) == expected
    )


def test_flag_preserves_input_columns(spark, any_strategy):
    columns = ["a name with spaces", "well_formed", "cue", "raw_line"]
    flagged_df = Matcher(create_criteria_df(spark, *CRITERIA)).flag(
        create_lines_df(spark, [MATCHING_CONTEXTS]).toDF(*columns)
    )
    assert flagged_df.columns == [*columns, "matched"]
    assert flagged_df.collect() == [(0, "r1", "part-0", MATCHING_CONTEXTS, True)]


@pytest.mark.parametrize("texts", [[], [pojo_criterion("no_such_field", "ada")]])
def test_empty_or_unmatchable_criteria_match_nothing(spark, texts):
    lines_df = create_lines_df(spark, MATCHING.values())
    criteria_df = create_criteria_df(spark, *texts)
    assert matched_ids(Matcher(criteria_df).flag(lines_df)) == []
    assert RuleIndex(criteria_df.drop("raw_line")).hits(lines_df).isEmpty()


def test_repeated_value_yields_one_hit_per_matching_entity(spark):
    line = contexts(
        entity(SCHEMA_KEY, email=EMAIL, copy=EMAIL), entity(SCHEMA_KEY, email=EMAIL)
    )
    hits_df = RuleIndex(create_criteria_df(spark, *CRITERIA).drop("raw_line")).hits(
        create_lines_df(spark, [line])
    )
    assert sorted(hit.entity_index for hit in hits_df.collect()) == [0, 1]


def test_line_hash_collision_does_not_cause_false_match(spark, monkeypatch):
    monkeypatch.setattr(matching, "_LINE_HASH", "bigint(length(raw_line))")
    lines_df = create_lines_df(
        spark, [event_line(user_id="bob"), event_line(user_id="ada")]
    )
    with override_conf(spark, LONG_CRITERIA_LIST_CONF):
        assert matched_ids(
            Matcher(create_criteria_df(spark, *CRITERIA)).flag(lines_df)
        ) == [1]


def test_short_criteria_list_avoids_joins_shuffles_and_python_udfs(
    spark, odd_warehouse
):
    lines_df = spark.read.parquet(f"{odd_warehouse}/archive_lines.parquet")
    plan = executed_plan(Matcher(create_criteria_df(spark, *CRITERIA)).flag(lines_df))
    assert "FileScan" in plan and not re.search("Exchange|Join|Python", plan)


@pytest.mark.parametrize("strategy", ["broadcast", "bloom filter", "shuffle"])
def test_rule_index_does_not_shuffle_raw_lines_for_long_criteria_list(spark, strategy):
    with override_conf(spark, STRATEGY_CONFS[strategy]):
        index = RuleIndex(
            create_criteria_df(spark, *raw_lines("criteria_backlog")).drop("raw_line")
        )
        shuffled = shuffled_columns(
            index.hits(create_lines_df(spark, [MATCHING_CONTEXTS]), "line_id")
        )
    assert bool(shuffled) == (strategy != "broadcast")
    assert not shuffled & {"raw_line", "cue_text"}


def test_lines_rejected_by_prefilter_are_not_shuffled_when_many_lines_match(
    spark, tmp_path
):
    users = ["ada"] * 3000 + ["bob"] * 2000
    texts = [event_line(user_id=user, event_id=str(n)) for n, user in enumerate(users)]
    lines_df = materialize(
        create_lines_df(spark, texts).select("raw_line"), f"{tmp_path}/lines"
    )
    # A Bloom filter of this size fits the single criterion, but the matching lines saturate it.
    conf = {FILTER_BYTES_KEY: 64, "spark.sql.adaptive.enabled": "false"}
    with override_conf(spark, LARGE_DATA_CONF | conf):
        result = Matcher(create_criteria_df(spark, CRITERIA[0])).census(lines_df)
        assert sum(row.matched for row in result.flagged.collect()) == 3000
    assert (result.total_lines, result.matching_lines) == (5000, 3000)
    raw_line_nodes = [
        node for node in plan_nodes(result.flagged) if "raw_line" in str(node.output())
    ]
    shuffles = [node for node in raw_line_nodes if node.nodeName() == "Exchange"]
    assert [
        node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles
    ] == [3000]
    assert sum(node.nodeName().startswith("Scan") for node in raw_line_nodes) == 2
    assert not any("sieve" in str(node.output()) for node in raw_line_nodes)


def test_line_with_multiple_matching_values_is_parsed_once(spark, tmp_path):
    line = event_line(
        user_id="ada",
        txn_id="7",
        contexts=wrap_in_envelope([entity(SCHEMA_KEY, email=EMAIL)]),
    )
    lines_df = materialize(
        create_lines_df(spark, [line, event_line(user_id="bob")]), f"{tmp_path}/lines"
    )
    with override_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        hits_df = RuleIndex(create_criteria_df(spark, *CRITERIA).drop("raw_line")).hits(
            lines_df, "line_id"
        )
        assert len(hits_df.collect()) == 3
    generate_nodes = [
        node for node in plan_nodes(hits_df) if node.nodeName() == "Generate"
    ]
    parse_nodes = [
        node for node in generate_nodes if "well_formed" in str(node.generatorOutput())
    ]
    assert [node.metrics().apply("numOutputRows").value() for node in parse_nodes] == [
        1
    ]
    assert not any("sieve" in str(node.output()) for node in plan_nodes(hits_df))


def test_rule_index_skips_bloom_filter_for_short_criteria_list(spark):
    lines_df = create_lines_df(
        spark, [event_line(user_id=user) for user in ("o'${ada}\\", "bob")]
    )
    criteria_df = create_criteria_df(spark, pojo_criterion("user_id", "o'${ada}\\"))
    for conf, has_filter in (({}, False), (LONG_CRITERIA_LIST_CONF, True)):
        with override_conf(spark, conf):
            hits_df = (
                RuleIndex(criteria_df.drop("raw_line"))
                .hits(lines_df, "line_id")
                .select("line_id")
            )
            assert [row.line_id for row in hits_df.collect()] == [0]
            assert ("Subquery" in executed_plan(hits_df)) == has_filter
