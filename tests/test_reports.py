"""Test each report on a few synthetic lines against hand-written expected rows."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from scrubline.jobs.evidence import write_receipts
from scrubline.jobs.identifier_index import IdentifierIndex
from scrubline.plans import criteria_checks, hits, identity, impact, inspection, leaks
from scrubline.sources.literals import create_literal_df
from scrubline.sources.tables import SCHEMAS
from tests.support import (
    ACCOUNT_SCHEMA_PREFIX,
    BASE_TIME,
    create_criteria_df,
    create_criterion_lines_df,
    entity,
    event_line,
    json_criterion,
    create_lines_df,
    pojo_criterion,
    wrap_in_envelope,
)

KEY = f"{ACCOUNT_SCHEMA_PREFIX}/1-0-0"
NEXT_KEY = f"{ACCOUNT_SCHEMA_PREFIX}/2-0-0"
ADA, MAIL = "ada-00001", "ada@mail.example"
BY_USER = pojo_criterion("user_id", ADA)
BY_IP_ADDRESS = pojo_criterion("user_ipaddress", "192.0.2.7")
BY_EMAIL = json_criterion("contexts", f"{ACCOUNT_SCHEMA_PREFIX}/1-*-*", "$.email", MAIL)


def at(hour, **texts):
    return event_line(collector_tstamp=f"2024-03-01 {hour:02}:00:00.000", **texts)


def timestamp_at_hour(hour):
    return datetime(2024, 3, 1, hour)


def contexts(*entities, **texts):
    return event_line(contexts=wrap_in_envelope(list(entities)), **texts)


def collect_normalized_rows(df):
    """Collect rows as sorted tuples, with timestamps as naive UTC datetimes."""
    rows = (row.values() for row in df.toArrow().to_pylist())
    rows = (
        [v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in row]
        for row in rows
    )
    return sorted(map(tuple, rows), key=repr)


@pytest.fixture
def report(spark):
    def run_report(report_fn, lines, *criteria):
        return collect_normalized_rows(
            report_fn(
                create_lines_df(spark, lines), create_criteria_df(spark, *criteria)
            )
        )

    return run_report


def test_hits_on_strings(report):
    lines = [
        event_line(user_id=ADA, user_ipaddress="192.0.2.7"),
        event_line(page_title=ADA),
    ]
    assert report(hits.hits_on_strings, lines, BY_USER, BY_IP_ADDRESS, BY_USER) == [
        (0, 0, "user_id"),
        (1, 0, "user_ipaddress"),
        (2, 0, "user_id"),
    ]


def test_hits_on_typed_fields(report):
    lines = [
        event_line(txn_id="+007"),
        event_line(se_value="64"),
        event_line(txn_id="70"),
    ]
    criteria = map(
        pojo_criterion, ["txn_id", "se_value", "se_value"], ["7", "64", "64.0"]
    )
    expected = [(0, 0, "txn_id", "+007"), (2, 1, "se_value", "64")]
    assert report(hits.hits_on_typed_fields, lines, *criteria) == expected


def test_hits_on_event_payloads(report):
    lines = [
        event_line(unstruct_event=wrap_in_envelope(entity(key, to=MAIL)))
        for key in (NEXT_KEY, KEY)
    ]
    criterion = json_criterion("unstruct_event", KEY, "$.to", MAIL)
    assert report(hits.hits_on_event_payloads, lines, criterion) == [(0, 1, KEY)]


def test_hits_on_contexts(report):
    line = contexts(
        entity(KEY, email="bob"), entity(KEY, email=MAIL), entity(KEY, email=MAIL)
    )
    assert report(hits.hits_on_contexts, [line], BY_EMAIL) == [(0, 0, "contexts", 2, 1)]


def test_dry_run_lists(spark):
    criteria_rows = [
        ("fine", BY_USER),
        ("broad", BY_USER),
        ("broad", BY_IP_ADDRESS),
        ("broken", "{"),
    ]
    lists_df = create_literal_df(
        spark, criteria_rows, "list_name string, raw_line string"
    )
    events = [event_line(user_id=ADA), event_line(user_ipaddress="192.0.2.7")]
    lines_df = create_lines_df(spark, [*events, "", ""])
    assert collect_normalized_rows(
        impact.dry_run_lists(lines_df, lists_df, maximum=0.5)
    ) == [
        ("broad", 2, 0, 2, 2, 0.5, False),
        ("broken", 0, 1, 0, 4, 0.0, False),
        ("fine", 1, 0, 1, 3, 0.25, True),
    ]


def test_count_hits(report):
    lines = [at(9, user_id=ADA), at(11, user_id=ADA, user_ipaddress="192.0.2.7")]
    assert report(impact.count_hits, lines, BY_USER, BY_IP_ADDRESS, BY_EMAIL) == [
        (0, 2, 1, 1, timestamp_at_hour(9), timestamp_at_hour(11)),
        (1, 1, 0, 1, timestamp_at_hour(11), timestamp_at_hour(11)),
        (2, 0, 0, 0, None, None),
    ]


def test_find_collateral(report):
    users = ("bob", "bob", ADA, "")
    lines = [event_line(user_ipaddress="192.0.2.7", user_id=user) for user in users]
    assert report(impact.find_collateral, lines, BY_USER, BY_IP_ADDRESS) == [
        (1, 4, 2, "bob", 1, 1)
    ]


def test_impact_by_file(report):
    lines = [event_line(user_id=ADA), event_line(), event_line(), "cut"]
    expected = [("r1", "part-0", 4, 1, 1, 130 + len(ADA), 0.25, True)]
    assert report(impact.impact_by_file, lines, BY_USER) == expected


def test_impact_by_day_returns_null_revenue_on_overflow(report):
    lines = [
        at(9, app_id="shop", user_id=ADA, domain_userid="lost", tr_total="1.005"),
        at(9, app_id="shop", user_id=ADA, domain_userid="shared"),
        at(9, app_id="shop", domain_userid="shared", tr_total="1e40"),
        *(
            at(9, app_id="vast", user_id=ADA, tr_total=amount)
            for amount in ("1e36", "5")
        ),
    ]
    assert report(impact.impact_by_day, lines, BY_USER) == [
        (date(2024, 3, 1), "shop", 3, 2, 2, 1, Decimal("1.01")),
        (date(2024, 3, 1), "vast", 2, 2, 0, 0, None),
    ]


def test_diff_lists(spark):
    line_matching_both = event_line(user_id=ADA, user_ipaddress="192.0.2.7")
    lines_df = create_lines_df(
        spark,
        [
            event_line(user_id=ADA),
            line_matching_both,
            event_line(user_ipaddress="192.0.2.7"),
        ],
    )
    changes_df = impact.diff_lists(
        lines_df,
        create_criteria_df(spark, BY_USER),
        create_criteria_df(spark, BY_IP_ADDRESS),
    )
    assert collect_normalized_rows(changes_df) == [
        (0, "released", 0),
        (2, "newly_matched", 0),
    ]


def test_find_leaks_in_malformed_lines(report):
    lines = [f'{ADA}\t"{ADA}"\tx{ADA}', event_line(page_title=ADA)]
    assert report(leaks.find_in_malformed_lines, lines, BY_USER) == [(0, ADA, 2, 0)]


def test_find_residual_identifiers(report):
    erased_line = event_line(user_id=ADA, se_label=ADA)
    lines = [contexts(entity(KEY, ids=[ADA, ADA]), se_label=ADA), erased_line]
    assert report(leaks.find_residual_identifiers, lines, BY_USER) == [
        (0, "contexts", "$.ids[*]", ADA, 2),
        (0, "se_label", "", ADA, 1),
    ]


def test_propose_closing_criteria_includes_every_finding(report):
    line = contexts(
        entity("unreadable", to="u7"), entity(KEY, **{"it's": "u7"}), se_label="u7"
    )
    actual = report(
        leaks.propose_closing_criteria, [line], pojo_criterion("user_id", "u7")
    )
    wildcard_schema = f"{ACCOUNT_SCHEMA_PREFIX}/*-*-*"
    assert actual == [
        (
            "json",
            "contexts",
            wildcard_schema,
            "$['it''s']",
            "u7",
            1,
            True,
            "quote_in_member_name",
            None,
        ),
        ("json", "contexts", None, "$['to']", "u7", 1, True, "no_schema_key", None),
        ("pojo", "se_label", "", "", "u7", 1, True, None, actual[2][-1]),
    ]
    assert actual[2][-1] == pojo_criterion("se_label", "u7").replace(" ", "")


def test_find_embedded_addresses(report):
    lines = [
        event_line(
            page_url="https://shop.example/?to=ada%40mail.example", se_label=MAIL
        ),
        contexts(entity(KEY, note=f"call {MAIL} back")),
        contexts(entity(KEY, email=MAIL, note=f"call {MAIL} back")),
    ]
    expected = [(0, "page_url", MAIL, True), (1, "contexts", MAIL, False)]
    assert report(leaks.find_embedded_addresses, lines, BY_EMAIL) == expected


def test_find_near_misses(report):
    lines = [event_line(user_id=user) for user in (f" {ADA.upper()}", ADA, f"{ADA}x")]
    assert report(leaks.find_near_misses, lines, BY_USER) == [(0, 0, " ADA-00001")]


def test_find_schema_misses(report):
    other_key = "iglu:example.shop/order/jsonschema/1-0-0"
    lines = [
        contexts(entity(key, email=MAIL))
        for key in (KEY, NEXT_KEY, NEXT_KEY, other_key, "?")
    ]
    assert report(leaks.find_schema_misses, lines, BY_EMAIL) == [
        (0, "", "unreadable_key", 1, 4),
        (0, NEXT_KEY, "other_version", 2, 1),
        (0, other_key, "other_schema", 1, 3),
    ]


def test_find_partly_erased_events(report):
    lines = [
        event_line(event_id=event_id, user_id=user)
        for event_id, user in zip("aba", [ADA, "", ""])
    ]
    assert report(leaks.find_partly_erased_events, lines, BY_USER) == [("a", 1, 1, 2)]


def test_find_partly_erased_sessions(report):
    user_by_hour = {8: "", 9: ADA, 10: "", 11: ADA, 12: "", 13: ""}
    lines = [
        at(hour, domain_sessionid="s", user_id=user)
        for hour, user in user_by_hour.items()
    ]
    expected = [("s", 2, 4, timestamp_at_hour(9), timestamp_at_hour(11), 1, 2)]
    assert report(leaks.find_partly_erased_sessions, lines, BY_USER) == expected


def test_find_unmatchable_criteria(spark):
    reasons = {
        BY_USER: None,
        pojo_criterion("userId", ADA): "unknown_field",
        pojo_criterion("br_cookies", "1"): "wrong_field_type",
        pojo_criterion("user_id", ""): "empty_value",
        pojo_criterion("txn_id", "007"): "not_canonical",
        json_criterion("contexts", KEY, "$..email", MAIL): "indefinite_path",
    }
    unmatchable_df = criteria_checks.find_unmatchable_criteria(
        create_criteria_df(spark, *reasons)
    )
    assert {BY_USER: None} | dict(
        unmatchable_df.select("raw_line", "reason").collect()
    ) == reasons


def test_find_covering_criteria(spark):
    narrow, disjoint = (
        json_criterion("contexts", key, "$.email", MAIL) for key in (KEY, NEXT_KEY)
    )
    covering_df = criteria_checks.find_covering_criteria(
        create_criteria_df(spark, narrow, BY_EMAIL, BY_EMAIL, disjoint)
    )
    assert collect_normalized_rows(covering_df) == [(0, 1), (1, 1), (2, 1), (3, 3)]


def test_version_coverage(report):
    line = contexts(entity(KEY), entity(KEY), entity(NEXT_KEY))
    assert report(criteria_checks.version_coverage, [line], BY_EMAIL) == [
        (f"{ACCOUNT_SCHEMA_PREFIX}/1-*-*", KEY, True, 2),
        (f"{ACCOUNT_SCHEMA_PREFIX}/1-*-*", NEXT_KEY, False, 1),
    ]


def test_resolve_paths(report):
    line = contexts(
        *(entity(KEY, email=value) for value in ("a", "a", "b", 7)), entity(KEY)
    )
    actual = report(criteria_checks.resolve_paths, [line], BY_EMAIL)
    assert [row[3:] for row in actual] == [
        ("missing", 1, 0),
        ("number", 1, 0),
        ("string", 3, 2),
    ]


IDENTITY_CHAIN_LINES = [
    event_line(user_id=ADA, domain_userid="d"),
    event_line(user_id="undefined", domain_userid="d", network_userid="n"),
    event_line(user_id="undefined", domain_userid="alone"),
]


def test_cluster_identifiers(spark):
    assert collect_normalized_rows(
        identity.cluster_identifiers(create_lines_df(spark, IDENTITY_CHAIN_LINES))
    ) == [
        ("domain_userid", "alone", "domain_userid:alone", 1, 0),
        ("domain_userid", "d", "domain_userid:d", 3, 1),
        ("network_userid", "n", "domain_userid:d", 3, 1),
        ("user_id", ADA, "domain_userid:d", 3, 1),
    ]


def test_expand_requests(spark):
    expanded_df = identity.expand_requests(
        create_lines_df(spark, IDENTITY_CHAIN_LINES),
        create_criteria_df(spark, BY_USER),
        1,
    )
    assert collect_normalized_rows(expanded_df) == [
        (0, "domain_userid", "d", 1),
        (0, "user_id", ADA, 0),
    ]


def test_summarize_runs(spark):
    lines_df = create_lines_df(spark, ["é", "é", "", "three"]).union(
        create_lines_df(spark, [""], "r2")
    )
    assert collect_normalized_rows(inspection.summarize_runs(lines_df)) == [
        ("r1", 4, 1, 3, 9, 5),
        ("r2", 1, 1, 1, 0, 0),
    ]


def test_profile_fields(spark):
    lines = [event_line(txn_id=text) for text in ("7", "007", "8", "")] + [
        event_line(txn_id="x")
    ]
    profile_df = inspection.profile_fields(create_lines_df(spark, lines)).filter(
        "field_position IN (0, 7)"
    )
    assert collect_normalized_rows(profile_df) == [
        ("app_id", 0, 0, 0, None, 0),
        ("txn_id", 7, 3, 2, "7", 2),
    ]


def test_catalog_paths(spark):
    lines = [
        contexts(entity(KEY, ids=["a", "a", 1])),
        contexts(entity(NEXT_KEY, ids=["b"])),
    ]
    expected = [("contexts", "example.shop", "account", "$.ids[*]", 4, 3, 2, 2)]
    assert (
        collect_normalized_rows(inspection.catalog_paths(create_lines_df(spark, lines)))
        == expected
    )


def test_write_receipts(spark, tmp_path):
    shared_fields = {"event_id": "e", "user_id": ADA}
    lines_df = create_lines_df(
        spark,
        [at(9, **shared_fields), at(8, **shared_fields, user_ipaddress="192.0.2.7")],
    )
    criterion_lines_df = create_criterion_lines_df(spark, [BY_USER, BY_IP_ADDRESS, "{"])
    changes_df = create_literal_df(
        spark, [(1, 0, BASE_TIME, "verified", None)], SCHEMAS["request_changes"]
    )
    assert collect_normalized_rows(
        write_receipts(lines_df, criterion_lines_df, changes_df, f"{tmp_path}/receipts")
    ) == [
        (0, "verified", timestamp_at_hour(0), 1, 0, 2, 1, 1, timestamp_at_hour(9)),
        (1, None, None, 1, 0, 1, 1, 1, timestamp_at_hour(8)),
        (2, None, None, 0, 1, 0, 0, 0, None),
    ]


def test_plan_scans(spark, tmp_path):
    index = IdentifierIndex(spark, str(tmp_path))
    line = event_line(user_id=ADA)
    index.build(
        create_lines_df(spark, [line], "r2").union(
            create_lines_df(spark, [line, event_line()])
        )
    )
    plans_df = index.plan_scans(
        create_criteria_df(spark, BY_USER, BY_IP_ADDRESS, BY_EMAIL)
    )
    assert collect_normalized_rows(plans_df) == [
        (0, ["r1", "r2"], False),
        (1, [], False),
        (2, [], True),
    ]
