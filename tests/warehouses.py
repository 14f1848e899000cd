"""Generate a small test warehouse in which nearly every row is an edge case.

All data is synthetic, including the corrupted lines. Values are drawn from small pools so that
criteria, cookies, sessions and event ids overlap frequently.
"""

import hashlib
import json
import random
from datetime import timedelta
from functools import cache
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scrubline.layout import COOKIE_FIELDS
from scrubline.operators.criteria import CRITERIA_SCHEMA
from scrubline.sources.tables import SCHEMAS
from tests.support import (
    ACCOUNT_SCHEMA_PREFIX,
    BASE_TIME,
    criterion,
    event_line,
    json_body,
    json_criterion,
    pojo_body,
    pojo_criterion,
)

NOTICE_SCHEMA_PREFIX = "iglu:example.mailer/notice/jsonschema"

EMAILS = [
    *(f"person{n}@mail.example" for n in range(8)),
    "zoë+tag~*@mail.example",
    "a@b",
    "@",
    "two@at@mail.example",
    "son1@mail.exam",
    "😀 x@mail.example",
]
USERS = [
    *(f"member-{n:03}" for n in range(30)),
    'd\'or \\ "100%" ${env:HOME}',
    "undefined",
    "null",
    "a:b",
    "\uffff",
    "😀",
    "Zoë Example",
    *EMAILS[:2],
]
SCHEMA_KEYS = [
    *(
        f"{ACCOUNT_SCHEMA_PREFIX}/{version}"
        for version in ("1-0-0", "1-0-0", "1-0-10", "1-1-0", "11-0-0")
    ),
    *(
        f"{ACCOUNT_SCHEMA_PREFIX}/{version}"
        for version in ("1-0-0\n", "1-00-0", "1-0", "1-0-*", "1-0-0/1-0-0")
    ),
    f"{NOTICE_SCHEMA_PREFIX}/1-0-0",
    f"{NOTICE_SCHEMA_PREFIX}/2-0-1",
    f"{ACCOUNT_SCHEMA_PREFIX.replace('.', 'x')}/1-0-0",
    None,
    1,
]
SCHEMA_CRITERIA = [
    *(
        f"{ACCOUNT_SCHEMA_PREFIX}/{version}"
        for version in ("1-0-0", "1-0-1", "1-0-*", "1-*-0", "1-*-*", "*-*-*")
    ),
    f"{NOTICE_SCHEMA_PREFIX}/*-0-*",
]
JSON_PATHS = [
    *["$.email"] * 4,
    "$['email']",
    "$['full/name? [0]']",
    "$['']",
    "$.contact.mails[0]",
    "$.contact['mails'][01]",
    "$.contact.mails[99999999999]",
    "$.contact.mails[*]",
    "$" + ".deep" * 9,
    "$..email",
    "$[0]",
    "$",
    "$.email\n",
    "",
]
VALID_TYPED_TEXTS = {
    "txn_id": ["7", "007", "+7", "-0", "2147483647", "-2147483648"],
    "se_value": ["64", "6.4e1", "19.90", ".0005", "12500000", "2e23", "-0", "5."],
    "tr_total": ["2.675", "-1.005", "0.004", "1e3", "19.99"],
    "br_cookies": ["0", "1"],
    "dvce_created_tstamp": ["2024-02-29 23:59:59.999", "0001-01-01 00:00:00.000"],
}
INVALID_TYPED_TEXTS = {
    "txn_id": [" 7", "812.5", "2147483648", "٧", "+"],
    "se_value": ["1e999", "NaN", "Infinity", "1d", "0x10", "1 ", "."],
    "br_cookies": ["true", "2"],
    "true_tstamp": [
        "2023-02-29 00:00:00.000",
        "2024-04-31 00:00:00.000",
        "2024-03-01 24:00:00.000",
        "2024-03-01T00:00:00.000",
        "2024-03-01 00:00:00",
    ],
    "derived_contexts": [
        '{"a":',
        "{} x",
        "{},{}",
        "{}]",
        "[1,]",
        "NaN",
        " ",
        "{'a':1}",
    ],
}
TYPED_CRITERION_VALUES = {
    "txn_id": ["7", "007", "0", "-0", "2147483648"],
    "se_value": [
        "64.0",
        "64",
        "5.0E-4",
        "1.25E7",
        "2.0E23",
        "-0.0",
        "0.0",
        "19.90",
        "Infinity",
    ],
    "dvce_created_tstamp": [
        "2024-02-29T23:59:59.999Z",
        "2024-02-29 23:59:59.999",
        "2023-02-29T00:00:00.000Z",
    ],
    "br_cookies": ["1"],
    "contexts": ["x"],
    "USER_ID": [USERS[0]],
    "user_id": [""],
}
INVALID_CRITERIA = [
    "",
    "user_id,member-001",
    f"[{pojo_criterion('user_id', 'x')}]",
    pojo_criterion("user_id", "x") + " {}",
    pojo_criterion("user_id", "x")[:-5],
    criterion({"pojo": pojo_body("user_id", "x")}, CRITERIA_SCHEMA + " "),
    criterion({"pojo": pojo_body("user_id", "x")}, None),
    criterion({}),
    criterion([]),
    criterion({"pojo": "x", "json": None}),
    criterion(
        {"pojo": {}, "json": json_body("contexts", SCHEMA_CRITERIA[0], "$.email", "x")}
    ),
    pojo_criterion("txn_id", 7),
    json_criterion("contexts", SCHEMA_CRITERIA[0], None, "x"),
]
INVALID_PATTERN_CRITERIA = [
    json_criterion("contexts", f"{ACCOUNT_SCHEMA_PREFIX}/{version}", "$.email", "x")
    for version in ("0-1-0", "1-01-*", "1-0", "1-0-0\n", "1234567890-0-0")
]


def _random_text_variant(rng, text):
    """Return the text, occasionally padded, uppercased, Unicode-decomposed or hashed."""
    variants = [f" {text} ", text.upper(), text.replace("ë", "e\u0308")]
    return rng.choice(
        [text] * 10 + variants + [hashlib.sha256(text.encode()).hexdigest()]
    )


def _random_email_mention(rng):
    first, second = rng.sample(EMAILS, 2)
    return rng.choice(
        [f"write to {first}, or@to {second}", f"/?to={quote(first, safe='')}", first]
    )


def _random_payload(rng):
    def random_value():
        email = _random_text_variant(rng, rng.choice(EMAILS))
        return rng.choice(
            [email] * 8
            + [_random_email_mention(rng), "", "7", 7, 1.5, True, None, [], {}]
        )

    nested = random_value()
    for _ in range(8):
        nested = {"deep": nested}
    fields = {
        "email": random_value(),
        "Email": random_value(),
        "full/name? [0]": random_value(),
        "": random_value(),
        "contact": {"mails": [random_value(), random_value(), [random_value()]]},
        "deep": nested,
    }
    return {
        name: fields[name] for name in fields if name == "email" or rng.random() < 0.3
    }


def _random_json_field(rng):
    def random_element():
        data = rng.choice(
            [_random_payload(rng)] * 12 + [[EMAILS[0]], EMAILS[0], None, {}]
        )
        return rng.choice(
            [{"schema": rng.choice(SCHEMA_KEYS), "data": data}] * 12 + [None, 3, [], {}]
        )

    elements = [random_element() for _ in range(rng.randrange(4))]
    data = rng.choice([elements] * 5 + [random_element()] * 3 + [elements * 2, "text"])
    document = rng.choice([{"schema": "any", "data": data}] * 12 + [[data], None, 5])
    text = json.dumps(document, ensure_ascii=rng.random() < 0.3)
    replacements = [
        ("@", "\\u0040"),
        ("/", "\\/"),
        ('"email"', f'"email": "{EMAILS[0]}" , "email"'),
        ('"data"', '"data": [], "d\\u0061ta"'),
    ]
    return text.replace(*rng.choice(replacements)) if rng.random() < 0.3 else text


def _random_event_time(rng):
    start = BASE_TIME + timedelta(days=rng.choice([0, 1, 33, 33, 34]))
    event_time = start + timedelta(
        minutes=15 * rng.randrange(16), milliseconds=rng.choice([0, 0, 1])
    )
    return event_time.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3]


def random_event_line(rng):
    optional_fields = {
        "app_id": (0.9, rng.choice(["shop", "magazine"])),
        "collector_tstamp": (0.9, _random_event_time(rng)),
        "event_id": (0.9, f"event-{rng.randrange(200)}"),
        "user_id": (0.5, _random_text_variant(rng, rng.choice(USERS))),
        "user_ipaddress": (0.8, f"192.0.2.{rng.randrange(60)}"),
        "domain_userid": (0.8, f"cookie-{rng.randrange(250)}"),
        "network_userid": (0.6, f"cookie-{rng.randrange(250)}"),
        "domain_sessionid": (0.8, f"session-{rng.randrange(50)}"),
        "page_url": (0.1, _random_email_mention(rng)),
        "se_label": (0.1, rng.choice(USERS)),
        "contexts": (0.5, _random_json_field(rng)),
        "unstruct_event": (0.3, _random_json_field(rng)),
        "derived_contexts": (0.2, _random_json_field(rng)),
    }
    for name, valid_values in VALID_TYPED_TEXTS.items():
        optional_fields[name] = (
            0.4 if name == "tr_total" else 0.04,
            rng.choice(valid_values),
        )
    fields = {
        name: value
        for name, (probability, value) in optional_fields.items()
        if rng.random() < probability
    }
    if rng.random() < 0.08:
        name = rng.choice(list(INVALID_TYPED_TEXTS))
        fields[name] = rng.choice(INVALID_TYPED_TEXTS[name])
    line = event_line(**fields)
    return rng.choice(
        [line] * 60 + ["", line[:-1], line + "\t", line[: len(line) // 2]]
    )


def random_criterion(rng):
    typed_field = rng.choice(list(TYPED_CRITERION_VALUES))
    json_fields = (
        ["contexts"] * 5 + ["unstruct_event"] * 3 + ["derived_contexts", "user_id"]
    )
    json_field = rng.choice(json_fields)
    schema_and_path = rng.choice(SCHEMA_CRITERIA), rng.choice(JSON_PATHS)
    return rng.choice(
        [
            pojo_criterion("user_id", rng.choice(USERS[20:])),
            pojo_criterion("user_ipaddress", f"192.0.2.{rng.randrange(2)}"),
            pojo_criterion(rng.choice(COOKIE_FIELDS), f"cookie-{rng.randrange(9)}"),
            pojo_criterion(
                typed_field, rng.choice(TYPED_CRITERION_VALUES[typed_field])
            ),
            *[
                json_criterion(
                    json_field, *schema_and_path, rng.choice([*EMAILS, "", "7"])
                )
            ]
            * 6,
        ]
    )


def _add_duplicates(rng, rows):
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 6)
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def _random_timestamp(rng):
    return BASE_TIME + timedelta(days=rng.randrange(36))


def _random_criteria_files(rng):
    lines_by_file = {
        "routine": [pojo_criterion("user_id", "only-once")],
        "extended": _add_duplicates(rng, [random_criterion(rng) for _ in range(70)]),
        "overbroad": [pojo_criterion("app_id", "shop")],
        "draft": [*INVALID_CRITERIA, "", random_criterion(rng)],
        "bad_pattern": [*INVALID_PATTERN_CRITERIA, INVALID_CRITERIA[1]],
    }
    for name, values in TYPED_CRITERION_VALUES.items():
        lines_by_file["extended"] += [pojo_criterion(name, value) for value in values]
    rows = [
        (name, line_no, line)
        for name in lines_by_file
        for line_no, line in enumerate(lines_by_file[name], 1)
    ]
    return [(criterion_id, *row) for criterion_id, row in enumerate(rows)]


def _random_request_changes(rng):
    def random_subject():
        cookies = [None, "", *(f"cookie-{rng.randrange(9)}" for _ in range(3))]
        identifiers = {
            "user_id": rng.choice([None, "", *USERS[20:]]),
            "email": rng.choice([None, "", *EMAILS]),
            "cookies": rng.choice([None, [], cookies, cookies]),
        }
        return rng.choice([identifiers] * 6 + [None])

    statuses = [
        "received",
        "verified",
        "verified",
        "verified",
        "withdrawn",
        "rejected",
        "Verified",
    ]
    timestamps = [BASE_TIME + timedelta(days=12 * step) for step in range(4)]
    return [
        (
            n,
            rng.randrange(5, 30),
            rng.choice(timestamps),
            rng.choice(statuses),
            random_subject(),
        )
        for n in range(70)
    ]


@cache
def generate_edge_case_tables(seed=5):
    """Return a mapping of table name to rows, each a tuple in schema column order."""
    rng = random.Random(seed)
    run_ids = [
        "2024-03-02-02-00-00",
        "2024-03-03-02-00-00",
        "007",
        "a b/c=d:%41*",
        "ü[1]",
    ]
    lines = _add_duplicates(rng, [random_event_line(rng) for _ in range(400)])
    archive_rows = [
        (n - 20, rng.choice(run_ids), f"part-{n % 3}", line)
        for n, line in enumerate(lines)
    ]
    archive_rows.append((2**40, "emptied", "part-0", event_line(user_id="only-once")))
    feed_lines = [random_event_line(rng) for _ in range(200)] + lines[:20]
    feed_run_ids = [*run_ids[1:], "2024-04-02-02-00-00"]
    incoming_rows = [
        (n, rng.choice(feed_run_ids), _random_timestamp(rng), line)
        for n, line in enumerate(feed_lines)
    ]
    criterion_lines = (
        [random_criterion(rng) for _ in range(130)]
        + INVALID_CRITERIA
        + INVALID_PATTERN_CRITERIA
    )
    backlog_rows = [
        (n - 5, rng.choice([None, *range(25)]), _random_timestamp(rng), line)
        for n, line in enumerate(_add_duplicates(rng, criterion_lines))
    ]
    cookies = [f"cookie-{n}" for n in range(12)] + ["", "never-seen"]
    return {
        "archive_lines": archive_rows,
        "incoming_lines": _add_duplicates(rng, incoming_rows),
        "criteria_files": _random_criteria_files(rng),
        "criteria_backlog": backlog_rows,
        "request_changes": _add_duplicates(rng, _random_request_changes(rng)),
        "job_configs": [
            (1, "routine", "archive", "", "../kept", ".5"),
            (2, "routine", "", "removed", "kept", "0.5"),
            (3, "routine", "archive", "removed", "kept", "1e999"),
            (4, "routine", "archive", "removed", "kept", "0.5\n"),
            (5, "unknown", "incoming", None, "kept", "-0"),
            (6, "unknown", "elsewhere", "out", "out/kept", "0"),
            (7, "unknown", "elsewhere", "out", "out", "1"),
            (8, "draft", "archive", "out", "out", "0"),
            (9, "bad_pattern", "archive", None, "kept", "1"),
        ],
        "path_labels": [
            (1, "example.shop", "account", "$.email", True),
            (2, "example.shop", "account", "$.email", False),
            (3, "example.shop", "account", "$.Email", False),
            (4, "example.shop", "account", "$.", True),
            (8, "example.mailer", "notice", "$.email", None),
            (9, "example.mailer", "notice", "$.gone", True),
        ],
        "cookie_pairs": [
            (
                n - 8,
                rng.choice(cookies),
                rng.choice(cookies),
                rng.choice([True, False, None]),
            )
            for n in range(60)
        ],
    }


def raw_lines(table_name):
    """Return the raw lines of an edge-case table whose last column is ``raw_line``."""
    return [row[-1] for row in generate_edge_case_tables()[table_name]]


def write_warehouse(folder, tables):
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
