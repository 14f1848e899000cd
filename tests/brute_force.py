"""Pure-Python reference implementation of parsing and matching, one line and criterion at a time."""

import json
import math
import re
from datetime import datetime
from decimal import Decimal
from functools import cache

from scrubline.layout import FIELDS
from scrubline.operators.criteria import CRITERIA_SCHEMA

FIELD_TYPE_CODES = {field.name: field.type.value for field in FIELDS}

_SCHEMA_PREFIX_PATTERN = r"iglu:([\w.-]+)/([\w-]+)/([\w-]+)"
_SCHEMA_KEY_PATTERN = re.compile(
    rf"{_SCHEMA_PREFIX_PATTERN}/([1-9]\d{{0,8}}|\*)" + r"-(0|[1-9]\d{0,8}|\*)" * 2,
    re.ASCII,
)
_PATH_STEP_PATTERN = re.compile(r"\.([\w-]+)|\['([^']*)'\]|\[(\d+)\]", re.ASCII)


def _reject_json_constant(text):
    raise ValueError(text)


def parse_json(text):
    return json.loads(text, parse_constant=_reject_json_constant)


def format_double(number):
    if number == 0 or 1e-3 <= abs(number) < 1e7:
        return repr(number)
    normalized = Decimal(repr(number)).normalize()
    first, *rest = map(str, normalized.as_tuple().digits)
    return f"{'-' * (number < 0)}{first}.{''.join(rest) or 0}E{normalized.adjusted()}"


def _normalize_field(type_code, text):
    """Normalize a non-empty field for matching; raise ValueError if it is invalid for its type."""
    if type_code == "S":
        return text
    if type_code == "J":
        return parse_json(text)
    if type_code == "B" and text in ("0", "1"):
        return None
    if (
        type_code == "I"
        and re.fullmatch(r"[+-]?[0-9]+", text)
        and -(2**31) <= int(text) < 2**31
    ):
        return str(int(text))
    if (
        type_code == "D"
        and re.fullmatch(r"[0-9eE.+-]+", text)
        and math.isfinite(float(text))
    ):
        return format_double(float(text))
    if (
        type_code == "T"
        and datetime.fromisoformat(text).isoformat(" ", "milliseconds")[:23] == text
    ):
        return text.replace(" ", "T") + "Z"
    raise ValueError(text)


@cache
def parse_event(line):
    """Return the normalized non-empty fields by name, or None if the line is malformed."""
    try:
        raw_fields = zip(FIELD_TYPE_CODES, line.split("\t"), strict=True)
        return {
            name: _normalize_field(FIELD_TYPE_CODES[name], text)
            for name, text in raw_fields
            if text
        }
    except ValueError:
        return None


def _get_member(node, name):
    return node.get(name) if isinstance(node, dict) else None


@cache
def parse_criterion(line):
    """Return (kind, field, value[, schema criterion, JSON path]), or the error kind if invalid."""
    try:
        document = parse_json(line)
    except ValueError:
        document = None
    if not isinstance(document, dict):
        return "not_json_object"
    if document.get("schema") != CRITERIA_SCHEMA:
        return "wrong_schema"
    names = [
        "fieldName",
        "valueForWhichEventWillBeDeleted",
        "schemaCriterion",
        "jsonPath",
    ]
    for kind, required in (("pojo", names[:2]), ("json", names)):
        if isinstance(body := _get_member(document.get("data"), kind), dict):
            if not all(isinstance(body.get(name), str) for name in required):
                return "bad_member"
            if kind == "json" and not _SCHEMA_KEY_PATTERN.fullmatch(
                body["schemaCriterion"]
            ):
                return "bad_schema_criterion"
            return kind, *(body[name] for name in required)
    return "no_variant"


@cache
def _matches_schema(schema_criterion, key):
    key_match = "*" not in key and _SCHEMA_KEY_PATTERN.fullmatch(key)
    expected_parts = _SCHEMA_KEY_PATTERN.fullmatch(schema_criterion).groups()
    return bool(key_match) and all(
        a in ("*", b) for a, b in zip(expected_parts, key_match.groups())
    )


@cache
def _parse_json_path(path):
    return (
        _PATH_STEP_PATTERN.findall(path)
        if re.fullmatch(rf"(?a)\$(?:{_PATH_STEP_PATTERN.pattern})*", path)
        else None
    )


def _resolve_json_path(payload, path):
    if not isinstance(payload, dict) or _parse_json_path(path) is None:
        return None
    node = payload
    for name, quoted_name, index in _parse_json_path(path):
        if index:
            node = (
                node[int(index)]
                if isinstance(node, list) and int(index) < len(node)
                else None
            )
        else:
            node = _get_member(node, name or quoted_name)
    return node


def hits(criterion_line, line):
    rule = parse_criterion(criterion_line)
    event = parse_event(line)
    if isinstance(rule, str) or event is None or rule[1] not in event:
        return False
    kind, field, value, *target = rule
    if FIELD_TYPE_CODES[field] != "J":
        return kind == "pojo" and event[field] == value
    data = _get_member(event[field], "data")
    return kind == "json" and any(
        _matches_schema(target[0], str(_get_member(entity, "schema")))
        and _resolve_json_path(entity.get("data"), target[1]) == value
        for entity in (data if isinstance(data, list) else [data])
    )


def matches(criterion_lines, line):
    return any(hits(criterion_line, line) for criterion_line in criterion_lines)


def is_valid(criterion_line):
    return not isinstance(parse_criterion(criterion_line), str)
