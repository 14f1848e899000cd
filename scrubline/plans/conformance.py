"""Validate criterion lines against their declared JSON Schema and report every violation.

The erasure job stops at a line's first error, but anyone fixing the line needs the full list.
Each schema is compiled to one column expression. Only the keywords that criteria schemas need are
supported; any other keyword raises an error rather than being ignored.
"""

import re
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame

from scrubline.functions import documents
from scrubline.functions.sql import (
    any_of,
    array,
    is_in,
    literal,
    alias_without_pushdown,
)
from scrubline.session import prepare_session

_ANNOTATIONS = {"$schema", "self", "title", "description"}
_KEYWORDS = {"type", "pattern", "required", "properties", "if", "then", "else"}
_TYPES = {"null", "boolean", "object", "array", "number", "integer", "string"}


def _get_node(path: tuple[str, ...]) -> str:
    steps = "".join(f"['{name}']" for name in path)
    return f"try_variant_get(document, {literal('$' + steps)})"


def _has_type(node: str, types: Sequence[str]) -> str:
    """Return SQL testing if a node is missing or has one of ``types``. ``5.0`` is an integer."""
    if unknown := set(types) - _TYPES:
        raise ValueError(f"unknown JSON Schema type(s): {', '.join(sorted(unknown))}")
    kind = documents.node_kind(node)
    is_integer = f"{kind} = 'number' AND try_cast({node} AS DOUBLE) % 1 = 0"
    return any_of(
        [
            is_in(kind, ["missing", *types]),
            is_integer if "integer" in types else "false",
        ]
    )


def _violation_checks(
    schema: Mapping, path: tuple[str, ...]
) -> Iterator[tuple[str, str]]:
    """Yield a (SQL condition, error message) pair per possible schema violation at ``path``."""
    if unknown := schema.keys() - _ANNOTATIONS - _KEYWORDS:
        raise ValueError(
            f"unsupported JSON Schema keyword(s): {', '.join(sorted(unknown))}"
        )
    json_path = ".".join(("$", *path))
    kind = documents.node_kind(_get_node(path))
    if expected_type := schema.get("type"):
        types = [expected_type] if isinstance(expected_type, str) else expected_type
        message = f"{json_path} must be of type {' or '.join(types)}"
        yield f"NOT {_has_type(_get_node(path), types)}", message
    if pattern := schema.get("pattern"):
        # In JSON Schema, unlike Java, a trailing $ does not match before a final line terminator.
        java_pattern = literal(re.sub(r"(?<!\\)\$\Z", r"\\z", pattern))
        text = documents.string_value(_get_node(path))
        yield f"({text} RLIKE {java_pattern}) IS FALSE", f"{json_path} must match {pattern}"
    for name in schema.get("required", ()):
        yield f"{_get_node((*path, name))} IS NULL AND {kind} = 'object'", f"{json_path} must have {name}"
    for name, property_schema in schema.get("properties", {}).items():
        yield from _violation_checks(property_schema, (*path, name))
    if "if" in schema:
        if_fails = any_of(
            condition for condition, _ in _violation_checks(schema["if"], path)
        )
        for branch, branch_condition in (
            ("then", f"NOT {if_fails}"),
            ("else", if_fails),
        ):
            for condition, message in _violation_checks(schema.get(branch, {}), path):
                yield f"{condition} AND {branch_condition}", message


def check_conformance(lines: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """Validate ``raw_line``, adding ``declared_schema``, ``is_valid`` and error ``messages``."""
    schema_cases = []
    for key, schema in schemas.items():
        checks = _violation_checks(
            {"required": ["data"], "properties": {"data": schema}}, ()
        )
        errors = array(
            f"IF({check}, {literal(message)}, NULL)" for check, message in checks
        )
        schema_cases.append(
            f"WHEN declared_schema = {literal(key)} THEN array_compact({errors})"
        )
    messages = f"""
        CASE {" ".join(schema_cases)}
            WHEN declared_schema IS NOT NULL THEN array('$.schema must name a published schema')
            WHEN {documents.object_members("document")} IS NULL THEN array('$ must be one JSON object')
            ELSE array('$ must have the string schema')
        END"""
    prepare_session(lines.sparkSession)
    return (
        lines.selectExpr(
            "*",
            alias_without_pushdown(documents.parse_document("raw_line"), "document"),
        )
        .selectExpr(
            "*",
            alias_without_pushdown(
                documents.string_value(_get_node(("schema",))), "declared_schema"
            ),
        )
        .selectExpr("*", alias_without_pushdown(messages, "messages"))
        .selectExpr(
            *lines.columns,
            "declared_schema",
            "size(messages) = 0 AS is_valid",
            "messages",
        )
    )
