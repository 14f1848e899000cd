"""Helpers for composing Spark SQL expression strings."""

import re
from collections.abc import Iterable, Sequence

# Backslashes and quotes are special in a literal; a dollar sign could start variable substitution.
_SPECIAL_CHARS = re.compile(r"[\\'$]")


def literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal, escaping any special characters."""
    return "'" + _SPECIAL_CHARS.sub(lambda match: f"\\u{ord(match[0]):04x}", text) + "'"


def is_in(text: str, values: Iterable[str]) -> str:
    """Check whether ``text`` equals any of the given Python strings."""
    in_list = ", ".join(map(literal, sorted(set(values))))
    return f"({text} IN ({in_list}))" if in_list else "false"


def full_match(text: str, pattern: str) -> str:
    """Check whether all of ``text`` matches a regular expression."""
    anchored = literal(rf"\A(?:{pattern})\z")
    return f"({text} RLIKE {anchored})"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR; false if there are none."""
    return "(" + (" OR ".join(conditions) or "false") + ")"


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND; true if there are none."""
    return "(" + (" AND ".join(conditions) or "true") + ")"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, evaluating ``value`` once per row.

    A column alias does not guarantee this: when Catalyst pushes a filter through a projection, it
    inlines the aliased expression at every reference in the filter. Aggregating an empty array
    passes the initial value directly to the finish function.
    """
    return f"aggregate(array(), {value}, (bound, unused) -> bound, {name} -> {body})"


def array(items: Iterable[object]) -> str:
    """Build an array of the given expressions or numbers."""
    return f"array({', '.join(map(str, items))})"


def concat_arrays(arrays: Sequence[str], element_type: str) -> str:
    """Concatenate arrays, or return a typed empty array if there are none."""
    return (
        f"concat({', '.join(arrays)})"
        if arrays
        else f"CAST(array() AS array<{element_type}>)"
    )


def struct(**fields: str) -> str:
    """Build a struct with the given field names and values."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {sql}" for name, sql in fields.items())
        + ")"
    )


def alias_without_pushdown(value: str, name: str) -> str:
    """Alias ``value`` as ``name`` while preventing it from being inlined into downstream filters.

    Unlike :func:`let`, the single-element generator preserves whole-stage code generation.
    """
    return f"explode(array({value})) AS {name}"
