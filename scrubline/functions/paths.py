"""Validate, normalise and evaluate the JSON paths used in criteria.

A path is definite if it is ``$`` followed only by the steps ``.name``, ``['name']`` and ``[n]``.
Wildcards, slices, filters and recursive descent select a list of nodes, which never equals a
criterion's value, so such paths never match.
"""

from collections.abc import Sequence

from scrubline.functions import json_limits
from scrubline.functions.sql import full_match, literal

_MEMBER_STEP = r"\.[A-Za-z0-9_-]+|\['[^']*'\]"
_DEFINITE_PATH_PATTERN = rf"\$(?:{_MEMBER_STEP}|\[[0-9]+\])*+"

# A payload is an object, so the first step must name a member; and no array has a billion elements.
_PAYLOAD_PATH_PATTERN = rf"\$(?:{_MEMBER_STEP})(?:{_MEMBER_STEP}|\[0*[0-9]{{1,9}}\])*+"

_MAX_COMMON_PATHS = 10


def is_definite(path: str) -> str:
    """Check whether ``path`` selects at most one node."""
    return full_match(path, _DEFINITE_PATH_PATTERN)


def is_payload_path(path: str) -> str:
    """Check whether ``path`` is definite and can select a node inside a payload."""
    return full_match(path, _PAYLOAD_PATH_PATTERN)


def member_step(name: str) -> str:
    """Build a ``['name']`` step. Quotes are doubled so a name cannot be read as multiple steps."""
    prefix, quote, escaped_quote, suffix = map(literal, ("['", "'", "''", "']"))
    return f"concat({prefix}, replace({name}, {quote}, {escaped_quote}), {suffix})"


def element_step(index: str) -> str:
    """Build the ``[n]`` step for an array index."""
    return f"concat('[', string({index}), ']')"


def normalise_path(path: str) -> str:
    """Convert a definite path to canonical form: ``$.a[01]`` becomes ``['a'][1]``."""
    name = literal(r"\.([A-Za-z0-9_-]+)|\['([^']*)'\]")
    bracketed = f"regexp_replace(substr({path}, 2), {name}, {literal("['$1$2']")})"
    name_or_zeros = literal(r"(\['[^']*'\])|(\[)0+(?=[0-9])")
    steps = f"regexp_replace({bracketed}, {name_or_zeros}, {literal('$1$2')})"
    step_array = (
        f"""regexp_extract_all({steps}, {literal(r"\['[^']*'\]|\[[0-9]+\]")}, 0)"""
    )
    name = "substr(step, 3, length(step) - 4)"
    placeholder_step = member_step(json_limits.placeholder_name(name))
    step = f"IF({json_limits.is_overlong_name(name)}, {placeholder_step}, step)"
    return f"array_join(transform({step_array}, step -> {step}), '')"


def most_frequent_paths(path: str) -> str:
    """Build a bounded-size aggregate of the most frequent paths, to pass to :func:`node_at`."""
    return f"array_compact(approx_top_k({path}, {_MAX_COMMON_PATHS}, {16 * _MAX_COMMON_PATHS}).item)"


def node_at(entity: str, path: str, common_paths: Sequence[str] = ()) -> str:
    """Return the variant at ``path`` in an entity's payload. Requires a valid payload path.

    Spark parses a constant path once but a non-constant path for every row, so the
    ``common_paths`` of a path column are inlined as literals.
    """
    node = f"try_variant_get({entity}, concat('$.data', substr({path}, 2)))"
    if not common_paths:
        return node
    cases = (
        f"WHEN {path} = {text} THEN {node_at(entity, text)}"
        for text in map(literal, common_paths)
    )
    return f"CASE WHEN {path} IS NULL THEN NULL {' '.join(cases)} ELSE {node} END"
