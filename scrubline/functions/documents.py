"""Parse self-describing JSON as variants: documents, entities, nodes and leaves."""

import secrets

from scrubline.functions import json_limits, paths
from scrubline.functions.sql import let, literal, struct

# Spark's parser stops after the first value and ignores trailing content. To detect it, parse the
# text as the first element of an array with this sentinel as the second. The sentinel is generated
# randomly for each application, so that no input can contain it.
_END_SENTINEL = secrets.token_hex(16)

# Levels expanded in each stage of the traversal. Few payloads need more than the first stage, and
# together the stages cover any JSON that fits in a variant.
_TRAVERSAL_STAGE_DEPTHS = (3, 4, 32, 2**10, 2**15, 2**20, 2**26)

_SURROGATE = "u[dD][89a-fA-F][0-9a-fA-F]{2}"
_SURROGATE_PAIR = r"u[dD][89abAB]..\\u[dD][c-fC-F].."
_UP_TO_LONE_SURROGATE = (
    rf"\G((?:[^\\]++|\\{_SURROGATE_PAIR}|\\(?!{_SURROGATE}).)*+)\\{_SURROGATE}"
)


def _replace_lone_surrogates(text: str) -> str:
    """Replace escaped lone surrogates, which UTF-8 cannot encode, with U+FFFD.

    Spark would accept two member names that differ only in lone surrogates, then fail later.
    """
    replacement = literal("$1\N{REPLACEMENT CHARACTER}")
    replaced = (
        f"regexp_replace({text}, {literal(_UP_TO_LONE_SURROGATE)}, {replacement})"
    )
    return f"IF(contains({text}, {literal('\\u')}), {replaced}, {text})"


def _parse_with_sentinel(text: str) -> str:
    """Parse ``[text, sentinel]`` as a variant. Rejected long input is rewritten and retried."""

    def try_parse(json: str) -> str:
        return f"""try_parse_json(concat('[', {json}, ',"{_END_SENTINEL}"]'))"""

    long_text = (
        f"IF(octet_length({text}) >= {json_limits.MIN_REJECTED_LENGTH}, {text}, NULL)"
    )
    return f"coalesce({try_parse(text)}, {try_parse(json_limits.rewrite_within_limits(long_text))})"


def _is_fully_parsed(parsed_array: str) -> str:
    return f"(try_variant_get({parsed_array}, '$[1]', 'string') <=> '{_END_SENTINEL}')"


def is_valid_json(text: str) -> str:
    """Check whether ``text`` is exactly one JSON document."""
    return _is_fully_parsed(_parse_with_sentinel(text))


def parse_document(text: str) -> str:
    """Parse ``text`` as a variant; return null unless it is exactly one JSON document."""
    document = f"CASE WHEN {_is_fully_parsed('framed')} THEN try_variant_get(framed, '$[0]') END"
    return let("framed", _parse_with_sentinel(_replace_lone_surrogates(text)), document)


def parse_entities(text: str) -> str:
    """Parse a JSON field into an array of entity variants; return null for invalid JSON.

    A single ``data`` object is placed at index 0. Non-object elements keep their position in the
    array, but have neither a schema key nor a payload.
    """
    elements = f"""
        CASE WHEN {_is_fully_parsed("framed")} THEN coalesce(
            try_variant_get(framed, '$[0].data', 'array<variant>'),
            array(try_variant_get(framed, '$[0].data')))
        END"""
    return f"IF({text} <> '', {let('framed', _parse_with_sentinel(_replace_lone_surrogates(text)), elements)}, array())"


def normalise_escapes(text: str) -> str:
    """Return JSON with every string unescaped between its quotes, or null if that is impossible.

    Only input that contains escapes is parsed, to reserialize it with as few as possible.
    """
    rewritten = f"get_json_object({text}, '$')"
    unescaped = let(
        "rewritten", rewritten, "IF(contains(rewritten, '\\\\'), NULL, rewritten)"
    )
    return f"IF(contains({text}, '\\\\'), {unescaped}, {text})"


def object_members(node: str, path: str = "$") -> str:
    """Return the object at ``path`` as a map of member name to variant, or null if not an object."""
    return f"try_variant_get({node}, '{path}', 'map<string, variant>')"


def payload(entity: str) -> str:
    """Return an entity's ``data`` if it is an object, otherwise null."""
    data = f"try_variant_get({entity}, '$.data')"
    return f"CASE WHEN {object_members(entity, '$.data')} IS NOT NULL THEN {data} END"


def string_value(node: str) -> str:
    """Return the value of a JSON string, or null for other types: 5 is not coerced to "5"."""
    return f"CASE WHEN schema_of_variant({node}) = 'STRING' THEN CAST({node} AS STRING) END"


def node_kind(node: str) -> str:
    """Return 'string', 'number', 'boolean', 'null', 'array' or 'object'; 'missing' if absent."""
    return f"""
        CASE coalesce(substring_index(schema_of_variant({node}), '<', 1), '')
            WHEN 'STRING' THEN 'string'
            WHEN '' THEN 'missing'
            WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'VOID' THEN 'null'
            WHEN 'ARRAY' THEN 'array'
            WHEN 'OBJECT' THEN 'object'
            ELSE 'number'
        END"""


def _traversal_item(steps: str, leaf_path: str, node: str) -> str:
    """Build a leaf item for a scalar, or an item with an unexpanded container in ``inner``."""
    item = struct(
        steps=steps,
        leaf_path=leaf_path,
        leaf_text=f"IF(node_type = 'STRING', CAST({node} AS STRING), NULL)",
        inner=f"IF(endswith(node_type, '>'), {node}, NULL)",
    )
    return let("node_type", f"schema_of_variant({node})", item)


def _member_items(steps: str, leaf_path: str, member_map: str) -> str:
    item = _traversal_item(
        f"concat({steps}, {paths.member_step('member.key')})",
        f"concat({leaf_path}, '.', member.key)",
        "member.value",
    )
    return f"transform(map_entries({member_map}), member -> {item})"


def _expand_one_level(items: str) -> str:
    """Replace each array and object with its children."""
    element = _traversal_item(
        f"concat(item.steps, {paths.element_step('number')})",
        "concat(item.leaf_path, '[*]')",
        "element",
    )
    children = f"""coalesce(
        {_member_items("item.steps", "item.leaf_path", object_members("opened"))},
        transform(try_cast(opened AS array<variant>), (element, number) -> {element}),
        array())"""
    may_be_folded = f"octet_length(item.leaf_path) >= {json_limits.MIN_FOLD_DEPTH}"
    container = (
        f"IF({may_be_folded}, {json_limits.unfold_node('item.inner')}, item.inner)"
    )
    expanded = (
        f"IF(item.inner IS NULL, array(item), {let('opened', container, children)})"
    )
    return f"flatten(transform({items}, item -> {expanded}))"


def extract_leaves(entity: str) -> str:
    """Extract all leaves of an entity's payload at any depth; empty if there is no payload.

    Each leaf has ``steps``, its exact path in :func:`paths.normalise_path` format; ``leaf_path``,
    which is ``$`` followed by ``.name`` per member and ``[*]`` per array; and ``leaf_text``, which
    is null for non-string leaves.
    """
    return f"""
        aggregate(
            array{_TRAVERSAL_STAGE_DEPTHS},
            coalesce({_member_items("''", "'$'", object_members(entity, "$.data"))}, array()),
            (reached, levels) -> IF(
                exists(reached, item -> item.inner IS NOT NULL),
                aggregate(sequence(1, levels), reached, (items, level) -> IF(
                    exists(items, item -> item.inner IS NOT NULL),
                    {_expand_one_level("items")},
                    items)),
                reached))"""
