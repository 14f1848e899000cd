"""Rewrite valid JSON that exceeds the limits of Spark's parser so that it can be parsed.

The parser rejects 1,000 levels of nesting, numbers of over 1,000 digits, and member names of over
50,000 UTF-16 code units. Event JSON is client-supplied, so exceeding a limit must not let a line
bypass erasure. The rewritten text is valid if and only if the original is, and it preserves every
string value.
"""

from scrubline.functions.sql import let, literal, struct

# Shorter input cannot exceed any parser limit.
MIN_REJECTED_LENGTH = 1000
# Lower bound on the depth of a folded (string-encoded) subtree within a payload.
MIN_FOLD_DEPTH = 190

STRING_PATTERN = r'"(?:[^"\\]++|\\(?s:.))*+"'

_MAX_NAME_CODE_UNITS = 50_000
_MAX_DIGITS = 300
_LEVELS_PER_FOLD = 200
# Sole key of the wrapper that replaces a folded array or object. Its value is the subtree's JSON.
_FOLDED_MEMBER = "~folded~"

# An unterminated string consumes the rest of the input, so the regex never retries at later quotes.
_QUOTED = rf'(?:{STRING_PATTERN}|"(?s:.*+))'


def is_overlong_name(name: str) -> str:
    """Check whether a member name exceeds the parser's length limit."""
    return f"(octet_length(encode({name}, 'UTF-16BE')) > {2 * _MAX_NAME_CODE_UNITS})"


def placeholder_name(name: str) -> str:
    """Return the hashed placeholder that replaces an overlong member name."""
    return f"concat('~sha256:', sha2({name}, 256))"


def rewrite_within_limits(text: str) -> str:
    """Truncate long numbers, replace overlong names and fold deep nesting in ``text``."""
    shortened = _replace_overlong_names(_truncate_long_numbers(text))
    may_be_deep = f"regexp_count(shortened, {literal(r'[\[{]')}) > {_LEVELS_PER_FOLD}"
    return let(
        "shortened",
        shortened,
        f"IF({may_be_deep}, {_fold_deep_nesting('shortened')}, shortened)",
    )


def unfold_node(node: str) -> str:
    """Parse a folded node back into its array or object; return other nodes unchanged."""
    content = f"try_variant_get({node}, {literal(f"$['{_FOLDED_MEMBER}']")}, 'string')"
    return f"coalesce(try_parse_json({content}), {node})"


def _truncate_long_numbers(text: str) -> str:
    string_or_digits = literal(rf"({_QUOTED})|([0-9]{{1,{_MAX_DIGITS}}})[0-9]*+")
    return f"regexp_replace({text}, {string_or_digits}, {literal('$1$2')})"


def _replace_overlong_names(text: str) -> str:
    tokens = f"""regexp_extract_all({text}, {literal(rf'{_QUOTED}(?:[ \t\r\n]*+:)?|[^"]++')}, 0)"""
    # The parser reads the string and ignores the trailing colon.
    name = "string(try_parse_json(token))"
    is_long = f"octet_length(token) > {_MAX_NAME_CODE_UNITS}"
    is_name = """startswith(token, '"') AND endswith(token, ':')"""
    replacement = f"""concat('"', {placeholder_name(name)}, '":')"""
    token = f"IF({is_long} AND {is_name} AND {is_overlong_name(name)}, {replacement}, token)"
    return f"array_join(transform({tokens}, token -> {token}), '')"


def _fold_deep_nesting(text: str) -> str:
    """Validate subtrees separately and encode them as strings every ``_LEVELS_PER_FOLD`` levels.

    The text is tokenized at brackets. ``current`` buffers the innermost subtree being folded, and
    ``outer`` is the stack of enclosing buffers. An invalid subtree makes the result null.
    """
    token_pattern = literal(rf'[\[\]{{}}]|(?:{_QUOTED}|[^"\[\]{{}}]++)++')
    # Unlike doubled backslashes, Unicode escapes do not double again with each enclosing fold.
    escaped = r"translate(closed, '\t\r\n', '   ')"
    for character in '\\"':
        escaped = f"replace({escaped}, {literal(character)}, {literal(rf'\u{ord(character):04x}')})"
    wrapper = f"""concat('{{"{_FOLDED_MEMBER}":"', {escaped}, '"}}')"""
    validated = f"IF(try_parse_json(closed) IS NULL, NULL, {wrapper})"
    folded = let("closed", "concat(read.current, token)", validated)

    delta = "CASE WHEN token IN ('[', '{') THEN 1 WHEN token IN (']', '}') THEN -1 ELSE 0 END"
    depth = f"read.depth + {delta}"
    on_push = struct(
        depth=depth, current="token", outer="array_prepend(read.outer, read.current)"
    )
    on_pop = struct(
        depth=depth,
        current=f"concat(read.outer[0], {folded})",
        outer="slice(read.outer, 2, size(read.outer))",
    )
    on_append = struct(
        depth=depth, current="concat(read.current, token)", outer="read.outer"
    )
    fold_depth = f"{_LEVELS_PER_FOLD} * size(read.outer)"
    return f"""
        aggregate(
            regexp_extract_all({text}, {token_pattern}, 0),
            {struct(depth="0", current="''", outer="CAST(array() AS array<string>)")},
            (read, token) -> CASE
                WHEN {depth} > {fold_depth} + {_LEVELS_PER_FOLD} THEN {on_push}
                WHEN {depth} = {fold_depth} AND size(read.outer) > 0 THEN {on_pop}
                ELSE {on_append}
            END,
            read -> IF(read.depth = 0, read.current, NULL))"""
