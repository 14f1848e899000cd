"""Schema keys, such as ``iglu:example.shop/account/jsonschema/1-0-2``, and schema criteria.

A schema criterion is a key in which any of the three version numbers may be ``*``. The part before
the version (vendor, name and format) is called the family.
"""

from scrubline.functions.sql import all_of, full_match

# Regex patterns for the components of a schema key.
_FAMILY = r"iglu:([A-Za-z0-9_.-]+)/([A-Za-z0-9_-]+)/([A-Za-z0-9_-]+)"
_MODEL = r"[1-9][0-9]{0,8}"
_NUMBER = rf"0|{_MODEL}"

KEY_PATTERN = rf"{_FAMILY}/({_MODEL})-({_NUMBER})-({_NUMBER})"
CRITERION_PATTERN = rf"{_FAMILY}/({_MODEL}|\*)-({_NUMBER}|\*)-({_NUMBER}|\*)"

NAME_PARTS = ("schema_vendor", "entity_name", "schema_format")
VERSION_PARTS = ("model", "revision", "addition")


def declared_schema(entity: str) -> str:
    """Return an entity's ``schema`` value as a string, without validating it."""
    return f"try_variant_get({entity}, '$.schema', 'string')"


def valid_key_or_null(text: str) -> str:
    """Return ``text`` if it is a valid schema key, otherwise null."""
    return f"CASE WHEN {full_match(text, KEY_PATTERN)} THEN {text} END"


def schema_family(key: str) -> str:
    """Strip the version from a schema key or criterion."""
    return f"substring_index({key}, '/', 3)"


def _split_part(text: str, separator: str, position: int) -> str:
    return f"substring_index(substring_index({text}, '{separator}', {position}), '{separator}', -1)"


def _version_numbers(key: str) -> list[str]:
    return [_split_part(f"substring_index({key}, '/', -1)", "-", i) for i in (1, 2, 3)]


def parts(key: str) -> list[str]:
    """Split a schema key or criterion into six aliased columns; ``*`` becomes null."""
    names = [_split_part(f"substring_index({key}, ':', -1)", "/", i) for i in (1, 2, 3)]
    numbers = [f"try_cast({number} AS INT)" for number in _version_numbers(key)]
    return [
        f"{sql} AS {name}"
        for sql, name in zip(names + numbers, NAME_PARTS + VERSION_PARTS)
    ]


def accepts_version(criterion: str, key: str) -> str:
    """Check whether the version of ``key`` matches the criterion, treating ``*`` as a wildcard."""
    pairs = zip(_version_numbers(criterion), _version_numbers(key))
    return all_of(f"{expected} IN ('*', {actual})" for expected, actual in pairs)


def accepts(criterion: str, text: str) -> str:
    """Check whether ``text`` is a valid schema key that matches the schema criterion."""
    same_family = f"{schema_family(criterion)} = {schema_family(text)}"
    return all_of(
        [same_family, accepts_version(criterion, text), full_match(text, KEY_PATTERN)]
    )


def covering_criteria(criterion: str) -> str:
    """Return the criteria (at most eight) that match every key this one does, including itself."""
    model, revision, addition = (
        (number, "'*'") for number in _version_numbers(criterion)
    )
    versions = [
        f"concat_ws('-', {m}, {r}, {a})"
        for m in model
        for r in revision
        for a in addition
    ]
    distinct = f"array_distinct(array({', '.join(versions)}))"
    return f"transform({distinct}, version -> concat({schema_family(criterion)}, '/', version))"
