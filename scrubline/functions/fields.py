"""Validate, cast and compare the fields of an event line.

Expressions without a line argument read the split line from the SQL variable ``fields``.
"""

from scrubline.functions.documents import is_valid_json
from scrubline.functions.sql import all_of, array, full_match, let, literal
from scrubline.functions.times import utc_text
from scrubline.layout import FIELDS, Field, FieldType, field_positions

DOUBLE_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_YEAR = r"(?!0000)[0-9]{4}"
_TIME_OF_DAY = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}"
_TIMESTAMP_PATTERN = rf"{_YEAR}-[0-9][0-9]-[0-9][0-9] {_TIME_OF_DAY}"
_NON_LEAP_MONTH_DAY = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"

# Values matching these patterns are valid without any further range or calendar check.
_FAST_PATH_PATTERNS = {
    FieldType.INTEGER: r"[+-]?(?=[0-9])0*+1?[0-9]{0,9}",
    FieldType.DOUBLE: r"-?[0-9]{1,20}(?:\.[0-9]+)?",
    FieldType.BOOLEAN: r"[01]",
    FieldType.TIME: rf"{_YEAR}-(?:{_NON_LEAP_MONTH_DAY}) {_TIME_OF_DAY}",
}

_SQL_TYPES = {
    FieldType.INTEGER: "INT",
    FieldType.DOUBLE: "DOUBLE",
    FieldType.BOOLEAN: "BOOLEAN",
    FieldType.TIME: "TIMESTAMP",
}


def split_line(line: str, limit: int = -1) -> str:
    """Split a line into at most ``limit`` fields, keeping trailing empty fields."""
    return f"split({line}, '\\t', {limit})"


def raw_text(field: Field) -> str:
    """Return a field's raw text from the split line, or null if the line is too short."""
    return f"get(fields, {field.position})"


def extract_field(line: str, field: Field) -> str:
    """Extract a field from a full-width line, scanning from the nearer end to avoid a split."""
    if field.position < len(FIELDS) // 2:
        return f"substring_index(substring_index({line}, '\\t', {field.position + 1}), '\\t', -1)"
    tail = f"substring_index({line}, '\\t', {field.position - len(FIELDS)})"
    return f"substring_index({tail}, '\\t', 1)"


def field_name_at(position: str) -> str:
    """Return the name of the field at ``position``."""
    return f"get(split('{' '.join(field.name for field in FIELDS)}', ' '), {position})"


def sql_type(field_type: FieldType) -> str:
    """Return the Spark SQL type for a field type."""
    return _SQL_TYPES.get(field_type, "STRING")


def typed_value(field_type: FieldType, text: str) -> str:
    """Cast a valid field to its type. Empty fields become null, and JSON remains a string."""
    # Event timestamps are in UTC but have no time zone suffix.
    source = f"concat({text}, 'Z')" if field_type is FieldType.TIME else text
    value = (
        f"try_cast({source} AS {_SQL_TYPES[field_type]})"
        if field_type in _SQL_TYPES
        else text
    )
    return f"CASE WHEN {text} <> '' THEN {value} END"


def is_valid_for_type(field_type: FieldType, text: str) -> str:
    """Check a non-empty field against its type. A cast alone accepts padding and loose formats."""
    value = typed_value(field_type, text)
    conditions = {
        FieldType.STRING: [],
        FieldType.INTEGER: [full_match(text, _INTEGER_PATTERN), f"{value} IS NOT NULL"],
        FieldType.DOUBLE: [
            full_match(text, DOUBLE_PATTERN),
            f"abs({value}) < double('inf')",
        ],
        FieldType.BOOLEAN: [f"{text} IN ('0', '1')"],
        FieldType.TIME: [full_match(text, _TIMESTAMP_PATTERN), f"{value} IS NOT NULL"],
        FieldType.JSON: [is_valid_json(text)],
    }
    return all_of(conditions[field_type])


def invalid_positions(field_type: FieldType) -> str:
    """Return the positions of non-empty fields of the given type that fail validation."""
    positions = array(field_positions(field_type))
    text = "get(fields, place)"
    return f"filter({positions}, place -> {text} <> '' AND NOT {is_valid_for_type(field_type, text)})"


def invalid_scalar_positions() -> str:
    """Return the positions of invalid integer, double, boolean and time fields.

    A single regex over all these fields accepts nearly every line; only the remaining lines are
    validated field by field.
    """
    scalars = [field for field in FIELDS if field.type in _FAST_PATH_PATTERNS]
    joined = f"concat_ws('\\t', {', '.join(map(raw_text, scalars))})"
    is_fast_path = full_match(
        joined, r"\t".join(f"(?:{_FAST_PATH_PATTERNS[f.type]})?+" for f in scalars)
    )
    return f"IF({is_fast_path}, array(), concat({', '.join(map(invalid_positions, _FAST_PATH_PATTERNS))}))"


def has_valid_scalars() -> str:
    """Check that the split line has the expected field count and all non-JSON fields are valid."""
    return f"(size(fields) = {len(FIELDS)} AND size({invalid_scalar_positions()}) = 0)"


def all_fields_valid() -> str:
    """Check that the split line has exactly 131 fields and all non-empty ones are valid."""
    return f"({has_valid_scalars()} AND size({invalid_positions(FieldType.JSON)}) = 0)"


def is_well_formed(line: str) -> str:
    """Split a raw line and check it with :func:`all_fields_valid`."""
    return let("fields", split_line(line), all_fields_valid())


def _format_double(value: str) -> str:
    """Format a double. Before Java 19, casting adds needless digits to some values, e.g. 2E23."""
    candidates = ", ".join(
        f"format_string('%.{places}E', {value})" for places in (14, 15, 16)
    )
    shortest = (
        f"get(filter(array({candidates}), digits -> double(digits) = {value}), 0)"
    )
    padding_pattern = literal(r"(\.[0-9]+?)0*E\+?(-?)0*")
    trimmed = f"regexp_replace({shortest}, {padding_pattern}, '$1E$2')"
    needs_check = "length(printed) > 17 AND contains(printed, 'E')"
    return let(
        "printed", f"CAST({value} AS STRING)", f"IF({needs_check}, {trimmed}, printed)"
    )


def canonical_text(field_type: FieldType, text: str) -> str:
    """Return a valid field's typed value as text, which a criterion's value must equal to match.

    For example, ``007`` compares as ``7`` and ``64`` as ``64.0``. Empty fields return null;
    booleans and JSON have no canonical text.
    """
    value = typed_value(field_type, text)
    text_by_type = {
        FieldType.STRING: text,
        FieldType.INTEGER: f"CAST({value} AS STRING)",
        FieldType.DOUBLE: _format_double(value),
        FieldType.TIME: f"concat(replace({text}, ' ', 'T'), 'Z')",
    }
    return f"CASE WHEN {text} <> '' THEN {text_by_type[field_type]} END"


def is_canonical_text(field_type: FieldType, text: str) -> str:
    """Check whether ``text`` is the canonical text of some valid field of this type."""
    field = f"translate({text}, 'TZ', ' ')" if field_type is FieldType.TIME else text
    return f"({is_valid_for_type(field_type, field)} AND {canonical_text(field_type, field)} = {text})"


def format_field(field_type: FieldType, value: str) -> str:
    """Format ``value`` as valid field text that parses back to the same value."""
    if field_type is FieldType.TIME:
        return utc_text(value)
    if field_type is FieldType.BOOLEAN:
        return f"CAST(int({value}) AS STRING)"
    return f"CAST({value} AS STRING)"
