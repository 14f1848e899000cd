"""Parse event lines into typed columns, entities and the text values that criteria match on."""

from pyspark.sql import DataFrame

from scrubline.functions import documents, fields, schema_keys
from scrubline.functions.sightings import OccurrenceSearch
from scrubline.functions.sql import all_of, let, alias_without_pushdown, struct
from scrubline.layout import FIELD_BY_NAME, IDENTIFIER_FIELDS, JSON_FIELDS
from scrubline.session import prepare_session

_ENTITY_COLUMNS = {f"{name}_entities": FIELD_BY_NAME[name] for name in JSON_FIELDS}


def _event_column(name: str) -> str:
    if name in _ENTITY_COLUMNS:
        return documents.parse_entities(fields.raw_text(_ENTITY_COLUMNS[name]))
    field = FIELD_BY_NAME[name]
    return fields.typed_value(field.type, fields.raw_text(field))


def parse_events(lines: DataFrame, *columns: str, **derived: str) -> DataFrame:
    """Add ``well_formed`` and the requested columns, which are null for malformed lines.

    Each of the ``columns`` not already in ``lines`` must name a field, and gets its typed value.
    The ``derived`` columns are SQL expressions that may reference the split line as ``fields``.
    Each line is split and validated only once, regardless of downstream operations.
    """
    existing = {*lines.columns, "well_formed"}
    new_columns = {
        name: _event_column(name) for name in columns if name not in existing
    } | derived
    checks = fields.all_fields_valid()
    if new_columns.keys() >= _ENTITY_COLUMNS.keys():
        # Parsing the entities already validates the JSON fields.
        json_checks = (f"event.{name} IS NOT NULL" for name in _ENTITY_COLUMNS)
        checks = all_of([fields.has_valid_scalars(), *json_checks])
    malformed = struct(well_formed="false", **dict.fromkeys(new_columns, "NULL"))
    validated = let(
        "event",
        struct(well_formed="true", **new_columns),
        f"IF({checks}, event, {malformed})",
    )
    parsed = let("fields", fields.split_line("raw_line"), validated)
    prepare_session(lines.sparkSession)
    return lines.drop("well_formed").selectExpr("*", f"inline(array({parsed}))")


def well_formed_events(lines: DataFrame, *columns: str, **derived: str) -> DataFrame:
    """Return well-formed lines with only the requested columns (see :func:`parse_events`)."""
    events = parse_events(lines, *columns, **derived)
    return events.filter("well_formed").selectExpr(*columns, *derived)


def json_field_rows(lines: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns``, ``field_name`` and the ``entities`` array per JSON field with entities."""
    stack_args = ", ".join(
        f"'{field.name}', {name}" for name, field in _ENTITY_COLUMNS.items()
    )
    return (
        well_formed_events(lines, *columns, *_ENTITY_COLUMNS)
        .selectExpr(
            *columns,
            f"stack({len(JSON_FIELDS)}, {stack_args}) AS (field_name, entities)",
        )
        .filter("size(entities) > 0")
    )


def entity_rows(lines: DataFrame, *columns: str) -> DataFrame:
    """Explode the three JSON fields of the well-formed lines into one row per entity.

    Each row has ``columns``, ``field_name``, ``entity_index``, the variant ``entity`` and
    ``schema_key``, which is null if the entity has no valid schema key.
    """
    schema_key = alias_without_pushdown(
        schema_keys.valid_key_or_null("declared"), "schema_key"
    )
    return (
        json_field_rows(lines, *columns)
        .selectExpr(
            *columns, "field_name", "posexplode(entities) AS (entity_index, entity)"
        )
        .selectExpr(
            "*",
            alias_without_pushdown(schema_keys.declared_schema("entity"), "declared"),
        )
        .selectExpr(*columns, "field_name", "entity_index", "entity", schema_key)
    )


def unpivot_identifiers(events: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns``, ``field_name`` and ``identifier_text`` for each non-null identifier."""
    stack_args = ", ".join(f"'{name}', {name}" for name in IDENTIFIER_FIELDS)
    stack_expr = f"stack({len(IDENTIFIER_FIELDS)}, {stack_args}) AS (field_name, identifier_text)"
    return events.selectExpr(*columns, stack_expr).filter("identifier_text IS NOT NULL")


def identifier_rows(lines: DataFrame, *columns: str) -> DataFrame:
    """Apply :func:`unpivot_identifiers` to the well-formed lines."""
    return unpivot_identifiers(
        well_formed_events(lines, *columns, *IDENTIFIER_FIELDS), *columns
    )


def search_events(
    lines: DataFrame, search: OccurrenceSearch, *columns: str, **derived: str
) -> DataFrame:
    """Return one row per text value that ``search`` matches in the well-formed lines.

    Each row has the requested columns (see :func:`parse_events`), ``field_name`` and ``found_text``.
    Payload matches also have ``entity_index``, ``schema_key``, ``steps`` and ``leaf_path``.
    """
    matches = f"concat({search.in_plain_fields()}, {search.in_payloads()})"
    field_name = f"{fields.field_name_at('field_position')} AS field_name"
    return (
        well_formed_events(lines, *columns, **derived, sightings=matches)
        .selectExpr(*columns, *derived, "inline(sightings)")
        .selectExpr("* EXCEPT (field_position)", field_name)
    )
