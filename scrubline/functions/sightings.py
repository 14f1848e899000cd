"""Extract the values in an event line that criteria can be compared with, in two steps.

Most lines match no criterion, and parsing is expensive. The first step therefore only splits a line
on tabs and quotes into *prefilter tokens*. Only if one of them equals the token of a target value
does the second step parse the line into *occurrences*: its values with their exact locations.

Expressions without a line argument read the split line from the SQL variable ``fields``.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from scrubline.functions import documents, fields, schema_keys
from scrubline.functions.sql import array, concat_arrays, let, literal, struct
from scrubline.layout import COMPARABLE_TYPES, FIELD_BY_NAME, Field, FieldType

# This field comes well after the usual identifiers, so it is faster to find from the end of a line.
_LAST_JSON_FIELD = FIELD_BY_NAME["derived_contexts"]

_QUOTE = literal('"')
_TEXT = "get(fields, place)"
_OCCURRENCE_TYPE = """struct<
    field_position: int, entity_index: int, schema_key: string, steps: string, leaf_path: string,
    found_text: string>"""


def prefilter_token(text: str) -> str:
    """Return a value's prefilter token: everything before its first double quote."""
    return f"substring_index({text}, {_QUOTE}, 1)"


def cue_text(line: str, search_fields: Collection[Field]) -> str:
    """Concatenate a line's search fields into the input for :func:`extract_prefilter_tokens`.

    The result is null for the rare line whose values cannot be determined without parsing it.
    """
    strings, typed_texts, json_texts = [], [], []
    for field in search_fields:
        is_last_json = field is _LAST_JSON_FIELD
        text = (
            fields.extract_field(line, field)
            if is_last_json
            else fields.raw_text(field)
        )
        if field.type is FieldType.JSON:
            json_texts.append(let("text", text, documents.normalise_escapes("text")))
        elif field.type is FieldType.STRING:
            strings.append(text)
        else:
            typed_texts.append(fields.canonical_text(field.type, text))
    # The space prevents a line with no values from producing an empty token.
    non_empty = f"array_remove({array([*strings, literal(' ')])}, '')"
    plain_text = f"concat_ws({_QUOTE}, {', '.join([*typed_texts, non_empty])})"
    combined_text = f"concat({', '.join([plain_text, *json_texts])})"
    max_position = max(
        (field.position for field in search_fields if field is not _LAST_JSON_FIELD),
        default=0,
    )
    return let("fields", fields.split_line(line, max_position + 2), combined_text)


def extract_prefilter_tokens(text: str) -> str:
    """Split :func:`cue_text` output into a superset of its occurrences' prefilter tokens."""
    return f"split({text}, {_QUOTE})"


@dataclass(frozen=True)
class OccurrenceSearch:
    """Defines which occurrences to extract. Both predicates map a SQL expression to a condition.

    ``is_sought`` selects the target values. ``may_hold`` prefilters a whole unescaped JSON field;
    parsing is skipped if it evaluates to false.
    """

    searched: Collection[Field]
    is_sought: Callable[[str], str]
    may_hold: Callable[[str], str]

    def in_plain_fields(self) -> str:
        """Return an occurrence per matching canonical text; ``steps`` and ``leaf_path`` are empty."""
        arrays_by_type = []
        for field_type in COMPARABLE_TYPES:
            text = fields.canonical_text(field_type, _TEXT)
            occurrence = struct(
                field_position="place",
                entity_index="int(NULL)",
                schema_key="string(NULL)",
                steps="''",
                leaf_path="''",
                found_text=text,
            )
            arrays_by_type += self._per_field(
                field_type, self.is_sought(text), occurrence
            )
        return concat_arrays(arrays_by_type, _OCCURRENCE_TYPE)

    def in_payloads(self) -> str:
        """Return an occurrence per matching payload string, with its entity's declared schema."""
        occurrence = struct(
            field_position="place",
            entity_index="entity_index",
            schema_key=schema_keys.declared_schema("entity"),
            steps="leaf.steps",
            leaf_path="leaf.leaf_path",
            found_text="leaf.leaf_text",
        )
        is_match = f"leaf.leaf_text IS NOT NULL AND {self.is_sought('leaf.leaf_text')}"
        field_occurrences = f"""
            flatten(transform(
                coalesce({documents.parse_entities(_TEXT)}, array()),
                (entity, entity_index) -> transform(
                    filter({documents.extract_leaves("entity")}, leaf -> {is_match}),
                    leaf -> {occurrence})))"""
        passes_prefilter = (
            f"{self.may_hold(documents.normalise_escapes(_TEXT))} IS NOT FALSE"
        )
        arrays_by_field = self._per_field(
            FieldType.JSON, passes_prefilter, field_occurrences
        )
        return concat_arrays(
            [f"flatten({arrays})" for arrays in arrays_by_field], _OCCURRENCE_TYPE
        )

    def _per_field(self, field_type: FieldType, condition: str, item: str) -> list[str]:
        """Map searched, non-empty fields of a type that meet ``condition`` to an array of ``item``.

        Return a list of one expression, or an empty list if no field of this type is searched.
        """
        positions = [
            field.position for field in self.searched if field.type is field_type
        ]
        matching_positions = (
            f"filter({array(positions)}, place -> {_TEXT} <> '' AND {condition})"
        )
        return (
            [f"transform({matching_positions}, place -> {item})"] if positions else []
        )
