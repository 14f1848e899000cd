"""Match a short criteria list with a row predicate, avoiding joins and shuffles."""

import json
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, Row

from scrubline.functions import (
    documents,
    fields,
    json_limits,
    paths,
    schema_keys,
    sightings,
)
from scrubline.functions.sql import any_of, array, is_in, let, literal
from scrubline.layout import FIELD_BY_NAME, FieldType, get_fields_by_name
from scrubline.operators.criteria import with_path_steps
from scrubline.session import max_inline_criteria

_RULE_MEMBERS = ("field_name", "json_path", "schema_criterion", "match_value")
_RULE_TYPE = """struct<
    position: int, json_path: string, schema_criterion: string, match_value: string, cue: string>"""


class RulePredicate:
    """Compiles rules into boolean SQL expressions that never evaluate to null."""

    def __init__(self, rules: Sequence[Row]):
        self._rules = sorted(set(rules))
        self.fields = get_fields_by_name(rule.field_name for rule in rules)

    @classmethod
    def if_short(cls, criteria: DataFrame) -> Self | None:
        """Build a predicate from valid criteria, or return None if there are too many to inline.

        Also return None if a JSON path is so long that resolving it requires a payload traversal.
        """
        limit = max_inline_criteria(criteria.sparkSession)
        token_expr = f"{sightings.prefilter_token('match_value')} AS cue"
        resolvable = with_path_steps(criteria).filter("steps IS NOT NULL")
        rules = resolvable.selectExpr(*_RULE_MEMBERS, token_expr).take(limit + 1)
        has_long_path = any(
            len(rule.json_path) >= json_limits.MIN_FOLD_DEPTH for rule in rules
        )
        return None if len(rules) > limit or has_long_path else cls(rules)

    def pojo_hit(self) -> str:
        """Return SQL testing whether a pojo rule matches ``fields``, a well-formed split line."""
        conditions = (
            is_in(
                fields.canonical_text(field.type, fields.raw_text(field)),
                (
                    rule.match_value
                    for rule in self._rules
                    if rule.field_name == field.name
                ),
            )
            for field in self.fields
            if field.type is not FieldType.JSON
        )
        return f"({any_of(conditions)} IS TRUE)"

    def json_hit(self) -> str:
        """Return SQL testing whether a json rule matches ``fields``, a well-formed split line.

        A field is parsed only if it contains the prefilter token of some rule, and only the paths
        of those rules are evaluated.
        """
        rules = [
            {**rule.asDict(), "position": FIELD_BY_NAME[rule.field_name].position}
            for rule in self._rules
            if rule.json_path
        ]
        if not rules:
            return "false"
        field_text = "get(fields, place)"
        rule_array = f"from_json({literal(json.dumps(rules))}, 'array<{_RULE_TYPE}>')"
        may_match = "rule.position = place AND contains(plain, rule.cue) IS NOT FALSE"
        is_rule_token = is_in("cue", (rule["cue"] for rule in rules))
        has_token = f"exists({sightings.extract_prefilter_tokens('plain')}, cue -> {is_rule_token})"
        candidates = f"IF({has_token} IS FALSE, array(), filter({rule_array}, rule -> {may_match}))"

        value = documents.string_value(paths.node_at("entity", "rule.json_path"))
        accepted = schema_keys.accepts("rule.schema_criterion", "declared")
        is_match = f"exists(mentioned, rule -> {accepted} IS TRUE AND {value} = rule.match_value)"
        is_match = let("declared", schema_keys.declared_schema("entity"), is_match)
        field_matches = let(
            "mentioned",
            let("plain", documents.normalise_escapes(field_text), candidates),
            f"size(mentioned) > 0 AND exists({documents.parse_entities(field_text)}, entity -> {is_match})",
        )
        positions = array(sorted({rule["position"] for rule in rules}))
        return f"(exists({positions}, place -> {field_text} <> '' AND {field_matches}) IS TRUE)"

    def matches_line(self, line: str) -> str:
        """Return SQL testing whether a raw line matches, validating it only if a rule matches."""
        max_position = max((field.position for field in self.fields), default=0)
        is_match = f"{self.pojo_hit()} OR {self.json_hit()}"
        is_match = let("fields", fields.split_line(line, max_position + 2), is_match)
        return f"IF({is_match}, {fields.is_well_formed(line)}, false)"
