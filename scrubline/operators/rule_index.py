"""Match criteria lists of any length using equi-joins.

Each line's prefilter tokens (the ``cues`` column) are checked against those of the match values,
without a shuffle. Only lines with a passing token are parsed, once each, and only their narrow
occurrence rows are joined to the rules. The work per line is therefore independent of the length of
the list, and whole lines are never shuffled.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scrubline.functions import schema_keys, sightings
from scrubline.functions.sql import let, alias_without_pushdown
from scrubline.layout import Field, get_fields_by_name
from scrubline.operators.criteria import with_path_steps
from scrubline.operators.events import search_events
from scrubline.operators.lookup import Lookup
from scrubline.operators.sieve import InListFilter, TextBloomFilter
from scrubline.session import max_inline_criteria
from scrubline.sources.scratch import checkpoint

_IS_HIT = (
    f"kind = 'pojo' OR {schema_keys.accepts('schema_criterion', 'schema_key')} IS TRUE"
)


def _identity(text: str) -> str:
    return text


class RuleIndex:
    """Rules indexed for joining to event lines.

    ``rules`` has the rule columns plus any extra columns, which are returned with each match; the
    ``rules`` attribute is a checkpointed copy. ``normalise`` transforms the SQL expressions for
    both match values and extracted values before they are compared. Values of rules that cannot
    match are not searched for, unless the rule satisfies the SQL condition ``also_sought``.

    In all methods, ``columns`` and ``derived`` select the output columns for a line, as in
    ``parse_events``.
    """

    def __init__(
        self,
        rules: DataFrame,
        normalise: Callable[[str], str] = _identity,
        also_sought: str = "false",
    ):
        self._fold = normalise
        keyed = with_path_steps(rules).selectExpr(
            "*", f"{normalise('match_value')} AS text_key"
        )
        field_names_expr = "collect_set(IF(steps IS NULL, NULL, field_name))"
        self._rules = Lookup(
            keyed, ["field_name", "steps", "text_key"], [field_names_expr]
        )
        self.rules = self._rules.rows.selectExpr(*rules.columns)
        self.fields = get_fields_by_name(*self._rules.summary)

        can_match = "steps IS NOT NULL"
        if normalise is _identity:
            # Empty fields never match, and every JSON string would contain the empty token.
            can_match += " AND (kind = 'json' OR match_value <> '')"
        search_rules = self._rules.rows.filter(f"{can_match} OR {also_sought}")
        tokens = search_rules.selectExpr(
            f"{normalise(sightings.prefilter_token('match_value'))} AS cue"
        )
        if self._rules.is_small and self._rules.count <= max_inline_criteria(
            rules.sparkSession
        ):
            self._sieve = InListFilter([row.cue for row in tokens.collect()])
        else:
            if normalise is not _identity:
                # Spark may treat the normalisation, and so the Bloom filter built from it, as
                # nondeterministic. It would then copy the whole filter into every row.
                tokens = checkpoint(tokens)
            self._sieve = TextBloomFilter(tokens, self._rules.count)

    def hits(self, lines: DataFrame, *columns: str, **derived: str) -> DataFrame:
        """Return one row per match between a rule and a field or entity.

        Each row has the columns of the rule and of the occurrence, such as ``found_text`` and, for
        json rules, ``entity_index`` and ``schema_key``.
        """
        return self.meet(
            self.sightings(lines, self.fields, *columns, **derived)
        ).filter("is_hit")

    def sightings(
        self, lines: DataFrame, fields: Collection[Field], *columns: str, **derived: str
    ) -> DataFrame:
        """Return every occurrence of a match value in ``fields``, plus some false positives."""
        search = sightings.OccurrenceSearch(
            fields,
            is_sought=lambda text: f"array_contains(cues, {sightings.prefilter_token(text)}) IS NOT FALSE",
            may_hold=lambda json: let(
                "json", json, "exists(cues, cue -> contains(json, cue))"
            ),
        )
        projected = lines.select(
            [name for name in lines.columns if name in ("raw_line", *columns)]
        )
        return search_events(self._cued(projected, fields), search, *columns, **derived)

    def meet(self, occurrences: DataFrame) -> DataFrame:
        """Join occurrences to rules on field, path and value, regardless of schema.

        ``is_hit`` is true if the rule also accepts the schema or does not require one.
        """
        joined = self._rules.join(
            occurrences.selectExpr("*", f"{self._fold('found_text')} AS text_key")
        )
        return joined.selectExpr("*", f"{_IS_HIT} AS is_hit")

    def with_cue_test(self, lines: DataFrame, flag_col: str) -> DataFrame:
        """Set the boolean ``flag_col`` to false where the token prefilter rules out any match."""
        tokens = sightings.extract_prefilter_tokens(
            sightings.cue_text("raw_line", self.fields)
        )
        has_token = f"exists({tokens}, cue -> {self._is_sought('cue')}) IS NOT FALSE"
        flagged = self._sieve.with_column(
            lines, "has_sought_cue", f"IF({flag_col}, {has_token}, false)"
        )
        return flagged.withColumn(flag_col, col("has_sought_cue")).drop(
            "has_sought_cue"
        )

    def _is_sought(self, token: str) -> str:
        if self._fold is _identity:
            return self._sieve.holds(token)
        return let("folded", self._fold(token), self._sieve.holds("folded"))

    def _cued(self, lines: DataFrame, fields: Collection[Field]) -> DataFrame:
        """Prefilter lines and add their passing tokens as ``cues``; null means all values pass."""
        tokens = sightings.extract_prefilter_tokens(
            sightings.cue_text("raw_line", fields)
        )
        passing_tokens = (
            f"array_distinct(filter({tokens}, cue -> {self._is_sought('cue')}))"
        )
        prefiltered = self._sieve.with_column(lines, "passing", passing_tokens)
        with_tokens = prefiltered.selectExpr(
            *lines.columns, alias_without_pushdown("passing", "cues")
        )
        return with_tokens.filter("cues IS NULL OR size(cues) > 0")
