"""Match event lines against a list of criteria."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, monotonically_increasing_id

from scrubline.functions.fields import is_well_formed
from scrubline.operators.criteria import distinct_rules
from scrubline.operators.events import parse_events, well_formed_events
from scrubline.operators.lookup import Lookup
from scrubline.operators.predicate import RulePredicate
from scrubline.operators.rule_index import RuleIndex
from scrubline.sources.scratch import checkpoint, attach_observation

# Matching depends only on a line's text. Join on the cheap hash, then verify with the digest.
_LINE_HASH = "xxhash64(raw_line)"
_LINE_DIGEST = "sha2(raw_line, 256)"


@dataclass(frozen=True)
class MatchSummary:
    """Line counts from a single pass, plus the input lines with the boolean column ``matched``.

    ``malformed_lines`` is None unless it was requested.
    """

    total_lines: int
    matching_lines: int
    malformed_lines: int | None
    flagged: DataFrame


class Matcher:
    """Evaluates event lines against a list of valid criteria.

    A line matches if it is well-formed and satisfies any criterion; malformed lines never match. A
    short list is evaluated as a row predicate and a long one as a join, with identical results.
    ``fields`` are the event fields that the results depend on.
    """

    def __init__(self, criteria: DataFrame):
        self._predicate = RulePredicate.if_short(criteria)
        self._index = None if self._predicate else RuleIndex(distinct_rules(criteria))
        self.fields = (self._predicate or self._index).fields

    def flag(self, lines: DataFrame, may_broadcast: bool = True) -> DataFrame:
        """Add the boolean column ``matched`` to ``lines``, for jobs that output whole lines.

        Disable ``may_broadcast`` if many actions read the result. With a long criteria list, each
        action would otherwise collect the digests of all matching lines.
        """
        if self._predicate:
            return lines.selectExpr(
                "*", f"{self._predicate.matches_line('raw_line')} AS matched"
            )
        return self.census(lines, may_broadcast=may_broadcast).flagged

    def census(
        self,
        lines: DataFrame,
        count_malformed: bool = False,
        may_broadcast: bool = True,
    ) -> MatchSummary:
        """Match and count the lines in one pass, for jobs that need the counts before writing.

        Only digests of the matching lines are stored, never their text. Later passes look lines up
        by digest, which is far cheaper than re-evaluating the criteria. Counting malformed lines
        requires parsing every line, not just those that contain a match value.
        """
        is_malformed = (
            f"NOT {is_well_formed('raw_line')}" if count_malformed else "false"
        )
        texts, observation = attach_observation(
            lines.select("raw_line"), "count(*)", f"count_if({is_malformed})"
        )
        by_hash = self._matching_digests(texts).groupBy("line_hash")
        digests = expr("concat_ws(' ', collect_set(digest)) AS line_digests")
        lookup = Lookup(
            by_hash.agg(digests, count("*").alias("line_copies")),
            ["line_hash"],
            ["coalesce(sum(line_copies), 0)"],
            may_broadcast,
        )
        total_lines, malformed_lines = observation.get.values()
        return MatchSummary(
            total_lines,
            *lookup.summary,
            malformed_lines if count_malformed else None,
            self._recognised(lines, lookup),
        )

    def matching(self, lines: DataFrame, *columns: str) -> DataFrame:
        """Return the unique ``line_id`` and the line or event ``columns`` of each matching line."""
        columns = ("line_id", *columns)
        if self._predicate:
            return well_formed_events(self.flag(lines).filter("matched"), *columns)
        return self._index.hits(lines, *columns).select(*columns).distinct()

    def judge(self, lines: DataFrame, *columns: str) -> DataFrame:
        """Return one narrow result row per line, for reports. ``line_id`` must be unique.

        The result has ``line_id``, the given line and event ``columns``, and the booleans
        ``well_formed``, ``pojo_hit``, ``json_hit`` and ``matched``.
        """
        columns = ("line_id", *columns, "well_formed")
        if self._predicate:
            pojo_hit = self._predicate.pojo_hit()
            json_hit = self._predicate.json_hit()
            results = parse_events(
                lines, *columns, pojo_hit=pojo_hit, json_hit=json_hit
            )
        else:
            flags = (
                expr(f"bool_or(kind = '{kind}') AS {kind}_hit")
                for kind in ("pojo", "json")
            )
            matches = self._index.hits(lines, "line_id").groupBy("line_id").agg(*flags)
            results = Lookup(matches, ["line_id"]).join(
                parse_events(lines, *columns), "left"
            )
        return results.selectExpr(
            *columns,
            "pojo_hit IS TRUE AS pojo_hit",
            "json_hit IS TRUE AS json_hit",
            "(pojo_hit OR json_hit) IS TRUE AS matched",
        )

    def _matching_digests(self, texts: DataFrame) -> DataFrame:
        """Return ``line_hash`` and ``digest`` per matching line, with one shuffle-free scan."""
        if self._predicate:
            matches = texts.filter(self._predicate.matches_line("raw_line"))
            digests = matches.selectExpr(
                f"{_LINE_HASH} AS line_hash", f"{_LINE_DIGEST} AS digest"
            )
            return checkpoint(digests)
        # Once checkpointed, the generated IDs distinguish duplicate lines even after task retries.
        numbered = texts.withColumn("line_no", monotonically_increasing_id())
        occurrences = self._index.sightings(
            numbered, self.fields, "line_no", line_hash=_LINE_HASH, digest=_LINE_DIGEST
        )
        hits = self._index.meet(checkpoint(occurrences)).filter("is_hit")
        return hits.select("line_no", "line_hash", "digest").distinct()

    def _recognised(self, lines: DataFrame, lookup: Lookup) -> DataFrame:
        """Add ``matched`` to ``lines``, given a lookup of the matching lines' digests."""

        def flag_by_digest(candidates: DataFrame) -> DataFrame:
            joined = lookup.join(
                candidates.selectExpr("*", f"{_LINE_HASH} AS line_hash"), "left"
            )
            matched = expr(
                f"line_digests IS NOT NULL AND contains(line_digests, {_LINE_DIGEST})"
            )
            return joined.withColumn("matched", matched).drop(*lookup.rows.columns)

        if lookup.is_small:
            return flag_by_digest(lines)
        prefiltered = lookup.sieve.with_column(
            lines, "matched", lookup.sieve.holds(_LINE_HASH)
        )
        if self._predicate:
            is_match = self._predicate.matches_line("raw_line")
            return prefiltered.withColumn(
                "matched", expr(f"IF(matched, {is_match}, false)")
            )
        # The lookup's Bloom filter saturates as the archive grows, but the token filter depends
        # only on the criteria. So at any archive size, a line that fails it is never shuffled.
        prefiltered = self._index.with_cue_test(prefiltered, "matched")
        return flag_by_digest(prefiltered.filter("matched")).unionByName(
            prefiltered.filter("NOT matched").withColumn("matched", lit(False))
        )
