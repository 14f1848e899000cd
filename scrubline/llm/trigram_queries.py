"""Build a Boolean query over the trigrams that every match of a regular expression must contain.

The analysis follows Cox, "Regular Expression Matching with a Trigram Index" (2012). Unsupported
constructs add no constraint, so a query may give false positives but never false negatives.
Trigrams are lowercase.
"""

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as token
from re import _parser

_MAX_STRINGS = 32
_MAX_CLASS_MEMBERS = 8
# Unicode case folding lets a non-ASCII letter match an ASCII one.
_UNICODE_CASE_FLAG = re.compile(r"\(\?[a-z]*u", re.IGNORECASE)


@dataclass(frozen=True)
class AllOf:
    """Logical AND of its terms; always true if there are none."""

    terms: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    """Logical OR of its terms."""

    terms: frozenset["Query"]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())

# Analysis result for a subpattern: the exact set of strings it matches, or a query as a fallback.
_MatchInfo = frozenset[str] | Query
_EMPTY_STRING = frozenset({""})


def build_trigram_query(pattern: str) -> Query:
    """Build a query all matching texts satisfy, or :data:`MATCH_ALL` if no trigram is required."""
    if _UNICODE_CASE_FLAG.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error"):
            return _to_query(_analyse_sequence(_parser.parse(pattern)))
    except (re.error, FutureWarning):
        return MATCH_ALL


def collect_trigrams(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(collect_trigrams, query.terms))
    )


def _all_of(queries: Iterable[Query]) -> Query:
    terms = frozenset().union(
        *(q.terms if isinstance(q, AllOf) else {q} for q in queries)
    )
    return next(iter(terms)) if len(terms) == 1 else AllOf(terms)


def _any_of(queries: Iterable[Query]) -> Query:
    terms = frozenset(queries)
    if MATCH_ALL in terms:
        return MATCH_ALL
    return next(iter(terms)) if len(terms) == 1 else AnyOf(terms)


def _to_query(known: _MatchInfo) -> Query:
    if not isinstance(known, frozenset):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _analyse_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    """Take the cross product of adjacent string sets up to a size limit, and AND the results."""
    required, strings = [], _EMPTY_STRING
    for match_info in (_analyse_node(*node) for node in nodes):
        if not isinstance(match_info, frozenset):
            required += [_to_query(strings), match_info]
            strings = _EMPTY_STRING
        elif len(strings) * len(match_info) > _MAX_STRINGS:
            required.append(_to_query(strings))
            strings = match_info
        else:
            strings = frozenset(
                prefix + suffix for prefix in strings for suffix in match_info
            )
    return _all_of([*required, _to_query(strings)]) if required else strings


def _analyse_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(branch, frozenset) for branch in branches):
        return frozenset().union(*branches)
    return _any_of(map(_to_query, branches))


def _analyse_node(opcode: int, argument: object) -> _MatchInfo:
    match opcode:
        case token.LITERAL:
            return _analyse_characters([argument])
        case token.IN:
            return _analyse_character_class(argument)
        case token.SUBPATTERN:
            return _analyse_sequence(argument[-1])
        case token.BRANCH:
            return _analyse_alternation(
                [_analyse_sequence(branch) for branch in argument[1]]
            )
        case token.AT | token.ASSERT | token.ASSERT_NOT:
            return _EMPTY_STRING
        case token.MAX_REPEAT | token.MIN_REPEAT | token.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = argument
            if (min_repeats, max_repeats) == (0, 1):
                return _analyse_alternation([_EMPTY_STRING, _analyse_sequence(body)])
            # Repetitions beyond the third add no new trigrams.
            prefix_info = _analyse_sequence([*body] * min(min_repeats, 3))
            return (
                prefix_info
                if min_repeats == max_repeats <= 3
                else _to_query(prefix_info)
            )
    return MATCH_ALL


def _analyse_character_class(members: list[tuple]) -> _MatchInfo:
    if (token.LITERAL, ord("[")) in members:
        raise re.error(
            "Spark reads a bracket in a class as the start of a nested class"
        )
    code_points = []
    for opcode, argument in members:
        if opcode is token.LITERAL:
            code_points.append(argument)
        elif opcode is token.RANGE and argument[1] - argument[0] < _MAX_CLASS_MEMBERS:
            code_points += range(argument[0], argument[1] + 1)
        else:
            return MATCH_ALL
    return _analyse_characters(code_points)


def _analyse_characters(code_points: list[int]) -> _MatchInfo:
    if len(code_points) > _MAX_CLASS_MEMBERS or not all(
        0x20 <= code < 0x7F for code in code_points
    ):
        return MATCH_ALL
    return frozenset(chr(code).lower() for code in code_points)
