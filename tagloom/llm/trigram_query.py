"""Convert a regular expression to a Boolean query over the trigrams a matching text must contain (Cox, 2012).

Queries target lowercased text and use ASCII only. They may yield false positives, but never false negatives.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax
from typing import NamedTuple

# Size limits for expanding a subpattern into its exact strings and a character class into its members.
_MAX_TEXTS = 32
_MAX_CHAR_CLASS_SIZE = 8

# Syntax that Python accepts but Java, which executes the pattern, interprets differently: nested and intersected
# character classes, a class that starts with a bracket, vertical whitespace, octal escapes, and some flags.
_JAVA_ONLY_SYNTAX = re.compile(
    r"\[(?:\\.|[^]\\])*\[|\[\^?]|&&|\\[v0-9]|\(\?[a-z-]*[ux]"
)


@dataclass(frozen=True)
class Query:
    """An AND (if `needs_all`) or OR of `terms`, each of which is a trigram or a nested query."""

    needs_all: bool
    terms: frozenset["str | Query"]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )


MATCH_ALL = Query(True, frozenset())


class _PatternInfo(NamedTuple):
    """Analysis result for a subpattern: all `texts` it can match if known, otherwise a `query` they all satisfy."""

    texts: frozenset[str] | None = None
    query: Query = MATCH_ALL

    def required(self) -> Query:
        if self.texts is None:
            return self.query
        return _any_of(
            Query(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
            for text in self.texts
        )


_EMPTY_MATCH = _PatternInfo(frozenset({""}))


def build_trigram_query(pattern: str) -> Query:
    """Return a query that every matching text satisfies, or `MATCH_ALL` if the pattern has no required trigram."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _analyze_sequence(syntax.parse(pattern)).required()
    except re.error:
        return MATCH_ALL


def _analyze_sequence(nodes: Iterable[tuple]) -> _PatternInfo:
    clauses, current = [], _EMPTY_MATCH
    for info in (_analyze_node(*node) for node in nodes):
        if (
            info.texts is not None
            and len(current.texts) * len(info.texts) <= _MAX_TEXTS
        ):
            current = _PatternInfo(
                frozenset(
                    prefix + suffix for prefix in current.texts for suffix in info.texts
                )
            )
        else:
            clauses += [current.required(), info.query]
            current = _EMPTY_MATCH if info.texts is None else info
    return (
        _PatternInfo(query=_all_of([*clauses, current.required()]))
        if clauses
        else current
    )


def _analyze_node(opcode, operand) -> _PatternInfo:
    match opcode:
        case syntax.LITERAL:
            return _analyze_char_class([(syntax.LITERAL, operand)])
        case syntax.IN:
            return _analyze_char_class(operand)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return _EMPTY_MATCH
        case syntax.SUBPATTERN:
            return _analyze_sequence(operand[-1])
        case syntax.ATOMIC_GROUP:
            return _analyze_sequence(operand)
        case syntax.BRANCH:
            branches = [_analyze_sequence(branch) for branch in operand[1]]
            if all(branch.texts is not None for branch in branches):
                return _PatternInfo(
                    frozenset().union(*(branch.texts for branch in branches))
                )
            return _PatternInfo(query=_any_of(branch.required() for branch in branches))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, body = operand
            if min_count:
                required_info = _analyze_sequence(list(body) * min(min_count, 3))
                return (
                    required_info
                    if min_count == max_count <= 3
                    else _PatternInfo(query=required_info.required())
                )
            info = _analyze_sequence(body)
            return (
                _PatternInfo(info.texts | {""})
                if max_count == 1 and info.texts is not None
                else _PatternInfo()
            )
    return _PatternInfo()


def _analyze_char_class(members: Iterable[tuple]) -> _PatternInfo:
    chars = set()
    for opcode, operand in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return _PatternInfo()
        first, last = operand if opcode == syntax.RANGE else (operand, operand)
        if last > 0x7F:
            return _PatternInfo()
        chars.update(chr(code).lower() for code in range(first, last + 1))
    return (
        _PatternInfo(frozenset(chars))
        if len(chars) <= _MAX_CHAR_CLASS_SIZE
        else _PatternInfo()
    )


def _all_of(queries: Iterable[Query]) -> Query:
    return Query(
        True,
        frozenset().union(
            *(query.terms if query.needs_all else {query} for query in queries)
        ),
    )


def _any_of(queries: Iterable[Query]) -> Query:
    alternatives = frozenset(queries)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return (
        next(iter(alternatives))
        if len(alternatives) == 1
        else Query(False, alternatives)
    )
