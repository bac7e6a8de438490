"""Convert a regular expression to a Boolean trigram query that every matching text satisfies.

The analysis follows Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are
lowercase ASCII. Unsupported constructs add no constraints, so there are no false negatives.
"""

from collections.abc import Iterable
from re import _constants as syntax
from re import _parser
from typing import NamedTuple

# Stop tracking an expression's exact set of matching strings once it exceeds this size.
_MAX_EXACT_STRINGS = 16
_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)


class Query(NamedTuple):
    """An AND or OR of terms, each of which is a trigram or a nested query."""

    needs_all: bool
    terms: frozenset["Query | str"]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        trigram_sets = (
            term.trigrams() if isinstance(term, Query) else {term}
            for term in self.terms
        )
        return set().union(*trigram_sets)


MATCH_ALL = Query(True, frozenset())

# The analysis of an expression: the exact set of strings it matches, or a query they all satisfy.
type _Knowledge = set[str] | Query


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every matching text satisfies; `MATCH_ALL` if no trigram is required."""
    return _as_query(_analyze_sequence(_parser.parse(pattern)))


def collect_trigrams(queries: Iterable[Query]) -> set[str]:
    """Return all trigrams referenced by any of the queries."""
    return set().union(*(query.trigrams() for query in queries))


def _combine(needs_all: bool, queries: Iterable[Query]) -> Query:
    queries = set(queries)
    if not needs_all and MATCH_ALL in queries:
        return MATCH_ALL
    queries.discard(MATCH_ALL)
    if len(queries) == 1:
        return queries.pop()
    terms = (
        query.terms if query.needs_all == needs_all else {query} for query in queries
    )
    return Query(needs_all, frozenset().union(*terms))


def _as_query(known: _Knowledge) -> Query:
    if isinstance(known, Query):
        return known
    trigram_sets = (
        frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )
    return _combine(False, (Query(True, trigrams) for trigrams in trigram_sets))


def _analyze_sequence(nodes: Iterable[tuple]) -> _Knowledge:
    conjuncts, exact_strings = [], {""}
    for known in (_analyze_node(*node) for node in nodes):
        if isinstance(known, Query):
            conjuncts += [_as_query(exact_strings), known]
            exact_strings = {""}
        elif len(exact_strings) * len(known) > _MAX_EXACT_STRINGS:
            conjuncts.append(_as_query(exact_strings))
            exact_strings = known
        else:
            exact_strings = {left + right for left in exact_strings for right in known}
    return (
        _combine(True, [*conjuncts, _as_query(exact_strings)])
        if conjuncts
        else exact_strings
    )


def _analyze_alternation(branches: list[_Knowledge]) -> _Knowledge:
    if not any(isinstance(branch, Query) for branch in branches):
        if len(exact_strings := set().union(*branches)) <= _MAX_EXACT_STRINGS:
            return exact_strings
    return _combine(False, map(_as_query, branches))


def _analyze_node(opcode: int, argument: object) -> _Knowledge:
    if opcode is syntax.LITERAL and argument < 0x80:
        return {chr(argument).lower()}
    if opcode in _ZERO_WIDTH:
        return {""}
    if opcode is syntax.IN:
        return _analyze_alternation([_analyze_node(*member) for member in argument])
    if opcode is syntax.BRANCH:
        return _analyze_alternation(
            [_analyze_sequence(branch) for branch in argument[1]]
        )
    if opcode is syntax.SUBPATTERN:
        return _analyze_sequence(argument[-1])
    if opcode in _REPEATS:
        min_repeats, max_repeats, body = argument
        if min_repeats:
            return _as_query(_analyze_sequence(list(body) * min(min_repeats, 3)))
        if max_repeats == 1:
            return _analyze_alternation([{""}, _analyze_sequence(body)])
    return MATCH_ALL
