"""Convert a regular expression into a trigram query for prefiltering texts (Cox, 2012).

A text that matches ``api_?key`` must contain ``api``, ``key``, and either ``pik`` and ``ike`` or
``pi_``, ``i_k`` and ``_ke``. The query has no false negatives: subpatterns that are unsupported or
too broad to expand add no constraint. Trigrams are lowercase ASCII.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

MAX_EXPANSIONS = 32

# Syntax that Java and Python interpret differently: nested character classes, set operations,
# octal escapes, and the Unicode case folding and free-spacing flags.
_JAVA_ONLY = re.compile(r"\[(?:\\.|[^\]\\])*(?:\[|&&|--|\|\||~~)|\\0|\(\?[a-z]*[ux]")


@dataclass(frozen=True)
class TrigramQuery:
    """A boolean AND or OR over trigrams and subqueries."""

    needs_all: bool
    parts: frozenset["str | Query"]

    def trigrams(self) -> set[str]:
        trigram_sets = (
            {part} if isinstance(part, str) else part.trigrams() for part in self.parts
        )
        return set().union(*trigram_sets)


MATCH_ALL = TrigramQuery(True, frozenset())


def trigram_query(pattern: str) -> TrigramQuery:
    """Return a query that all matching texts satisfy, or ``MATCH_ALL`` if no trigram is required."""
    if _JAVA_ONLY.search(pattern):
        return MATCH_ALL
    try:
        return _required_trigrams(syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    parts = (query.parts if query.needs_all else {query} for query in queries)
    return TrigramQuery(True, frozenset().union(*parts))


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = frozenset(queries)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return (
        TrigramQuery(False, alternatives)
        if len(alternatives) > 1
        else next(iter(alternatives))
    )


def _any_substring_query(strings: set[str]) -> TrigramQuery:
    """Build an OR query over ``strings``. A string that contains another is redundant."""
    minimal_strings = (
        s for s in strings if not any(other in s for other in strings - {s})
    )
    trigram_sets = (
        frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in minimal_strings
    )
    return _any_of(TrigramQuery(True, trigrams) for trigrams in trigram_sets)


def _required_trigrams(sequence: Iterable[tuple]) -> TrigramQuery:
    """Build a query by expanding runs of nodes with few matches and recursing into the rest."""
    clauses, run_strings = [], {""}
    for opcode, value in sequence:
        expansions = _expand_item(opcode, value)
        if extended := _cross_concat(run_strings, expansions):
            run_strings = extended
            continue
        clauses.append(_any_substring_query(run_strings))
        run_strings = expansions or {""}
        if opcode is syntax.SUBPATTERN:
            clauses.append(_required_trigrams(value[-1]))
        elif opcode is syntax.BRANCH:
            clauses.append(_any_of(map(_required_trigrams, value[-1])))
        elif opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT) and value[0] > 0:
            clauses.append(_required_trigrams(value[-1]))
    return _all_of([*clauses, _any_substring_query(run_strings)])


def _cross_concat(prefixes: set[str], suffixes: set[str]) -> set[str]:
    if len(prefixes) * len(suffixes) > MAX_EXPANSIONS:
        return set()
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _expand_sequence(sequence: Iterable[tuple]) -> set[str]:
    strings = {""}
    for opcode, value in sequence:
        strings = _cross_concat(strings, _expand_item(opcode, value))
    return strings


def _expand_item(opcode: int, value) -> set[str]:
    """Return all strings a parse tree node can match, or an empty set if too many or unsupported."""
    if opcode is syntax.LITERAL:
        return {chr(value).lower()} if " " <= chr(value) <= "~" else set()
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if opcode is syntax.SUBPATTERN:
        return _expand_sequence(value[-1])
    if opcode is syntax.IN:
        alternatives = [_expand_item(*member) for member in value]
    elif opcode is syntax.BRANCH:
        alternatives = [_expand_sequence(branch) for branch in value[-1]]
    elif opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT) and value[:2] == (0, 1):
        alternatives = [{""}, _expand_sequence(value[-1])]
    else:
        return set()
    return (
        _cross_concat({""}, set().union(*alternatives)) if all(alternatives) else set()
    )
