"""Extract the trigrams that any text matching a regular expression must contain (Cox, 2012).

Patterns use Java regex syntax, as in Spark, and trigrams are three lowercased ASCII characters.
Unsupported syntax imposes no constraints, so a query may return false positives but never false
negatives.
"""

import re
from dataclasses import dataclass
from functools import reduce
from math import inf

# A query is an AND of clauses, a clause is an OR of terms, and a term is an AND of trigrams.
Term = frozenset[str]
Clause = frozenset[Term]
TrigramQuery = frozenset[Clause]

_MAX_STRINGS = 32
_MAX_UNROLLED = 3

# Supported syntax. Nested character classes and the u and x flags are deliberately excluded.
_ESCAPE = r"\\x[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|\\[tnrf]|\\[^A-Za-z0-9]"
_LITERAL = rf"({_ESCAPE}|[^\\\[(){{?*+])"
_CHAR_CLASS = r"\[(\^?+(?:\\[^Qc]|(?!&&)[^\[\]\\])+)\]"
_CHAR_CLASS_MEMBER = rf"({_ESCAPE}|[^\\])(?:-({_ESCAPE}|[^\\]))?"
_PREDEFINED_CLASS = r"\.|\\[dDhHsSvVwWR]|\\[pP](?:\{[^}]*\}|[A-Z])"
_ZERO_WIDTH = r"[$^]|\\[bBAGzZ]|\(\?[idms-]+\)"
_GROUP = r"\((?!\?)|\(\?(?:[idms-]*:|>|<[A-Za-z][A-Za-z0-9]*>)"
_LOOKAROUND = r"\(\?<?[=!]"
_QUANTIFIER = r"(?:([?*+])|\{([0-9]+)(,?)([0-9]*)\})[?+]?"
_CONTROL_ESCAPES = {r"\t": "\t", r"\n": "\n", r"\r": "\r", r"\f": "\f"}
_QUANTIFIER_BOUNDS = {"?": (0, 1), "*": (0, inf), "+": (1, inf)}


@dataclass(frozen=True)
class _MatchInfo:
    """A pattern's exact set of matches if it is small, otherwise a query that they all satisfy."""

    strings: frozenset[str] | None = None
    clauses: TrigramQuery = frozenset()

    def query(self) -> TrigramQuery:
        if self.strings is None or any(len(string) < 3 for string in self.strings):
            return self.clauses
        terms = {
            frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in self.strings
        }
        return self.clauses | {_remove_redundant_terms(terms)}


_UNKNOWN = _MatchInfo()
_EMPTY = _MatchInfo(frozenset({""}))


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build the trigram query for a pattern. The query is empty if no trigram is required."""
    try:
        return _PatternParser(pattern).read_up_to(r"\Z").query()
    except _UnsupportedPatternError:
        return frozenset()


def query_trigrams(query: TrigramQuery) -> set[str]:
    """Return all trigrams referenced by a query."""
    return {trigram for clause in query for term in clause for trigram in term}


class _UnsupportedPatternError(Exception):
    """Raised when the pattern uses syntax that the parser cannot delimit or interpret."""


class _PatternParser:
    def __init__(self, pattern: str):
        self._pattern, self._at = pattern, 0

    def read_up_to(self, terminator: str) -> _MatchInfo:
        branches = [[]]
        while not self._take(terminator):
            if self._take(r"\|"):
                branches.append([])
            else:
                branches[-1].append(self._quantified(self._atom()))
        return reduce(_alternate, map(_concatenate, branches))

    def _atom(self) -> _MatchInfo:
        if self._take(_ZERO_WIDTH):
            return _EMPTY
        if self._take(_GROUP):
            return self.read_up_to(r"\)")
        if self._take(_LOOKAROUND):
            self.read_up_to(r"\)")
            return _EMPTY
        if self._take(_PREDEFINED_CLASS):
            return _UNKNOWN
        if match := self._take(_CHAR_CLASS) or self._take(_LITERAL):
            return _parse_char_class(match[1])
        raise _UnsupportedPatternError

    def _quantified(self, atom: _MatchInfo) -> _MatchInfo:
        if not (match := self._take(_QUANTIFIER)):
            return atom
        symbol, min_count, comma, max_count = match.groups()
        if symbol:
            return _repeat(atom, *_QUANTIFIER_BOUNDS[symbol])
        return _repeat(
            atom, int(min_count), float(max_count or inf) if comma else int(min_count)
        )

    def _take(self, regex: str) -> re.Match | None:
        if match := re.compile(regex).match(self._pattern, self._at):
            self._at = match.end()
        return match


def _parse_char_class(body: str) -> _MatchInfo:
    members = list(re.finditer(_CHAR_CLASS_MEMBER, body))
    code_points = set()
    if body.startswith("^") or "".join(member[0] for member in members) != body:
        return _UNKNOWN
    for member in members:
        low = _parse_code_point(member[1])
        high = _parse_code_point(member[2] or member[1])
        if not low <= high <= 0x7F:
            return _UNKNOWN
        code_points.update(range(low, high + 1))
    characters = frozenset(chr(code_point).lower() for code_point in code_points)
    return _MatchInfo(characters) if len(characters) <= _MAX_STRINGS // 4 else _UNKNOWN


def _parse_code_point(token: str) -> int:
    return (
        int(token[2:], 16)
        if len(token) > 2
        else ord(_CONTROL_ESCAPES.get(token, token[-1]))
    )


def _repeat(atom: _MatchInfo, min_count: int, max_count: float) -> _MatchInfo:
    if (min_count, max_count) == (0, 1):
        return _alternate(_EMPTY, atom)
    n_unrolled = min(min_count, _MAX_UNROLLED)
    return _concatenate([atom] * n_unrolled + [_UNKNOWN] * (max_count > n_unrolled))


def _concatenate(parts: list[_MatchInfo]) -> _MatchInfo:
    """Take the cross product of adjacent exact sets up to the size limit, one clause per run."""
    current, segments = _EMPTY, []
    for part in parts:
        if part.strings is None:
            segments += [current, part]
            current = _EMPTY
        elif len(current.strings) * len(part.strings) > _MAX_STRINGS:
            segments.append(current)
            current = part
        else:
            current = _MatchInfo(
                frozenset(a + b for a in current.strings for b in part.strings)
            )
    if not segments:
        return current
    return _MatchInfo(
        clauses=current.query().union(*(part.query() for part in segments))
    )


def _alternate(left: _MatchInfo, right: _MatchInfo) -> _MatchInfo:
    if (
        left.strings
        and right.strings
        and len(left.strings | right.strings) <= _MAX_STRINGS
    ):
        return _MatchInfo(left.strings | right.strings)
    clauses = {
        _remove_redundant_terms(a | b) for a in left.query() for b in right.query()
    }
    # Dropping clauses is safe: it can only add false positives.
    sorted_clauses = sorted(clauses, key=lambda clause: sorted(map(sorted, clause)))
    return _MatchInfo(clauses=frozenset(sorted_clauses[:_MAX_STRINGS]))


def _remove_redundant_terms(terms: set[Term] | Clause) -> Clause:
    return frozenset(term for term in terms if not any(other < term for other in terms))
