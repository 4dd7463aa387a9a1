"""An inverted index of byte trigrams, and a translator from regexes to Boolean trigram queries (Cox, 2012).

A text can match a regex only if it satisfies the query, so the index is a prefilter with no false negatives.
Both the index and the queries lowercase ASCII letters, so one index serves case-sensitive and case-insensitive rules.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from re import _constants as syntax
from re import _parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adfunnel.llm.arrays import TextBytes, sorted_distinct

# A subexpression that can match more strings than this is treated as matching anything.
MAX_EXACT_STRINGS = 16


@dataclass(frozen=True)
class Query:
    """An AND or OR of terms, each a trigram or a nested query. An empty AND matches every text."""

    needs_all: bool
    terms: frozenset["bytes | Query"]

    def trigrams(self) -> set[bytes]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {term} if isinstance(term, bytes) else term.trigrams()
                for term in self.terms
            )
        )


MATCH_ALL = Query(True, frozenset())


def all_of(queries: Iterable[Query]) -> Query:
    """Return the conjunction of the queries, flattening nested conjunctions."""
    return Query(
        True,
        frozenset().union(
            *(query.terms if query.needs_all else {query} for query in queries)
        ),
    )


def any_of(queries: Iterable[Query]) -> Query:
    """Return the disjunction of the queries, or `MATCH_ALL` if any of them is `MATCH_ALL`."""
    terms = frozenset(queries)
    if MATCH_ALL in terms:
        return MATCH_ALL
    return next(iter(terms)) if len(terms) == 1 else Query(False, terms)


def build_trigram_query(pattern: re.Pattern) -> Query:
    """Build a query that every matching text satisfies, or `MATCH_ALL` if the pattern has no required trigram."""
    return _to_required_query(
        _analyze_sequence(_parser.parse(pattern.pattern, pattern.flags), pattern.flags)
    )


class TrigramIndex:
    """Maps each requested trigram to the sorted indexes of the texts that contain it."""

    def __init__(self, texts: pa.Array, trigrams: Iterable[bytes]):
        self.count = len(texts)
        codes = np.array(
            sorted(int.from_bytes(trigram) for trigram in trigrams), np.int64
        )
        buffer = TextBytes.of(pc.ascii_lower(texts))
        data = np.frombuffer(buffer.data, np.uint8)
        is_trigram_prefix = np.zeros(1 << 16, bool)
        is_trigram_prefix[codes >> 8] = True
        bigrams = data[:-2].astype(np.uint16) << 8 | data[1:-1]
        positions = np.flatnonzero(is_trigram_prefix.take(bigrams))
        candidate_codes = bigrams[positions].astype(np.int64) << 8 | data[positions + 2]
        is_requested = np.isin(candidate_codes, codes, kind="sort")
        text_ids = (
            np.searchsorted(buffer.offsets, positions[is_requested], side="right") - 1
        )
        self._entries = sorted_distinct(candidate_codes[is_requested] << 32 | text_ids)

    def postings(self, trigram: bytes) -> np.ndarray:
        """Return the posting list of an indexed trigram."""
        base_key = int.from_bytes(trigram) << 32
        start, end = np.searchsorted(self._entries, [base_key, base_key + (1 << 32)])
        return self._entries[start:end] - base_key

    def search(self, query: Query) -> np.ndarray:
        """Return the indexes of texts that satisfy the query, merging the shortest posting lists first."""
        postings = [
            self.postings(term) if isinstance(term, bytes) else self.search(term)
            for term in query.terms
        ]
        if not postings:
            return np.arange(self.count)
        return reduce(
            np.intersect1d if query.needs_all else np.union1d, sorted(postings, key=len)
        )


# Analysis result for a subexpression: the exact set of strings it can match, or a query that they all satisfy.
MatchInfo = set[bytes] | Query


def _to_required_query(known: MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    return any_of(
        Query(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in known
    )


def _analyze_sequence(nodes: Iterable[tuple], flags: int) -> MatchInfo:
    """Concatenate the exact strings of adjacent nodes while the set stays small, so that trigrams can span nodes."""
    required_queries, exact_strings = [], {b""}
    for opcode, argument in nodes:
        info = _analyze_node(opcode, argument, flags)
        if isinstance(info, Query):
            required_queries += [_to_required_query(exact_strings), info]
            exact_strings = {b""}
        elif len(exact_strings) * len(info) > MAX_EXACT_STRINGS:
            required_queries.append(_to_required_query(exact_strings))
            exact_strings = info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in info
            }
    return (
        all_of([*required_queries, _to_required_query(exact_strings)])
        if required_queries
        else exact_strings
    )


def _analyze_node(opcode: int, argument, flags: int) -> MatchInfo:
    match opcode:
        case syntax.LITERAL:
            return _analyze_char_class([argument], flags)
        case syntax.IN if all(
            kind in (syntax.LITERAL, syntax.RANGE) for kind, _ in argument
        ):
            ranges = [
                value if kind == syntax.RANGE else (value, value)
                for kind, value in argument
            ]
            return _analyze_char_class(
                [code for low, high in ranges for code in range(low, high + 1)], flags
            )
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {b""}
        case syntax.SUBPATTERN:
            _, added_flags, removed_flags, nodes = argument
            if added_flags & re.UNICODE:
                removed_flags |= re.ASCII
            return _analyze_sequence(nodes, (flags | added_flags) & ~removed_flags)
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(nodes, flags) for nodes in argument[1]]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, nodes = argument
            if min_count == 0:
                return (
                    _analyze_alternation([{b""}, _analyze_sequence(nodes, flags)])
                    if max_count == 1
                    else MATCH_ALL
                )
            prefix_info = _analyze_sequence(list(nodes) * min(min_count, 3), flags)
            return (
                prefix_info
                if min_count == max_count <= 3
                else _to_required_query(prefix_info)
            )
    return MATCH_ALL


def _analyze_alternation(alternatives: list[MatchInfo]) -> MatchInfo:
    if (
        all(isinstance(info, set) for info in alternatives)
        and sum(map(len, alternatives)) <= MAX_EXACT_STRINGS
    ):
        return set().union(*alternatives)
    return any_of(map(_to_required_query, alternatives))


def _analyze_char_class(code_points: list[int], flags: int) -> MatchInfo:
    if len(code_points) > MAX_EXACT_STRINGS:
        return MATCH_ALL
    exact_strings = {
        chr(code).encode(errors="surrogatepass").lower() for code in code_points
    }
    # With Unicode case folding, i, k, s and non-ASCII letters can match characters that are indexed as different bytes.
    uses_unicode_folding = flags & re.IGNORECASE and not flags & re.ASCII
    if uses_unicode_folding and any(
        not char.isascii() or char in b"iks" for char in exact_strings
    ):
        return MATCH_ALL
    return exact_strings
