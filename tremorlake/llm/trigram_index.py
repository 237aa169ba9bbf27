"""Trigram inverted index and translation of regular expressions into Boolean trigram queries (Cox, 2012).

The index is built and searched using only DataFrame functions. A posting list is a set of bitmaps, one per block of 64
consecutive ids, so intersections and unions are bitwise operations.
"""

import re
from collections.abc import Iterable, Mapping
from functools import reduce
from re import _constants as syntax
from re import _parser as regex_parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, coalesce, col, expr, lit, try_element_at

# A subpattern that matches more strings than this is treated as matching anything.
MAX_STRINGS = 32
MAX_CLASS_SIZE = 8

# Null ids are indexed as 0. Rows with the same id share postings, which can only add false positives.
BLOCK_ID_SQL = "shiftright(coalesce(bigint(doc_id), 0), 6)"
BIT_MASK_SQL = "shiftleft(1L, int(coalesce(bigint(doc_id), 0) & 63))"


class Query(NamedTuple):
    """Boolean query over ``terms``: AND if ``needs_all``, otherwise OR. A term is a trigram or a nested query."""

    needs_all: bool
    terms: tuple

    @classmethod
    def of(cls, needs_all: bool, terms: Iterable["Query | str"]) -> "Query":
        """Combine terms into a flattened, simplified query."""
        flat_terms = []
        for term in terms:
            if term == MATCH_ALL and not needs_all:
                return MATCH_ALL
            can_flatten = isinstance(term, Query) and (
                term.needs_all == needs_all or len(term.terms) == 1
            )
            flat_terms.extend(term.terms if can_flatten else [term])
        flat_terms = tuple(dict.fromkeys(flat_terms))
        return (
            flat_terms[0]
            if len(flat_terms) == 1 and isinstance(flat_terms[0], Query)
            else cls(needs_all, flat_terms)
        )

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                term.trigrams() if isinstance(term, Query) else {term}
                for term in self.terms
            )
        )


MATCH_ALL = Query(True, ())


def build_trigram_query(pattern: str) -> Query:
    """Build a trigram query that the lowercased text of every match of ``pattern`` must satisfy.

    Returns ``MATCH_ALL`` if no trigram is required, or if the pattern uses syntax that is Java-only or that Java
    interprets differently.
    """
    if re.search(r"&&|\\v|\[[^]]*\[", pattern):
        return MATCH_ALL
    try:
        return _require_any_string(*_analyse(regex_parser.parse(pattern)))
    except re.error:
        return MATCH_ALL


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Build a ``(trigram, block, members)`` index of the hex-encoded byte trigrams in the lowercased texts.

    The index can be saved and reused for later rules. If it is searched directly, Spark pushes the trigram filter below
    the aggregation, so only the postings of the queried trigrams are shuffled.
    """
    return (
        docs.selectExpr(
            f"{BLOCK_ID_SQL} AS block",
            f"{BIT_MASK_SQL} AS bit",
            "cast(lower(text) AS binary) AS bytes",
        )
        .selectExpr(
            "*", "explode_outer(sequence(1, greatest(length(bytes) - 2, 1))) AS place"
        )
        .groupBy(expr("hex(substring(bytes, place, 3)) AS trigram"), "block")
        .agg(bit_or("bit").alias("members"))
    )


def search_trigram_index(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return ``block`` and one bitmap column per query, for blocks where at least one document matches a query."""

    def to_hex(trigram: str) -> str:
        return trigram.encode().hex().upper()

    def build_bitmap(term: Query | str) -> Column:
        if isinstance(term, str):
            return coalesce(try_element_at("postings", lit(to_hex(term))), lit(0))
        return reduce(
            lambda a, b: a.bitwiseAND(b) if term.needs_all else a.bitwiseOR(b),
            map(build_bitmap, term.terms),
        )

    query_trigrams = sorted(
        {to_hex(trigram) for query in queries.values() for trigram in query.trigrams()}
    )
    return (
        index.filter(col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(
            expr("map_from_entries(collect_list(struct(trigram, members))) AS postings")
        )
        .select(
            "block",
            *(build_bitmap(query).alias(name) for name, query in queries.items()),
        )
        .filter(" OR ".join(f"{name} != 0" for name in queries))
    )


def _require_any_string(strings: set[str] | None, query: Query) -> Query:
    """Extend ``query`` to require one of ``strings``. Strings that contain another one are dropped as redundant."""
    if strings is None:
        return query
    minimal_strings = [
        string
        for string in sorted(strings)
        if not any(other in string for other in strings - {string})
    ]
    alternatives = (
        Query.of(True, (string[i : i + 3] for i in range(len(string) - 2)))
        for string in minimal_strings
    )
    return Query.of(True, [query, Query.of(False, alternatives)])


def _analyse(nodes: Iterable[tuple]) -> tuple[set[str] | None, Query]:
    """Return the strings a sequence of regex nodes matches (None if too many) and a query its matches must satisfy."""
    current_strings, query, is_exact = {""}, MATCH_ALL, True
    for opcode, args in nodes:
        node_strings, node_query = _analyse_part(opcode, args)
        query = Query.of(True, [query, node_query])
        if (
            node_strings is not None
            and len(current_strings) * len(node_strings) <= MAX_STRINGS
        ):
            current_strings = {
                left + right for left in current_strings for right in node_strings
            }
        else:
            current_strings, query, is_exact = (
                node_strings or {""},
                _require_any_string(current_strings, query),
                False,
            )
    return (
        (current_strings, query)
        if is_exact
        else (None, _require_any_string(current_strings, query))
    )


def _analyse_part(opcode: int, args) -> tuple[set[str] | None, Query]:
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}, MATCH_ALL
    if opcode in (syntax.LITERAL, syntax.IN):
        return (
            _expand_character_class(args if opcode is syntax.IN else [(opcode, args)]),
            MATCH_ALL,
        )
    if opcode is syntax.SUBPATTERN:
        return _analyse(args[-1])
    if opcode is syntax.BRANCH:
        branches = [_analyse(branch) for branch in args[1]]
        if all(strings is not None for strings, _ in branches):
            if (
                len(all_strings := set().union(*(strings for strings, _ in branches)))
                <= MAX_STRINGS
            ):
                return all_strings, MATCH_ALL
        return None, Query.of(
            False, (_require_any_string(*branch) for branch in branches)
        )
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = args
        if (min_repeats, max_repeats) == (0, 1):
            return _analyse_part(syntax.BRANCH, (None, [body, []]))
        required = _analyse(list(body) * min(min_repeats, 3))
        return (
            required
            if min_repeats == max_repeats <= 3
            else (None, _require_any_string(*required))
        )
    return None, MATCH_ALL


def _expand_character_class(members: list[tuple]) -> set[str] | None:
    """Expand a small ASCII character class into its lowercased characters. Return None for any other class."""
    code_points: set[int] = set()
    for opcode, args in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return None
        first, last = args if opcode is syntax.RANGE else (args, args)
        if last > 127:
            return None
        code_points.update(range(first, last + 1))
    return (
        {chr(code).lower() for code in code_points}
        if len(code_points) <= MAX_CLASS_SIZE
        else None
    )
