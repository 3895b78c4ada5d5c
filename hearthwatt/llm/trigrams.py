"""Build an inverted trigram index and translate regular expressions into Boolean queries against it (Cox, 2012).

Patterns are parsed with the private parser in Python's `re` module, so run the tests after upgrading Python.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from re import _constants as opcodes
from re import _parser as regex_parser

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hearthwatt.functions.sql import array_of, literal, aliased_columns
from hearthwatt.llm.frames import ROW_KEY

# Enumerate the exact matches of a subpattern only while there are at most this many.
_MAX_EXACT_STRINGS = 32

# Java and Python parse nested and intersected character classes, \v and octal escapes differently.
_INCOMPATIBLE_SYNTAX = re.compile(r"\[(?:\\.|[^]\\])*(?:\[|&&)|\\[v0]")


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR of trigrams and subqueries. An empty AND matches every text."""

    operator: str
    parts: tuple[TrigramQuery | str, ...] = ()

    @property
    def matches_everything(self) -> bool:
        return not self.parts

    @property
    def trigrams(self) -> set[str]:
        return {
            trigram
            for part in self.parts
            for trigram in ([part] if isinstance(part, str) else part.trigrams)
        }

    def sql(self, trigrams_column: str) -> str:
        """Render the query as a SQL predicate on an array column of document trigrams."""
        terms = (
            (
                f"array_contains({trigrams_column}, {literal(part)})"
                if isinstance(part, str)
                else part.sql(trigrams_column)
            )
            for part in self.parts
        )
        return f"({f' {self.operator} '.join(terms) or 'true'})"


_MATCH_ALL = TrigramQuery("AND")


def _all_of(parts: Iterable[TrigramQuery | str]) -> TrigramQuery:
    return TrigramQuery(
        "AND", tuple(dict.fromkeys(part for part in parts if part != _MATCH_ALL))
    )


def _any_of(parts: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = tuple(dict.fromkeys(parts))
    return (
        _MATCH_ALL if _MATCH_ALL in alternatives else TrigramQuery("OR", alternatives)
    )


def trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that a text's lowercase ASCII trigrams must satisfy for the Java regex `pattern` to match in it.

    Returns a match-all query if the pattern has no required trigrams or uses Java-only syntax.
    """
    if _INCOMPATIBLE_SYNTAX.search(pattern):
        return _MATCH_ALL
    try:
        return _as_query(_analyse_sequence(regex_parser.parse(pattern)))
    except re.error:
        return _MATCH_ALL


# Result of analysing a subpattern: either the exact set of strings it matches, or a query that every match satisfies.
_MatchInfo = set[str] | TrigramQuery


def _as_query(known: _MatchInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    minimal_strings = sorted(
        text for text in known if not any(other in text for other in known - {text})
    )
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2))
        for text in minimal_strings
    )


def _analyse_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    subqueries, exact_strings = [], {""}
    for node in nodes:
        match_info = _analyse(*node)
        if isinstance(match_info, TrigramQuery):
            subqueries += [_as_query(exact_strings), match_info]
            exact_strings = {""}
        elif len(exact_strings) * len(match_info) > _MAX_EXACT_STRINGS:
            subqueries.append(_as_query(exact_strings))
            exact_strings = match_info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in match_info
            }
    return (
        _all_of([*subqueries, _as_query(exact_strings)])
        if subqueries
        else exact_strings
    )


def _analyse(opcode, argument) -> _MatchInfo:
    match opcode:
        case opcodes.LITERAL if argument < 128:
            return {chr(argument).lower()}
        case opcodes.AT | opcodes.ASSERT | opcodes.ASSERT_NOT:
            return {""}
        case opcodes.SUBPATTERN:
            return _analyse_sequence(argument[-1])
        case opcodes.IN:
            return _merge_alternatives([_analyse(*member) for member in argument])
        case opcodes.BRANCH:
            return _merge_alternatives(
                [_analyse_sequence(branch) for branch in argument[1]]
            )
        case opcodes.MAX_REPEAT | opcodes.MIN_REPEAT | opcodes.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = argument
            if min_repeats:
                return _as_query(_analyse_sequence(list(body) * min(min_repeats, 3)))
            return (
                _merge_alternatives([{""}, _analyse_sequence(body)])
                if max_repeats == 1
                else _MATCH_ALL
            )
    return _MATCH_ALL


def _merge_alternatives(alternatives: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(alternative, set) for alternative in alternatives):
        return set().union(*alternatives)
    return _any_of(map(_as_query, alternatives))


def build_inverted_index(
    docs: DataFrame, vocabulary: Collection[str] | None = None
) -> DataFrame:
    """Build an inverted index (trigram, key) of the lowercased texts, sorted for fast trigram lookups once stored.

    By default every trigram is indexed, which supports any query. Passing a `vocabulary` gives a much smaller index.
    """
    lowercased = docs.filter("octet_length(text) >= 3").selectExpr(
        f"inline(array(struct({ROW_KEY} AS key, binary(lower(text)) AS bytes)))"
    )
    with_position = lowercased.selectExpr(
        "*", "explode(sequence(1, length(bytes) - 2)) AS at"
    )
    postings = with_position.selectExpr(
        "string(substring(bytes, at, 3)) AS trigram", "key"
    )
    if vocabulary is not None:
        postings = postings.filter(col("trigram").isin(sorted(vocabulary)))
    return postings.distinct().sortWithinPartitions("trigram")


def search(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return the `key` of each document that matches at least one query, with the `names` of the matching queries.

    Postings are grouped by document, so very common trigrams do not cause data skew.
    """
    query_trigrams = sorted(
        {trigram for query in queries.values() for trigram in query.trigrams}
    )
    doc_trigrams = (
        index.filter(col("trigram").isin(query_trigrams))
        .groupBy("key")
        .agg(*aliased_columns(present="collect_set(trigram)"))
    )
    matched_names_expr = array_of(
        f"if({query.sql('present')}, {literal(name)}, NULL)"
        for name, query in queries.items()
    )
    return doc_trigrams.selectExpr(
        "key", f"array_compact({matched_names_expr}) AS names"
    ).filter("size(names) > 0")
