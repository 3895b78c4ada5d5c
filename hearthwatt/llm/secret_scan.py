"""Regex-based secret detection and redaction in pure Spark SQL, prefiltered by a trigram index.

Each rule's pattern is converted to a Boolean trigram query. An inverted index supplies the candidate documents, and
the regex is evaluated only on those. A rule without required trigrams runs on every document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    arrays_zip,
    col,
    concat,
    decode,
    encode,
    greatest,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from hearthwatt.llm import trigrams
from hearthwatt.llm.expressions import bind_once, prefix_scan
from hearthwatt.llm.frames import (
    attach,
    scratch_table,
    checkpoint_and_cleanup,
    with_join_hint,
    unique_column_name,
)

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects secrets as the leftmost non-overlapping matches of a Java regex `pattern`.

    A match is reported only if its capture `group` has at least `min_length` characters. Shorter matches still
    consume their input. The pattern must not match the empty string.

    If an unbounded repetition is followed by a required token, the pattern must not be able to start inside that
    repetition; use a lookbehind to prevent it. Otherwise it is rescanned from every start, taking quadratic time.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Three generic credential patterns, followed by publicly documented key and token formats.
# Each runs in time linear in the text length.
RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{1,40}-----)?",
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+",
    ),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:[^\s:/@]{3,128}@"),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    column: str = "secrets",
) -> DataFrame:
    """Add `column` with the full-match spans (kind, start, end) of all rules, sorted by start and then rule order.

    Offsets are zero-based code point positions with an exclusive end. Spans from different rules may overlap. Null
    and empty texts have no spans. `index` may be a stored `trigrams.build_inverted_index` result for `docs` that
    covers the rules' trigrams. If it is omitted, a temporary index of only those trigrams is built.
    """
    queries = {rule.pattern: trigrams.trigram_query(rule.pattern) for rule in rules}
    indexable_queries = {
        pattern: query
        for pattern, query in queries.items()
        if not query.matches_everything
    }

    def build_output_columns(candidate: Column | None) -> dict[str, Column]:
        spans_per_rule = []
        for rule_index, rule in enumerate(rules):
            has_match = col("text").rlike(rule.pattern)
            if rule.pattern in indexable_queries:
                has_match = (
                    candidate.isNotNull()
                    & array_contains(candidate.names, rule.pattern)
                    & has_match
                )
            spans_per_rule.append(
                when(has_match, _match_spans(rule, rule_index)).otherwise(array())
            )
        sorted_spans = sort_array(concat(*spans_per_rule))
        return {
            column: transform(
                sorted_spans, lambda span: struct(span.kind, span.start, span.end)
            ).cast(_SPANS_TYPE)
        }

    if not indexable_queries:
        return docs.withColumns(build_output_columns(None))
    if index is not None:
        candidates = checkpoint_and_cleanup(trigrams.search(index, indexable_queries))
    else:
        vocabulary = {
            trigram
            for query in indexable_queries.values()
            for trigram in query.trigrams
        }
        with scratch_table(
            trigrams.build_inverted_index(docs, vocabulary), "trigrams"
        ) as temp_index:
            candidates = checkpoint_and_cleanup(
                trigrams.search(temp_index, indexable_queries)
            )
    return attach(docs, with_join_hint(candidates), build_output_columns)


def _match_spans(rule: SecretRule, rule_index: int) -> Column:
    """Return the spans in `text` that match `rule`.

    Spark returns matches without their offsets, so offsets are computed as a cumulative sum of gap and match lengths.
    """
    pattern = lit(rule.pattern)
    parts = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )

    def build_span(part: Column, end: Column) -> Column:
        start = end - length(part.match)
        fields = (
            start.alias("start"),
            lit(rule_index).alias("rank"),
            end.alias("end"),
            lit(rule.kind).alias("kind"),
        )
        return when(length(part.secret) >= rule.min_length, struct(*fields))

    def compute_spans(matches: Column) -> Column:
        ends = prefix_scan(
            transform(matches, lambda part: length(part.gap) + length(part.match)), add
        )
        return array_compact(zip_with(matches, ends, build_span))

    return bind_once(parts, compute_spans)


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    replacement: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret in `text` with `replacement`, merging overlapping and adjacent secrets.

    If `docs` has `length_column`, it is updated for redacted rows. Rows without secrets are unchanged.
    """
    spans_column = unique_column_name(docs, "secrets")
    spans, text = col(spans_column), col("text")

    def redact_text(utf32_text: Column) -> Column:
        """Build the redacted text. UTF-32 is fixed-width, so it can be sliced without scanning from the start."""
        next_starts = array_append(
            F.slice(spans.start, 2, size(spans)), length(text) + 1
        )

        def prefix_gap_with_replacement(start: Column, end: Column) -> Column:
            gap = substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return when(
                start < end,
                decode(concat(encode(lit(replacement), "UTF-32"), gap), "UTF-32"),
            )

        gaps = zip_with(
            prefix_scan(spans.end, greatest), next_starts, prefix_gap_with_replacement
        )
        return concat(substring(text, 1, spans[0].start), array_join(gaps, ""))

    has_secrets = size(spans) > 0
    redacted_text = when(
        has_secrets, bind_once(encode(make_valid_utf8(text), "UTF-32"), redact_text)
    ).otherwise(text)
    redacted_docs = find_secrets(docs, rules, column=spans_column).withColumn(
        "text", redacted_text
    )
    if length_column in docs.columns:
        redacted_docs = redacted_docs.withColumn(
            length_column, when(has_secrets, length(text)).otherwise(col(length_column))
        )
    return redacted_docs.drop(spans_column)
