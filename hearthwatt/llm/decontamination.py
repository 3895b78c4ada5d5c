"""Detect benchmark items in a corpus, even when their numbers, names and units have been substituted.

Documents and items are converted to `templates`, and their distinct windows are hash-joined. Passages that align with
the same item at the same offset count only if their slot bindings are consistent: where the item repeats a value the
document must repeat one too, and distinct names must stay distinct.

Boilerplate shared by many items, such as an instruction, does not identify any of them. An item is therefore matched
on its *own* tokens, meaning those outside any boilerplate. Items with no own tokens, such as many instances of one
question, are grouped into equivalence classes that must match in full. Each document passage thus joins to at most a
few items, regardless of benchmark size.
Everything runs as Spark SQL in a single pass over the texts, and very few non-matching windows are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, coalesce

from hearthwatt.functions.sql import (
    aliased_exprs,
    literal,
    aliased_columns,
    struct_of,
    with_columns,
)
from hearthwatt.llm import templates
from hearthwatt.llm.corpus import TEXT
from hearthwatt.llm.frames import (
    ROW_KEY,
    attach,
    filter_by_key,
    with_shuffle_hash_hint,
    salted_join,
    checkpoint_and_cleanup,
    bloom_prefilter,
    with_join_hint,
)
from hearthwatt.llm.templates import NAME, VERBATIM, is_slot
from hearthwatt.session import collect_aggregates

# A passage spans `reach` fixed words starting at index `at`, including the slots before each of them.
_FIRST_TOKEN = "if(at = 0, 0, fixed[at - 1] + 1)"
_SHAPE = "xxhash64(window, parts.symbol)"
# A trailing slot may extend into the document's next sentence, so only its type is compared.
_SLOTS = f"filter(parts, (part, i) -> {is_slot('part.symbol')} AND i < size(parts) - 1)"


@dataclass(frozen=True)
class Decontaminator:
    """Detects items of `benchmark` (item_id, text) in documents. Duplicate items count once.

    A document contains an item if consistent windows of `window` fixed words cover `min_tokens` of the item's own
    tokens, or a `min_share` fraction of them. Text is boilerplate if it occurs in more than `max_sharing` items. An
    item with fewer than `window` fixed words forms a single window; `searches` reports each item's match strategy.
    Up to `max_broadcast_windows` item windows are broadcast; above that, a shuffle join gives the same result.
    """

    benchmark: DataFrame
    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.6
    min_item_tokens: int = 5
    max_sharing: int = 3
    max_broadcast_windows: int = 250_000

    def flag(self, docs: DataFrame) -> DataFrame:
        """Add `contaminated` and `leaks`, a sorted array of matched items (item_id, share, reparameterised, n_items).

        Null and empty texts are never contaminated.
        """
        grouped = self.leaks(docs).groupBy("key")
        doc_leaks = grouped.agg(
            *aliased_columns(
                leaks="sort_array(collect_list(struct(item_id, share, reparameterised, n_items)))"
            )
        )

        def build_flag_columns(row: Column) -> dict[str, Column]:
            return {
                "contaminated": row.isNotNull(),
                "leaks": coalesce(row.leaks, array()),
            }

        return attach(docs, with_shuffle_hash_hint(doc_leaks), build_flag_columns)

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `docs` that contain no benchmark item, unchanged."""
        return filter_by_key(
            docs,
            with_join_hint(
                checkpoint_and_cleanup(self.leaks(docs).select("key").distinct())
            ),
            keep=False,
        )

    def searches(self) -> DataFrame:
        """Return each distinct item's `item_id` and its match strategy, `searched`.

        - 'template': also matches with different slot values.
        - 'verbatim': exact match only; a template with under `window` parts or half as many fixed words is too generic.
        - 'whole text': must match an entire document, because fewer than `min_item_tokens` tokens can match by chance.
        - null: not searched, because the item has no tokens.
        """
        items = templates.encode_tokens(
            self.benchmark.select("item_id", "text").distinct()
        )
        rendered = templates.with_parts(templates.explode_renderings(items), "codes")
        strategy = f"CASE WHEN {self._is_tiny} THEN 'whole text' WHEN {self._is_telling} THEN 'template' ELSE 'verbatim' END"
        searched = rendered.filter(f"rendering = {templates.CASELESS}").selectExpr(
            "item_id", f"{strategy} AS searched"
        )
        return searched.union(
            items.filter("size(codes) = 0").selectExpr("item_id", "NULL")
        )

    def short_items(self) -> DataFrame:
        """Return the distinct items (item_id, text) that have too few tokens to be detected within a longer text."""
        n_tokens = f"regexp_count({TEXT}, {literal(templates.TOKEN)})"
        return (
            self.benchmark.select("item_id", "text")
            .filter(f"{n_tokens} < {self.min_item_tokens}")
            .distinct()
        )

    def leaks(self, docs: DataFrame) -> DataFrame:
        """Return one row per document and matched item: key, item_id, share, reparameterised, n_items.

        `share` is the fraction of the item's own tokens covered. `n_items` counts the items that match identically.
        """
        binding = struct_of(
            kind="a.symbol",
            original="a.whole",
            last="b.last",
            whole="b.whole",
            new="a.last != b.last",
        )
        matches = with_columns(
            self.matches(docs),
            bindings=f"zip_with(item_slots, slots, (a, b) -> {binding})",
        )
        alignments = matches.groupBy(
            "key", "item", "rendering", *aliased_columns(shift="at - item_at")
        ).agg(
            *aliased_columns(
                spans="collect_set(own)",
                bindings="array_distinct(flatten(collect_set(bindings)))",
            )
        )

        def is_functional_dependency(
            bindings: str, determinant: str, dependent: str
        ) -> str:
            count_distinct = f"size(array_distinct(transform({bindings}, b -> xxhash64(b.kind, {{}}))))".format
            return f"{count_distinct(f'b.{determinant}')} = {count_distinct(f'b.{determinant}, b.{dependent}')}"

        # Repeated names are compared by their last word, since the slot may include a preceding capitalised word.
        consistent = alignments.filter(
            is_functional_dependency("bindings", "original", "last")
        ).filter(
            is_functional_dependency(
                f"filter(bindings, name -> name.kind = {NAME})", "whole", "original"
            )
        )
        covered = "flatten(transform(flatten(collect_list(spans)), span -> sequence(span.first, span.stop - 1)))"
        coverage = (
            consistent.repartition("key")
            .groupBy("key", "item", "rendering")
            .agg(
                *aliased_columns(
                    n=f"size(array_distinct({covered}))",
                    changed="bool_or(array_contains(bindings.new, true))",
                )
            )
        )
        leaked = coverage.filter(
            f"n >= least({self.min_tokens}, {literal(self.min_share)} * item.n_own)"
        )
        return leaked.groupBy("key", "item.item_id").agg(
            *aliased_columns(
                share="max(n / item.n_own)",
                reparameterised="bool_or(changed)",
                n_items="max(item.n_items)",
            )
        )

    def matches(self, docs: DataFrame) -> DataFrame:
        """Return one row per document passage and matching item or equivalence class."""
        passages = self._evidence(self._item_passages())
        # A passage with many slots counts as several windows towards the broadcast limit.
        size_expr = f"coalesce(sum(1 + size(slots) DIV {self.window}), 0)"
        widths, n_windows = collect_aggregates(
            passages, "collect_set(width) FILTER (WHERE NOT is_tiny)", size_expr
        )

        def join_lookup(df: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
            can_broadcast = n_windows <= self.max_broadcast_windows
            return (
                df.join(broadcast(lookup), on)
                if can_broadcast
                else salted_join(checkpoint_and_cleanup(df), lookup, [on])
            )

        rendered = templates.explode_renderings(
            templates.encode_tokens(docs.selectExpr(f"{ROW_KEY} AS key", "text"))
        )
        probes = self._windows(
            rendered,
            f"if({self._is_tiny}, array(size(fixed)), {literal(sorted(widths))})",
        )
        stop = "coalesce(get(fixed, at + reach), size(codes))"
        candidates = bloom_prefilter(
            probes, passages, "window", reach="max(reach)"
        ).selectExpr(
            "key",
            "rendering",
            "at",
            "window",
            f"slice(codes, {_FIRST_TOKEN} + 1, {stop} - {_FIRST_TOKEN}) AS tokens",
        )
        item_windows = passages.selectExpr(
            "window", "lead AS item_lead", "n_parts"
        ).distinct()
        window_matches = templates.with_parts(
            join_lookup(candidates, item_windows, "window"), "tokens"
        )
        aligned = with_columns(
            window_matches,
            parts="slice(parts, greatest(lead - item_lead, 0) + 1, n_parts)",
        )
        doc_shapes = aligned.selectExpr(
            "key", "rendering", "at", *aliased_exprs(shape=_SHAPE, slots=_SLOTS)
        )
        item_shapes = passages.selectExpr(
            "shape", "item", "own", "at AS item_at", "slots AS item_slots"
        )
        return join_lookup(doc_shapes, item_shapes, "shape")

    @property
    def _is_tiny(self) -> str:
        return f"size(codes) < {self.min_item_tokens}"

    @property
    def _is_telling(self) -> str:
        return f"size(parts) >= {self.window} AND 2 * size(fixed) >= {self.window}"

    def _windows(self, rendered: DataFrame, widths: str) -> DataFrame:
        return templates.explode_windows(
            rendered, widths, self.window, scope=self._is_tiny
        )

    def _item_passages(self) -> DataFrame:
        """Return one passage per window, plus a full-length passage, for each rendering of the distinct items."""
        encoded = templates.encode_tokens(
            self.benchmark.select("item_id", "text").distinct()
        )
        items = encoded.groupBy("codes").agg(
            *aliased_columns(item_id="min(item_id)", n_items="count(*)")
        )
        rendered = templates.with_parts(templates.explode_renderings(items), "codes")
        width = f"if(rendering = {VERBATIM} OR {self._is_telling}, array(least({self.window}, size(fixed))), NULL)"
        versions = with_columns(
            rendered, version="xxhash64(rendering, codes)", is_tiny=self._is_tiny
        )
        windows = self._windows(versions, width)
        passages = windows.selectExpr(
            "*", "explode(if(at = 0, array(false, true), array(false))) AS is_whole"
        )
        with_start = with_columns(
            passages, reach="if(is_whole, size(fixed), width)", first=_FIRST_TOKEN
        )
        # The last passage also includes any slots after its last word.
        with_bounds = with_columns(
            with_start,
            stop="if(at + reach = size(fixed), size(codes), fixed[at + reach - 1] + 1)",
        )
        # Slice inside a generator so that the full item is not copied with every row first.
        sliced = with_bounds.selectExpr(
            "*", "explode(array(slice(codes, first + 1, stop - first))) AS tokens"
        )
        parsed = templates.with_parts(
            sliced.drop("codes", "fixed", "parts", "lead"), "tokens"
        )
        return checkpoint_and_cleanup(
            with_columns(
                parsed, shape=_SHAPE, slots=_SLOTS, n_parts="size(parts)"
            ).drop("tokens", "parts")
        )

    def _evidence(self, passages: DataFrame) -> DataFrame:
        """Select the passages to search for, each with its `item` and the span of `own` tokens that it covers."""
        shape_counts = (
            passages.filter("NOT is_whole")
            .groupBy("shape")
            .agg(*aliased_columns(n_holders="count(DISTINCT version)"))
        )
        flagged = salted_join(
            passages,
            shape_counts.filter(f"n_holders > {self.max_sharing}"),
            ["shape"],
            "left",
        )

        # Trim the start and end of each window where they overlap an earlier or later boilerplate window.
        if_boilerplate = "if(NOT is_whole AND n_holders IS NOT NULL, {}, NULL)".format
        over_prefix = "PARTITION BY version ORDER BY"
        trimmed = with_columns(
            flagged,
            first=f"greatest(first, max({if_boilerplate('stop')}) OVER ({over_prefix} at))",
            stop=f"least(stop, min({if_boilerplate('first')}) OVER ({over_prefix} at DESC))",
            is_repeat=f"shape <=> lag(shape) OVER ({over_prefix} is_whole, shape, at)",
        )
        candidates = trimmed.filter("is_whole OR first < stop AND NOT is_repeat")
        n_new_tokens = f"if(is_whole, 0, stop - greatest(first, lag(stop) OVER ({over_prefix} is_whole, at)))"
        counted = with_columns(
            with_columns(candidates, added=n_new_tokens),
            n_own="sum(added) OVER (PARTITION BY version)",
        )

        # Represent each class by the item with the most distinct slot values, which constrains a document's slots least.
        fields = "item_id, version, n_own, first, stop, at, slots, window, width, reach, lead, n_parts, is_tiny"
        least_constrained = f"min_by(struct({fields}), struct(-size(array_distinct(slots.whole)), item_id, version))"
        classes = counted.filter("is_whole = (n_own = 0)").groupBy(
            "shape", *aliased_columns(owner="if(is_whole, NULL, version)")
        )
        representatives = classes.agg(
            *aliased_columns(passage=least_constrained, n_items="sum(n_items)")
        ).select("shape", "n_items", "passage.*")
        item = struct_of(
            item_id="item_id",
            version="version",
            n_items="n_items",
            n_own="greatest(n_own, 1)",
        )
        own_span = struct_of(
            first="if(n_own = 0, 0, first)", stop="if(n_own = 0, 1, stop)"
        )
        return checkpoint_and_cleanup(
            with_columns(representatives, item=item, own=own_span)
        )
