"""Synthetic word problems with perturbed variants, and a pure-Python reference implementation of decontamination."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import groupby
from statistics import mean

from hearthwatt.llm.templates import CALENDAR_NAMES, NUMBER_WORDS, PRONOUNS, UNITS
from tests.llm.corpora import prose

_NAMES = [
    "Tom",
    "Ann",
    "Omar",
    "Zoë",
    "Mary Ann",
    "Jean-Luc",
    "Li Wei",
    "Priya",
    "Mrs Okafor",
    "Sam",
    "Eve",
]
_NUMBERS = [
    *map(str, range(2, 100)),
    "1,200",
    "0.75",
    "seven",
    "twenty-five",
    "three hundred",
    "two thousand",
]
_UNITS = ["kg", "lb", "litres", "metres", "ounces", "grams", "cups"]
_GOODS = "rice flour rope paint sand honey wool clay juice coal tea salt wire cloth soup oil".split()
_VERBS = "buys sells finds stores carries borrows orders weighs spills packs wins trades".split()
_STATEMENT_TEMPLATES = [
    "{a} VERB {n} {unit} of GOODS.",
    "{b} VERB {n} {unit} of GOODS in {month}.",
    "Then {a} VERB {n} {unit} and {b} VERB {n} {unit}.",
    "Every morning {b} VERB {n} more {unit} of GOODS than {a} does.",
    "A shop near the harbour VERB GOODS for ${n} and GOODS for ${n}.",
    "After {n} days, {a} VERB {n}% of the GOODS.",
]
_QUESTION_TEMPLATES = [
    "How many {unit} of GOODS do {a} and {b} have?",
    "How much GOODS is left for {b}?",
    "Who VERB more GOODS?",
]


def _generate_problem_template(rng: random.Random) -> str:
    sentences = [
        *rng.sample(_STATEMENT_TEMPLATES, rng.randint(1, 3)),
        rng.choice(_QUESTION_TEMPLATES),
    ]
    return re.sub(
        "VERB|GOODS",
        lambda match: rng.choice(_VERBS if match[0] == "VERB" else _GOODS),
        " ".join(sentences),
    )


def _render_problem(template: str, names: list[str], rng: random.Random) -> str:
    with_numbers = re.sub("{n}", lambda _: rng.choice(_NUMBERS), template)
    return with_numbers.format(
        a=names[0],
        b=names[1],
        unit=rng.choice(_UNITS),
        month=rng.choice(["March", "June"]),
    )


def generate_benchmark_and_documents(
    n_problems: int, seed: int = 0
) -> tuple[list[str], list[tuple[str, int, str]]]:
    """Return benchmark items and (variant, item ID, text) documents embedding each variant or unrelated control in prose."""
    rng = random.Random(seed)
    items = []
    documents = []
    for item_id in range(n_problems):
        template = _generate_problem_template(rng)
        names = rng.sample(_NAMES, 4)
        items.append(_render_problem(template, names, rng))
        variants = {
            "copy": items[-1],
            "other numbers and units": _render_problem(template, names, rng),
            "other names too": _render_problem(template, names[2:], rng),
            "other numbers in lower case": _render_problem(
                template, names, rng
            ).lower(),
            "other names in lower case": _render_problem(
                template, names[2:], rng
            ).lower(),
            "unrelated": " ".join(
                rng.sample(items[-1].split(), len(items[-1].split()))
            ),
        }
        documents += [
            (variant, item_id, f"{prose(item_id, 11)} {text} {prose(-item_id, 9)}")
            for variant, text in variants.items()
        ]
    return items, documents


def compute_detection_rates(
    documents: list[tuple[str, int, str]], matches: list[set[int]]
) -> dict[str, float]:
    outcomes = defaultdict(list)
    for (variant, item_id, _), matched_ids in zip(documents, matches, strict=True):
        outcomes[variant].append(
            bool(matched_ids) if variant == "unrelated" else item_id in matched_ids
        )
    return {variant: mean(detected) for variant, detected in outcomes.items()}


def _get_slot_type(token: str, rendering: str) -> str | None:
    upper_token = token.upper()
    if rendering == "verbatim" or upper_token in PRONOUNS:
        return None
    if upper_token[0].isdigit() or upper_token in NUMBER_WORDS:
        return "number"
    if upper_token in UNITS or upper_token.removesuffix("S") in UNITS:
        return "unit"
    is_capitalised = token[0].isupper() and not token.isupper()
    return (
        "name"
        if upper_token in CALENDAR_NAMES or rendering == "template" and is_capitalised
        else None
    )


def _parts(
    text: str, rendering: str
) -> list[tuple[str, tuple[str, ...] | None, set[int]]]:
    """Split text into literals and slots, each as (symbol, slot words or None, token positions)."""
    tokens = re.findall(r"[^\W\d_]+|\d+(?:[.,]\d+)*|[%$]", text)
    parts = []
    for slot_type, group in groupby(
        enumerate(tokens), lambda token: _get_slot_type(token[1], rendering)
    ):
        words = {
            pos: "HE" if token.upper() in PRONOUNS else token.upper()
            for pos, token in group
        }
        parts += (
            [(slot_type, tuple(words.values()), set(words))]
            if slot_type
            else [(words[pos], None, {pos}) for pos in words]
        )
    return parts


def _windows(parts: list, rendering: str) -> list[slice]:
    literal_positions = [pos for pos, (_, words, _) in enumerate(parts) if not words]
    if rendering != "verbatim" and (len(parts) < 8 or len(literal_positions) < 4):
        return []
    bounds = [0, *(pos + 1 for pos in literal_positions[:-1]), len(parts)]
    width = min(8, len(literal_positions))
    return [slice(start, stop) for start, stop in zip(bounds, bounds[width:])]


def _get_symbols(parts: list) -> tuple[str, ...]:
    return tuple(symbol for symbol, _, _ in parts)


def _get_token_positions(parts: list) -> set[int]:
    return set().union(*(positions for _, _, positions in parts))


def _is_consistent(bindings: set[tuple]) -> bool:
    pairs = [(a, b) for a in bindings for b in bindings if a[0] == b[0]]
    return not any(
        a[2][-1] != b[2][-1] if a[1] == b[1] else a[0] == "name" and a[2] == b[2]
        for a, b in pairs
    )


def _find_covered_tokens(item: list, passages: list[slice], document: list) -> set[int]:
    """Return the item's token positions in passages that match the document at an offset with consistent slot bindings."""
    alignments = defaultdict(lambda: (set(), set()))
    symbols = _get_symbols(document)
    for passage in passages:
        pattern = _get_symbols(item[passage])
        for pos in (
            pos
            for pos in range(len(document))
            if symbols[pos : pos + len(pattern)] == pattern
        ):
            offset = sum(not part[1] for part in document[:pos]) - sum(
                not part[1] for part in item[: passage.start]
            )
            tokens, bindings = alignments[offset]
            tokens |= _get_token_positions(item[passage])
            bindings |= {
                (part[0], part[1], doc_part[1])
                for part, doc_part in zip(item[passage][:-1], document[pos:])
                if part[1]
            }
    return set().union(
        *(
            tokens
            for tokens, bindings in alignments.values()
            if _is_consistent(bindings)
        )
    )


def find_contained_items(items: list[str], texts: list[str]) -> list[set[int]]:
    """Return the indices of the items contained in each text. At most three items may share a template."""
    matches = [set() for _ in texts]
    for rendering in ("template", "caseless", "verbatim"):
        parsed_items, documents = (
            [_parts(text, rendering) for text in corpus] for corpus in (items, texts)
        )
        shingles_by_item = [
            {_get_symbols(item[window]) for window in _windows(item, rendering)}
            for item in parsed_items
        ]
        shingle_counts = Counter(
            shingle for shingles in shingles_by_item for shingle in shingles
        )
        symbol_strings = [" ".join(_get_symbols(document)) for document in documents]
        for item_id, item in enumerate(parsed_items):
            windows, phrases = _windows(item, rendering), list(
                map(" ".join, shingles_by_item[item_id])
            )
            common_windows = [
                window
                for window in windows
                if shingle_counts[_get_symbols(item[window])] > 3
            ]
            distinctive_tokens = _get_token_positions(item).difference(
                *(_get_token_positions(item[window]) for window in common_windows)
            )
            passages = [
                window
                for window in windows
                if distinctive_tokens & _get_token_positions(item[window])
            ] or [slice(0, len(item))]
            distinctive_tokens = distinctive_tokens or _get_token_positions(item)
            for matched_ids, document, symbol_string in zip(
                matches, documents, symbol_strings
            ):
                if any(phrase in symbol_string for phrase in phrases):
                    if len(
                        distinctive_tokens
                        & _find_covered_tokens(item, passages, document)
                    ) >= min(13, 0.6 * len(distinctive_tokens)):
                        matched_ids.add(item_id)
    return matches
