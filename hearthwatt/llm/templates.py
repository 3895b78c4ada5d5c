"""Represent texts as templates, with numbers, names and units as typed slots between fixed words.

Each token is encoded as a long: a case-insensitive hash with the token kind in the low three bits. A *rendering*
defines which kinds are treated as slots. A *window* spans a given number of consecutive fixed words plus any slots
between them, so it is as selective in arithmetic as in prose. A *part* is a fixed word or a whole slot, which may
span several tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthwatt.functions.sql import literal, struct_of
from hearthwatt.llm.corpus import TEXT

# Matches a word, a number, or a single-character token (a unit symbol or a Chinese or Japanese character).
TOKEN = r"[\p{L}\p{M}&&[^\x{3040}-\x{9FFF}]]+|[0-9]+(?:[.,][0-9]+){0,6}|[%$€£¥°\x{3040}-\x{9FFF}]"

# English number words; common units of money, length, mass, volume, time and energy in the singular;
# month and weekday names; and gendered pronouns, which change when a name is substituted.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".upper().split()
UNITS = """
    % $ € £ ¥ ° percent dollar euro pound cent yen degree
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch inches foot feet ft yard mile mph
    mg g kg milligram gram kilogram ton tonne ounce oz lb
    ml l milliliter millilitre liter litre gallon pint cup
    second minute hour day week month year
    watt kilowatt kw kwh volt joule calorie
""".upper().split()
CALENDAR_NAMES = """
    january february march april may june july august september october november december
    monday tuesday wednesday thursday friday saturday sunday
""".upper().split()
PRONOUNS = "he she him her his hers himself herself".upper().split()

_WORD, _CAPITALISED, NAME, _NUMBER, _UNIT = range(5)
_KIND_BITS = 7

# A rendering's value is the lowest token kind it treats as a slot. In recased text, capitals do not identify names.
TEMPLATE = _CAPITALISED
CASELESS = NAME
VERBATIM = _KIND_BITS


def is_slot(symbol: str) -> str:
    return f"({symbol} & {_KIND_BITS}) != {_KIND_BITS}"


def _token_symbol(token: str) -> str:
    """Return SQL for a token's symbol under the row's `rendering`: its slot type, or its hash for a fixed word."""
    kind = f"({token} & {_KIND_BITS})"
    return f"if({kind} >= rendering, greatest({kind}, {NAME}), {token} | {_KIND_BITS})"


def encode_tokens(texts: DataFrame) -> DataFrame:
    """Tokenize `text` and replace it with `codes`, an array of encoded tokens."""

    def is_in(words: list[str]) -> str:
        return f"folded IN ({', '.join(map(literal, words))})"

    encode = f"(xxhash64({{}}) & {~_KIND_BITS}) + {{}}".format
    units = [*UNITS, *(f"{unit}S" for unit in UNITS)]
    kind_by_case = (
        f"if(ascii(token) = ascii(folded) AND token != folded, {_CAPITALISED}, {_WORD})"
    )
    token_code_expr = f"""CASE
        WHEN ascii(folded) BETWEEN 48 AND 57 THEN {encode("folded", _NUMBER)}
        WHEN NOT {is_in([*NUMBER_WORDS, *units, *CALENDAR_NAMES, *PRONOUNS])} THEN {encode("folded", kind_by_case)}
        WHEN {is_in(NUMBER_WORDS)} THEN {encode("folded", _NUMBER)}
        WHEN {is_in(units)} THEN {encode("trim(TRAILING 'S' FROM folded)", _UNIT)}
        WHEN {is_in(CALENDAR_NAMES)} THEN {encode("folded", NAME)}
        ELSE {encode(literal(PRONOUNS[0]), _WORD)} END"""
    other_columns = texts.drop("text").columns
    tokenized = texts.selectExpr(
        *other_columns, f"regexp_extract_all({TEXT}, {literal(TOKEN)}, 0) AS tokens"
    )
    uppercase_expr = "transform(tokens, token -> upper(token))"
    return tokenized.selectExpr(
        *other_columns,
        f"zip_with(tokens, {uppercase_expr}, (token, folded) -> {token_code_expr}) AS codes",
    )


def explode_renderings(texts: DataFrame) -> DataFrame:
    """Explode each non-empty text from `encode_tokens` into one row per `rendering`, with `fixed` word positions."""
    rendering_expr = f"explode(if(size(codes) > 0, {literal([TEMPLATE, CASELESS, VERBATIM])}, NULL)) AS rendering"
    positions = "sequence(0, size(codes) - 1)"
    fixed_positions = f"filter({positions}, i -> (codes[i] & {_KIND_BITS}) < rendering)"
    return texts.selectExpr("*", rendering_expr).selectExpr(
        "*", f"if(rendering = {VERBATIM}, {positions}, {fixed_positions}) AS fixed"
    )


def explode_windows(
    renderings: DataFrame, widths: str, max_width: int, scope: str
) -> DataFrame:
    """Explode into sliding windows of fixed words for each of `widths`, adding `width`, `at` and the hash `window`.

    The hash covers the fixed words and the `scope` expression. Slots are compared only after a hash match,
    which keeps the generated per-token code small enough for the JVM to compile.
    """
    with_width = renderings.selectExpr("*", f"explode({widths}) AS width").filter(
        "width BETWEEN 1 AND size(fixed)"
    )
    with_offset = with_width.selectExpr(
        "*", "explode(sequence(0, size(fixed) - width)) AS at"
    )
    word_exprs = (
        f"get(codes, get(fixed, at + least({i}, width - 1))) | {_KIND_BITS}"
        for i in range(max_width)
    )
    return with_offset.selectExpr(
        "*", f"xxhash64(rendering, {scope}, {', '.join(word_exprs)}) AS window"
    )


def with_parts(spans: DataFrame, tokens_column: str) -> DataFrame:
    """Split `tokens_column` into `parts` and add `lead`, the number of leading slots.

    Each part is a struct of its `symbol`, the hash of its last token (`last`) and the hash of all its tokens (`whole`).
    """
    with_symbols = spans.selectExpr(
        "*", f"transform({tokens_column}, token -> {_token_symbol('token')}) AS symbols"
    )
    is_part_end = (
        f"NOT ({is_slot('symbols[n - 1]')} AND symbols[n - 1] <=> get(symbols, n))"
    )
    with_ends = with_symbols.selectExpr(
        "*", f"filter(sequence(1, size(symbols)), n -> {is_part_end}) AS ends"
    )
    part_offset = "coalesce(get(ends, i - 1), 0)"
    part_expr = struct_of(
        symbol="symbols[n - 1]",
        last=f"{tokens_column}[n - 1] | {_KIND_BITS}",
        whole=f"xxhash64(slice({tokens_column}, {part_offset} + 1, n - {part_offset}))",
    )
    segmented = with_ends.selectExpr(
        "*", f"transform(ends, (n, i) -> {part_expr}) AS parts"
    ).drop("symbols", "ends")
    n_leading_slots = f"int(array_position(transform(parts, part -> {is_slot('part.symbol')}), false)) - 1"
    return segmented.selectExpr("*", f"{n_leading_slots} AS lead")
