"""Tests for detecting copied and modified benchmark items. All questions and answers are synthetic."""

import pytest

from hearthwatt.llm.decontamination import Decontaminator
from tests.llm import word_problems
from tests.llm.corpora import BENCHMARK_SCHEMA, collect_sorted_by_id, prose

WALK_TEMPLATE = "{0} walks {2} {3} with {1} and then {0} rests {4} {5} while {1} runs another {2} {3} to reach {6} before noon."
QUESTION = WALK_TEMPLATE.format("Alice", "Bob", 3, "miles", 2, "hours", "Leeds")
LONG_ITEM = prose(99, 60)
SHORT_ITEM = "why do green owls hum softly"
BENCHMARK_ITEMS = [(1, QUESTION), (1, QUESTION), (2, LONG_ITEM), (3, SHORT_ITEM)]
BENCHMARK_ITEMS += [(4, "of the"), (5, None), (6, "1 2 3 4 5 6 7 8 9")]

CLIPS_TEMPLATE = "{0} sold clips to {1} of {2} friends in {3}, and then {4} sold half as many in {5}. How many did {0} sell?"
WEIGHTS_TEMPLATE = (
    "{0} has {1} {4} and {2} has {3} {4}. How many {4} do {0} and {2} have?"
)
BENCHMARK_ITEMS += [
    (7, CLIPS_TEMPLATE.format("Natalia", 48, "her", "April", "she", "May")),
    (8, WEIGHTS_TEMPLATE.format("Tom", 3, "Ann", 5, "kg")),
]

CASES = {
    "a copy": (QUESTION, [(1, False)]),
    "other names, numbers, units": (
        WALK_TEMPLATE.format("Chen", "Zoë", "12.5", "km", "ten", "minutes", "Graz"),
        [(1, True)],
    ),
    "a repeated name that is not repeated": (
        "Chen walks 4 km with Dana and then Erin rests 9 days while Finn runs another 4 km to reach Graz before noon.",
        [],
    ),
    "two people that became one": (
        WALK_TEMPLATE.format("Chen", "Chen", 4, "km", 9, "days", "Graz"),
        [],
    ),
    "a number in place of a name": (
        WALK_TEMPLATE.format(7, 8, 4, "km", 9, "days", "Graz"),
        [],
    ),
    "upper case": (QUESTION.upper(), [(1, False)]),
    "title case and other spacing": (
        LONG_ITEM.title().replace(" ", " \n"),
        [(2, False)],
    ),
    "a quarter of a long item": (" ".join(LONG_ITEM.split()[20:35]), [(2, False)]),
    "one phrase of a long item": (" ".join(LONG_ITEM.split()[20:29]), []),
    "a short item, whole": (SHORT_ITEM.capitalize() + "?", [(3, False)]),
    "most of a short item": ("why do green owls hum", []),
    "other figures than an item of figures": ("11 12 13 14 15 16 17 18 19", []),
    "two items": (f"{QUESTION} {LONG_ITEM} {QUESTION}", [(1, False), (2, False)]),
    "nothing": ("of the", []),
    "a question that is mostly slots": (
        WEIGHTS_TEMPLATE.format("Joe", 7, "Eve", 9, "lb"),
        [(8, True)],
    ),
    "that question in mixed units": (
        WEIGHTS_TEMPLATE.format("Joe", 7, "Eve", 9, "lb").replace("lb", "km", 1),
        [],
    ),
    "slots of several words": (
        CLIPS_TEMPLATE.format("Mary Ann", "twenty-five", "her", "June", "she", "July"),
        [(7, True)],
    ),
    "other values in lower case": (
        CLIPS_TEMPLATE.format("Omar", 9, "his", "June", "he", "July").lower(),
        [(7, True)],
    ),
    "the figures of an item of figures": ("1, 2, 3, 4, 5, 6, 7, 8, 9", [(6, False)]),
}


@pytest.fixture(scope="module")
def planted(documents):
    return documents(
        f"{prose(n, 45)} {text} so {prose(n + 20, 40)}"
        for n, (text, _) in enumerate(CASES.values())
    )


@pytest.fixture(scope="module")
def flagged(table, planted):
    return dict(
        zip(
            CASES,
            collect_sorted_by_id(
                Decontaminator(table(BENCHMARK_SCHEMA, BENCHMARK_ITEMS)).flag(planted)
            ),
            strict=True,
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_flags_expected_leaks(flagged, case):
    row, expected = flagged[case], CASES[case][1]
    assert [(leak.item_id, leak.reparameterised) for leak in row.leaks] == expected
    assert row.contaminated == bool(expected)


def test_reports_leaked_fraction_of_item(flagged):
    assert [
        flagged[case].leaks[0].share for case in ("a copy", "a quarter of a long item")
    ] == [1, 0.25]


def test_filter_keeps_clean_documents(table, planted, flagged):
    clean_rows = collect_sorted_by_id(
        Decontaminator(table(BENCHMARK_SCHEMA, BENCHMARK_ITEMS)).filter(planted)
    )
    assert clean_rows == [row[:5] for row in flagged.values() if not row.contaminated]


def test_finds_same_leaks_when_benchmark_exceeds_broadcast_limit(
    table, planted, flagged
):
    decontaminator = Decontaminator(
        table(BENCHMARK_SCHEMA, BENCHMARK_ITEMS), max_broadcast_windows=0
    )
    assert collect_sorted_by_id(decontaminator.flag(planted)) == list(flagged.values())


def test_empty_benchmark_keeps_all_documents(table, planted):
    assert Decontaminator(table(BENCHMARK_SCHEMA, [])).filter(planted).count() == len(
        CASES
    )


def test_reports_match_strategies_and_matches_very_short_items_only_as_whole_text(
    table, documents
):
    decontaminator = Decontaminator(table(BENCHMARK_SCHEMA, BENCHMARK_ITEMS))
    expected = dict.fromkeys([1, 2, 7, 8], "template") | {
        3: "verbatim",
        6: "verbatim",
        4: "whole text",
        5: None,
    }
    assert dict(decontaminator.searches().collect()) == expected
    assert sorted(decontaminator.short_items().collect()) == [(4, "of the"), (5, None)]
    clean_df = decontaminator.filter(documents(["Of the!", "of the owl", "of"]))
    assert [row.text for row in collect_sorted_by_id(clean_df)] == ["of the owl", "of"]


def test_shared_boilerplate_causes_no_false_positives_or_match_fan_out(
    table, documents
):
    instruction = "Read the following question with care and then answer it with the letter of the best option given."
    sum_template = "What is the sum of {} and {}?"
    questions = [
        *(prose(n, 12) for n in range(300)),
        *(sum_template.format(n, n + 1) for n in range(300)),
    ]
    decontaminator = Decontaminator(
        table(
            BENCHMARK_SCHEMA, enumerate(f"{instruction} {text}" for text in questions)
        )
    )
    clean_texts = [
        f"{prose(n + 400, 30)} {instruction} Nothing {prose(n + 500, 30)}"
        for n in range(20)
    ]
    assert decontaminator.matches(documents(clean_texts)).isEmpty()

    contaminated_texts = [
        f"{instruction} {text}"
        for text in (questions[7], sum_template.format(5000, 17))
    ]
    leaks = [
        row.leaks
        for row in collect_sorted_by_id(
            decontaminator.flag(documents(contaminated_texts))
        )
    ]
    assert leaks == [[(7, 1, False, 1)], [(300, 1, True, 300)]]


def test_word_problem_detection_matches_python_reference(table, documents):
    items, planted = word_problems.generate_benchmark_and_documents(n_problems=120)
    texts = [text for _, _, text in planted]
    rows = collect_sorted_by_id(
        Decontaminator(table(BENCHMARK_SCHEMA, enumerate(items))).flag(documents(texts))
    )
    detected_ids = [{leak.item_id for leak in row.leaks} for row in rows]
    assert detected_ids == word_problems.find_contained_items(items, texts)
    rates = word_problems.compute_detection_rates(planted, detected_ids)
    assert (
        rates.pop("unrelated") == 0
        and rates.pop("copy") == 1
        and rates.pop("other names in lower case") > 0.3
    )
    assert min(rates.values()) >= 0.9
