"""Tests for benchmark decontamination. All questions are synthetic."""

import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    create_test_df,
    generate_text,
)
from tests.support import read_table, collect_sorted_tuples
from weirlake.llm import decontamination
from weirlake.llm.decontamination import (
    benchmark_leaks,
    decontaminate,
    detect_contamination,
)

WORD_PROBLEM_TEMPLATE = (
    "{0} walks {2} {4} to the market and buys bread for {1}. Then {0} walks {3} {4} back with {5} friend {1}. "
    "How many {4} did {0} walk if the first way is {2} {4} long?"
)
WORD_PROBLEM_ITEM = WORD_PROBLEM_TEMPLATE.format("Alice", "Bob", 3, 4.5, "km", "her")
ARITHMETIC_ITEM = "What is 12 + 37 * 4 - 9 / 3?"
SHORT_ITEM = "Name the largest moon of Saturn."
GERMAN_ITEM = "Die große Straße führt über den Fluß und endet draußen vor dem alten Tor der Stadt."
CHINESE_ITEM = "小明有三个苹果他吃了一个还剩几个苹果"
BENCHMARK_ITEMS = [
    WORD_PROBLEM_ITEM,
    WORD_PROBLEM_ITEM,
    ARITHMETIC_ITEM,
    SHORT_ITEM,
    GERMAN_ITEM,
    CHINESE_ITEM,
    "too short to tell",
    None,
    "",
]

# Case name -> (document text, expected benchmark item ID, whether the match is reparameterised).
CASES = {
    "verbatim": (
        f"{generate_text(0, 30)} {WORD_PROBLEM_ITEM} {generate_text(1, 30)}",
        0,
        False,
    ),
    "new parameters": (
        WORD_PROBLEM_TEMPLATE.format(
            "Carlos", "Dana", "seven", "1,200", "miles", "his"
        ),
        0,
        True,
    ),
    "two variants": (
        " ".join(
            WORD_PROBLEM_TEMPLATE.format(name, "Eve", 8, 9, "m", "her")
            for name in ("Ann", "Zoe")
        ),
        0,
        True,
    ),
    "upper case": (WORD_PROBLEM_ITEM.upper(), 0, False),
    "lower case": (WORD_PROBLEM_ITEM.lower(), 0, False),
    "other punctuation": (WORD_PROBLEM_ITEM.replace(" ", " |\n "), 0, False),
    "inserted word": (WORD_PROBLEM_ITEM.replace("Then", "Then quickly"), 0, False),
    "half of it": (" ".join(WORD_PROBLEM_ITEM.split()[:18]), 0, False),
    "end of a long text": (
        f"{generate_text(2, 400_000)} {WORD_PROBLEM_ITEM}",
        0,
        False,
    ),
    "mostly numbers": (f"Homework. {ARITHMETIC_ITEM}", 2, False),
    "short item": (f"{generate_text(3, 20)} {SHORT_ITEM}", 3, False),
    "capital sharp s": (GERMAN_ITEM.upper(), 4, False),
    "no spaces": (f"问题{CHINESE_ITEM}答案", 5, False),
    "tie between items": (f"{GERMAN_ITEM} {SHORT_ITEM}", 3, False),
    "inconsistent slots": (
        "Carl walks 7 miles to the market and buys bread for Dana. Then Emil walks 8 feet back with his friend Fred. "
        "How many yards did Gina walk if the first way is 9 m long?",
        None,
        False,
    ),
    "two people become one": (
        WORD_PROBLEM_TEMPLATE.format("Carl", "Carl", 7, 8, "miles", "his"),
        None,
        False,
    ),
    "other numbers only": ("What is 1 + 2 * 3 - 4 / 5?", None, False),
    "one shared phrase": (
        "She ran 3 km to the market and buys bread daily.",
        None,
        False,
    ),
    "too short an item": ("it is too short to tell", None, False),
    "ends with a start": ("Name the largest", None, False),
    "starts with the end": ("moon of Saturn.", None, False),
    **{f"odd {i}": (text, None, False) for i, text in enumerate(EDGE_CASE_TEXTS)},
}


def benchmark(spark, texts):
    return create_test_df(
        spark, item_id=(range(len(texts)), pa.int64()), text=(texts, pa.string())
    )


@pytest.fixture(scope="module")
def verdicts(spark):
    rows_by_id = collect_by_id(
        detect_contamination(
            documents(spark, [text for text, *_ in CASES.values()]),
            benchmark(spark, BENCHMARK_ITEMS),
        )
    )
    return {name: rows_by_id[doc_id] for doc_id, name in enumerate(CASES)}


@pytest.mark.parametrize("case", CASES)
def test_detects_contamination_without_false_positives(verdicts, case):
    _, item_id, reparameterised = CASES[case]
    row = verdicts[case]
    assert (row["contaminated"], row["item_id"], row["reparameterised"]) == (
        item_id is not None,
        item_id,
        reparameterised,
    )


def test_coverage_is_fraction_of_item_matched(verdicts):
    assert (
        verdicts["new parameters"]["coverage"]
        == 1
        > verdicts["half of it"]["coverage"]
        > 0.4
    )
    assert (
        verdicts["verbatim"]["n_items"],
        verdicts["tie between items"]["n_items"],
    ) == (1, 2)


def test_rows_with_duplicate_or_null_ids_are_filtered_independently(spark, at_scale):
    input_df = documents(
        spark,
        [
            WORD_PROBLEM_ITEM,
            "clean",
            "clean",
            WORD_PROBLEM_ITEM,
            WORD_PROBLEM_ITEM,
            None,
        ],
        [1, 1, 1, None, None, None],
    )
    clean_df = decontaminate(input_df, benchmark(spark, BENCHMARK_ITEMS))
    assert clean_df.dtypes == input_df.dtypes
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == [
        (None, None),
        (1, "clean"),
        (1, "clean"),
    ]


def test_shared_prompt_is_aligned_once(spark, any_scale, monkeypatch):
    prompt = generate_text(7, 14)
    excerpt_counts = []
    original_align = decontamination._items_held
    items = [
        f"{prompt} {generate_text(100 + i, 20, 'ka lo mi su pe')}" for i in range(40)
    ]
    texts = [
        f"{generate_text(200 + i, i)} {prompt} {generate_text(300 + i, 9)}"
        for i in range(60)
    ]

    def align_spy(windows, *args):
        excerpt_counts.append(windows.select("excerpt").distinct().count())
        return original_align(windows, *args)

    monkeypatch.setattr(decontamination, "_items_held", align_spy)
    result_df = detect_contamination(
        documents(spark, [*texts, items[17], "clean"]), benchmark(spark, items)
    )
    expected = [*((doc_id, 40, 0) for doc_id in range(60)), (60, 40, 17), (61, 0, None)]
    assert (
        sorted(collect_sorted_tuples(result_df, "doc_id", "n_items", "item_id"))
        == expected
    )
    assert excerpt_counts == [2]


def test_empty_tables(spark):
    assert (
        detect_contamination(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    assert (
        decontaminate(
            documents(spark, [WORD_PROBLEM_ITEM, ""]), benchmark(spark, [])
        ).count()
        == 2
    )


def test_flagged_documents_match_substring_search_on_sample_data(spark, data_root):
    sf_dir = data_root / "sf0.01"
    items = [row["text"].casefold() for row in read_table(sf_dir, "benchmark")]
    rows = read_table(sf_dir, "documents")
    expected = sorted(
        (row["doc_id"],)
        for row in rows
        if any(item in row["text"].casefold() for item in items)
    )
    assert (
        collect_sorted_tuples(
            benchmark_leaks(spark, str(sf_dir)).filter("contaminated"), "doc_id"
        )
        == expected
        != []
    )
