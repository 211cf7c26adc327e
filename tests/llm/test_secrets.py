"""Tests for secret detection. All credentials are fake."""

import hashlib
import random
import re

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from tests.support import read_table, collect_sorted_tuples
from weirlake.llm.secrets import find_secrets, summarize_secrets

ACCESS = "AKIA" + "MADEUP0123456789"
OPAQUE = "MadeUp/ForTheTest+0123456789abcdEFGHijkl"
HEX = "0123456789abcdef" * 2

# Secret kind -> (regex, capture group whose length is checked, minimum length).
STRONG_DETECTOR_SPECS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}

# Input text -> expected (kind, matched text) pairs.
LINKED_SECRET_CASES = {
    f"😀 {ACCESS} and {OPAQUE}": [("access", ACCESS), ("opaque", OPAQUE)],
    OPAQUE: [],
    "user=sam pwd=abc1": [("account", "user=sam"), ("phrase", "pwd=abc1")],
    "user=sam host=db.example.com": [],
    "pwd=abc1 pin=1234": [],
    "user=sam\n \npwd=abc1": [],
    "[one]\nuser=sam\n[two]\npwd=abc1\nserver=db": [
        ("phrase", "pwd=abc1"),
        ("endpoint", "server=db"),
    ],
    "see pg://sam:abc1@db/x now": [
        ("endpoint", "pg://sam:abc1@db/x"),
        ("phrase", "sam:abc1"),
    ],
    "login: sam password=longenough": [
        ("account", "login: sam"),
        ("assign", "password=longenough"),
    ],
    "user=sam"
    + " " * 200
    + "pwd=abc1": [("account", "user=sam"), ("phrase", "pwd=abc1")],
    "user=sam" + " " * 201 + "pwd=abc1": [],
}


def reference_secret_summary(text):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            STRONG_DETECTOR_SPECS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    return (
        *(sum(span[2] == kind for span in spans) for kind in STRONG_DETECTOR_SPECS),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def test_strong_detectors_match_reference_regex_scan(spark, data_root):
    rng = random.Random(0)
    fragments = [
        "token",
        "ToKen",
        "secret",
        "api_key",
        "ſecret",
        "=",
        "=",
        ":",
        " ",
        '"',
        "😀",
        "\n\n",
        "abcd",
        "AKIA",
    ]
    fuzzed_texts = [
        "".join(rng.choices([*fragments, ACCESS[:15], HEX[:31]], k=40))
        for _ in range(400)
    ]
    sample_texts = [
        row["text"] for row in read_table(data_root / "sf0.01", "documents")
    ]
    long_texts = [
        f"{generate_text(0, 200_000)} {ACCESS}",
        f"{HEX} user=sam " * 3000,
        "a" * 100_000,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "secret: token = abcdefghij",
        *fuzzed_texts,
        *sample_texts,
        *long_texts,
    ]
    summary_df = summarize_secrets(find_secrets(documents(spark, texts)))
    actual = collect_sorted_tuples(
        summary_df, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256"
    )
    assert actual == [
        (doc_id, *reference_secret_summary(text)) for doc_id, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def spans(spark):
    rows_by_id = collect_by_id(
        find_secrets(documents(spark, list(LINKED_SECRET_CASES)))
    )
    return {
        text: rows_by_id[doc_id]["spans"]
        for doc_id, text in enumerate(LINKED_SECRET_CASES)
    }


@pytest.mark.parametrize(
    "text", LINKED_SECRET_CASES, ids=range(len(LINKED_SECRET_CASES))
)
def test_weak_matches_require_nearby_complementary_match(spans, text):
    assert [
        (span["kind"], text[span["start"] : span["end"]]) for span in spans[text]
    ] == LINKED_SECRET_CASES[text]
    assert all(span["linked"] for span in spans[text])


def test_matches_are_not_linked_across_rows_with_same_id(spark, at_scale):
    input_df = documents(
        spark,
        ["user=sam", "pwd=abc1", ACCESS, ACCESS, f" {ACCESS}"],
        [1, 1, 2, 2, None],
    )
    assert collect_sorted_tuples(
        summarize_secrets(find_secrets(input_df)), "doc_id", "spans", "n_linked"
    ) == [
        (None, "access:1:21", 0),
        *[(1, "", 0)] * 2,
        *[(2, "access:0:20", 0)] * 2,
    ]


def test_empty_input_returns_no_secrets(spark):
    assert find_secrets(documents(spark, [])).count() == 0
