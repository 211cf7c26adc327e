"""Tests for PII pseudonymization. All personal data is synthetic or uses published example numbers."""

import ipaddress
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    physical_plan,
    generate_text,
)
from tests.support import read_table, collect_sorted_tuples
from weirlake.llm import pii
from weirlake.llm.feistel import permute

PII_VALUE_KINDS = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "4111111111111112": "account",
    "DE89370400440532013000": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "078-05-1120": "ssn",
    "192.0.2.41": "ipv4",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "+1 (017) 555-7713": "phone",
    "017-555-7713": "phone",
    "+49 30 5550 1234": "phone",
    "jo.doe7@mail.example.com": "email",
    "JO.DOE7@MAIL.EXAMPLE.COM": "email",
}
INVALID_PII_TEXTS = [
    "2023-02-29 2024-13-01 31.04.2020 1850-01-01",
    "666-12-3456 000-12-3456 900-12-3456",
    "256.1.1.1 1.2.3.4.5 version 4.0.",
    "DE00370400440532013000 1234567890123 0.4111111111111111 ab4111111111111111cd @ a@b",
]
TEXTS = [
    *PII_VALUE_KINDS,
    *INVALID_PII_TEXTS,
    *EDGE_CASE_TEXTS,
    " ".join(PII_VALUE_KINDS) + ".",
    f"{generate_text(0, 200_000)} 192.0.2.41",
    "7" * 100_000,
]


def is_luhn_valid(number):
    digits = map(int, reversed(re.findall(r"\d", number)))
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(digits)
        )
        % 10
        == 0
    )


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "0", text)))


def pseudonymize_texts(spark, texts, key="key", inverse=False):
    result_df = documents(spark, texts).select(
        "doc_id", pii.pseudonymize(F.col("text"), key, inverse).alias("outcome")
    )
    return {
        texts[doc_id]: row["outcome"]
        for doc_id, row in collect_by_id(result_df).items()
    }


@pytest.fixture(scope="module")
def outcomes(spark):
    return pseudonymize_texts(spark, TEXTS)


@pytest.fixture(scope="module")
def new(outcomes):
    return {text: outcome["text"] for text, outcome in outcomes.items()}


@pytest.mark.parametrize("value", PII_VALUE_KINDS)
def test_replaces_value_and_preserves_format(outcomes, new, value):
    assert outcomes[value]["kinds"] == [PII_VALUE_KINDS[value]]
    assert new[value] != value and shape(new[value]) == shape(value)


def test_pseudonyms_preserve_validity(new):
    assert all(
        is_luhn_valid(new[value])
        for value, kind in PII_VALUE_KINDS.items()
        if kind == "card"
    )
    assert not is_luhn_valid(new["4111111111111112"])
    for iban in (
        new[value].replace(" ", "")
        for value, kind in PII_VALUE_KINDS.items()
        if kind == "iban"
    ):
        assert (
            int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
            % 97
            == 1
        )
    assert ipaddress.ip_address(new["192.0.2.41"]) and date.fromisoformat(
        new["2024-02-29"]
    )


def test_pseudonyms_are_consistent_across_documents_and_formats(new):
    assert (
        new[" ".join(PII_VALUE_KINDS) + "."]
        == " ".join(new[value] for value in PII_VALUE_KINDS) + "."
    )
    assert new[TEXTS[-2]] == TEXTS[-2].replace("192.0.2.41", new["192.0.2.41"])
    assert new["4111 1111 1111 1111"].replace(" ", "") == new["4111111111111111"]
    pseudonymized_date = date.fromisoformat(new["2024-02-29"])
    assert (new["29.02.2024"], new["02/29/2024"]) == (
        f"{pseudonymized_date:%d.%m.%Y}",
        f"{pseudonymized_date:%m/%d/%Y}",
    )
    assert re.sub(r"\D", "", new["+1 (017) 555-7713"]) == "1" + new[
        "017-555-7713"
    ].replace("-", "")
    assert new["JO.DOE7@MAIL.EXAMPLE.COM"].lower() == new["jo.doe7@mail.example.com"]


def test_non_pii_text_is_unchanged(outcomes):
    for text in [*INVALID_PII_TEXTS, *EDGE_CASE_TEXTS, TEXTS[-1]]:
        assert outcomes[text] == {"text": text, "kinds": []}


def test_only_correct_key_restores_original_text(spark, new):
    restored = pseudonymize_texts(spark, list(new.values()), inverse=True)
    assert all(
        restored[pseudonymized]["text"] == text for text, pseudonymized in new.items()
    )
    wrong_key_results = pseudonymize_texts(
        spark, [new[value] for value in PII_VALUE_KINDS], "other key", inverse=True
    )
    assert all(
        wrong_key_results[new[value]]["text"] != value for value in PII_VALUE_KINDS
    )


def test_feistel_network_permutes_entire_domain(spark):
    symbols = F.expr("array(id % 3, id div 3 % 26, id div 78)")
    permuted = permute(symbols, F.lit([3, 26, 10]), F.lit("key"))
    pairs = collect_sorted_tuples(
        spark.range(780).select(symbols.alias("old"), permuted.alias("new"))
    )
    assert sorted(new for _, new in pairs) == [old for old, _ in pairs]
    assert sum(old == new for old, new in pairs) < 8


def test_preserves_rows_and_other_columns(spark, new):
    input_df = documents(spark, ["192.0.2.41", "192.0.2.41", None], [1, 1, None])
    result_df = pii.pseudonymize_documents(input_df, "key")
    assert result_df.dtypes == input_df.dtypes
    assert collect_sorted_tuples(result_df, "doc_id", "text", "key") == [
        (None, None, "key"),
        *[(1, new["192.0.2.41"], "key")] * 2,
    ]
    assert pii.pseudonymize_documents(documents(spark, []), "key").count() == 0


def test_replaces_all_pii_in_sample_data(spark, data_root):
    result_df = pii.pseudonymized_documents(spark, str(data_root / "sf0.01"))
    assert not re.search("Python|Arrow|Pandas|Exchange", physical_plan(result_df))
    rows_by_id = collect_by_id(result_df)
    pii_pattern = re.compile(
        r"\w[\w.]*@[\w.]+\w|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\d+(?:\.\d+){3}"
    )
    for row in read_table(data_root / "sf0.01", "documents"):
        pii_values, result_row = (
            pii_pattern.findall(row["text"]),
            rows_by_id[row["doc_id"]],
        )
        assert result_row["n_replaced"] == len(pii_values) and not any(
            value in result_row["text"] for value in pii_values
        )
        assert pii_pattern.sub("", result_row["text"]) == pii_pattern.sub(
            "", row["text"]
        )
