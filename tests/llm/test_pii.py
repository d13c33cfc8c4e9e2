"""Tests for PII pseudonymisation. The key and all numbers and addresses are synthetic."""

import re
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import read_rows
from wearlens.llm import feistel, queries
from wearlens.llm.pii import pseudonymise, pseudonymise_text

KEY = b"a made-up key for tests"

VALID_PII = {
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "GB82WEST12345698765432": "iban",
    "DE89 3704 0044 0532 0130 00": "iban",
    "123-45-6789": "ssn",
    "+1 (212) 555-0123": "phone",
    "212.555.0123": "phone",
    "+1 (017) 555-0123": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ipv4",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "Jo.Doe+7@mail5.example.com": "email",
}
INVALID_PII = [
    *(
        "4111111111111112",
        "GB83WEST12345698765432",
        "666-45-6789",
        "123-00-6789",
        "(112) 555-0123",
        "256.1.1.1",
    ),
    *(
        "1.2.3.4.5",
        "2023-02-29",
        "1750-01-01",
        "Version 2.0.",
        "x4111111111111111",
        "1234567",
        "me@home",
        "3.14159",
    ),
]


def format_mask(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "0", text)))


def fails_luhn_check(value):
    doubled = "".join(
        str(int(digit) * (2 - i % 2))
        for i, digit in enumerate(value)
        if value.isdigit()
    )
    return sum(map(int, doubled)) % 10 != 0


def masked(text, key=KEY):
    return pseudonymise_text(text, key)[0]


@pytest.mark.parametrize("size", [1, 2, 3, 10, 257])
def test_permutation_is_bijective_with_no_fixed_points(size):
    outputs = [feistel.successor(value, size, KEY, "test") for value in range(size)]
    assert sorted(outputs) == list(range(size))
    assert size == 1 or all(output != value for value, output in enumerate(outputs))
    assert [
        feistel.successor(output, size, KEY, "test", step=-1) for output in outputs
    ] == list(range(size))


@pytest.mark.parametrize(("value", "kind"), VALID_PII.items())
def test_pseudonym_is_valid_format_preserving_and_reversible(value, kind):
    text = f"née 7, see ({value})."
    output, spans = pseudonymise_text(text, KEY)
    assert spans == [(kind, 12, 12 + len(value))]
    assert (
        value not in output
        and format_mask(output) == format_mask(text)
        and output.startswith("née 7, see (")
    )
    assert pseudonymise_text(output, KEY, undo=True) == (text, spans)
    assert masked(text, b"another made-up key") != output


@pytest.mark.parametrize("value", INVALID_PII)
def test_invalid_values_are_unchanged(value):
    assert pseudonymise_text(f"a {value} b", KEY) == (f"a {value} b", [])


def test_pseudonyms_are_consistent_across_formats():
    assert masked("4111 1111 1111 1111").replace(" ", "") == masked("4111111111111111")
    assert re.sub(r"\D", "", masked("+1 (212) 555-0123")) == "1" + masked(
        "212-555-0123"
    ).replace("-", "")
    assert masked("JO@EXAMPLE.ORG").lower() == masked("jo@example.org")
    assert (
        date.fromisoformat(masked("1999-12-31"))
        == datetime.strptime(masked("31.12.1999"), "%d.%m.%Y").date()
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([*VALID_PII, *INVALID_PII, "word"]), max_size=8),
    st.sampled_from([", ", "\n", "!! "]),
)
def test_adjacent_values_are_pseudonymised_independently(values, separator):
    assert masked(separator.join(values)) == separator.join(map(masked, values))


def test_detects_pii_at_end_of_long_text():
    text = "9" * 100_000 + " a@" * 20_000 + " 192.0.2.17"
    assert pseudonymise_text(text, KEY)[1] == [("ipv4", len(text) - 10, len(text))]


def test_replaces_only_pii_in_sample_data(spark, sample_dir):
    pii_pattern = re.compile(
        r"\+1 \(\d{3}\) 555-\d{4}\b|\b\d{16}\b|[\w.]+@[\w.]+\.(?i:com)\b|\b\d+\.\d+\.\d+\.\d+\b"
    )
    results = {
        row.doc_id: row
        for row in queries.pseudonymised_documents(spark, sample_dir).collect()
    }
    n_matches = 0
    for row in read_rows(sample_dir, "documents"):
        result = results[row["doc_id"]]
        matches = [
            match
            for match in pii_pattern.finditer(row["text"])
            if not fails_luhn_check(match[0])
        ]
        assert [(span.start, span.end) for span in result.pii_spans] == [
            match.span() for match in matches
        ]
        assert all(match[0] not in result.text for match in matches)
        assert matches or result.text == row["text"]
        n_matches += len(matches)
    assert n_matches > 50


def test_configured_secret_determines_pseudonyms(spark, sample_dir):
    def run(secret):
        spark.conf.set(queries.PSEUDONYM_SECRET_SETTING, secret)
        try:
            return (
                queries.pseudonymised_documents(spark, sample_dir)
                .filter("n_replaced > 0")
                .first()
            )
        finally:
            spark.conf.unset(queries.PSEUDONYM_SECRET_SETTING)

    assert run("made up") == run("made up") != run("") == run("")


@pytest.mark.parametrize("texts", [[], [None, "", "192.0.2.17", "192.0.2.17"]])
def test_empty_input_nulls_duplicates_and_conflicting_columns(cluttered, texts):
    result_df = pseudonymise(
        cluttered([(None, text) for text in texts]).coalesce(1), KEY
    )
    expected = [(text and masked(text), int(bool(text)), "mine") for text in texts]
    assert (
        result_df.selectExpr("pseudonymised_text", "size(pii_spans)", "key").collect()
        == expected
    )


def test_rejects_short_key(documents_of):
    with pytest.raises(ValueError, match="at least 16 bytes"):
        pseudonymise(documents_of([]), b"short")
