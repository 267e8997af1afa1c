"""Test PII detection and redaction. All addresses and numbers are synthetic."""

import re
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skylag.llm.__main__ import main
from skylag.llm.pii import detect_pii, redact_pii, find_pii_spans
from skylag.llm.queries import personal_data
from tests.llm.samples import EDGE_CASE_ROWS, counted, documents, read_rows

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return (
        sum(
            doubled[d] if i % 2 else d
            for i, d in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def found(text):
    return [(span.kind, text[span.start : span.end]) for span in find_pii_spans(text)]


FRAGMENTS = [*"@..-+_ \n(aé😀٣01", "b.c", "x@", "255.", "256", "1.2.3", "4242"]
FRAGMENTS += [CARD_NUMBER, "+49 30", "123456"]


@settings(max_examples=3000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=25).map("".join))
def test_high_confidence_pii_types_match_reference_regexes(text):
    assert [
        span[:3] for span in find_pii_spans(text) if span.kind in REFERENCE_RULES
    ] == reference_spans(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("a@b.c_x@d.e", [("email", "a@b.c"), ("email", "_x@d.e")]),
        ("@b.c@d.e", [("email", "b.c@d.e")]),
        ("10.0.0.256 and 10.0.0.255", [("ip", "10.0.0.255")]),
        (f"{CARD_NUMBER} but not 4111 1111 1111 1112", [("card", CARD_NUMBER)]),
        (
            f"{CARD_NUMBER} 10.1.2.3",
            [("ip", "10.1.2.3"), ("embedded_card", CARD_NUMBER)],
        ),
        ("GB82 WEST 1234 5698 7654 32", [("iban", "GB82 WEST 1234 5698 7654 32")]),
        ("BE68 5390 0754 7034 EUR", [("iban", "BE68 5390 0754 7034")]),
        ("GB83 WEST 1234 5698 7654 32", []),
        ("123-45-6789 and 666-45-6789", [("ssn", "123-45-6789")]),
        ("(212) 555-0100", [("national_phone", "(212) 555-0100")]),
        ("+1 (212) 555-0100", [("phone", "+1 (212) 555-0100")]),
    ],
)
def test_validators_accept_valid_and_reject_invalid_matches(text, expected):
    assert found(text) == expected


def test_context_keywords_adjust_confidence_score():
    scores = [
        find_pii_spans(f"{word} {CARD_NUMBER}")[0].score
        for word in ("Invoice", "see", "VISA")
    ]
    assert scores == [0.6, 0.8, 1.0]
    assert find_pii_spans("visa" + " " * 50 + CARD_NUMBER)[0].score == 0.8
    assert (
        found("123456780")
        == found("routing 123456781")
        == found("order 123-45-6789")
        == []
    )
    assert found("routing 123456780") == [("routing_number", "123456780")]
    assert found("version 1.2.3.4") == [("ip", "1.2.3.4")]


@pytest.mark.parametrize("unit", ["a", "9", "a@", "9 ", "+1", "AB12"])
def test_detects_pii_after_long_repetitive_prefix(unit):
    assert found(unit * 200_000 + "\nme@example.com") == [("email", "me@example.com")]


def test_redaction_replaces_only_pii_spans(spark, no_documents):
    pii_row = (20, f"😀 me@10.0.0.1, {CARD_NUMBER}.")
    docs_df = documents(spark, [*EDGE_CASE_ROWS, pii_row])
    redacted_df = redact_pii(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert counted(redacted_df, "doc_id", "text") == Counter(
        [*EDGE_CASE_ROWS, (20, "😀 [EMAIL], [CARD].")]
    )
    span_counts = Counter(
        (row.doc_id, len(row.spans)) for row in detect_pii(docs_df).collect()
    )
    assert span_counts == Counter(
        [*((doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS), (20, 3)]
    )
    assert detect_pii(no_documents).isEmpty()
    assert redact_pii(no_documents).isEmpty()


def test_sample_corpus_digests_match_reference(spark, sample_dir):
    results = {row.doc_id: row for row in personal_data(spark, sample_dir).collect()}
    for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text"):
        spans, row = reference_spans(text), results[doc_id]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        )
        assert row.base_sha256 == sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)


def test_cli_runs_query_and_writes_output(spark, tmp_path):
    documents(spark, [(1, CARD_NUMBER)]).write.parquet(f"{tmp_path}/documents.parquet")
    main(["personal_data", "--data", str(tmp_path), "--output", f"{tmp_path}/found"])
    assert spark.read.parquet(f"{tmp_path}/found").first().spans == "card:0:19"
