"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadbay.llm import find_personal_data, redact_personal_data
from loadbay.llm.personal_data import find_spans, passes_luhn
from tests.llm.support import collect_by_id, documents, with_conflicting_columns


def extract_digits(text):
    return re.sub("[^0-9]", "", text)


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 13 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}
FRAGMENTS = [
    *"a@.-+_ ()1é🙂",
    "0255",
    "256",
    "1.2.",
    "b@c.d",
    "4111 1111 1111 1111",
    "+49 30 1234",
    " order ",
]


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4, max_size=25).map("".join))
def test_basic_pii_types_match_reference_rules_in_any_context(text):
    assert [
        span[:3] for span in find_spans(text) if span.kind in REFERENCE_RULES
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    ("text", "found"),
    [
        (
            "4111-1111-1111-1111 or 4111-1111-1111-1112",
            [("card", "4111-1111-1111-1111")],
        ),
        ("378282246310005 or 378282246310050", [("card", "378282246310005")]),
        (
            "GB82 WEST 1234 5698 7654 32 or GB83WEST12345698765432",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("10.0.0.255, 10.0.0.256, 999.1.2.3.4", [("ip", "10.0.0.255")]),
        ("2001:db8::8a2e:7334 at 12:30:45", [("ipv6", "2001:db8::8a2e:7334")]),
        ("SSN 123-45-6789, SSN 666-45-6789", [("ssn", "123-45-6789")]),
        ("part 123-45-6789 of batch 202-555-0100", []),
        ("Call (202) 555-0100", [("local_phone", "(202) 555-0100")]),
        ("Call +1 (202) 555-0100", [("phone", "+1 (202) 555-0100")]),
        (
            'api_key = "a1b2c3d4e5f6a7b8c9d0e1f2a3"',
            [("credential", "a1b2c3d4e5f6a7b8c9d0e1f2a3")],
        ),
        ("key commit a1b2c3d4e5f6a7b8c9d0e1f2a3", []),
    ],
)
def test_validators_and_context_filter_false_positives(text, found):
    assert [
        (span.kind, text[span.start : span.end]) for span in find_spans(text)
    ] == found


def test_nearby_context_words_adjust_score():
    prefixes = ["Visa", "", "Visa" + " and so on" * 9, "Invoice"]

    assert [
        find_spans(f"{prefix}: 4111111111111111")[0].score for prefix in prefixes
    ] == [1.0, 0.75, 0.75, 0.6]


@pytest.mark.parametrize(
    "piece", ["a", "1", "1 ", "a.", "+1(", "a@", "1:", "0" * 5000 + "."], ids=range(8)
)
def test_long_adversarial_text_is_fully_scanned(piece):
    text = piece * (200_000 // len(piece)) + "; me@example.org"

    assert find_spans(text)[0][:3] == ("email", len(text) - 14, len(text))


def test_preserves_rows_and_adds_spans_with_code_point_offsets(spark):
    df = with_conflicting_columns(
        documents(spark, [(None, "🙂 a@b.c", None), (1, None), (1, None), (2, "")])
    )

    result_df = find_personal_data(df.withColumn("personal_data", F.lit(0)))

    assert result_df.drop("personal_data").collect() == df.collect()
    assert [[tuple(span) for span in row[-1]] for row in result_df.collect()] == [
        [("email", 2, 7, 0.9)],
        [],
        [],
        [],
    ]
    assert find_personal_data(documents(spark, [])).collect() == []


def test_overlapping_spans_are_redacted_once(spark):
    df = documents(spark, ["to 1.2.3.4@b.c or 1.2.3.4.", None, "clean", "room 101"])

    redacted = collect_by_id(redact_personal_data(df).select("doc_id", "text"))

    assert redacted == {
        0: ("to [EMAIL] or [IP].",),
        1: (None,),
        2: ("clean",),
        3: ("room 101",),
    }
