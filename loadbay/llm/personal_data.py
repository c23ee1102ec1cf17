"""Detect personal data (PII) in text using regex matching, validation and context-based scoring."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.common.columns import document_text
from loadbay.llm.common.tasks import map_values

MIN_SCORE = 0.5
# Size of the context window before and after a span, in characters.
_CONTEXT_BEFORE, _CONTEXT_AFTER = 40, 20
_SUPPORT, _DOUBT = 0.3, 0.15
# Context words that suggest a number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build checksum commit hash invoice isbn order release serial sku tracking version".split()
)
# Every kind of personal data below contains at least one of these characters.
_PREFILTER_PATTERN = "[0-9@]"

_SPANS_DDL = "array<struct<kind: string, start: long, end: long, score: double>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)


class Span(NamedTuple):
    """A detected span. ``start`` and ``end`` are zero-based code point offsets, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recogniser:
    """A detector for one kind of personal data.

    Matches are leftmost and non-overlapping. A match that fails validation is not retried with a shorter span.
    """

    kind: str
    pattern: str
    confirms: Callable[[str], bool]
    score: float
    supporting_words: str

    def find(self, text: str) -> Iterator[Span]:
        for match in regex.finditer(self.pattern, text):
            if self.confirms(match[0]):
                start, end = match.span()
                context = f"{text[max(start - _CONTEXT_BEFORE, 0) : start]} {text[end : end + _CONTEXT_AFTER]}"
                context_words = set(re.findall(r"[^\W\d_]+", context.lower()))
                boost = (
                    _SUPPORT
                    if context_words.intersection(self.supporting_words.split())
                    else 0
                )
                penalty = _DOUBT if context_words & _NEGATIVE_CONTEXT_WORDS else 0
                yield Span(
                    self.kind,
                    start,
                    end,
                    round(min(self.score + boost - penalty, 1.0), 2),
                )


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Check that the digit sum is a multiple of 10 after doubling every second digit from the right."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def passes_mod_97(iban: str) -> bool:
    """Check that an IBAN equals 1 mod 97 after moving its first four characters to the end and mapping A-Z to 10-35."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    return 13 <= len(digits := _digits(text)) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 9 <= len(_digits(text)) <= 15


def _is_iban(text: str) -> bool:
    return 15 <= len(iban := text.replace(" ", "")) <= 34 and passes_mod_97(iban)


def _is_ipv6(text: str) -> bool:
    try:
        return bool(_digits(text)) and not ipaddress.IPv6Address(text).is_reserved
    except ValueError:
        return False


def _is_social_security_number(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _looks_random(text: str) -> bool:
    return len(set(text)) >= 10 and 2 <= len(_digits(text)) <= len(text) - 2


# The first four recognisers reach MIN_SCORE in any context; the last three need a supporting context word.
# The lookbehinds in the first two patterns do not affect the matches. They prevent a failed match from being
# retried at every subsequent character of a long word.
RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
        0.9,
        "contact email mail mailto write",
    ),
    Recogniser(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip,
        0.7,
        "address client host ip login server",
    ),
    Recogniser(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card,
        0.75,
        "amex card credit debit mastercard payment visa",
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone,
        0.7,
        "call cell fax mobile phone tel telephone",
    ),
    Recogniser(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        _is_iban,
        0.8,
        "account bank iban konto transfer",
    ),
    Recogniser(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        _is_ipv6,
        0.6,
        "address client host ip ipv login server",
    ),
    Recogniser(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_social_security_number,
        0.4,
        "security social ssn",
    ),
    Recogniser(
        "local_phone",
        r"(?<![\w+-]|\+[0-9]{1,3}[ .])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        bool,
        0.35,
        "call cell fax mobile phone tel telephone",
    ),
    Recogniser(
        "credential",
        r"(?<![\w+/-])[A-Za-z0-9_+/-]{24,}+={0,2}",
        _looks_random,
        0.3,
        "apikey bearer credential key password secret token",
    ),
)


def find_spans(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    """Return the spans in a text, in ``RECOGNISERS`` order and then by start offset. Different kinds may overlap."""
    return [
        span
        for recogniser in RECOGNISERS
        for span in recogniser.find(text)
        if span.score >= min_score
    ]


def redact(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with a ``[KIND]`` placeholder. Overlapping spans merge into the first span's placeholder."""
    segments, offset = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= offset:
            segments += [text[offset : span.start], f"[{span.kind.upper()}]"]
        offset = max(offset, span.end)
    return "".join(segments) + text[offset:]


def find_personal_data(documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add a ``personal_data`` column with the ``kind``, ``start``, ``end`` and ``score`` of each span in ``text``.

    Each row is scanned independently and in full, in linear time and without a shuffle. Null or empty text has no
    spans. An existing ``personal_data`` column is overwritten; all other columns pass through unchanged.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        flagged_texts = zip(
            texts,
            pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist(),
            strict=True,
        )
        return pa.array(
            [
                find_spans(text.as_py(), min_score) if is_candidate else []
                for text, is_candidate in flagged_texts
            ],
            _SPANS_ARROW_TYPE,
        )

    return documents.withColumn(
        "personal_data",
        map_values(documents.sparkSession, document_text(), detect_batch, _SPANS_DDL),
    )


def redact_personal_data(
    documents: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Redact the spans that :func:`find_personal_data` detects in ``text``. Null text stays null."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        is_candidate = pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        redacted_texts = [
            redact(text, find_spans(text, min_score))
            for text in texts.filter(is_candidate).to_pylist()
        ]
        return pc.replace_with_mask(
            texts, is_candidate, pa.array(redacted_texts, texts.type)
        )

    redacted_col = map_values(
        documents.sparkSession, document_text(), redact_batch, "string"
    )
    return documents.withColumn("text", F.when(F.col("text").isNotNull(), redacted_col))
