"""PII detection and redaction using regex matching, checksum validation and context scoring."""

import re
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.llm.corpus import sanitized_text
from skylag.llm.tasks import make_text_udf

MIN_SCORE = 0.5

_CONTEXT_CHARACTERS = 40
_SUPPORT, _DOUBT = 0.3, 0.2
# Context words that suggest a number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order release serial sku tracking version".split()
)
_WORD = re.compile(r"[^\W\d_]+")
_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IBAN = re.compile(
    r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
)


class Span(NamedTuple):
    """A detected PII span. Offsets are zero-based code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """The candidate matcher, validator, base score and context words for one PII type."""

    kind: str
    propose: Callable[[str], Iterable[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    supporting_words: str
    only_if_new: bool = False
    """Whether to skip candidates that are fully covered by previously detected spans."""

    def score_in_context(self, text: str, start: int, end: int) -> float:
        """Return the base score adjusted for nearby positive and negative context words."""
        prefix = text[max(0, start - _CONTEXT_CHARACTERS) : start]
        context_words = set(
            _WORD.findall(f"{prefix} {text[end : end + _CONTEXT_CHARACTERS]}".lower())
        )
        has_positive = not context_words.isdisjoint(self.supporting_words.split())
        has_negative = not context_words.isdisjoint(_NEGATIVE_CONTEXT_WORDS)
        return round(
            min(1.0, self.score + _SUPPORT * has_positive - _DOUBT * has_negative), 2
        )


def make_regex_matcher(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    """Return a function that yields the spans of a regex's leftmost non-overlapping matches."""
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


def _find_email_candidates(text: str) -> Iterator[tuple[int, int]]:
    """Match the domain, then scan back for the local part, to stay linear-time on long words."""
    scan_start = 0
    for domain in _DOMAIN.finditer(text):
        start = scan_start + len(
            text[scan_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        scan_start = domain.start()
        if start < domain.start():
            scan_start = domain.end()
            yield start, domain.end()


def _find_iban_candidates(text: str) -> Iterator[tuple[int, int]]:
    """Yield each match and its prefixes, since trailing groups may belong to the following text."""
    for match in _IBAN.finditer(text):
        start, end = match.span()
        while end > start:
            yield start, end
            end = text.rfind(" ", start, end)


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in string.digits]


def _is_card(value: str) -> bool:
    """Return whether the value has 13 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(value)[::-1]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_iban(value: str) -> bool:
    """Return whether the value has 15 to 34 non-space characters and passes the mod-97 check."""
    compact = value.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _is_routing_number(value: str) -> bool:
    return (
        sum(
            digit * weight
            for digit, weight in zip(_extract_digits(value), [3, 7, 1] * 3)
        )
        % 10
        == 0
    )


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


_CARD_CONTEXT_WORDS = "amex card carte credit debit karte mastercard tarjeta visa"
_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile phone tel telefon teléfono téléphone telephone"
)

# PII types identifiable by format alone: context never lowers them below ``MIN_SCORE``. Lookbehinds
# come after a pattern's first character so that the regex engine can skip ahead to that character.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        _find_email_candidates,
        bool,
        0.9,
        "contact correo courriel email mail write",
    ),
    Recognizer(
        "ip",
        make_regex_matcher(r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}"),
        _is_ip,
        0.7,
        "address client host ip login server",
    ),
    Recognizer(
        "card",
        make_regex_matcher(r"[0-9](?:[ -]?[0-9])++"),
        _is_card,
        0.8,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        make_regex_matcher(r"\+[0-9][ ().0-9-]+[0-9]"),
        _is_phone,
        0.7,
        _PHONE_CONTEXT_WORDS,
    ),
)
# Additional PII types. Those with a base score below ``MIN_SCORE`` need a positive context word.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        "iban",
        _find_iban_candidates,
        _is_iban,
        0.8,
        "account bank iban konto transfer",
        True,
    ),
    Recognizer(
        "embedded_card",
        make_regex_matcher(
            r"[3-6](?<!\w.)[0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}\b"
        ),
        _is_card,
        0.6,
        _CARD_CONTEXT_WORDS,
        True,
    ),
    Recognizer(
        "ssn",
        make_regex_matcher(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _is_social_security_number,
        0.5,
        "security social ssn taxpayer",
        True,
    ),
    Recognizer(
        "national_phone",
        make_regex_matcher(
            r"[(2-9](?<![\w-].)(?:(?<=\()[0-9]{3}\) ?|[0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}\b"
        ),
        _is_phone,
        0.5,
        _PHONE_CONTEXT_WORDS,
        True,
    ),
    Recognizer(
        "routing_number",
        make_regex_matcher(r"[0-3](?<!\w.)[0-9]{8}\b"),
        _is_routing_number,
        0.3,
        "aba bank routing wire",
        True,
    ),
)
RECOGNIZERS = HIGH_CONFIDENCE_RECOGNIZERS + EXTENDED_RECOGNIZERS


def detect_pii(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` for each row, with spans ordered by recognizer and start.

    Each span is a struct with the fields of ``Span``. Spans of different types may overlap. A null
    or empty text yields an empty list. No shuffle is required.
    """
    find_spans_udf = make_text_udf(
        documents.sparkSession,
        lambda texts: [
            find_pii_spans(text, recognizers, min_score) for text in texts.to_pylist()
        ],
        "array<struct<kind: string, start: int, end: int, score: double>>",
    )
    return documents.select("doc_id", find_spans_udf(sanitized_text()).alias("spans"))


def redact_pii(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its type, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Texts without PII, including
    nulls, are unchanged. All rows and columns are preserved.
    """

    def redact(text: str) -> str | None:
        parts, cursor = [], 0
        for span in sorted(
            find_pii_spans(text, recognizers, min_score), key=lambda span: span.start
        ):
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
            cursor = max(cursor, span.end)
        return "".join([*parts, text[cursor:]]) if parts else None

    redact_udf = make_text_udf(
        documents.sparkSession,
        lambda texts: list(map(redact, texts.to_pylist())),
        "string",
    )
    return documents.withColumn(
        "text", F.coalesce(redact_udf(sanitized_text()), "text")
    )


def find_pii_spans(
    text: str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> list[Span]:
    """Return the validated spans in ``text`` with a context score of at least ``min_score``."""
    spans, covered = [], bytearray(len(text))
    for recognizer in recognizers:
        for start, end in recognizer.propose(text):
            if recognizer.only_if_new and all(covered[start:end]):
                continue
            if recognizer.confirm(text[start:end]):
                score = recognizer.score_in_context(text, start, end)
                if score >= min_score:
                    spans.append(Span(recognizer.kind, start, end, score))
                    covered[start:end] = b"\1" * (end - start)
    return spans
