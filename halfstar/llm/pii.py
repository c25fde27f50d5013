"""Detect and redact PII using regex patterns, validators and scores adjusted by context words."""

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.texts import map_text_blocks

SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)
Span = tuple[str, int, int, float]

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3
# Context words that suggest a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order serial sku tracking version".split()
)


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(digits: Sequence[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def is_card(value: str) -> bool:
    digits = extract_digits(value)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def is_iban(value: str) -> bool:
    """Validate an IBAN with the ISO 13616 mod-97 checksum."""
    compact = value.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def is_routing_number(value: str) -> bool:
    """Validate a US bank routing number with the 3-7-1 weighted checksum."""
    return (
        sum(
            digit * weight
            for digit, weight in zip(extract_digits(value), (3, 7, 1) * 3)
        )
        % 10
        == 0
    )


def is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, regex.split("[ -]", value))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def is_phone(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15


@dataclass(frozen=True)
class Recognizer:
    """Detects one kind of PII.

    ``trigger`` is a cheap RE2 prefilter that must match every text that ``pattern`` matches.
    ``cues`` are context words that boost ``score``. A ``base`` kind is reported regardless of score.
    """

    kind: str
    pattern: str
    trigger: str
    validator: Callable[[str], bool]
    score: float
    cues: str
    base: bool = False

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the leftmost non-overlapping matches that pass validation, with their scores."""
        for match in regex.finditer(self.pattern, text):
            if self.validator(match[0]):
                yield self.kind, *match.span(), self._score_at(text, *match.span())

    def _score_at(self, text: str, start: int, end: int) -> float:
        context = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
        words = set(regex.findall(r"\p{L}+", context.lower()))
        context_signal = bool(words.intersection(self.cues.split())) - bool(
            words & NEGATIVE_CONTEXT_WORDS
        )
        return round(
            min(1.0, max(0.0, self.score + CONTEXT_WEIGHT * context_signal)), 6
        )


CARD_CONTEXT_WORDS = "amex card carte credit debit karte mastercard tarjeta visa"
PHONE_CONTEXT_WORDS = (
    "call cell fax mobile phone tel telefon telephone teléfono téléphone"
)
ADDRESS_CONTEXT_WORDS = "address client host ip ipv login server"

# The (?:\G|(?<!...)) guard does not affect the matches. It stops the search from restarting at
# every character of a long run that has already failed to match, which would take quadratic time.
RECOGNIZERS = (
    Recognizer(
        kind="email",
        pattern=(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
        ),
        trigger="@",
        validator=bool,
        score=0.85,
        cues="contact correo courriel email mail",
        base=True,
    ),
    Recognizer(
        kind="ip",
        pattern=r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
        trigger=r"\.[0-9]+\.[0-9]+\.[0-9]",
        validator=is_ipv4,
        score=0.6,
        cues=ADDRESS_CONTEXT_WORDS,
        base=True,
    ),
    Recognizer(
        kind="card",
        pattern=r"[0-9](?:[ -]?[0-9]++)+",
        trigger=r"[0-9]([ -]?[0-9]){12}",
        validator=is_card,
        score=0.7,
        cues=CARD_CONTEXT_WORDS,
        base=True,
    ),
    Recognizer(
        kind="phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        trigger=r"\+[0-9]",
        validator=is_phone,
        score=0.6,
        cues=PHONE_CONTEXT_WORDS,
        base=True,
    ),
    Recognizer(
        kind="iban",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        trigger="[A-Z]{2}[0-9]{2}",
        validator=is_iban,
        score=0.85,
        cues="account bank compte cuenta iban konto",
    ),
    # Catches primary account numbers (PANs) that the "card" pattern merges with an adjacent number.
    Recognizer(
        kind="pan",
        pattern=r"(?<![\w.-])(?:[0-9]{15,16}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})\b",
        trigger=r"[0-9]([ -]?[0-9]){14}",
        validator=is_card,
        score=0.6,
        cues=CARD_CONTEXT_WORDS,
    ),
    # North American phone numbers in national format.
    Recognizer(
        kind="tel",
        pattern=r"(?:\([0-9]{3}\) ?|\b[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}\b",
        trigger="[0-9]{3}[.-][0-9]{4}",
        validator=is_phone,
        score=0.5,
        cues=PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="ssn",
        pattern=r"\b[0-9]{3}([ -])[0-9]{2}\1[0-9]{4}\b",
        trigger="[0-9]{2}[ -][0-9]{4}",
        validator=is_social_security_number,
        score=0.4,
        cues="security social ssn taxpayer",
    ),
    Recognizer(
        kind="routing",
        pattern=r"\b[0-9]{9}\b",
        trigger="[0-9]{9}",
        validator=is_routing_number,
        score=0.3,
        cues="aba bank routing",
    ),
    Recognizer(
        kind="ipv6",
        pattern=r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        trigger="[0-9A-Fa-f]{4}:[0-9A-Fa-f]*:",
        validator=is_ipv6,
        score=0.6,
        cues=ADDRESS_CONTEXT_WORDS,
    ),
)
BASE_KINDS = tuple(recognizer.kind for recognizer in RECOGNIZERS if recognizer.base)


def with_pii_spans(
    docs: DataFrame,
    text: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``pii`` column with the ``kind``, ``start``, ``end`` and ``score`` of each PII span.

    Spans follow the order of ``recognizers``, then start position. Positions are in code points and
    ``end`` is exclusive. Spans of base kinds are always kept and may overlap. Any other span is kept
    if it scores at least ``min_score`` and is not fully covered by earlier spans. Null and empty
    texts have no spans. Runtime is linear in the text length.
    """

    def detect_pii(texts: pa.Array) -> pa.Array:
        return pa.array(find_spans(texts, recognizers, min_score), SPANS_TYPE)

    return docs.withColumn("pii", map_text_blocks(detect_pii, SPANS_TYPE, text))


def redact_pii(
    docs: DataFrame,
    text: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace the spans found by :func:`with_pii_spans` with placeholders such as ``<EMAIL>``.

    Overlapping spans are merged into one placeholder, named after the first span. Texts without
    PII, null texts and all other columns are unchanged.
    """
    redacted = map_text_blocks(
        partial(_redact_block, recognizers, min_score), pa.string(), text
    )
    return docs.withColumn(text, F.coalesce(redacted, text))


def find_spans(
    texts: pa.Array,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> list[list[Span]]:
    """Return the PII spans for each text in a block."""
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    coverage_by_row: dict[int, bytearray] = {}
    for recognizer in recognizers:
        passes_prefilter = pc.match_substring_regex(texts, recognizer.trigger)
        for row in pc.indices_nonzero(passes_prefilter).to_pylist():
            text = texts[row].as_py()
            coverage_mask = coverage_by_row.setdefault(row, bytearray(len(text)))
            for kind, start, end, score in recognizer.spans(text):
                if recognizer.base or (
                    score >= min_score and 0 in coverage_mask[start:end]
                ):
                    spans_by_row[row].append((kind, start, end, score))
                    coverage_mask[start:end] = b"\1" * (end - start)
    return spans_by_row


def _redact_block(
    recognizers: Sequence[Recognizer], min_score: float, texts: pa.Array
) -> pa.Array:
    """Redact a block of texts, returning null for unchanged ones to avoid sending them to the JVM."""
    spans_by_row = find_spans(texts, recognizers, min_score)
    redacted = [
        _redact(text.as_py(), spans) if spans else None
        for text, spans in zip(texts, spans_by_row)
    ]
    return pa.array(redacted, pa.string())


def _redact(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
