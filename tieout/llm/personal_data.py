"""Detect and redact PII: e-mail addresses, IP addresses, card numbers and phone numbers, plain or obfuscated.

Detection runs on the raw text and again after normalisation has removed any obfuscation. Matches from the second pass
are mapped back to source offsets, so every span refers to the original text.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce
from pyspark.sql.pandas.types import from_arrow_type

from tieout.llm.corpus import sanitize_text
from tieout.llm.disguises import NormalisedText, Transducer, standard_transducers

PII_KINDS = ("email", "ip", "card", "phone")

# Lookbehinds and possessive quantifiers keep matching linear on long runs of letters or digits.
_LOCAL_PART = "[A-Za-z0-9._%+-]"
_EMAIL_RE = re.compile(rf"{_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NEXT_EMAIL_RE = re.compile(f"(?<!{_LOCAL_PART}){_EMAIL_RE.pattern}")
_IP_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_RE = re.compile("[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "disguised": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    """A PII match in a text. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    disguised: bool = False


def find_personal_data(
    docs: DataFrame, transducers: Sequence[Transducer] | None = None
) -> DataFrame:
    """Add ``spans``, an array of ``Span`` sorted by kind (in ``PII_KINDS`` order) and offset. Requires no shuffle.

    A card number has 13 to 19 digits and a valid check digit, a phone number has a plus sign and 9 to 15 digits, and an
    IP address has four octets up to 255. Spans of different kinds may overlap. A null or empty text has no spans. Every
    row is processed independently and returned, regardless of its other columns; an existing ``spans`` is replaced.
    """
    chain = standard_transducers() if transducers is None else transducers

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(list(_iter_spans_per_text(texts, chain)), _SPANS_TYPE)

    return docs.withColumn("spans", detect_spans(sanitize_text()))


def redact_personal_data(
    docs: DataFrame, transducers: Sequence[Transducer] | None = None
) -> DataFrame:
    """Replace each span in ``text`` with a placeholder such as ``<EMAIL>``.

    Overlapping spans share one placeholder. A null text stays null.
    """
    chain = standard_transducers() if transducers is None else transducers

    @arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        text_spans = zip(texts, _iter_spans_per_text(texts, chain))
        return pa.array(
            [
                _redact(text.as_py(), spans) if spans else None
                for text, spans in text_spans
            ],
            pa.string(),
        )

    return docs.withColumn("text", coalesce(redact_texts(sanitize_text()), "text"))


def find_plain_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass that kind's validation."""
    matches = {
        "email": _find_emails(text) if "@" in text else (),
        "ip": (
            match
            for match in _IP_RE.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ),
        "card": (
            match
            for match in _CARD_RE.finditer(text)
            if _is_valid_card_number(_extract_digits(match[0]))
        ),
        "phone": (
            match
            for match in _PHONE_RE.finditer(text)
            if 9 <= len(_extract_digits(match[0])) <= 15
        ),
    }
    return [Span(kind, *match.span()) for kind in PII_KINDS for match in matches[kind]]


def find_all_spans(text: str, transducers: Sequence[Transducer]) -> list[Span]:
    """Return the plain spans, plus spans from the normalised text not covered by a plain span of the same kind."""
    plain = find_plain_spans(text)
    normalised = NormalisedText(text, transducers)
    if normalised.text == text:
        return plain

    def is_covered(span: Span) -> bool:
        index = bisect_right(
            plain, _span_sort_key(span)[:2], key=lambda other: _span_sort_key(other)[:2]
        )
        return (
            index > 0
            and plain[index - 1].kind == span.kind
            and plain[index - 1].end >= span.end
        )

    matches = find_plain_spans(normalised.text)
    obfuscated = (
        Span(span.kind, *normalised.source_span(span.start, span.end), disguised=True)
        for span in matches
    )
    return sorted(
        [*plain, *(span for span in obfuscated if not is_covered(span))],
        key=_span_sort_key,
    )


def _iter_spans_per_text(
    texts: pa.Array, transducers: Sequence[Transducer]
) -> Iterator[list[Span]]:
    """Yield each text's spans. Two vectorised prefilters let most texts skip detection and nearly all normalisation."""
    cue_mask = pc.match_substring_regex(
        texts, "|".join(transducer.cue for transducer in transducers)
    ).to_pylist()
    digit_or_at_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    for row, (has_cue, has_digit_or_at) in enumerate(zip(cue_mask, digit_or_at_mask)):
        if has_cue:
            yield find_all_spans(texts[row].as_py(), transducers)
        else:
            yield find_plain_spans(texts[row].as_py()) if has_digit_or_at else []


def _span_sort_key(span: Span) -> tuple[int, int, int]:
    return PII_KINDS.index(span.kind), span.start, span.end


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield e-mail matches that begin at the start of a run of local-part characters or right after the last match."""
    position = 0
    while match := _EMAIL_RE.match(text, position) or _NEXT_EMAIL_RE.search(
        text, position
    ):
        yield match
        position = match.end()


def _is_octet(part: str) -> bool:
    significant = part.lstrip("0") or "0"
    return len(significant) <= 3 and int(significant) <= 255


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_valid_card_number(digits: str) -> bool:
    """Validate the length and Luhn checksum of a card number."""
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        13 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted) % 10 == 0
    )


def _redact(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= position:
            parts += [text[position : span.start], f"<{span.kind.upper()}>"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])
