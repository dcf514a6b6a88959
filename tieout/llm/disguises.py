"""Normalise obfuscated identifiers while tracking character offsets into the source text."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Sequence
from typing import NamedTuple

# Cyrillic and Greek letters, then dashes and dots. Each maps by position to its ASCII lookalike in the next string.
_HOMOGLYPH_CHARS = "аеіјкорсѕухАВЕІЈКМНОРСЅТХαικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ‐‑‒–—−·•。"
_ASCII_EQUIVALENTS = "aeijkopcsyxABEIJKMHOPCSTXaikvopuABEZHIKMNOPTYX------..."
_DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
_DIGITS_BY_NAME = {name: str(digit) for digit, name in enumerate(_DIGIT_NAMES)} | {
    "oh": "0"
}
# An unbracketed "at" is common in prose, so it only matches before a spelled-out domain with one of these TLDs.
_COMMON_TLDS = (
    "com",
    "org",
    "net",
    "edu",
    "gov",
    "info",
    "io",
    "co",
    "uk",
    "de",
    "fr",
    "es",
    "eu",
    "ru",
)

_NON_LATIN_PATTERN = "[^\x00-\x9f\xbf-\u024f]"
_INVISIBLE_CHAR_PATTERN = "[\xad\u200b-\u200f\u202a-\u202e\u2060-\u2064\ufeff]"
_DIGIT_NAME_PATTERN = rf"\b(?:{'|'.join(_DIGITS_BY_NAME)})\b"
_OPEN, _CLOSE = r"[\[({<] ?", r" ?[\])}>]"
_SPELLED_DOT_PATTERN = (
    rf"(?: ?{_OPEN}(?:dot|\.){_CLOSE} ?|(?<=[a-z0-9]) dot (?=[a-z0-9]))"
)
_SPELLED_DOMAIN_PATTERN = rf"[a-z0-9-]++(?:(?:\.|{_SPELLED_DOT_PATTERN})[a-z0-9-]++){{0,8}}?{_SPELLED_DOT_PATTERN}(?:{'|'.join(_COMMON_TLDS)})\b"


class Edit(NamedTuple):
    """A span of rewritten text and the source span it replaces."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    """A regex rewrite rule. ``cue`` is an RE2 prefilter: text that does not match it cannot match ``pattern``."""

    cue: str
    pattern: re.Pattern
    rewrite: Callable[[str], str]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        """Return the rewritten text and the edits that shifted character offsets."""
        edits: list[Edit] = []

        def replace(match: re.Match) -> str:
            output = self.rewrite(match[0])
            if len(output) != len(match[0]):
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(output), *match.span()))
            return output

        return self.pattern.sub(replace, text), edits


class NormalisedText:
    """Text normalised by a chain of transducers, with an offset mapping back to the source."""

    def __init__(self, source: str, transducers: Sequence[Transducer]) -> None:
        self.text = source
        self._steps: list[list[Edit]] = []
        for transducer in transducers:
            self.text, edits = transducer.apply(self.text)
            self._steps.append(edits)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the normalised text to its span in the source."""
        for edits in reversed(self._steps):
            start = _to_source_span(start, edits)[0]
            end = _to_source_span(end - 1, edits)[1]
        return start, end


def _to_source_span(position: int, edits: list[Edit]) -> tuple[int, int]:
    if not (
        num_preceding := bisect_right(edits, position, key=lambda edit: edit.start)
    ):
        return position, position + 1
    edit = edits[num_preceding - 1]
    if position < edit.end:
        return edit.source_start, edit.source_end
    source_position = position - edit.end + edit.source_end
    return source_position, source_position + 1


def _build_homoglyph_map() -> dict[int, str]:
    """Map homoglyphs, digits of all scripts, and fullwidth, circled or mathematical variants to ASCII."""
    table = dict(zip(map(ord, _HOMOGLYPH_CHARS), _ASCII_EQUIVALENTS, strict=True))
    for character in map(chr, range(0xA0, 0x20000)):
        normalised = (
            str(int(character))
            if character.isdecimal()
            else unicodedata.normalize("NFKC", character)
        )
        if len(normalised) == 1 and normalised.isascii():
            table[ord(character)] = normalised
    return table


def standard_transducers() -> list[Transducer]:
    """Return the rules for invisible characters, homoglyphs, spelled-out digits and signs, then "at" and "dot".

    Order matters: each rule depends on the output of the previous ones.
    """
    homoglyphs = _build_homoglyph_map()

    def make_rule(
        prefilter: str, pattern: str, replacement: Callable[[str], str] | str
    ) -> Transducer:
        rewrite_fn = replacement if callable(replacement) else lambda _: replacement
        return Transducer(
            prefilter, re.compile(pattern, re.ASCII | re.IGNORECASE), rewrite_fn
        )

    return [
        make_rule(_INVISIBLE_CHAR_PATTERN, f"{_INVISIBLE_CHAR_PATTERN}+", ""),
        make_rule(
            _NON_LATIN_PATTERN,
            f"{_NON_LATIN_PATTERN}.*",
            lambda rest_of_line: rest_of_line.translate(homoglyphs),
        ),
        make_rule(
            f"(?i:{_DIGIT_NAME_PATTERN})",
            f"{_DIGIT_NAME_PATTERN}(?:[ -](?={_DIGIT_NAME_PATTERN}))?",
            lambda name: _DIGITS_BY_NAME[name.rstrip(" -").lower()],
        ),
        make_rule(r"(?i:\bplus ?[0-9])", r"\bplus ?(?=[0-9])", "+"),
        make_rule("(?i: dash [0-9])", "(?<=[0-9]) dash (?=[0-9])", "-"),
        make_rule(
            rf"(?i:{_OPEN}at{_CLOSE})| @ ",
            rf" ?{_OPEN}at{_CLOSE} ?| @ |(?<=[a-z0-9]) at (?={_SPELLED_DOMAIN_PATTERN})",
            "@",
        ),
        make_rule(rf"(?i:{_OPEN}(?:dot|\.){_CLOSE}| dot )", _SPELLED_DOT_PATTERN, "."),
    ]
