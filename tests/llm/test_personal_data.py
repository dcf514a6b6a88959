"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.texts import EDGE_CASE_TEXTS, make_docs_df, make_docs_df_with_ids
from tieout.llm.disguises import standard_transducers
from tieout.llm.personal_data import (
    find_all_spans,
    find_personal_data,
    find_plain_spans,
    redact_personal_data,
)

OBFUSCATED_PII = [
    ("email", "ann [at] example [dot] org"),
    ("email", "ann(AT)example.org"),
    ("email", "ann dot lee at mail dot example dot com"),
    ("email", "ann @ example[.]org"),
    ("email", "аnn＠exаmple.org"),
    ("email", "a\u200bnn\u200b@\u200bexample.org"),
    ("ip", "one nine two dot zero dot two dot one"),
    ("ip", "192[.]0[.]2[.]1"),
    ("card", "４１１１ １１１１ １１１１ １１１１"),
    ("card", "𝟒111 one one one one 1111 111١"),
    ("phone", "plus one two zero two five five five oh one four three"),
    ("phone", "+1 202 dash 555 dash 0143"),
]
FRAGMENTS = [
    *"a_@.+- (é0",
    "a@b.c",
    "1.2",
    "256",
    "0007.",
    "4111111111111111",
    "+1 202",
]
CLEAN_TEXTS = [
    "look at the dot on the map, or at example.com",
    "one or two of the nine, plus three at most",
    "Всё хорошо — version 1.2.3 • 4111 1111 1111 1112",
]


def reference_regex_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(digits):
        return (
            sum(digits[::-2])
            + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        ) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            "[0-9]([ -]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span(), False)
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_plain_spans_match_reference_regexes(text):
    assert find_plain_spans(text) == reference_regex_spans(text)


def test_obfuscated_pii_spans_map_to_original_offsets(spark):
    prefixes = ["", "😀 Two\u200b\u200b or three; "]
    cases = [
        (kind, prefix, identifier)
        for kind, identifier in OBFUSCATED_PII
        for prefix in prefixes
    ]
    texts = [f"{prefix}{identifier}; more" for _, prefix, identifier in cases]
    rows = (
        find_personal_data(make_docs_df(spark, texts + CLEAN_TEXTS + EDGE_CASE_TEXTS))
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        [(kind, len(prefix), len(prefix + identifier), True)]
        for kind, prefix, identifier in cases
    ]
    assert [row.spans for row in rows] == expected + [[]] * len(
        CLEAN_TEXTS + EDGE_CASE_TEXTS
    )


def test_plain_spans_are_kept_when_deobfuscation_extends_or_invalidates_them():
    transducers = standard_transducers()
    assert find_all_spans("ann[dot]lee@example.org", transducers) == [
        ("email", 0, 23, True),
        ("email", 8, 23, False),
    ]
    assert find_all_spans("4111111111111111 two", transducers) == [
        ("card", 0, 16, False)
    ]


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "a@", "+1 ", "one ", "a at ", "a dot "]
)
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    text = unit * 100_000 + "; ann@example.org"
    assert ("email", len(text) - 15, len(text), False) in find_all_spans(
        text, standard_transducers()
    )


def test_redaction_preserves_duplicates_nulls_and_other_columns(spark):
    text = "Ask ann [at] example.org or +1 (202) 555-0143, not 10.0.0.1@example.org."
    docs_df = make_docs_df_with_ids(
        spark, [(1, text), (1, text), (None, None)]
    ).withColumn("spans", lit(7))
    redacted = "Ask <EMAIL> or <PHONE>, not <EMAIL>."
    assert redact_personal_data(docs_df).collect() == [
        (1, redacted, 7),
        (1, redacted, 7),
        (None, None, 7),
    ]
    assert find_personal_data(docs_df).columns == docs_df.columns
    assert find_personal_data(docs_df.limit(0)).count() == 0
