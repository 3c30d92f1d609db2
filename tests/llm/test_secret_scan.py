"""Test secret detection by pattern and by guess cost. All keys and passwords are synthetic."""

import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.corpus import read_corpus
from tallyhouse.llm.guess_cost import GuessCostEstimator, character_cost
from tallyhouse.llm.secret_scan import find_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    collect_sorted_by_id,
    make_documents,
)

GUESSER = GuessCostEstimator()
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def find_expected_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize(
    ("value", "parts"),
    [
        ("P@ssw0rd", [("word", "P@ssw0rd")]),
        ("Summer1987", [("word", "Summer"), ("date", "1987")]),
        ("24.12.1999zxcvbn", [("date", "24.12.1999"), ("walk", "zxcvbn")]),
        (
            "k9k9k9k9Qpdragon",
            [("repeat", "k9k9k9k9"), ("brute_force", "Qp"), ("word", "dragon")],
        ),
        ("1qazxsw2", [("walk", "1qazxsw2")]),
        ("", []),
    ],
)
def test_segmentation(value, parts):
    assert [
        (segment.kind, value[segment.start : segment.end])
        for segment in GUESSER.cheapest(value)
    ] == parts


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            ["pass", "word", "19", "2001", "12", "asd", "f", "aa", "X", "!", "é"]
        ),
        max_size=7,
    )
)
def test_guess_cost_is_minimum_over_all_segmentations(parts):
    value = "".join(parts)
    patterns = list(GUESSER.patterns(value))

    @cache
    def enumerate_costs(start: int) -> frozenset[float]:
        if start == len(value):
            return frozenset([0])
        steps = [
            (start + 1, character_cost(value[start])),
            *((s.end, s.cost) for s in patterns if s.start == start),
        ]
        return frozenset(
            round(cost + suffix_cost, 9)
            for end, cost in steps
            for suffix_cost in enumerate_costs(end)
        )

    assert GUESSER.cost(value) == pytest.approx(min(enumerate_costs(0)))


def test_guess_cost_distinguishes_passwords_from_placeholders(spark):
    cases = {
        "😀 pwd: k#9Vq!x2Lm.": [("strong", "k#9Vq!x2Lm")],
        "DB_PASSPHRASE = 'plinth ozone 47 gavel'": [
            ("strong", "plinth ozone 47 gavel")
        ],
        "my password is Summer1987, sorry": [("weak", "Summer1987")],
        "the password is required": [],
        "password=changeme pwd: xxxxxxxxxx passcode=12345678": [],
        "k#9Vq!x2Lm": [],
    }
    for row, (text, expected) in zip(
        collect_sorted_by_id(find_secrets(make_documents(spark, list(cases)))),
        cases.items(),
        strict=True,
    ):
        assert [
            (span.kind, text[span.start : span.end]) for span in row.spans
        ] == expected


def test_pattern_spans_match_reference_regexes(spark, medium_dir):
    texts = [
        *EDGE_CASE_TEXTS,
        "é😀 API_KEY\": '0123456789abcdef0' AKIAMADEUPFORTEST AKIAMADEUPFORTESTS 0123456789abcde",
        "token=secret =abcdefghijklmnop toKen=abcdefghijklmnop passwd:abcdefghijk Passwd:abcdefghijkl",
        "secret=" + "abc123" * 20_000,
        "token" + " " * 100_000 + "token=" * 10_000,
        *(row.text for row in read_corpus(spark, medium_dir).collect()),
    ]
    secret_rows = collect_sorted_by_id(find_secrets(make_documents(spark, texts)))
    spans = [
        [tuple(span)[:3] for span in row.spans if span.kind in SECRET_PATTERNS]
        for row in secret_rows
    ]
    assert spans == list(map(find_expected_spans, texts))


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    assert [tuple(row) for row in collect_sorted_by_id(find_secrets(docs))] == [
        (n, []) for n in (None, 1, 1, 2, 2, 3)
    ]
    assert find_secrets(docs.limit(0)).collect() == []
