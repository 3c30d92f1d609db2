"""Test pattern-based and context-based PII detection. All addresses, numbers and handles are synthetic."""

import random
import re

import pytest

from tallyhouse.llm.corpus import read_corpus
from tallyhouse.llm.personal_data import find_personal_data
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    collect_sorted_by_id,
    make_documents,
    uses_python_udf,
)
from tests.support import LARGE_DATA_CONF, override_spark_conf


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


PII_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        "[0-9]([ -]?[0-9])+",
        lambda value, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 9 <= len(digits) <= 15),
}


def find_expected_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(
            pattern, text if text and (kind != "email" or "@" in text) else ""
        )
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_spans_match_reference_regexes(spark, medium_dir):
    rng = random.Random(0)
    parts = [
        *"@_+.- \n",
        "a@b.c",
        "é😀",
        "1.2",
        "00255",
        "256",
        "4111 1111-1111 1111",
        "+1 (555) 010",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f+g@h.i 1.2.3.4.5.6.7.8 999.1.2.3.4 4111111111111111@example.com",
        *("".join(rng.choices(parts, k=25)) for _ in range(1_000)),
        *(row.text for row in read_corpus(spark, medium_dir).collect()),
    ]
    pii_df = find_personal_data(make_documents(spark, texts))
    spans = [
        [tuple(span)[:3] for span in row.spans if span.kind in PII_PATTERNS]
        for row in collect_sorted_by_id(pii_df)
    ]
    assert spans == list(map(find_expected_spans, texts))
    assert not uses_python_udf(pii_df)


def test_handles_long_runs_and_many_matches(spark):
    texts = [
        "7" * 300_000,
        "1 " * 100_000,
        "a@b" + ".c" * 100_000,
        "at 10.0.0.1 " * 10_000,
    ]
    spans = [
        row.spans
        for row in collect_sorted_by_id(
            find_personal_data(make_documents(spark, texts))
        )
    ]
    assert list(map(len, spans)) == [0, 0, 1, 10_000]
    assert (spans[2][0].end, spans[3][-1].end) == (len(texts[2]), len(texts[3]) - 1)


@pytest.mark.parametrize(("turns", "settings"), [(1, {}), (2, LARGE_DATA_CONF)])
def test_each_bootstrap_iteration_finds_more_identifiers(spark, turns, settings):
    handles = [f"kim_{n}x" for n in range(12)]
    texts = [
        *(f"Please contact user{n}@example.com" for n in range(300)),
        *(f"please contact {handle}. Or ping {handle}" for handle in handles),
        "or ping lee_77z",
        "thanks, kim_0x!",
        "seen once near 10.0.0.1 and once near model_t1000",
        *["copied from a@example.com"] * 50,
        "copied from build_2024",
    ]
    with override_spark_conf(spark, settings):
        pii_rows = collect_sorted_by_id(
            find_personal_data(make_documents(spark, texts), turns=turns)
        )
    spans = [
        (texts[row.doc_id], span)
        for row in pii_rows
        for span in row.spans
        if span.kind == "identifier"
    ]
    identifiers = [text[span.start : span.end] for text, span in spans]
    assert sorted(identifiers) == sorted(
        [*handles, *handles, "kim_0x", *["lee_77z"] * (turns - 1)]
    )


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    assert [tuple(row) for row in collect_sorted_by_id(find_personal_data(docs))] == [
        (n, []) for n in (None, 1, 1, 2, 2, 3)
    ]
    assert find_personal_data(docs.limit(0)).collect() == []
