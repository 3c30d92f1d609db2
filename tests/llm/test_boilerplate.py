"""Tests for boilerplate removal based on the number of distinct sites containing each line."""

import random

import pytest
from pyspark.sql.functions import col, hll_sketch_estimate, lit, md5, unhex

from tallyhouse.llm.boilerplate import (
    merge_sketches,
    remove_boilerplate,
    build_site_sketches,
    find_boilerplate_lines,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    collect_sorted_by_id,
    make_documents,
    uses_python_udf,
)
from tests.support import LARGE_DATA_CONF, to_multiset, override_spark_conf

PAGES = [
    ("a", "Cookies!\nfirst\n\nOur motto"),
    ("a", "Our motto\nsecond\n\nOur motto"),
    ("b", "third\n  Cookies!\r\n\nOur motto\nCookies!"),
    ("", "Cookies!"),
    (None, "Our motto\nCookies!\n"),
]


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF])
def test_removes_only_lines_meeting_min_sites(spark, settings):
    sources, texts = zip(*PAGES)
    with override_spark_conf(spark, settings):
        cleaned = remove_boilerplate(
            make_documents(spark, texts * 5, sources * 5), min_sites=3, count_as="n"
        )
        assert [(row.text, row.n) for row in collect_sorted_by_id(cleaned)] == 5 * [
            ("first\n\nOur motto", 1),
            ("Our motto\nsecond\n\nOur motto", 0),
            ("third\n\nOur motto", 2),
            ("", 1),
            ("Our motto\n", 1),
        ]
    assert not uses_python_udf(cleaned)


def test_keep_first_preserves_line_in_first_document(spark):
    docs = make_documents(
        spark, ["own", "article", "article", "article\nown too"], "abcd"
    )
    cleaned = collect_sorted_by_id(remove_boilerplate(docs, 3, keep_first=True))
    assert [row.text for row in cleaned] == ["own", "article", "", "own too"]


def test_exact_counts_correct_sketch_estimation_errors(spark):
    rng = random.Random(0)
    sites_by_line = {
        f"line {n}": set(rng.sample(range(400), n)) for n in [3, *range(85, 116), 400]
    }
    texts = [
        "\n".join(line for line, sites in sites_by_line.items() if site in sites)
        for site in range(400)
    ]
    docs = make_documents(spark, texts, [f"site {site}" for site in range(400)])
    expected = {n for n in map(len, sites_by_line.values()) if n >= 100}
    hashes = make_documents(spark, [f"line {n}" for n in expected]).select(
        unhex(md5("text"))
    )

    approx_matches = build_site_sketches(docs, sketch_bits=6).where(
        hll_sketch_estimate("sites") >= 100
    )
    assert to_multiset(approx_matches.select("line_hash")) != to_multiset(hashes)
    assert to_multiset(
        find_boilerplate_lines(docs, 100, sketch_bits=6).select("line_hash")
    ) == to_multiset(hashes)


def test_merges_sketches_across_crawls(spark):
    docs = make_documents(spark, ["x\ny", "x\ny", "x\ny", "x"], "abbc")
    sketches = build_site_sketches(docs.where("doc_id < 2")).union(
        build_site_sketches(docs.where("doc_id >= 2"))
    )
    actual = find_boilerplate_lines(docs, 3, sketches=merge_sketches(sketches))
    assert to_multiset(
        actual.select(col("line_hash") == unhex(md5(lit("x"))), "first_doc")
    ) == to_multiset([(True, 0)])


def test_preserves_edge_case_texts_and_cleans_long_document(spark):
    long_text = "\n".join(f"shared\n{n}" for n in range(30_000))
    docs = make_documents(
        spark,
        [*EDGE_CASE_TEXTS, long_text, "shared"],
        "a" * len(EDGE_CASE_TEXTS) + "ab",
    )
    texts = [row.text for row in collect_sorted_by_id(remove_boilerplate(docs, 2))]
    assert texts == [*EDGE_CASE_TEXTS, "\n".join(map(str, range(30_000))), ""]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    cleaned = remove_boilerplate(docs, 2, keep_first=True)
    assert cleaned.columns == docs.columns
    assert to_multiset(cleaned.drop("text")) == to_multiset(docs.drop("text"))
    assert to_multiset(cleaned.select("doc_id", col("text") == "")) == to_multiset(
        [(1, False), (1, False), (2, True), (2, False), (None, True), (3, None)]
    )
    assert remove_boilerplate(docs.limit(0)).count() == 0
