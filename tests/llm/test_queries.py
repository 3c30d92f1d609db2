"""Test the predefined queries against reference SQL, and their digests against plain Python."""

from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import crosscheck, queries
from tallyhouse.llm.corpus import read_corpus
from tallyhouse.llm.subwords import tokenizer_file
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_by_id, make_documents
from tests.support import assert_matches_sql

# The credential and email address are synthetic test data.
TEXTS = ("é token=0123456789abcdef 4111111111111111@example.com", *EDGE_CASE_TEXTS[:7])


@pytest.fixture(scope="module")
def corpus_dir(spark, small_dir, tmp_path_factory) -> str:
    """Write a corpus of edge-case texts followed by the sample documents and return its path."""
    output_dir = tmp_path_factory.mktemp("corpus")
    sample = collect_sorted_by_id(read_corpus(spark, small_dir))
    texts = [*TEXTS, *(row.text for row in sample)]
    sources = [*[None] * len(TEXTS), *(row.source for row in sample)]
    make_documents(spark, texts, sources).write.parquet(
        str(output_dir / "documents.parquet")
    )
    read_corpus(spark, small_dir, "benchmark").write.parquet(
        str(output_dir / "benchmark.parquet")
    )
    return str(output_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.texts_without_boilerplate, crosscheck.TEXTS_WITHOUT_BOILERPLATE),
        (queries.benchmark_contamination, crosscheck.BENCHMARK_HITS),
        (queries.near_duplicate_groups, crosscheck.NEAR_DUPLICATE_COMPONENTS),
    ],
    ids=["boilerplate", "contamination", "near_copies"],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, sql):
    assert_matches_sql(query(spark, corpus_dir), sql, corpus_dir)


def test_span_reports(spark, corpus_dir):
    secret_rows = collect_sorted_by_id(queries.secret_spans(spark, corpus_dir))
    digest = sha256(b"assign:2:24,hex:8:24,hex:25:41").hexdigest()
    assert tuple(secret_rows[0]) == (
        0,
        1,
        0,
        2,
        digest,
        "assign:2:24,hex:8:24,strong:8:24,hex:25:41",
    )
    pii_rows = collect_sorted_by_id(queries.personal_data_spans(spark, corpus_dir))
    spans = "email:25:53,card:25:41"
    assert tuple(pii_rows[0]) == (
        0,
        1,
        0,
        1,
        0,
        sha256(spans.encode()).hexdigest(),
        spans,
    )
    assert (
        tuple(secret_rows[1])[-2:]
        == tuple(pii_rows[1])[-2:]
        == (sha256().hexdigest(), "")
    )


def test_shard_manifest(spark, corpus_dir):
    manifest = collect_sorted_by_id(queries.shard_manifest(spark, corpus_dir))
    encoded_texts = [
        (row.text or "").encode()
        for row in collect_sorted_by_id(read_corpus(spark, corpus_dir))
    ]
    assert [(row.size, row.text_crc32) for row in manifest] == [
        (len(text) + 8, crc32(text)) for text in encoded_texts
    ]
    assert {row.grown_shard for row in manifest if row.grown_shard != row.shard} == {24}


def test_chunk_checksums(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    coverage = Counter()
    for chunk in (
        queries.packed_pieces(spark, corpus_dir)
        .where(f"doc_id < {len(TEXTS)}")
        .collect()
    ):
        ids = np.array(
            [
                *tokenizer.encode(
                    TEXTS[chunk.doc_id] or "", add_special_tokens=False
                ).ids,
                1,
            ],
            "<u4",
        )
        assert chunk.ids_crc32 == crc32(ids[chunk.start : chunk.start + chunk.length])
        coverage[chunk.doc_id] += chunk.length / len(ids)
    assert coverage == pytest.approx(dict.fromkeys(range(len(TEXTS)), 1))


def test_held_out_log_likelihood_exceeds_random_baseline(spark, corpus_dir):
    scores = collect_sorted_by_id(queries.language_model_scores(spark, corpus_dir))
    assert [row.held_out for row in scores] == [
        crc32(str(row.doc_id).encode()) % 7 == 2 for row in scores
    ]
    held_out = [row for row in scores if row.held_out]
    assert (
        sum(row.score for row in held_out) / sum(row.n_subwords for row in held_out)
        > -2.8
    )
