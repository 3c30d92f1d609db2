"""Test that document chunks reassemble into the original token IDs."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.packing import chunk_documents, assign_sequence_ids, write_buckets
from tallyhouse.llm.subwords import tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    make_documents,
    generate_text,
)
from tests.support import to_multiset


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return tokenizer_file("word_bpe_49k.json")


def test_round_trip_through_stored_buckets(spark, vocabulary, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 7 * seed) for seed in range(30))]
    output_dir = str(tmp_path / "buckets")
    write_buckets(
        assign_sequence_ids(chunk_documents(make_documents(spark, texts), vocabulary)),
        output_dir,
    )
    chunks = spark.read.parquet(output_dir).orderBy("sequence_id").collect()
    assert [chunk.sequence_id for chunk in chunks] == list(range(len(chunks)))
    assert [chunk.length for chunk in chunks] == sorted(
        (len(chunk.ids) // 4 for chunk in chunks), reverse=True
    )
    assert {(chunk.length, chunk.offset) for chunk in chunks} == {
        (2**power, 0) for power in range(12)
    }

    tokenizer = Tokenizer.from_file(vocabulary)
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    restored = [[] for _ in texts]
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (chunk.start, chunk.doc_tokens) == (
            len(restored[chunk.doc_id]),
            len(expected[chunk.doc_id]),
        )
        restored[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert restored == expected


def test_chunk_lengths_follow_binary_decomposition(spark, vocabulary):
    chunks_df = chunk_documents(
        make_documents(spark, ["a " * 20, "a " * 7]), vocabulary, longest=8
    )
    expected = [(0, 0, 8), (0, 8, 8), (0, 16, 4), (0, 20, 1), (1, 0, 8)]
    assert to_multiset(chunks_df.select("doc_id", "start", "length")) == to_multiset(
        expected
    )


def test_max_sequence_length_must_be_power_of_two(spark, vocabulary):
    with pytest.raises(ValueError, match="power of two"):
        chunk_documents(make_documents(spark, []), vocabulary, longest=1_000)


def test_handles_edge_cases_and_empty_input(spark, vocabulary):
    docs = make_edge_case_documents(spark)
    first_chunks_df = assign_sequence_ids(chunk_documents(docs, vocabulary)).where(
        "start = 0"
    )
    assert to_multiset(first_chunks_df.select("doc_id")) == to_multiset(
        docs.select("doc_id")
    )
    assert len(to_multiset(first_chunks_df.select("sequence_id"))) == 6
    assert (
        assign_sequence_ids(chunk_documents(docs.limit(0), vocabulary)).collect() == []
    )
