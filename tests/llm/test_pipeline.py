"""Test that each pipeline stage removes exactly the injected documents it targets."""

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from tallyhouse.llm.corpus import read_corpus
from tallyhouse.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    make_edge_case_documents,
    make_documents,
)
from tests.support import to_multiset, make_df


def test_each_stage_drops_expected_documents(spark, medium_dir, tmp_path):
    source_docs = read_corpus(spark, medium_dir)
    labels = read_corpus(spark, medium_dir, "labels")
    benchmark = read_corpus(spark, medium_dir, "benchmark")
    high_quality_docs = (
        source_docs.join(labels.where("quality = 1"), "doc_id")
        .where("n_chars BETWEEN 1000 AND 2000")
        .orderBy("doc_id")
    )
    # Reversing the word order preserves text quality but avoids n-gram overlap with the corpus.
    clean, duplicate, contaminated, body = (
        " ".join(row.text.split()[::-1]) for row in high_quality_docs.tail(4)
    )
    benchmark_text = max((row.text for row in benchmark.collect()), key=len)
    injected_texts = [
        clean,
        "BUY!! NOW!! $$$ ### " * 100,
        duplicate,
        duplicate,
        duplicate + " and so on.",
        f"{contaminated} {benchmark_text}",
        *["The same notice on every site."] * 5,
        f"{body}\nThe same notice on every site.",
    ]
    rows = [
        (5_000 + n, text, "en", f"site{n}", len(text))
        for n, text in enumerate(injected_texts)
    ]
    all_docs = source_docs.union(make_df(spark, SCHEMAS["documents"], rows))
    tables = {"documents": all_docs, "labels": labels, "benchmark": benchmark}
    for name, table in tables.items():
        table.coalesce(2).write.parquet(str(tmp_path / f"{name}.parquet"))

    docs, remaining_ids, dropped_by_stage = (
        read_corpus(spark, str(tmp_path)),
        set(range(len(injected_texts))),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == source_docs.dtypes
        dropped_by_stage.append(
            remaining_ids
            - {row.doc_id - 5_000 for row in docs.select("doc_id").collect()}
        )
        remaining_ids -= dropped_by_stage[-1]
    assert dropped_by_stage == [{1}, {7, 8, 9, 10}, {3, 4}, {5}]
    retained_docs = docs.where("doc_id IN (5000, 5011)").select("text", "n_chars")
    assert to_multiset(retained_docs) == to_multiset(
        [(clean, len(clean)), (body, len(body))]
    )

    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert to_multiset(packed_df.where("start = 0").select("doc_id")) == to_multiset(
        docs.select("doc_id")
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_handles_edge_cases_and_empty_input(spark, small_dir, name, stage):
    edge_text_docs = make_documents(spark, EDGE_CASE_TEXTS).withColumn(
        "doc_id", col("doc_id") + 10
    )
    docs = make_edge_case_documents(spark).unionByName(
        edge_text_docs, allowMissingColumns=True
    )
    result = stage(spark, docs, small_dir)
    assert name == "packing" or result.dtypes == docs.dtypes
    assert {3, 10, 11} <= {row.doc_id for row in result.collect()}
    assert stage(spark, docs.limit(0), small_dir).collect() == []
