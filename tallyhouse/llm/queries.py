"""Predefined corpus processing queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, octet_length, sha2, size

from tallyhouse.llm import personal_data, secret_scan
from tallyhouse.llm.boilerplate import remove_boilerplate
from tallyhouse.llm.corpus import in_fold, read_corpus, text_or_empty
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.jaccard_join import group_near_duplicates
from tallyhouse.llm.language_model import score_texts
from tallyhouse.llm.packing import chunk_documents, assign_sequence_ids
from tallyhouse.llm.quality import (
    QUALITY_THRESHOLD,
    fit_quality_classifier,
    quality_score,
)
from tallyhouse.llm.sharding import Node, assign_shards
from tallyhouse.llm.spans import filter_spans_by_kind, format_spans
from tallyhouse.llm.subwords import tokenizer_file


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines found in five or more sources, returning each document's text and removed line count."""
    cleaned = remove_boilerplate(read_corpus(spark, data_dir), count_as="n_removed")
    return cleaned.select("doc_id", "text", "n_removed")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of keys and passwords in each document."""
    return _span_report(
        secret_scan.find_secrets(read_corpus(spark, data_dir)), secret_scan.SHAPES
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under models trained on six of the corpus's seven folds."""
    return score_texts(
        read_corpus(spark, data_dir),
        in_fold(2, of=7),
        tokenizer_file("byte_bpe_multi_50k.tiktoken"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a digest of the matched item ids."""
    return find_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's placement among 24 shards, and its shard after adding a 25th in a third region.

    ``size`` includes eight bytes for the id. ``law`` is the placement policy: by key, not by size or count.
    """
    tree = Node.regular(regions=2, racks=3, shards=4)
    records = read_corpus(spark, data_dir).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + 8).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    expanded_tree = tree.with_shard(region=2, rack=6)
    return assign_shards(records, tree).withColumn(
        "grown_shard", expanded_tree.shard_of(col("doc_id").cast("bigint"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the packed corpus index: each chunk's source, sequence position and token id checksum."""
    chunks = chunk_documents(
        read_corpus(spark, data_dir), tokenizer_file("word_bpe_49k.json")
    )
    sequences = assign_sequence_ids(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
    return sequences.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, holding out 20% of labels for evaluation."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(0, of=5)
    model = fit_quality_classifier(
        docs, read_corpus(spark, data_dir, "labels").where(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), quality_score(spark, model).alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of personal data (PII) in each document."""
    return _span_report(
        personal_data.find_personal_data(read_corpus(spark, data_dir)),
        personal_data.PATTERN_KINDS,
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates, linking documents whose three-word shingles have Jaccard similarity of at least 0.9."""
    return group_near_duplicates(read_corpus(spark, data_dir), width=3, percent=90)


def _span_report(detections: DataFrame, pattern_kinds: Sequence[str]) -> DataFrame:
    """Return counts and a digest of the spans in ``pattern_kinds``, plus all spans formatted as a string."""
    spans = col("spans")
    return detections.select(
        "doc_id",
        *(
            size(filter_spans_by_kind(spans, kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_spans_by_kind(spans, *pattern_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )
