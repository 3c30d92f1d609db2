"""Pipeline that converts crawled documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the corpus tables. All stages except the last
preserve their input columns, including extra columns of any name.

Every stage returns empty output for empty input and never truncates text. Null or empty text is scored like any
other; if retained, it passes through the next three stages unchanged and becomes a sequence with only the EOS token.
A null source is not counted as a site, and a row with a null doc_id is never treated as a duplicate. Rows that
share a doc_id are treated alike, and deduplication keeps the smallest doc_id among identical texts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tallyhouse.llm.boilerplate import remove_boilerplate
from tallyhouse.llm.corpus import read_corpus, unique_column_name
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.packing import chunk_documents, assign_sequence_ids
from tallyhouse.llm.quality import drop_low_quality, fit_quality_classifier
from tallyhouse.llm.subwords import tokenizer_file
from tallyhouse.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the corpus's labelled documents."""
    return drop_low_quality(
        docs,
        fit_quality_classifier(
            read_corpus(spark, sf_dir), read_corpus(spark, sf_dir, "labels")
        ),
    )


def remove_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines shared by five or more sources from all but the first document containing them.

    Documents left blank by the removal are dropped, and n_chars is recomputed where the text changed.
    """
    removed_count_col = unique_column_name(docs, "n_removed")
    cleaned_df = remove_boilerplate(docs, keep_first=True, count_as=removed_count_col)
    is_unchanged = col(removed_count_col) == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    return (
        cleaned_df.where(is_unchanged | col("text").rlike(r"\S"))
        .withColumn("n_chars", n_chars)
        .drop(removed_count_col)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group (80% Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(docs, width=5, percent=80)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps with the benchmark."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into token ID sequences whose lengths are powers of two, up to 2048."""
    return assign_sequence_ids(
        chunk_documents(docs, tokenizer_file("word_bpe_49k.json"))
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_boilerplate_lines),
    ("ngram_jaccard_join", deduplicate_documents),
    ("benchmark_decontamination", decontaminate_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing intermediate results in the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
