"""Document quality scoring with gradient-boosted trees trained only on text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from tallyhouse.llm.arrays import pack_binary_array, unpack_binary_array
from tallyhouse.llm.boosted_trees import BoostedTrees
from tallyhouse.llm.tasks import map_blobs, text_bytes
from tallyhouse.llm.text_statistics import STATISTICS, compute_text_statistics

# Set below 0.5 because dropping a good document costs more than keeping a borderline one.
QUALITY_THRESHOLD = 0.3


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 100_000
) -> BoostedTrees:
    """Train a classifier to predict ``labels.quality`` (0 or 1) from document text.

    Samples at most ``max_examples`` documents by doc_id hash and collects only their features (72 bytes
    each) to the driver. Null ids and null or invalid labels are skipped. Duplicate rows count once, and
    conflicting labels resolve to the lower value. With no training examples, every text scores 0.5.
    """
    spark = docs.sparkSession
    id_hash = xxhash64("doc_id")
    labeled = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    labeled = labeled.join(docs.select("doc_id").distinct(), "doc_id")
    # Downsample first so that each task does not send max_examples rows to the final top-N task.
    downsampled = labeled.where(
        pmod(id_hash, lit(max(1, labeled.count() // (2 * max_examples)))) == 0
    )
    sampled = downsampled.orderBy(id_hash).limit(max_examples)
    statistics = map_blobs(spark, text_bytes(), _packed_statistics, "binary")
    examples = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    examples = examples.select(
        "doc_id", "quality", statistics.alias("statistics")
    ).distinct()
    table = examples.orderBy(id_hash, "statistics").limit(max_examples).toArrow()
    features = unpack_binary_array(table["statistics"].combine_chunks(), np.float32)[
        0
    ].reshape(-1, len(STATISTICS))
    return BoostedTrees.fit(features, table["quality"].to_numpy())


def quality_score(spark: SparkSession, model: BoostedTrees) -> Column:
    """Return the probability that the ``text`` column is high quality. No other column is read.

    Texts are never truncated, null is treated as empty, and identical texts get the same score.
    """
    return map_blobs(
        spark,
        text_bytes(),
        lambda texts: pa.array(model.probability(compute_text_statistics(texts))),
        "double",
    )


def drop_low_quality(
    docs: DataFrame, model: BoostedTrees, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score at least ``threshold``, preserving all columns."""
    return docs.where(quality_score(docs.sparkSession, model) >= threshold)


def _packed_statistics(texts: pa.Array) -> pa.Array:
    return pack_binary_array(
        compute_text_statistics(texts).ravel(),
        np.arange(len(texts) + 1) * len(STATISTICS),
    )
