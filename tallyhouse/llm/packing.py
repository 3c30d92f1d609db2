"""Build training sequences that need no padding and never span multiple documents.

Each document is chunked by the binary decomposition of its length: 2,500 tokens become 2048 + 256 + 128 + 64 + 4.
Each chunk is its own sequence, and sequences of equal length form a bucket from which a trainer samples
fixed-length batches (Pouransari et al., "Dataset Decomposition", 2024). Texts and token ids are never shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit

from tallyhouse.llm.arrays import lengths_to_offsets, pack_binary_array
from tallyhouse.llm.subwords import CachedWordEncoder, load_tokenizer_encoder
from tallyhouse.llm.tasks import map_batches, slice_batches, text_bytes
from tallyhouse.llm.words import Words
from tallyhouse.operators.joins import Lookup
from tallyhouse.scratch import materialize


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, longest: int = 2048, end_id: int = 1
) -> DataFrame:
    """Return one row per chunk with doc_id, start, length, doc_tokens and ids (little-endian 32-bit integers).

    ``end_id`` is appended to each document's tokens, so a null or empty text produces one chunk of length 1.
    A very long text produces as many full chunks of ``longest`` tokens as fit. Every row is chunked, even if its
    doc_id is null or duplicated; other columns are ignored. The task and rank columns hold the partition id and
    the chunk's index among that partition's chunks of the same length, for use by :func:`assign_sequence_ids`.
    """
    if longest < 1 or longest.bit_count() != 1:
        raise ValueError(f"The longest sequence must be a power of two, not {longest}.")
    return map_batches(
        docs.select(col("doc_id").cast("bigint"), text_bytes().alias("text")),
        partial(
            _tokenize_and_chunk,
            tokenizer_path=tokenizer_path,
            longest=longest,
            end_id=end_id,
        ),
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, task bigint, rank bigint",
    )


def assign_sequence_ids(chunks: DataFrame) -> DataFrame:
    """Replace task and rank with a consecutive sequence_id, and add each chunk's offset in its sequence (always 0).

    Each bucket gets a contiguous id range, longest sequences first. Input order is preserved within a bucket.
    """
    materialized = materialize(chunks)
    # The unpartitioned window sees only one row per task and bucket, regardless of the number of chunks.
    preceding_window = Window.orderBy(desc("length"), "task").rowsBetween(
        Window.unboundedPreceding, -1
    )
    id_offsets = materialized.groupBy("length", "task").count()
    id_offsets = id_offsets.select(
        "length",
        "task",
        coalesce(F.sum("count").over(preceding_window), lit(0)).alias("rank_zero"),
    )
    joined = Lookup.of(id_offsets, ["length", "task"]).join_to(materialized)
    return joined.select(
        *materialized.drop("task", "rank").columns,
        (col("rank_zero") + col("rank")).alias("sequence_id"),
        lit(0).cast("bigint").alias("offset"),
    )


def write_buckets(sequences: DataFrame, output_dir: str) -> None:
    """Write sequences as Parquet partitioned by ``length`` to ``output_dir``, which must not already exist."""
    sequences.write.partitionBy("length").parquet(output_dir)


def _tokenize_and_chunk(
    batches: Iterator[pa.RecordBatch], tokenizer_path: str, longest: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    bucket_lengths = longest >> np.arange(longest.bit_length())
    emitted_counts = np.zeros(len(bucket_lengths), np.int64)
    encoder = load_tokenizer_encoder(tokenizer_path)
    punctuation = _separable_punctuation(encoder)
    for batch in slice_batches(batches, "text"):
        ids, offsets = encoder.spell(
            Words.of(batch["text"], keep_case=True, marks=punctuation)
        )
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
        doc_lengths = np.diff(offsets) + 1

        chunk_counts = doc_lengths[:, None] // bucket_lengths
        chunk_counts[:, 1:] %= 2
        doc_index, bucket = np.divmod(
            np.repeat(np.arange(chunk_counts.size), chunk_counts.ravel()),
            len(bucket_lengths),
        )
        chunk_offsets = lengths_to_offsets(bucket_lengths[bucket])
        running_counts = np.cumsum(
            bucket[:, None] == np.arange(len(bucket_lengths)), axis=0
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_index),
                "start": chunk_offsets[:-1]
                - lengths_to_offsets(doc_lengths)[doc_index],
                "length": bucket_lengths[bucket],
                "doc_tokens": doc_lengths[doc_index],
                "ids": pack_binary_array(ids, chunk_offsets),
                "task": np.full(len(doc_index), TaskContext.get().partitionId()),
                "rank": emitted_counts[bucket]
                + running_counts[np.arange(len(doc_index)), bucket]
                - 1,
            }
        )
        emitted_counts += running_counts[-1]


def _separable_punctuation(encoder: CachedWordEncoder) -> bytes:
    """Return common punctuation marks if the tokenizer already splits them from words, otherwise empty bytes.

    Splitting them off up front reduces the number of distinct words.
    """
    punctuation = b".,"
    probe = pa.array([b"words. Yes, it's done..., e.g. this,"])
    unsplit_ids, split_ids = (
        encoder.spell(Words.of(probe, keep_case=True, marks=marks))[0]
        for marks in (b"", punctuation)
    )
    return punctuation if np.array_equal(unsplit_ids, split_ids) else b""
