"""Test that Python workers receive texts in size-bounded batches."""

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lpad

from tallyhouse.llm.tasks import BATCH_BYTES, SLICE_BYTES, map_blobs


def test_batch_and_slice_sizes_are_bounded(spark):
    session = spark.newSession()
    texts_df = session.range(0, 300, 1, 1).select(
        lpad("id", 100_000, "x").cast("binary").alias("text")
    )
    slice_size = map_blobs(
        session,
        col("text"),
        lambda batch_slice: pa.array([len(batch_slice) * 100_000] * len(batch_slice)),
        "bigint",
    )
    batch_size = arrow_udf(
        lambda batch: pa.array([len(batch) * 100_000] * len(batch)), "bigint"
    )("text")
    max_slice_size, max_batch_size = texts_df.agg(
        F.max(slice_size), F.max(batch_size)
    ).first()
    assert max_slice_size <= SLICE_BYTES and max_batch_size <= BATCH_BYTES + 100_000


def test_preserves_user_configured_batch_size(spark):
    session = spark.newSession()
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(conf_key, "1234")
    map_blobs(session, col("text"), lambda texts: texts, "binary")
    assert session.conf.get(conf_key) == "1234"
