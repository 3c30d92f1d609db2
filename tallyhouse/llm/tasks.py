"""Helpers for running NumPy code on whole texts inside Spark tasks, in size-limited batch slices."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tallyhouse.llm.arrays import iter_chunk_slices, unpack_binary_array
from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.paths import write_bytes
from tallyhouse.scratch import new_scratch_path

# Working memory is tens of times the slice size. A text over this limit gets its own slice.
SLICE_BYTES = 2 * 1024 * 1024
# The JVM and the Python worker each hold several off-heap copies of an Arrow batch; Spark's default is 64 MB.
BATCH_BYTES = 6_000_000
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def slice_batches(
    batches: Iterable[pa.RecordBatch], blob_col: str
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into slices with at most ``SLICE_BYTES`` in ``blob_col``, or a single oversized row."""
    for batch in batches:
        for row_slice in iter_chunk_slices(
            np.diff(unpack_binary_array(batch[blob_col])[1]), SLICE_BYTES
        ):
            yield batch[row_slice]
    # Workers are reused across tasks, and NumPy cannot use memory retained by Arrow's allocator.
    pa.default_memory_pool().release_unused()


def map_blobs(
    spark: SparkSession,
    blobs: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of a non-null binary column, producing one value per row."""
    _prepare_session(spark)

    @arrow_udf(return_type)
    def map_slices(values: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"blob": values})], "blob")
        return pa.concat_arrays([func(batch["blob"]) for batch in batches])

    return map_slices(blobs)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``mapInArrow`` after preparing the session to run this package's code on executors."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def _prepare_session(spark: SparkSession) -> None:
    """Distribute the package and set a small Arrow batch size unless one is already configured."""
    _distribute_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def _distribute_package(spark: SparkSession) -> None:
    """Ship the package to executors via the shared scratch directory, so they do not need it installed."""
    package_dir = Path(__file__).resolve().parents[1]
    # A package imported from an archive was already distributed with --py-files.
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'code')}.zip"
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)
