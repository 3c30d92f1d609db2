"""Compaction of the small files that frequent loads create in the raw table."""

import logging
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from tallyhouse.concurrency import run_concurrently, task_count_for_rows
from tallyhouse.sources.raw_table import RawTable
from tallyhouse.sources.warehouse import new_write_id, format_partition_name

logger = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024


@dataclass
class _CompactionGroup:
    """Adjacent partitions to merge into a single partition."""

    parts: list[str] = field(default_factory=list)
    files: int = 0
    size: int = 0
    rows: int = 0

    def files_needed(self, target_bytes: int) -> int:
        return max(1, round(self.size / target_bytes))


def compact(raw: RawTable, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Compact partitions whose files average under half of ``target_bytes``; return the number of files replaced.

    Adjacent loads are merged only until they reach the target file size, so reading or rolling back a single
    load stays cheap. Readers see either the old files or the new ones, and the operation is idempotent.
    """
    raw.create()
    replaced_file_count = 0
    # Repeat, because merged files can shrink enough to qualify for compaction again.
    while groups := _plan_compaction(raw, target_bytes):
        _compact_groups(raw, groups, target_bytes)
        replaced_file_count += sum(group.files for group in groups)
    logger.info("Compacted %d files of %s", replaced_file_count, raw.table.name)
    return replaced_file_count


def data_files(raw: RawTable) -> DataFrame:
    """List the partition, path, size and row count of every non-empty file, without reading data columns."""
    file_metadata = raw.read().select(
        "part", "_metadata.file_path", "_metadata.file_size"
    )
    return file_metadata.groupBy(*file_metadata.columns).agg(count("*").alias("rows"))


def _plan_compaction(raw: RawTable, target_bytes: int) -> list[_CompactionGroup]:
    stats = (
        data_files(raw)
        .groupBy("part")
        .agg(count("*").alias("files"), F.sum("file_size").alias("size"), F.sum("rows"))
    )
    groups = [_CompactionGroup()]
    # Collects only one row per candidate partition, which the driver needs for the catalog update anyway.
    for part, n_files, size, n_rows in sorted(
        stats.where(2 * col("size") < col("files") * target_bytes).collect()
    ):
        if groups[-1].size >= target_bytes:
            groups.append(_CompactionGroup())
        groups[-1].parts.append(part)
        groups[-1].files += n_files
        groups[-1].size += size
        groups[-1].rows += n_rows
    return [group for group in groups if group.files_needed(target_bytes) < group.files]


def _compact_groups(
    raw: RawTable, groups: list[_CompactionGroup], target_bytes: int
) -> None:
    spark, write_id = raw.table.spark, new_write_id()
    # Write each group separately, because a partitioned write sorts all rows of a file in one task.
    writes = (partial(_write_group, raw, group, target_bytes) for group in groups)
    paths = run_concurrently(
        spark, *writes, at_most=spark.sparkContext.defaultParallelism
    )
    new_partitions = {
        format_partition_name(part=f"{write_id}-{index:06}"): path
        for index, path in enumerate(paths)
    }
    raw.rewrite([part for group in groups for part in group.parts], new_partitions)


def _write_group(raw: RawTable, group: _CompactionGroup, target_bytes: int) -> str:
    """Write a group's rows to a new directory, in runs sorted by ``updated_date`` to enable data skipping.

    Small tasks each sort one date range. The task that writes a file only concatenates the sorted runs.
    """
    n_files = group.files_needed(target_bytes)
    # Hash the source file and row index so that even duplicate rows spread evenly across runs and files.
    salt = xxhash64("_metadata.file_path", "_metadata.row_index")
    salted = (
        raw.read()
        .where(col("part").isin(group.parts))
        .withColumn("place", salt)
        .drop("part")
    )
    repartitioned = (
        salted.repartitionByRange(
            task_count_for_rows(raw.table.spark, group.rows), "updated_date", "place"
        )
        .sortWithinPartitions("updated_date")
        .repartitionById(n_files, pmod("place", lit(n_files)).cast("int"))
    )
    return raw.table.warehouse.write_files(raw.table, repartitioned.drop("place"))
