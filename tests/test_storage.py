"""Tests for table publishing, date partitioning, the database connector and the shared scratch directory."""

from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit, nullif

from tallyhouse.schema import LOADED_LINE_SCHEMA
from tallyhouse.scratch import materialize, get_scratch_root
from tallyhouse.sources.date_layout import DateLayout
from tallyhouse.sources.raw_table import RawTable
from tallyhouse.sources.warehouse import Relation, Warehouse, drop_sandboxes
from tests.support import (
    to_multiset,
    with_failing_partition,
    make_df,
    make_lines,
    march,
)

NUMBERS_RELATION = Relation(
    "marts", "numbers", "The team's numbers", {"id": "A \\ number"}
)


def test_replacing_table_from_itself_does_not_affect_existing_readers(spark, warehouse):
    table = warehouse.table(NUMBERS_RELATION)
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.select((col("id") + 10).alias("id")))
    assert to_multiset(table.read()) == to_multiset([(10,), (11,)])
    assert to_multiset(snapshot_df) == to_multiset([(0,), (1,)])
    (unused_dir,) = table.unused_folders()
    assert to_multiset(spark.read.parquet(unused_dir)) == to_multiset(snapshot_df)


def test_failed_replace_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table(NUMBERS_RELATION)
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="lost"):
        table.replace(with_failing_partition(spark.range(50)))
    assert table.read().count() == 2


def test_schema_change_preserves_descriptions(spark, warehouse):
    table = warehouse.table(NUMBERS_RELATION)
    table.replace(spark.range(1))
    table.replace(make_df(spark, "id int, name string", [(5, "five")]))
    assert table.read().dtypes == [("id", "int"), ("name", "string")]
    assert table.description() == "The team's numbers"
    assert table.column_descriptions() == {"id": "A \\ number", "name": None}


def test_recovers_schema_change_interrupted_before_rename(spark, warehouse):
    table = warehouse.table(NUMBERS_RELATION)
    table.replace(spark.range(3))
    spark.sql(f"ALTER TABLE {table.name} RENAME TO {table.name}__next")
    assert table.exists() and table.read().count() == 3


def test_replace_partitions_overwrites_only_partitions_with_new_rows(spark, warehouse):
    table = warehouse.table(NUMBERS_RELATION)
    schema = "id int, day date"
    day1, day2, day3 = (date(2024, 3, day) for day in (1, 2, 3))
    table.replace_partitions(make_df(spark, schema, [(1, day1), (2, day2)]), "day")
    table.replace_partitions(make_df(spark, schema, [(20, day2), (30, day3)]), "day")
    assert to_multiset(table.read()) == to_multiset([(1, day1), (20, day2), (30, day3)])
    (unused_dir,) = table.unused_folders()
    assert to_multiset(spark.read.parquet(unused_dir)) == to_multiset([(2,)])


def test_replace_adds_and_drops_partitions_with_one_file_each(spark, warehouse):
    table = warehouse.table(NUMBERS_RELATION)
    df = spark.range(0, 90, 1, 6).withColumn("day", nullif(col("id") % 3, lit(0)))
    table.replace(df, "day")
    assert (
        to_multiset(table.read()) == to_multiset(df)
        and len(table.read().inputFiles()) == 3
    )
    table.replace(table.read().where("day IS NULL"), "day")
    assert table.read().count() == 30 and len(table.unused_folders()) == 1
    table.replace(df)
    assert to_multiset(table.read()) == to_multiset(df)


def test_sandboxes_can_be_dropped(spark):
    session = spark.newSession()
    sandbox = Warehouse.sandbox(session)
    sandbox.table(NUMBERS_RELATION).replace(session.range(1))
    drop_sandboxes(session)
    assert not spark.catalog.databaseExists(sandbox.database("marts"))


def test_schema_change_does_not_drop_managed_table(spark, warehouse):
    table = warehouse.table(NUMBERS_RELATION)
    warehouse.create_layers()
    spark.range(3).write.saveAsTable(table.name)
    with pytest.raises(RuntimeError, match="managed"):
        table.replace(make_df(spark, "name string", [("five",)]))
    assert table.read().count() == 3


def test_create_raw_table_raises_when_data_exists_without_catalog_entry(
    spark, warehouse
):
    raw_table = RawTable(warehouse)
    raw_table.append(make_lines(spark, {}))
    spark.sql(f"DROP TABLE {raw_table.table.name}")
    with pytest.raises(RuntimeError, match="metastore"):
        raw_table.create()


def test_rejects_sql_injection_in_namespace(spark):
    with pytest.raises(ValueError, match="namespace"):
        Warehouse(spark, "anywhere", "x; DROP")


def test_read_range_prunes_partitions_outside_range(spark, tmp_path):
    timestamps = [
        datetime(2024, 1, 1),
        march(4, 11),
        march(4, 12),
        march(11, 11),
        march(11, 12),
        None,
    ]
    layout = DateLayout(str(tmp_path), LOADED_LINE_SCHEMA, "updated_at")
    layout.append(
        make_lines(spark, *({"updated_at": timestamp} for timestamp in timestamps))
    )
    assert spark.read.parquet(str(tmp_path)).count() == len(timestamps)
    (out_of_range_file,) = tmp_path.glob("layout_week=2024-01-01/*.parquet")
    # Corrupt the file so the read fails unless its partition is pruned.
    out_of_range_file.write_text("not parquet")
    result_df = layout.read_range(spark, march(4, 12), march(11, 12))
    assert to_multiset(result_df.select("updated_at")) == to_multiset(
        [(march(4, 12),), (march(11, 11),)]
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert {
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    } == {True}


def create_unconfigured_session(master, warehouse_dir):
    session = Mock(conf={"spark.sql.warehouse.dir": warehouse_dir})
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_root_falls_back_to_temp_dir_in_local_mode():
    session = create_unconfigured_session("local[2]", "file:/tables")
    get_scratch_root(session)
    (checkpoint_dir,) = session.sparkContext.setCheckpointDir.call_args.args
    assert Path(checkpoint_dir).is_dir()


def test_scratch_root_requires_shared_storage_on_cluster():
    session = create_unconfigured_session("yarn", "hdfs:/tables")
    get_scratch_root(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:/tables/checkpoints"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(create_unconfigured_session("yarn", "file:/tables"))
