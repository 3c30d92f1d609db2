"""Warehouse layers, tables and views in the Spark catalog, updated with a write-then-publish pattern.

Overwriting Parquet in place corrupts a table if the job fails midway. Every write here goes to a
new folder, and a catalog statement then points the table or partition at it. Readers see either the
old rows or the new ones, a table can be rebuilt from itself, and updates never delete files.

The catalog is the source of truth for published data, so a warehouse that outlives its session needs a
metastore. Each table supports one writer at a time. Partition names are Hive-style paths, such as
``sales_date=2024-03-01/slot=2``, so partition values must be dates, numbers or plain identifiers.
"""

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial, reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit
from pyspark.sql.types import StructType

from tallyhouse.concurrency import run_concurrently, task_count_for_rows
from tallyhouse.paths import (
    make_folder,
    list_nested_folders,
    qualify_path,
    list_subfolders,
)
from tallyhouse.scratch import new_scratch_path

LAYERS = ("raw", "staging", "intermediate", "snapshots", "marts")

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_sandboxes: list["Warehouse"] = []


@dataclass(frozen=True)
class Relation:
    """The identifier of a warehouse table or view, with its table and column comments."""

    layer: str
    name: str
    description: str | None = None
    column_descriptions: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Warehouse:
    """One catalog database per layer, named ``<namespace>_<layer>``, with files under ``root``."""

    spark: SparkSession
    root: str
    namespace: str = "analytics"

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[a-z]\w*", self.namespace, re.ASCII):
            raise ValueError(
                f"namespace must be a plain lower-case name, not {self.namespace!r}"
            )

    @classmethod
    def sandbox(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch folder."""
        sandbox = cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            f"sandbox_{uuid.uuid4().hex[:12]}",
        )
        _sandboxes.append(sandbox)
        return sandbox

    def database(self, layer: str) -> str:
        """Return the catalog database name for a layer."""
        return f"{self.namespace}_{layer}"

    def folder(self, *segments: str) -> str:
        """Return the qualified path of a folder under the warehouse root."""
        return qualify_path(self.spark, "/".join([self.root, *segments]))

    def create_layers(self, *layers: str) -> None:
        """Create any missing databases for the given layers (all layers by default)."""
        for layer in layers or LAYERS:
            database = self.database(layer)
            if not self.spark.catalog.databaseExists(database):
                location = _quote_literal(self.folder(layer))
                self.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}"
                )

    def table(self, relation: Relation) -> "Table":
        """Return a handle to a relation, which may not exist yet."""
        return Table(self, relation)

    def stored_tables(self) -> list["Table"]:
        """List the published tables in all layers. Views store no data and are excluded."""
        catalog = self.spark.catalog
        return [
            self.table(Relation(layer, entry.name, entry.description))
            for layer in LAYERS
            if catalog.databaseExists(self.database(layer))
            for entry in catalog.listTables(self.database(layer))
            if entry.tableType == "EXTERNAL"
        ]

    def write_files(self, table: "Table", rows: DataFrame, *partition_by: str) -> str:
        """Write ``rows`` to a new, unpublished folder of ``table`` and return its path."""
        folder = f"{table.folder}/{new_write_id()}"
        rows.write.partitionBy(*partition_by).parquet(folder)
        return folder


@dataclass(frozen=True)
class Table:
    """A relation bound to a specific warehouse."""

    warehouse: Warehouse
    relation: Relation

    @property
    def spark(self) -> SparkSession:
        """The session whose catalog holds the relation."""
        return self.warehouse.spark

    @property
    def name(self) -> str:
        """The qualified table name for use in SQL."""
        return f"{self.warehouse.database(self.relation.layer)}.{self.relation.name}"

    @property
    def folder(self) -> str:
        """The base path for all writes to this table."""
        return self.warehouse.folder(self.relation.layer, self.relation.name)

    def exists(self) -> bool:
        """Return whether the relation is in the catalog, completing an interrupted table swap if needed."""
        if self.spark.catalog.tableExists(self.name):
            return True
        has_replacement = self.spark.catalog.tableExists(self._successor)
        if has_replacement:
            self._rename_successor()
        return has_replacement

    def read(self) -> DataFrame:
        """Read the published rows."""
        return self.spark.table(self.name)

    def description(self) -> str | None:
        """Return the table comment from the catalog."""
        return self.spark.catalog.getTable(self.name).description

    def column_descriptions(self) -> dict[str, str | None]:
        """Map each column name to its catalog comment, in schema order."""
        return {
            column.name: column.metadata.get("comment") for column in self.read().schema
        }

    def publish_view(self, query: str) -> None:
        """Create or replace the relation as a view, which stores no rows and never needs a rebuild."""
        self.warehouse.create_layers(self.relation.layer)
        comment = _format_comment_clause(self.relation.description)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} {comment} AS {query}")

    def replace(self, rows: DataFrame, *partition_by: str) -> None:
        """Replace the table's contents with ``rows``, which may be derived from it and may change its schema."""
        is_published = self._is_replaceable()
        self.warehouse.create_layers(self.relation.layer)
        if partition_by:
            self.redefine(
                rows.schema, partition_by, self.write_partitions(rows, *partition_by)
            )
            return
        folder = self.warehouse.write_files(self, rows)
        if not is_published:
            self._create(self.name, rows.schema, folder)
        elif self._is_defined_as(rows.schema):
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {_quote_literal(folder)}"
            )
        else:
            self._create_successor(rows.schema, folder)
            self._hand_over()

    def redefine(
        self,
        schema: StructType,
        partition_by: Sequence[str],
        locations: Mapping[str, str],
        defaults: Mapping[str, str] | None = None,
    ) -> None:
        """Atomically redefine the table to contain exactly the given partitions.

        No single statement can repoint multiple partitions, so a replacement table is swapped in.
        """
        self._is_replaceable()
        self._create_successor(schema, self.folder, partition_by, defaults)
        self._add_partitions(self._successor, locations)
        self._hand_over()

    def create_partitioned(
        self,
        schema: StructType,
        *partition_by: str,
        defaults: Mapping[str, str] | None = None,
    ) -> None:
        """Create the table if it does not exist. ``defaults`` maps column names to SQL expressions."""
        if self.exists():
            return
        if list_subfolders(self.spark, self.folder):
            raise RuntimeError(
                f"{self.name} has files but is not in the catalog; use its metastore."
            )
        self.warehouse.create_layers(self.relation.layer)
        self._create(
            self.name,
            schema,
            make_folder(self.spark, self.folder),
            partition_by,
            defaults,
        )

    def put_partition(self, rows: DataFrame, **partition_spec: int | str) -> None:
        """Atomically add or replace the partition identified by ``partition_spec`` with ``rows``."""
        schema = StructType(list(rows.schema))
        for column, value in partition_spec.items():
            schema.add(column, "string" if isinstance(value, str) else "long")
        self.create_partitioned(schema, *partition_spec)
        self._publish_partitions(
            {
                format_partition_name(**partition_spec): self.warehouse.write_files(
                    self, rows
                )
            }
        )

    def write_partitions(
        self,
        rows: DataFrame,
        *partition_by: str,
        retained: DataFrame | None = None,
        retained_from: DataFrame | None = None,
    ) -> dict[str, str]:
        """Write ``rows`` without publishing them, and return the location of each partition.

        ``rows`` are rebalanced by partition, with large partitions split across tasks. Rows ``retained`` from
        existing partitions are already colocated and are written without a shuffle. A partitioned write sorts
        each task's entire input, so only the smallest retained partitions are written along with ``rows``;
        the rest go directly to their folders, one write per partition. If selecting ``retained`` requires a
        join, pass its source as ``retained_from``, which is then used to estimate partition sizes instead.
        """
        output_df, overflow_partitions = rows.hint("rebalance", *partition_by), []
        partition_expr = _partition_name_expr(partition_by)
        if retained is not None:
            overflow_partitions = _find_overflow_partitions(
                retained if retained_from is None else retained_from, partition_expr
            )
            output_df = output_df.unionByName(
                retained.where(~partition_expr.isin(overflow_partitions))
            )
        folder = self.warehouse.write_files(self, output_df, *partition_by)

        def write_retained_partition(name: str) -> None:
            partition_df = (
                retained.where(_is_in_partition(name, retained.schema))
                .select(*rows.columns)
                .drop(*partition_by)
            )
            partition_df.write.parquet(f"{folder}/{name}", mode="append")

        writes = (
            partial(write_retained_partition, name) for name in overflow_partitions
        )
        run_concurrently(
            self.spark, *writes, at_most=self.spark.sparkContext.defaultParallelism
        )
        return {
            name: f"{folder}/{name}"
            for name in list_nested_folders(self.spark, folder, len(partition_by))
        }

    def add_partitions(self, rows: DataFrame, *partition_by: str) -> None:
        """Write ``rows`` and atomically publish their partitions, which must not already exist."""
        self.create_partitioned(rows.schema, *partition_by)
        self._add_partitions(self.name, self.write_partitions(rows, *partition_by))

    def replace_partitions(
        self,
        rows: DataFrame,
        *partition_by: str,
        retained: DataFrame | None = None,
        retained_from: DataFrame | None = None,
    ) -> None:
        """Overwrite the partitions present in ``rows`` or in the ``retained`` existing rows.

        All data is written first. New partitions are then added, and existing ones are repointed in name order.
        """
        self.create_partitioned(rows.schema, *partition_by)
        locations = self.write_partitions(
            rows, *partition_by, retained=retained, retained_from=retained_from
        )
        self._publish_partitions(locations)

    def partitions(self, prefix: str = "") -> list[str]:
        """List published partition names. ``prefix`` limits the catalog query to a full or partial partition spec."""
        partitions_df = self.spark.sql(
            f"SHOW PARTITIONS {self.name} {_format_partition_clause(prefix) if prefix else ''}"
        )
        return [name for (name,) in partitions_df.collect()]

    def location_of(self, partition: str) -> str:
        """Return the storage location of a published partition."""
        details = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.name} {_format_partition_clause(partition)}"
        ).collect()
        return next(value for name, value, _ in details if name == "Location")

    def rename_partition(self, partition: str, new_name: str) -> None:
        """Rename a partition, publishing its files under new partition values."""
        self.spark.sql(
            f"ALTER TABLE {self.name} {_format_partition_clause(partition)} RENAME TO {_format_partition_clause(new_name)}"
        )

    def drop_partition(self, partition: str) -> None:
        """Drop a partition from the catalog without deleting its files."""
        self._is_replaceable()
        self.spark.sql(
            f"ALTER TABLE {self.name} DROP {_format_partition_clause(partition)}"
        )

    def unused_folders(self) -> list[str]:
        """List orphaned write or partition folders that were replaced or never published.

        A retention job may delete them once all readers and writers that started earlier have finished.
        """
        table_subpath = f"/{self.relation.layer}/{self.relation.name}/"
        file_segments = (
            path.rpartition(table_subpath)[2].split("/")
            for path in self.read().inputFiles()
        )
        referenced_folders = {
            tuple(segments[:depth])
            for segments in file_segments
            for depth in range(1, len(segments))
        }

        def find_unused_folders(*segments: str) -> list[str]:
            folder = "/".join([self.folder, *segments])
            if segments and segments not in referenced_folders:
                return [folder]
            return [
                unused
                for name in list_subfolders(self.spark, folder)
                for unused in find_unused_folders(*segments, name)
            ]

        return find_unused_folders()

    @property
    def _successor(self) -> str:
        return f"{self.name}__next"

    def _rename_successor(self) -> None:
        self.spark.sql(f"ALTER TABLE {self._successor} RENAME TO {self.name}")

    def _create_successor(
        self,
        schema: StructType,
        location: str,
        partition_by: Sequence[str] = (),
        defaults: Mapping[str, str] | None = None,
    ) -> None:
        # Recovery treats a replacement with no target table as complete, so create an empty target first.
        if not self.exists():
            self._create(self.name, schema, location, partition_by, defaults)
        self.spark.sql(f"DROP TABLE IF EXISTS {self._successor}")
        self._create(self._successor, schema, location, partition_by, defaults)

    def _hand_over(self) -> None:
        self.spark.sql(f"DROP TABLE {self.name}")
        self._rename_successor()

    def _is_replaceable(self) -> bool:
        """Return whether there is a table to replace. Raise if it is managed, since Spark would delete its files."""
        if not self.exists():
            return False
        if self.spark.catalog.getTable(self.name).tableType == "MANAGED":
            raise RuntimeError(
                f"{self.name} is a managed table; replacing it could delete its files."
            )
        return True

    def _is_defined_as(self, schema: StructType) -> bool:
        """Return whether the existing table is unpartitioned and matches ``schema`` and the relation's comments."""
        descriptions = self.relation.column_descriptions
        expected_columns = [
            (column.name, column.dataType.simpleString(), descriptions.get(column.name))
            for column in schema
        ]
        actual_columns = self.spark.sql(f"DESCRIBE TABLE {self.name}").collect()
        return (
            actual_columns == expected_columns
            and self.description() == self.relation.description
        )

    def _create(
        self,
        name: str,
        schema: StructType,
        location: str,
        partition_by: Sequence[str] = (),
        defaults: Mapping[str, str] | None = None,
    ) -> None:
        default_clauses = {
            column: f"DEFAULT {sql}" for column, sql in (defaults or {}).items()
        }
        columns_ddl = ", ".join(
            f"`{column.name}` {column.dataType.simpleString()} "
            f"{default_clauses.get(column.name, '')} "
            f"{_format_comment_clause(self.relation.column_descriptions.get(column.name))}"
            for column in schema
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE {name} ({columns_ddl}) USING parquet {partition_clause} "
            f"{_format_comment_clause(self.relation.description)} LOCATION {_quote_literal(location)}"
        )

    def _publish_partitions(self, locations: Mapping[str, str]) -> None:
        existing_partitions = [
            name for name in sorted(locations) if self.partitions(name)
        ]
        self._add_partitions(
            self.name,
            {name: locations[name] for name in locations.keys() - existing_partitions},
        )
        for name in existing_partitions:
            self.spark.sql(
                f"ALTER TABLE {self.name} {_format_partition_clause(name)} SET LOCATION {_quote_literal(locations[name])}"
            )

    def _add_partitions(self, table_name: str, locations: Mapping[str, str]) -> None:
        if locations:
            partition_clauses = (
                f"{_format_partition_clause(name)} LOCATION {_quote_literal(folder)}"
                for name, folder in locations.items()
            )
            self.spark.sql(
                f"ALTER TABLE {table_name} ADD {' '.join(partition_clauses)}"
            )


def drop_sandboxes(spark: SparkSession) -> None:
    """Drop the sandboxes that this process created in ``spark``, including their table files.

    DataFrames that read from them cannot be used afterwards.
    """
    for sandbox in [warehouse for warehouse in _sandboxes if warehouse.spark is spark]:
        for layer in LAYERS:
            spark.sql(f"DROP DATABASE IF EXISTS {sandbox.database(layer)} CASCADE")
        _sandboxes.remove(sandbox)


def format_partition_name(**partition_spec: int | str) -> str:
    """Format a full or partial partition spec as a Hive-style partition name."""
    return "/".join(f"{column}={value}" for column, value in partition_spec.items())


def new_write_id() -> str:
    """Generate a unique write ID that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def _partition_name_expr(partition_by: Sequence[str]) -> Column:
    """Build an expression for the folder name that a partitioned write assigns to each row."""
    values = (
        coalesce(col(column).cast("string"), lit(_NULL_PARTITION))
        for column in partition_by
    )
    return concat_ws(
        "/",
        *(
            concat(lit(f"{column}="), value)
            for column, value in zip(partition_by, values)
        ),
    )


def _is_in_partition(partition: str, schema: StructType) -> Column:
    """Build a predicate matching the rows in ``partition``. It also allows data skipping on unpartitioned files."""
    partition_spec = (segment.split("=", 1) for segment in partition.split("/"))
    predicates = (
        col(column).eqNullSafe(
            lit(None if value == _NULL_PARTITION else value).cast(
                schema[column].dataType
            )
        )
        for column, value in partition_spec
    )
    return reduce(and_, predicates)


def _find_overflow_partitions(rows: DataFrame, partition_expr: Column) -> list[str]:
    """Return the partitions that do not fit in a single task when packed smallest first."""
    row_counts = dict(rows.groupBy(partition_expr).count().collect())
    names = sorted(row_counts, key=row_counts.get)
    running_totals = accumulate(row_counts[name] for name in names)
    return [
        name
        for name, total in zip(names, running_totals)
        if task_count_for_rows(rows.sparkSession, total) > 1
    ]


def _format_partition_clause(partition: str) -> str:
    partition_spec = (segment.split("=", 1) for segment in partition.split("/"))
    return "PARTITION ({})".format(
        ", ".join(
            f"{column} = {_quote_literal(value)}" for column, value in partition_spec
        )
    )


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _format_comment_clause(text: str | None) -> str:
    return "" if text is None else f"COMMENT {_quote_literal(text)}"
