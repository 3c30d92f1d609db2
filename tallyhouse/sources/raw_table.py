"""The raw orders table that loads append to, and its load audit logs."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr, lit
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.times import day_of
from tallyhouse.schema import LOADED_LINE_SCHEMA
from tallyhouse.sources.warehouse import (
    Relation,
    Table,
    Warehouse,
    new_write_id,
    format_partition_name,
)

RAW_ORDERS = Relation(
    "raw",
    "orders",
    "Order lines as loads appended them; has no key",
    {
        "source": "The file, folder or feed that delivered the line",
        "order_date": "The day of order_ts; unlike a filter on order_ts, one on it skips stored data",
        "updated_date": "The day of updated_at; unlike a filter on updated_at, one on it skips stored data",
        "load_id": "The write that appended the line",
        "part": "The unit in which the line is stored: its load, until loads are compacted",
    },
)
_STATE_COLUMN_COMMENT = {
    "state": "Pending until the load's lines are known to be published, then done"
}
LOAD_LOG = Relation(
    "raw",
    "load_log",
    "The outcome and row counts of every ingested batch",
    _STATE_COLUMN_COMMENT,
)
LOADED_FILES = Relation(
    "raw",
    "loaded_files",
    "The path and content digest of every loaded file",
    _STATE_COLUMN_COMMENT,
)

_SCHEMA = StructType(
    [
        *LOADED_LINE_SCHEMA,
        StructField("source", StringType()),
        StructField("order_date", DateType()),
        StructField("updated_date", DateType()),
        StructField("load_id", StringType()),
        StructField("part", StringType()),
    ]
)
_LOG_COLUMNS = (
    "load_date date, source string, source_rows bigint, kept_rows bigint, "
    "missing_columns array<string>, errors array<string>, outcome string"
)
_DEFAULTS = {"updated_at": "localtimestamp()", "load_date": "current_date()"}


class RawTable:
    """The raw orders table. Appends are atomic because each is published by a single catalog statement."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.table = warehouse.table(RAW_ORDERS)
        self._log = warehouse.table(LOAD_LOG)
        self._files = warehouse.table(LOADED_FILES)

    def create(self) -> None:
        """Create the raw layer and the typed table if they do not exist. Existing rows are unchanged."""
        self.table.create_partitioned(_SCHEMA, "part", defaults=_DEFAULTS)

    def read(self) -> DataFrame:
        """Read all appended order lines."""
        return self.table.read()

    def parts(self) -> list[str]:
        """Return the ``part`` values of the published partitions."""
        return [name.removeprefix("part=") for name in self.table.partitions()]

    def append(
        self,
        lines_df: DataFrame,
        log_entries_df: DataFrame | None = None,
        files_df: DataFrame | None = None,
        load_id: str | None = None,
    ) -> None:
        """Append ``lines_df`` without deduplicating against existing rows. Missing columns use their defaults.

        ``log_entries_df`` and ``files_df`` are written first but only take effect once the lines are published, so
        the tables stay consistent after a failure. A retry with the same ``load_id`` replaces the earlier attempt.
        """
        self._settle()
        load_id = load_id or new_write_id()
        log_updates = [
            (log_table, df)
            for log_table, df in ((self._log, log_entries_df), (self._files, files_df))
            if df is not None
        ]
        if log_updates:
            writes = (
                partial(log_table.put_partition, df, state="pending", load_id=load_id)
                for log_table, df in log_updates
            )
            run_concurrently(self.table.spark, *writes)
        self.table.put_partition(self._as_stored(lines_df, load_id), part=load_id)
        for log_table, _ in log_updates:
            _mark_done(log_table, load_id)

    def append_nights(self, lines_df: DataFrame) -> None:
        """Append multiple nightly loads in one write, with a partition per load date, as if loaded separately."""
        self.create()
        conformed_df = self._as_stored(lines_df, new_write_id())
        self.table.add_partitions(
            conformed_df.withColumn("part", concat_ws("-", "load_id", "load_date")),
            "part",
        )

    def rewrite(self, parts: Iterable[str], new_locations: Mapping[str, str]) -> None:
        """Atomically replace ``parts`` with the partitions in ``new_locations``."""
        self._settle()
        replaced_partitions = {format_partition_name(part=part) for part in parts}
        retained_locations = {
            name: self.table.location_of(name)
            for name in self.table.partitions()
            if name not in replaced_partitions
        }
        self.table.redefine(
            _SCHEMA, ["part"], {**retained_locations, **new_locations}, _DEFAULTS
        )

    def has_log(self) -> bool:
        """Return whether the load log table exists. It may be empty."""
        return self._log.exists()

    def log(self) -> DataFrame:
        """Return the log entries of completed appends."""
        return self._finished(self._log, _LOG_COLUMNS)

    def loaded_files(self) -> DataFrame:
        """Return the ``path`` and ``digest`` of each file in the loaded batches."""
        return self._finished(self._files, "path string, digest string")

    def _finished(self, log_table: Table, columns_ddl: str) -> DataFrame:
        self.create()
        log_table.create_partitioned(
            StructType.fromDDL(f"{columns_ddl}, state string, load_id string"),
            "state",
            "load_id",
        )
        published_ids = [
            load_id
            for load_id, is_published in self._pending(log_table).items()
            if is_published
        ]
        return (
            log_table.read()
            .where((col("state") == "done") | col("load_id").isin(published_ids))
            .drop("state")
        )

    def _pending(self, log_table: Table) -> dict[str, bool]:
        """Map each load ID left pending by an interrupted append to whether its lines were published."""
        pending_partitions = (
            log_table.partitions(format_partition_name(state="pending"))
            if log_table.exists()
            else []
        )
        load_ids = (name.rpartition("=")[2] for name in pending_partitions)
        return {
            load_id: bool(self.table.partitions(format_partition_name(part=load_id)))
            for load_id in load_ids
        }

    def _settle(self) -> None:
        """Commit or roll back pending log entries. Must run while partition names still match their load IDs."""
        self.create()
        for log_table in (self._log, self._files):
            for load_id, is_published in self._pending(log_table).items():
                if is_published:
                    _mark_done(log_table, load_id)
                else:
                    log_table.drop_partition(
                        format_partition_name(state="pending", load_id=load_id)
                    )

    def _as_stored(self, lines_df: DataFrame, load_id: str) -> DataFrame:
        typed_df = lines_df.select(
            *(
                _cast_with_default(field, lines_df)
                for field in self.read().drop("part").schema
            )
        )
        return typed_df.withColumns(
            {
                "order_date": day_of("order_ts"),
                "updated_date": day_of("updated_at"),
                "load_id": lit(load_id),
            }
        )


def _mark_done(log_table: Table, load_id: str) -> None:
    pending_partition, done_partition = (
        format_partition_name(state=state, load_id=load_id)
        for state in ("pending", "done")
    )
    log_table.rename_partition(pending_partition, done_partition)


def _cast_with_default(field: StructField, source_df: DataFrame) -> Column:
    default = field.metadata.get("CURRENT_DEFAULT", "NULL")
    value = col(field.name) if field.name in source_df.columns else expr(default)
    return value.cast(field.dataType).alias(field.name)
