"""Fault injection: interrupt a job mid-write to test crash recovery."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.sources.warehouse import Relation, Table, Warehouse

logger = logging.getLogger(__name__)


class _SimulatedCrash(Exception):
    """Raised to simulate a crash during a write."""


@dataclass(frozen=True, kw_only=True)
class _CrashingWarehouse(Warehouse):
    stop_in: Relation

    def write_files(self, table: Table, df: DataFrame, *partition_by: str) -> str:
        if table.relation != self.stop_in:
            return super().write_files(table, df, *partition_by)
        raise _SimulatedCrash(
            super().write_files(table, df.sample(0.5, seed=0), *partition_by)
        )


@contextmanager
def simulate_write_crash(
    warehouse: Warehouse, relation: Relation
) -> Iterator[Warehouse]:
    """Yield a handle to ``warehouse`` that crashes halfway through a write to ``relation``.

    The exception exits the ``with`` block and is suppressed. Partial output remains, as after a real crash.
    """
    try:
        yield _CrashingWarehouse(
            warehouse.spark, warehouse.root, warehouse.namespace, stop_in=relation
        )
    except _SimulatedCrash as exc:
        logger.info("Stopped with an unfinished write in %s", exc)
