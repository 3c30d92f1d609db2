"""Test that concurrent actions have isolated local properties and all run to completion."""

import threading

import pytest

from tallyhouse.concurrency import run_concurrently


def test_each_action_gets_isolated_copy_of_local_properties(spark):
    sc = spark.sparkContext
    write_barrier = threading.Barrier(2, timeout=60)

    def extend_label(suffix):
        sc.setLocalProperty("label", sc.getLocalProperty("label") + suffix)
        write_barrier.wait()
        return sc.getLocalProperty("label")

    sc.setLocalProperty("label", "run")
    assert run_concurrently(
        spark, lambda: extend_label(" a"), lambda: extend_label(" b")
    ) == ["run a", "run b"]
    assert sc.getLocalProperty("label") == "run"


def test_exception_propagates_after_other_actions_complete(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
