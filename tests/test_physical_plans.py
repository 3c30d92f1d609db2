"""Physical plans retain the optimizations needed to scale on a large cluster."""

import re

import pytest

from tallyhouse.history import queries as history
from tallyhouse.ingest import queries as ingest
from tallyhouse.models import queries as models
from tallyhouse.operators.joins import BROADCAST_BYTES_SETTING, Lookup
from tallyhouse.reports import queries as reports
from tests.support import override_spark_conf

JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df, mode="formatted"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    static_plan_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with override_spark_conf(spark, static_plan_conf):
        yield explain


def test_fact_query_uses_column_pruning_and_predicate_pushdown(
    spark, small_dir, plan_of
):
    plan = plan_of(models.latest_sales_days(spark, small_dir))
    assert "EqualTo(status,completed)" in plan and "TakeOrderedAndProject" in plan
    assert "customer_id" not in plan


@pytest.mark.parametrize(
    "query",
    [
        history.sales_by_customer_version,
        history.customers_as_of_runs,
        history.customer_history_backfill,
        ingest.coerce_timestamp_formats,
        ingest.require_columns,
        reports.daily_sales_restatements,
        reports.daily_sales_schedule_replay,
        reports.pending_backlog,
        reports.rolling_sales_trend,
    ],
)
def test_plan_has_no_cartesian_products_nested_loop_joins_or_python_udfs(
    spark, small_dir, plan_of, query
):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython", plan_of(query(spark, small_dir))
    )


@pytest.mark.parametrize("query", [reports.top_products_by_month])
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, plan_of, query):
    assert re.search(
        r"WindowGroupLimit .*Partial", plan_of(query(spark, small_dir), "simple")
    )


def test_lookup_is_broadcast_only_within_size_threshold(spark, plan_of):
    lookup = Lookup.of(spark.range(100), ["id"])
    assert "Broadcast" in plan_of(lookup.join_to(spark.range(10)))
    with override_spark_conf(spark, {BROADCAST_BYTES_SETTING: "100"}):
        assert "Broadcast" not in plan_of(lookup.join_to(spark.range(10)))
