"""Plan shapes that matter at scale, checked with automatic broadcast off
(as when the planner's size estimates are those of a very large input)."""

from __future__ import annotations

import re

import pytest

from aerograph.plans import graph, readings
from aerograph.sources import tables


@pytest.fixture()
def big_estimates(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_wins_is_combined_before_the_shuffle(big_estimates, sf001):
    plan = plan_of(graph.measurement_nodes_job(big_estimates, sf001))
    assert "partial_max_by" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_flagship_shuffles_the_measurements_once(spark, sf001):
    # The per-city side is stored first, so Spark's own threshold sees its size in bytes.
    plan = plan_of(graph.city_measurements_job(spark, sf001))
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1


def test_json_parsed_once_per_message(spark, sf001):
    plan = plan_of(graph.measurement_nodes(tables.station_messages(spark, sf001)))
    assert plan.count("from_json") == 1


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    plan = plan_of(readings.top_polluted_cities_job(spark, sf001))
    assert "WindowGroupLimit" in plan
