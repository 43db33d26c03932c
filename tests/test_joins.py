"""The join with a usually small table gives the same rows within and beyond its limit."""

from __future__ import annotations

from relaycast.operators.joins import join_small


def test_limit_changes_the_plan_only(spark):
    rows = spark.range(100).selectExpr("id", "id % 7 as key")
    table = spark.range(5).selectExpr("id as key", "id * id as value")
    small, large = join_small(rows, table, "key"), join_small(rows, table, "key", most=3)
    assert sorted(small.collect()) == sorted(large.collect()) and small.count() == 72
    assert "BroadcastHashJoin" in small._jdf.queryExecution().sparkPlan().toString()
