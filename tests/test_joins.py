"""Joins of skewed rows: the same result, with the hot key spread over tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import bag
from tallyline.operators.joins import lookup_join


@pytest.fixture
def shuffled_joins(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_a_hot_key_is_joined_in_several_tasks(spark, shuffled_joins, how):
    # Two thirds of the rows hold one key, some have none, some keys are unknown.
    n = F.col("id")
    rows = spark.range(3000).select(
        "id", F.when(n % 3 > 0, "hub").when(n % 2 == 0, n.cast("string")).alias("client")
    )
    table = spark.createDataFrame([("hub", 1), ("6", 2), ("12", 3), (None, 4)], "client STRING, agent INT")
    joined = lookup_join(rows, table, ["client"], how)
    assert bag(joined.collect()) == bag(rows.join(table, "client", how).collect())
    hub = joined.where(F.col("client") == "hub")
    assert hub.select(F.spark_partition_id()).distinct().count() > 1


def test_a_table_that_looks_small_is_not_broadcast(spark):
    rows = spark.range(1000).select("id", F.lit("hub").alias("client"))
    table = spark.createDataFrame([("hub", 1)], "client STRING, agent INT")
    joined = lookup_join(rows, table, ["client"])
    assert joined.where("agent = 1").count() == 1000
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
