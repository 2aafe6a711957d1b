"""Keyed joins in which one key holds a third of all rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from quire.operators.joins import hot_keys, join_by_key


def test_a_hot_key_is_spread_over_many_tasks(spark):
    left = spark.range(30_000).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 1000).alias("k"), F.col("id").alias("a"))
    right = spark.createDataFrame([(k % 500, k) for k in range(1000)] + [(None, 1)], "k long, b long")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = join_by_key(left, right, ["k"])
        tasks = joined.where("k = 7").select(F.spark_partition_id().alias("task")).groupBy("task").count().collect()
        rows = Counter(map(tuple, joined.select("k", "a", "b").collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert rows == Counter(map(tuple, left.join(right, "k").select("k", "a", "b").collect()))
    assert len(tasks) == 8 and max(t["count"] for t in tasks) < 0.5 * sum(t["count"] for t in tasks)


def test_null_keys_match_nothing_and_empty_sides_give_nothing(spark):
    some = spark.createDataFrame([(None, 1), (1, 2)], "k int, a int")
    other = some.withColumnRenamed("a", "b")
    assert [tuple(r) for r in join_by_key(some, other, ["k"]).collect()] == [(1, 2, 2)]
    assert join_by_key(some.limit(0), other, ["k"]).collect() == []
    assert hot_keys(some.limit(0), ["k"]).collect() == []
