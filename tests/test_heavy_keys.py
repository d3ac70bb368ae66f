"""A card with most of the rows is spread over tasks without broadcasts or adaptive execution."""

from __future__ import annotations

from pyspark.sql import functions as F

from txnfeatures.functions.columns import heavy_keys, spread_join


def test_a_dominant_key_spreads_over_tasks(spark):
    rows = spark.range(4000).select(
        F.col("id").alias("TransactionID"), F.when(F.col("id") % 9 == 0, None).when(F.col("id") % 3 == 0, F.col("id")).otherwise(F.lit(7)).alias("card1"))
    table = rows.where("card1 is not null").groupBy("card1").agg(F.count(F.lit(1)).alias("n"))
    assert heavy_keys(rows, "card1") == [7]
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = spread_join(rows, table, "card1")
        tasks = joined.where("card1 = 7").groupBy(F.spark_partition_id().alias("task")).count().collect()
        assert len(tasks) >= 6 and max(r["count"] for r in tasks) < 0.5 * sum(r["count"] for r in tasks)
        plain = rows.join(table, "card1", "left")
        assert sorted(map(repr, joined.select("TransactionID", "card1", "n").collect())) == sorted(map(repr, plain.select("TransactionID", "card1", "n").collect()))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert heavy_keys(rows.limit(0), "card1") == []
