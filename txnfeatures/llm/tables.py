"""Small helpers that the corpus operators share: written intermediate tables and running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    Later stages then start from stored files: a lost executor costs no
    recomputation, and a join on a pre-aggregated table gets an exchange of its
    own, which lets adaptive execution split hot keys.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_alone(df: DataFrame, name: str) -> DataFrame:
    """Like :func:`written`, and free the disk that the table's own shuffles took as soon as it is complete."""
    conf, key = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key)
    conf.set(key, "true")
    try:
        return written(df, name)
    finally:
        conf.set(key, before)


def running_total(df: DataFrame, group: str, order: list[str], value: str, name: str,
                  ranges: Column | None = None) -> DataFrame:
    """Add the sum of ``value`` over the group's earlier rows, in the given order.

    ``ranges`` must rise with the order. It cuts the rows into ranges, so a group
    with a third of all rows is summed in many tasks; a small table of range
    totals links them. Without it ``order[0]`` must be a 64-bit hash, of which
    equal stretches are taken. Null groups form one group.
    """
    if ranges is None:
        stretches = 1 + int(df.count() ** 0.5)
        ranges = F.floor((F.shiftright(order[0], 16) + F.lit(1 << 47)) / F.lit(((1 << 48) // stretches) + 1))
    ranged = df.withColumn("_range", ranges.cast("long"))
    earlier = Window.partitionBy("_group").orderBy("_start_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = written(
        ranged.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_start_range")).agg(F.sum(value).alias("_sum"))
        .select("_group", "_start_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")), "range-starts")
    inside = Window.partitionBy(group, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_start_range")))
        .withColumn(name, (F.col("_start") + F.col("_inside")).cast("long"))
        .drop("_range", "_inside", "_group", "_start_range", "_start")
    )


def packed(df: DataFrame, key: str) -> DataFrame:
    """(key, row): whole rows in one column, so a join cannot clash with their names; ``row.*`` unpacks them."""
    return df.select(F.col(key).alias("key"), F.struct("*").alias("row"))
