"""Exact order statistics per group without gathering a group into one task.

A group here is a card, or a column of a long-form table. One card may hold a
third of all rows, and a column like ``TransactionID`` has as many distinct
values as rows. Spark's exact ``percentile`` keeps each group's values in one
aggregation buffer, and a window ``partitionBy(group)`` sorts the whole group in
one task. Both fail on such groups at scale. This module does the following:

1. It pre-aggregates to distinct ``(group, value) -> count``, which is map-side
   combined.
2. It range-partitions those pairs over ``(group, value)``, so a large group is
   spread over many balanced partitions.
3. It computes prefix counts inside each partition with a window keyed by
   ``(partition, group)``.
4. It adds each partition's offset from a small table of partition totals.

The result gives each distinct value the number of values below it in its
group. Quantiles, average ranks and rank-based cut points all follow from that
count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Distinct (keys..., value) with their row count ``cnt``; null values dropped."""
    return df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("cnt"))


def prefix_counts(counts: DataFrame, keys: Sequence[str], value: str, cnt: str = "cnt",
                  partitions: int | None = None) -> DataFrame:
    """Add ``below`` (rows of the group with a smaller value) and ``total`` (rows of the group).

    ``counts`` holds one row per distinct (keys..., value). The range-partitioned
    table is checkpointed once, so the partition ids that tie the two halves of
    the computation together are fixed even if an executor is lost.
    """
    spark = counts.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = [F.col(k) for k in keys] + [F.col(value)]
    ranged = (
        counts.repartitionByRange(max(n, 1), *ordered)
        .withColumn("_pid", F.spark_partition_id())
    )
    from ..session import shared_dir

    shared_dir(spark)
    ranged = ranged.checkpoint(eager=True)
    part = Window.partitionBy("_pid", *keys)
    local = ranged.withColumn(
        "_local_below",
        F.coalesce(F.sum(cnt).over(part.orderBy(value).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    totals = ranged.groupBy("_pid", *keys).agg(F.sum(cnt).alias("_part_total"))
    group = Window.partitionBy(*keys)
    offsets = (
        totals
        .withColumn("_offset", F.coalesce(
            F.sum("_part_total").over(group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)))
        .withColumn("total", F.sum("_part_total").over(group))
        .drop("_part_total")
    )
    return (
        local.join(offsets, ["_pid", *keys])
        .withColumn("below", (F.col("_offset") + F.col("_local_below")).cast("long"))
        .withColumn("total", F.col("total").cast("long"))
        .drop("_pid", "_offset", "_local_below")
    )


def value_at(position: Column, value: str = "value") -> Column:
    """Aggregate: the value whose 0-based sorted positions include ``position``.

    Rows are prefix-counted distinct values; the wanted one has the largest
    ``below`` not above the position, which is the largest such value.
    """
    return F.max(F.when(F.col("below") <= position, F.col(value)))


def quantiles_from(ranked: DataFrame, keys: Sequence[str], value: str, fractions: Sequence[float],
                   names: Sequence[str]) -> DataFrame:
    """Quantiles per group from a :func:`prefix_counts` table."""
    aggs = [F.first("total").alias("rows")]
    for p, name in zip(fractions, names):
        pos = F.lit(float(p)) * (F.col("total") - 1)
        lo = F.floor(pos)
        hi = F.least(lo + 1, F.col("total") - 1)
        aggs += [value_at(lo, value).alias(f"_{name}_lo"), value_at(hi, value).alias(f"_{name}_hi"),
                 F.first(pos - lo).alias(f"_{name}_frac")]
    grouped = ranked.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys] + [F.col("rows")]
    for name in names:
        lo_v, hi_v, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        out.append(F.when(frac == 0, lo_v).otherwise(lo_v + frac * (hi_v - lo_v)).alias(name))
    return grouped.select(*out)


def quantiles(df: DataFrame, keys: Sequence[str], value: str, fractions: Sequence[float],
              names: Sequence[str]) -> DataFrame:
    """Exact linearly interpolated quantiles per group, at 0-based position p * (n - 1).

    Returns one row per group with ``rows`` (non-null values) and one column per
    fraction. The same interpolation as NumPy's default ``linear`` method.
    """
    ranked = prefix_counts(value_counts(df, keys, value), keys, value)
    return quantiles_from(ranked, keys, value, fractions, names)


def average_ranks_from(ranked: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per distinct value: the average 1-based rank of its ties over the group size."""
    return ranked.select(
        *keys, value,
        ((F.col("below") + (F.col("cnt") + 1) / 2.0) / F.col("total")).alias("avg_rank_fraction"),
    )


def average_ranks(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per distinct (keys..., value): the average 1-based rank of its ties over the group size."""
    return average_ranks_from(prefix_counts(value_counts(df, keys, value), keys, value), keys, value)


def numbered(df: DataFrame, order: Column, name: str = "number") -> DataFrame:
    """Number all rows from 0 in the given order, in many tasks; the result is a stored table."""
    from ..session import stored

    ranged = stored(df.withColumn("_order", order).repartitionByRange("_order").withColumn("_pid", F.spark_partition_id()), "ranged-rows")
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    offsets = ranged.groupBy("_pid").count().select("_pid", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_offset"))
    inside = F.row_number().over(Window.partitionBy("_pid").orderBy("_order"))
    return ranged.withColumn("_inside", inside).join(F.broadcast(offsets), "_pid").withColumn(
        name, F.col("_offset") + F.col("_inside") - 1).drop("_pid", "_order", "_inside", "_offset")


def prefix_sums(df: DataFrame, keys: Sequence[str], value: str, amounts: Sequence[str]) -> DataFrame:
    """Replace each amount by its sum over the group's rows up to and including this value.

    ``df`` holds one row per (keys..., value). Like :func:`prefix_counts`, it spreads
    a large group over many tasks.
    """
    from ..session import stored

    ranged = stored(df.repartitionByRange(*[F.col(k) for k in keys], F.col(value)).withColumn("_pid", F.spark_partition_id()), "ranged-values")
    inside = Window.partitionBy("_pid", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_pid", *keys).agg(*[F.sum(a).alias(f"_{a}") for a in amounts])
        .select("_pid", *keys, *[F.coalesce(F.sum(f"_{a}").over(earlier), F.lit(0)).alias(f"_{a}") for a in amounts]))
    return ranged.withColumns({a: F.sum(a).over(inside) for a in amounts}).join(offsets, ["_pid", *keys]).select(
        *keys, value, *[(F.col(a) + F.col(f"_{a}")).alias(a) for a in amounts])
