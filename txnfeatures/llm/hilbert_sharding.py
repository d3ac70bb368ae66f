"""Cut a corpus into shards along a Hilbert curve over its metadata.

Each metadata column is quantised at its own quantiles. A Hilbert curve runs
through the resulting grid and never jumps, so documents close on the curve are
close in every column. Shards are equal runs of that order. A filter on any of
the columns then needs only some of the files.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ranks import prefix_counts
from ..functions.shipping import ship
from .tables import written

ship(__name__)

BITS = 6


def hilbert_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of each grid cell (one row per cell, one column per dimension)."""
    x = cells.T.astype(np.int64).copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        p = q - 1
        for i in range(n):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & p)
            x[0] ^= np.where(high, p, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        flip ^= np.where((x[-1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= flip
    index = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            index = (index << 1) | ((x[i] >> b) & 1)
    return index


def _text_cell(df: DataFrame, name: str, cells: int) -> Column:
    """A text column's cell: how many of its quantiles come before the whole text. Null counts as empty."""
    value = F.coalesce(F.col(name), F.lit(""))
    ranked = prefix_counts(df.select(value.alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("cnt")), [], "value")
    reached = [F.floor(rows * cells / F.col("total")) for rows in (F.col("below"), F.col("below") + F.col("cnt"))]
    cuts = [F.lit(r.value) for r in ranked.where(reached[0] < reached[1]).select("value").collect()]  # at most one per cell
    return F.size(F.filter(F.array(*cuts).cast("array<string>"), lambda cut: cut < value)).cast("double")


def _number(df: DataFrame, name: str) -> Column:
    """A column as a number in the column's own order, null as lowest."""
    if dict(df.dtypes)[name] in ("date", "timestamp", "timestamp_ntz"):
        number = F.col(name).cast("timestamp").cast("double")
    else:
        number = F.col(name).try_cast("double")
    return F.coalesce(F.when(~F.isnan(number), number), F.lit(-1.0e308))


def with_curve(df: DataFrame, dimensions: list[str], name: str = "curve_index", bits: int = BITS) -> DataFrame:
    """Add each row's position on the curve through the quantised ``dimensions``."""
    cells = 1 << bits
    texts = {d for d in dimensions if dict(df.dtypes)[d] == "string"}
    numbers = [_text_cell(df, d, cells) if d in texts else _number(df, d) for d in dimensions]
    steps = [k / cells for k in range(1, cells)]
    cuts = df.agg(F.lit(0), *[F.percentile_approx(n, steps, 10_000).alias(d) for d, n in zip(dimensions, numbers) if d not in texts]).first()
    edges = [np.arange(cells - 1.0) if d in texts else np.unique(np.array(cuts[d] or [], float)) for d in dimensions]

    @F.pandas_udf("long")
    def curve(*values: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.column_stack([np.searchsorted(e, v, "left") for e, v in zip(edges, values)]), bits))

    return df.withColumn(name, curve(*numbers))


def copies_together(df: DataFrame, group: str, place: str = "curve_index") -> DataFrame:
    """Give all rows of a group the lowest place that one of them has."""
    df = written(df, "shard-places")
    spread = (
        df.groupBy(F.col(group).alias("_group")).agg(F.min(place).alias("_first"), F.max(place).alias("_last"))
        .where("_first < _last").drop("_last"))
    return (
        df.join(written(spread, "shard-groups"), F.col(group) == F.col("_group"), "left")
        .withColumn(place, F.coalesce("_first", place)).drop("_group", "_first"))


def balanced_runs(df: DataFrame, order: list[str], size: str, group: str, shards: int, whole: float = 0.1) -> DataFrame:
    """Add ``shard`` and ``slot``: runs of the given order with nearly equal sums of ``size``.

    ``order`` must keep the rows of a ``group`` side by side. A cut that would fall
    inside a group moves to the group's nearer end, unless the group is larger than
    the share ``whole`` of a shard. So only such large groups are ever divided.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = written(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()), "shard-order")
    parts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.sum(size).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    offsets = written(parts.select("_part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("_rows", "_size")]), "shard-offsets")
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = written(
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn("_rank", F.col("_rows_before") + F.count(F.lit(1)).over(inside))
        .withColumn("_start", F.col("_size_before") + F.coalesce(F.sum(size).over(inside), F.lit(0)))
        .drop("_part", "_rows_before", "_size_before"), "shard-ranks")
    share = (parts.agg(F.sum("_size")).first()[0] or 0) / shards
    even = [k * share for k in range(1, shards)]
    across = F.array(*[F.lit(cut) for cut in even]).cast("array<double>")
    at_cut = placed.where(F.exists(across, lambda cut: (F.col("_start") < cut) & (cut <= F.col("_start") + F.col(size))))
    groups = [r[0] for r in at_cut.select(group).distinct().collect()]  # at most one per cut
    spans = placed.where(F.col(group).isin(groups)).groupBy(group).agg(
        F.min("_start").alias("low"), F.max(F.col("_start") + F.col(size)).alias("high")).collect()
    cuts = []
    for cut in even:
        ends = [end for s in spans if s.low < cut < s.high and s.high - s.low <= whole * share for end in (s.low, s.high)]
        cuts.append(float(min(ends, key=lambda end: abs(end - cut), default=cut)))
    shard = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]).cast("array<double>"), lambda cut: cut <= F.col("_start")))
    placed = placed.withColumn("shard", shard)
    firsts = placed.groupBy("shard").agg(F.min("_rank").alias("_first"))
    return (
        placed.join(F.broadcast(firsts), "shard")  # one row per shard
        .withColumn("slot", (F.col("_rank") - F.col("_first")).cast("long")).drop("_rank", "_start", "_first"))


def equal_runs(df: DataFrame, order: list[str], shards: int) -> DataFrame:
    """Add ``shard`` and ``slot``: equal runs of the given order, their sizes at most one row apart.

    The rows are range-partitioned and written with their partition number. A
    row's rank is its rank in the partition plus the rows of earlier partitions,
    so no task sees more than one partition. An empty table stays empty.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = written(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()), "shard-order")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    total = ranged.count()
    offsets = written(parts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")), "shard-offsets")
    rank = F.col("_offset") + F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1
    return (
        ranged.join(F.broadcast(offsets), "_part")  # one row per partition
        .withColumn("_rank", rank)
        .withColumn("shard", F.floor(F.col("_rank") * shards / F.lit(max(total, 1))).cast("int"))
        .withColumn("slot", (F.col("_rank") - F.ceil(F.col("shard") * F.lit(total) / shards)).cast("long"))
        .drop("_part", "_offset", "_rank"))


def sharded_documents(docs: DataFrame, dimensions: list[str], shards: int, tie: str = "doc_id") -> DataFrame:
    """The documents with ``curve_index`` and ``shard``, laid out shard by shard in curve order.

    The order is settled on the metadata alone; the texts move once, into their
    final place. Rows equal in curve position and ``tie`` stay in one shard.
    Writing the result keeps the layout: every file covers a small range of each
    dimension. Columns of ``docs`` with these names are replaced.
    """
    docs = with_curve(docs.drop("curve_index", "shard"), dimensions)
    order = ["curve_index", "_tie"]
    ranked = equal_runs(docs.select("curve_index", F.xxhash64(F.col(tie).cast("string")).alias("_tie")), order, shards)
    heads = ranked.where("slot = 0 and shard > 0").select("shard", *order).orderBy("shard").collect()  # one row per shard
    tied = F.xxhash64(F.col(tie).cast("string"))
    shard = F.lit(0)
    for head in heads:
        reached = (F.col("curve_index") > head.curve_index) | ((F.col("curve_index") == head.curve_index) & (tied >= head._tie))
        shard = shard + reached.cast("int")
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return docs.withColumn("shard", shard.cast("int")).repartitionByRange(n, "shard", "curve_index", tie).sortWithinPartitions("shard", "curve_index")
