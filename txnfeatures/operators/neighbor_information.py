"""Mutual information between numeric features and a label, from nearest neighbours.

For every row, the distance to the third-nearest row of its own label tells how
densely that label lies there. How many rows of any label lie within the same
distance tells how much the value says about the label. No bins are needed.

All rows count. They are first reduced to distinct values with their counts.
Neighbours are found in sorted ranges, and the few values at the edges of the
ranges are compared once more with each other. The rows within a distance follow
from running totals, so no feature is ever sorted or held in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from .. import config as C
from ..functions import columns as X
from ..functions import ranks as R
from ..functions.shipping import ship
from ..session import small_tasks, stored

ship(__name__)

NEIGHBORS = 3
LEAST = 1e-6


def digamma(x: Column) -> Column:
    """The digamma function of a number of at least 1: ten recurrence steps, then the asymptotic series."""
    y = x + 10.0
    series = F.log(y) - 1 / (2 * y) - 1 / (12 * y ** 2) + 1 / (120 * y ** 4) - 1 / (252 * y ** 6) + 1 / (240 * y ** 8)
    return series - sum((1 / (x + float(i)) for i in range(10)), F.lit(0.0))


def farthest_within(x: np.ndarray, distance: np.ndarray, steps: int = 0) -> np.ndarray:
    """The largest double whose computed difference from ``x`` is at most ``distance``, moved up by ``steps`` doubles.

    ``x + distance`` can miss it by rounding. Doubles sort like integers once the
    bits of negative ones are mirrored, so the edge is found by halving.
    """
    def mirrored(bits: np.ndarray) -> np.ndarray:
        return np.where(bits < 0, np.int64(-(1 << 63)) - bits, bits)

    low = mirrored((x + 0.0).view(np.int64))
    high = np.full_like(low, np.array(np.finfo(float).max).view(np.int64))
    with np.errstate(over="ignore"):
        for _ in range(65):
            middle = (low | high) - ((low ^ high) >> 1)
            inside = mirrored(middle).view(float) - x <= distance
            low, high = np.where(inside, middle, low), np.where(inside, high, middle - 1)
    return mirrored(low + steps).view(float) + 0.0


@F.pandas_udf(DoubleType())
def _upper_edge(x: pd.Series, distance: pd.Series) -> pd.Series:
    return pd.Series(farthest_within(x.to_numpy(float), distance.to_numpy(float)))


@F.pandas_udf(DoubleType())
def _below_lower_edge(x: pd.Series, distance: pd.Series) -> pd.Series:
    return pd.Series(-farthest_within(-x.to_numpy(float), distance.to_numpy(float), 1))


def _neighbor_distance(counts: DataFrame, neighbors: int) -> DataFrame:
    """Add ``distance``: how far the n-th nearest other row of the same feature and label is."""
    keys, row = ["feature", "label"], F.struct("value", "cnt")
    ranged = stored(counts.repartitionByRange(*keys, "value").withColumn("_pid", F.spark_partition_id()), "neighbor-ranges")

    def beside(window) -> tuple[Column, Column]:
        return (F.array(*[F.lag(row, i).over(window) for i in range(1, neighbors + 1)]),
                F.array(*[F.lead(row, i).over(window) for i in range(1, neighbors + 1)]))

    part = Window.partitionBy("_pid", *keys)
    inside = part.orderBy("value")
    before, after = beside(inside)
    local = (
        ranged.withColumn("_before", before).withColumn("_after", after).withColumn("_from_start", F.row_number().over(inside))
        .withColumn("_from_end", F.count(F.lit(1)).over(part) - F.col("_from_start") + 1))
    first, last = F.col("_from_start") <= neighbors, F.col("_from_end") <= neighbors
    before, after = beside(Window.partitionBy(*keys).orderBy("value"))  # a few values per range
    edges = local.where(first | last).select(*keys, "value", "cnt").select(
        *keys, "value", before.alias("_edge_before"), after.alias("_edge_after"))
    near = F.concat(F.when(first, F.col("_edge_before")).otherwise(F.col("_before")),
                    F.when(last, F.col("_edge_after")).otherwise(F.col("_after")))
    distances = F.flatten(F.transform(F.filter(near, lambda r: r.isNotNull()), lambda r: F.array_repeat(
        F.abs(r["value"] - F.col("value")), F.least(r["cnt"], F.lit(neighbors)).cast("int"))))
    own = F.array_repeat(F.lit(0.0), F.least(F.col("cnt") - 1, F.lit(neighbors)).cast("int"))
    return (
        local.join(edges, [*keys, "value"], "left").withColumn("_distances", F.sort_array(F.concat(own, distances)))
        .select(*keys, "value", "cnt", F.element_at("_distances", F.least(F.lit(neighbors), F.size("_distances"))).alias("distance")))


def _scores(rows: DataFrame, labels: DataFrame, total: int, neighbors: int) -> DataFrame:
    """(feature, score) for (feature, _label, value) rows, ``total`` of them per feature with a label in ``labels``."""
    counts = rows.groupBy("feature", F.col("_label").alias("label"), "value").agg(F.count(F.lit(1)).alias("cnt")).join(labels, "label")
    measured = stored(
        _neighbor_distance(counts.drop("same_label"), neighbors)
        .withColumn("high", _upper_edge("value", "distance")).withColumn("low", _below_lower_edge("value", "distance")), "neighbor-distances")

    # Each row asks four running totals: up to both edges, among its own label and among all rows.
    own, every = F.concat(F.lit("="), F.col("label").cast("string")), F.lit("every")
    asked = measured.select("feature", "label", "value", F.explode(F.array(*[
        F.struct(series.alias("series"), F.col(edge).alias("edge"), F.lit(same).alias("same"), F.lit(any_).alias("any"))
        for series, edge, same, any_ in ((own, "high", 1, 0), (own, "low", -1, 0), (every, "high", 0, 1), (every, "low", 0, -1))])).alias("q")).select("feature", "label", "value", "q.*")
    points = measured.select("feature", F.explode(F.array(own, every)).alias("series"), F.col("value").alias("edge"), "cnt")
    totals = R.prefix_sums(
        points.unionByName(asked.select("feature", "series", "edge", F.lit(0).cast("long").alias("cnt")))
        .groupBy("feature", "series", "edge").agg(F.sum("cnt").alias("upto")), ["feature", "series"], "edge", ["upto"])
    within = asked.join(totals, ["feature", "series", "edge"]).groupBy("feature", "label", "value").agg(
        (F.sum(F.col("same") * F.col("upto")) - 1).alias("same"), (F.sum(F.col("any") * F.col("upto")) - 1).alias("any"))
    return (
        measured.join(within, ["feature", "label", "value"]).join(labels, "label").groupBy("feature")
        .agg((F.sum(F.col("cnt") * (digamma(F.col("same")) - digamma(F.col("same_label")) - digamma(F.col("any")))) / max(total, 1)
              + digamma(F.lit(float(max(total, 1))))).alias("score")))


def neighbor_mutual_information(df: DataFrame, label: str = C.LABEL, features: list[str] | None = None,
                                neighbors: int = NEIGHBORS) -> DataFrame:
    """(feature, mutual_info, mi_rank) in nats between each numeric feature and the label.

    Null, NaN and infinite values count as 0. Rows whose label occurs only once have
    no neighbour and are left out. Scores under a millionth become 0, also those of
    an empty table. Scores that differ by a billionth or less share a rank.
    """
    features = X.numeric_columns(df, (label,)) if features is None else list(features)
    finite = [F.coalesce(F.when(F.abs(F.col(c).cast("double")) < float("inf"), F.col(c).cast("double")), F.lit(0.0)).alias(c) for c in features]
    rows = df.select(F.col(label).alias("_label"), *finite).unpivot(["_label"], features, "feature", "value")
    labels = df.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("same_label")).where("same_label > 1")
    total = labels.agg(F.sum("same_label")).first()[0] or 0
    with small_tasks(df.sparkSession, total):
        scores = stored(_scores(rows, labels, total, neighbors), "neighbor-scores")
    names = df.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    info = F.when(F.col("score") >= LEAST, F.col("score")).otherwise(F.lit(0.0))
    larger = F.expr("count(1) over (order by mutual_info desc range between unbounded preceding and 1e-9D preceding)")  # one row per feature
    return names.join(scores, "feature", "left").select("feature", info.alias("mutual_info")).select(
        "feature", "mutual_info", (larger + 1).cast("int").alias("mi_rank"))
