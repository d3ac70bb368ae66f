"""Label analysis: mutual information, fraud rates by hour and velocity, class
histograms, class contrast, importance insights and the night lift.

Mutual information is estimated from bins, on all rows. A feature with at
most 20 distinct values gets one bin per value. Any other feature is cut at
the values of 1-based rank ceil(k·N/20), k = 1..19, and a value's bin is the
number of distinct cut points below it. The ranks come from the distributed
prefix counts in :mod:`txnfeatures.functions.ranks`, so no feature's values
are ever sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions import columns as X
from ..functions import ranks as R
from ..functions.column_values import number_counts

BINS = 20


def mutual_information(df: DataFrame, label: str = C.LABEL, features: Sequence[str] | None = None,
                       bins: int = BINS) -> DataFrame:
    """(feature, mutual_info, mi_rank) in nats between each numeric feature and the label."""
    spark = df.sparkSession
    features = list(features) if features is not None else X.numeric_columns(df, (label,))
    types = {f.name: f.dataType for f in df.schema.fields}
    filled = [F.coalesce(X.present_value(c, types[c]), F.lit(0.0)) for c in features]
    counts = number_counts(df, filled, F.col(label)).withColumnRenamed("k", "_pos")
    ranked = R.prefix_counts(counts, ["_pos"], "value")
    n = F.col("total")
    cut_aggs = [F.count(F.lit(1)).alias("distinct"), F.first("total").alias("rows")]
    for k in range(1, bins):
        position = F.ceil(F.lit(k) * n / F.lit(bins)) - 1
        cut_aggs.append(R.value_at(position, "value").alias(f"c{k}"))
    cuts = ranked.groupBy("_pos").agg(*cut_aggs).select(
        "_pos", "distinct", "rows", F.array_distinct(F.array(*[F.col(f"c{k}") for k in range(1, bins)])).alias("cuts"))
    binned = ranked.join(F.broadcast(cuts), "_pos").withColumn(
        "bin", F.when(F.col("distinct") <= bins, F.col("value")).otherwise(
            F.size(F.filter("cuts", lambda c: c < F.col("value"))).cast("double")))
    per_bin = binned.groupBy("_pos", "bin").agg(
        F.sum("cnt").alias("nb"), F.sum("pos").alias("pb"), F.first("rows").alias("rows"))
    totals = df.agg(F.count(F.lit(1)).alias("N"), F.sum(label).alias("P")).first()
    total, positives = float(totals["N"]), float(totals["P"] or 0)
    negatives = total - positives

    def term(nby, ny):
        return F.when(nby > 0, (nby / total) * F.log((nby * total) / (F.col("nb") * F.lit(ny))))

    mi = per_bin.groupBy("_pos").agg(
        F.sum(F.coalesce(term(F.col("pb"), positives) if positives else F.lit(None), F.lit(0.0))
              + F.coalesce(term(F.col("nb") - F.col("pb"), negatives) if negatives else F.lit(None), F.lit(0.0)))
        .alias("mutual_info"))
    order = spark.createDataFrame([(c, i) for i, c in enumerate(features)], "feature string, _pos int")
    out = order.join(mi, "_pos", "left").withColumn(
        "mutual_info", F.greatest(F.coalesce("mutual_info", F.lit(0.0)), F.lit(0.0)))
    # One row per feature: a small table, so the unpartitioned rank is cheap. Scores equal up
    # to summation order (identical columns) rank together, so the rank uses 12 decimals.
    rank = F.rank().over(Window.orderBy(F.round("mutual_info", 12).desc()))
    return out.withColumn("mi_rank", rank.cast("int")).orderBy("mi_rank", "_pos").select(
        "feature", "mutual_info", "mi_rank", "_pos")


def top_features(mi: DataFrame, k: int = 10) -> list[str]:
    """The k best features by score, ties to table order (a small collected list)."""
    return [r["feature"] for r in mi.orderBy(F.round("mutual_info", 12).desc(), "_pos").limit(k).collect()]


def fraud_rate_by_hour(df: DataFrame, label: str = C.LABEL, time: str = C.TIME, floor_hour: bool = False) -> DataFrame:
    """Rows and fraud rate per value of the hour-of-day feature (unfloored by default)."""
    hour = X.hour_of_day(time, floor_hour)
    return df.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(label).alias("fraud_rate")).orderBy("hour")


def class_histogram(df: DataFrame, label: str = C.LABEL, amount: str = C.AMOUNT, bins: int = 50) -> DataFrame:
    """Per class: density of ln(1 + amount) in equal-width bins over the class's own range."""
    a = X.amount_or_zero(amount)
    rows = df.where(a > -1).select(F.col(label).alias(label), F.log1p(a).alias("v"))
    ranges = rows.groupBy(label).agg(F.min("v").alias("mn"), F.max("v").alias("mx"), F.count(F.lit(1)).alias("n"))
    ranges = ranges.select(
        label, "n",
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    lo, w = F.col("lo"), F.col("w")
    guess = F.floor((F.col("v") - lo) / w).cast("int")
    fixed = (F.when(F.col("v") < lo + guess * w, guess - 1)
             .when(F.col("v") >= lo + (guess + 1) * w, guess + 1).otherwise(guess))
    counts = rows.join(F.broadcast(ranges.select(label, "lo", "w")), label).withColumn(
        "bin", F.greatest(F.lit(0), F.least(F.lit(bins - 1), fixed))).groupBy(label, "bin").agg(
        F.count(F.lit(1)).alias("c"))
    grid = ranges.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    out = grid.join(counts, [label, "bin"], "left")
    return out.orderBy(label, "bin").select(
        F.col(label).cast("int").alias(label), F.col("bin").cast("int"), (lo + F.col("bin") * w).alias("lower"),
        F.when(F.col("bin") == bins - 1, F.col("hi")).otherwise(lo + (F.col("bin") + 1) * w).alias("upper"),
        (F.coalesce("c", F.lit(0)) / (F.col("n") * w)).alias("density"))


def fraud_rate_by_velocity(df_with_velocity: DataFrame, label: str = C.LABEL, max_velocity: int = 20) -> DataFrame:
    """Rows, frauds and fraud rate per past-hour velocity, up to ``max_velocity``."""
    return (
        df_with_velocity.where(F.col("velocity_1h") <= max_velocity)
        .groupBy("velocity_1h").agg(F.count(F.lit(1)).alias("rows"), F.sum(label).cast("long").alias("frauds"))
        .withColumn("fraud_rate", F.col("frauds") / F.col("rows")).orderBy("velocity_1h")
    )


def class_contrast(df: DataFrame, features: Sequence[str], label: str = C.LABEL) -> DataFrame:
    """Per feature: mean per class, their absolute difference and Pearson correlation with the label."""
    types = {f.name: f.dataType for f in df.schema.fields}
    long = df.select(F.col(label).cast("double").alias("_y"),
                     *[X.present_value(c, types[c]).alias(c) for c in features]).unpivot(
        ["_y"], list(features), "feature", "v")
    present = long.where(F.col("v").isNotNull())
    stats = present.groupBy("feature").agg(
        F.avg(F.when(F.col("_y") == 1, F.col("v"))).alias("mean_fraud"),
        F.avg(F.when(F.col("_y") == 0, F.col("v"))).alias("mean_normal"),
        F.covar_pop("v", "_y").alias("cov"), F.var_pop("v").alias("vv"), F.var_pop("_y").alias("vy"))
    order = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(features)], "feature string, _pos int")
    corr = F.when((F.col("vv") > 0) & (F.col("vy") > 0), F.col("cov") / F.sqrt(F.col("vv") * F.col("vy")))
    return order.join(stats, "feature", "left").orderBy("_pos").select(
        "feature", "mean_fraud", "mean_normal", F.abs(F.col("mean_fraud") - F.col("mean_normal")).alias("difference"),
        F.when(corr.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr))).alias("correlation"))


def importance_insights(scores: list[tuple[str, float]]) -> dict:
    """Summary of (feature, score) pairs in table order: family means, best family, top features."""
    family_scores = {}
    for name, words in C.INSIGHT_FAMILIES:
        vals = [s for f, s in scores if any(w in f.lower() for w in words)]
        if vals:
            family_scores[name] = sum(vals) / len(vals)
    best = None
    for name, _ in C.INSIGHT_FAMILIES:
        if name in family_scores and (best is None or family_scores[name] > family_scores[best]):
            best = name
    ranked = [f for f, _ in sorted(enumerate(scores), key=lambda t: (-round(t[1][1], 12), t[0]))]
    ordered = [scores[i][0] for i in ranked]
    top10 = ordered[:10]
    return {
        "category_importance": family_scores,
        "best_category": best,
        "top_features": ordered[:3],
        "engineered_in_top_10": sum(1 for f in top10 if f not in C.RAW_INSIGHT_FEATURES),
    }


def night_lift(df: DataFrame, label: str = C.LABEL, time: str = C.TIME, threshold: float = 1.2) -> DataFrame:
    """Night fraud rate over day fraud rate, reported above the threshold."""
    night = X.is_night(X.hour_of_day(time)) == 1
    agg = df.agg(F.avg(F.when(night, F.col(label))).alias("night_rate"),
                 F.avg(F.when(~night, F.col(label))).alias("day_rate"))
    lift = F.when(F.col("day_rate") != 0, F.col("night_rate") / F.col("day_rate"))
    return agg.select("night_rate", "day_rate", lift.alias("lift")).withColumn(
        "reported", F.coalesce(F.col("lift") > threshold, F.lit(False)))
