"""Column profiles: counts, missing values, moments, quantiles, histograms,
distinct counts, constant and skewed columns, type narrowing and fills.

Wide tables are profiled without one aggregate expression per column:

* Counts and moments come from one Arrow pass. Each task folds its batches
  into per-column partials, and two tiny aggregates merge them exactly.
* Values that must be ranked or binned are unpivoted to ``(column_name,
  value)`` and grouped by column, with partial aggregation before the
  shuffle.

Either way, the exchange carries a few rows per column and task, however
many rows the table holds.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import columns as X
from ..functions.column_values import distinct_per_column
from ..functions.selection import column_quantiles
from ..functions.shipping import ship


def _schema_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    rows = [(f.name, i + 1, X.type_name(f.dataType), isinstance(f.dataType, X.NUMERIC_TYPES),
             isinstance(f.dataType, X.INTEGRAL_TYPES))
            for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "column_name string, position int, data_type string, "
                                       "is_numeric boolean, is_integral boolean")


def long_form(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, value double, missing int) per row and column; text gives null values."""
    types = {f.name: f.dataType for f in df.schema.fields}
    columns = list(columns) if columns is not None else list(df.columns)
    structs = []
    for c in columns:
        t = types[c]
        value = X.present_value(c, t) if isinstance(t, X.NUMERIC_TYPES) else F.lit(None).cast("double")
        miss = X.missing(c, t)
        structs.append(F.struct(value.alias("value"), X.flag(miss).alias("missing")).alias(c))
    return df.select(*structs).unpivot([], columns, "column_name", "cell").select(
        "column_name", F.col("cell.value").alias("value"), F.col("cell.missing").alias("missing"))


PARTIAL_SCHEMA = ("k int, rows long, missing long, n long, mean double, m2 double, m3 double, "
                  "mn double, mx double")


def _partials(kinds: list[str]):
    """Per task and column: rows, missing, count, mean, central moments 2 and 3, min and max.

    Batches are folded with the parallel-moment update, so each task emits
    one small row per column, whatever its row count.
    """
    def fold(batches):
        p = len(kinds)
        rows = np.zeros(p, dtype=np.int64)
        missing = np.zeros(p, dtype=np.int64)
        n = np.zeros(p)
        mean = np.zeros(p)
        m2 = np.zeros(p)
        m3 = np.zeros(p)
        mn = np.full(p, np.inf)
        mx = np.full(p, -np.inf)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            for k in range(p):
                arr = batch.column(k)
                rows[k] += batch.num_rows
                if kinds[k] != "numeric":
                    missing[k] += arr.null_count
                    continue
                x = arr.to_numpy(zero_copy_only=False).astype(np.float64)
                x = x[~np.isnan(x)]
                missing[k] += batch.num_rows - x.size
                if x.size == 0:
                    continue
                nb = float(x.size)
                mb = float(x.mean())
                d = x - mb
                m2b = float((d * d).sum())
                m3b = float((d * d * d).sum())
                na = n[k]
                tot = na + nb
                delta = mb - mean[k]
                m3[k] = (m3[k] + m3b + delta ** 3 * na * nb * (na - nb) / tot ** 2
                         + 3.0 * delta * (na * m2b - nb * m2[k]) / tot)
                m2[k] = m2[k] + m2b + delta * delta * na * nb / tot
                mean[k] = mean[k] + delta * nb / tot
                n[k] = tot
                mn[k] = min(mn[k], float(x.min()))
                mx[k] = max(mx[k], float(x.max()))
        if not rows.any():
            return
        has = n > 0
        yield pa.RecordBatch.from_arrays([
            pa.array(np.arange(p, dtype=np.int32)), pa.array(rows), pa.array(missing), pa.array(n.astype(np.int64)),
            pa.array(np.where(has, mean, 0.0)), pa.array(m2), pa.array(m3),
            pa.array(np.where(has, mn, np.nan)), pa.array(np.where(has, mx, np.nan)),
        ], names=["k", "rows", "missing", "n", "mean", "m2", "m3", "mn", "mx"])
    return fold


def column_stats(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: position, type, rows, missing, present, min, max, mean, std and skewness.

    One pass: each task folds its Arrow batches into per-column partial
    moments with NumPy. One small grouped aggregate then merges them exactly: it
    finds each column's mean and sums the central moments shifted to it. ``std`` is the sample deviation. ``skewness`` is
    bias-adjusted, g1 * sqrt(n(n-1)) / (n-2), for n >= 3 values with
    non-zero variance, and null otherwise. Missing means null, or NaN in
    floating columns.
    """
    spark = df.sparkSession
    types = {f.name: f.dataType for f in df.schema.fields}
    columns = list(columns) if columns is not None else list(df.columns)
    kinds = ["numeric" if isinstance(types[c], X.NUMERIC_TYPES) else "other" for c in columns]
    projected = df.select(*[F.col(c).cast("double").alias(f"c{i}") if kinds[i] == "numeric"
                            else F.col(c).alias(f"c{i}") for i, c in enumerate(columns)])
    parts = projected.mapInArrow(_partials(kinds), PARTIAL_SCHEMA)
    known = F.col("n") > 0
    merged = parts.groupBy("k").agg(
        F.sum("rows").alias("rows"), F.sum("missing").alias("missing"), F.sum("n").alias("present"),
        F.min(F.when(known, F.col("mn"))).alias("min"), F.max(F.when(known, F.col("mx"))).alias("max"),
        (F.sum(F.when(known, F.col("n") * F.col("mean"))) / F.sum(F.when(known, F.col("n")))).alias("mean"),
        F.collect_list(F.when(known, F.struct("n", "mean", "m2", "m3"))).alias("tasks"))  # one small entry per task

    def total(term) -> Column:
        return F.when(F.col("present") > 0, F.aggregate("tasks", F.lit(0.0), lambda acc, t: acc + term(t, t["mean"] - F.col("mean"))))

    stats = merged.withColumns({
        "M2": total(lambda t, d: t["m2"] + t["n"] * d * d),
        "M3": total(lambda t, d: t["m3"] + 3.0 * d * t["m2"] + t["n"] * d * d * d)})
    n = F.col("present").cast("double")
    m2 = F.col("M2")
    std = F.when(F.col("present") >= 2, F.sqrt(F.greatest(m2, F.lit(0.0)) / (n - 1)))
    g1 = F.sqrt(n) * F.col("M3") / F.pow(m2, 1.5)
    scale = F.greatest(F.abs(F.col("min")), F.abs(F.col("max")))
    nonzero = (m2 > F.lit(1e-24) * n * scale * scale) & (F.col("min") != F.col("max"))
    skew = F.when((F.col("present") >= 3) & nonzero, g1 * F.sqrt(n * (n - 1)) / (n - 2))
    names = spark.createDataFrame([(i, c) for i, c in enumerate(columns)], "k int, column_name string")
    schema = _schema_table(spark, df)
    out = names.join(stats, "k").select(
        "column_name", F.col("rows").cast("long").alias("rows"), F.col("missing").cast("long").alias("missing"),
        F.col("present").cast("long").alias("present"), "min", "max", "mean", std.alias("std"),
        skew.alias("skewness"))
    return schema.join(out, "column_name")


def describe_columns(df: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, linear quartiles and max of every numeric column."""
    numeric = X.numeric_columns(df)
    stats = column_stats(df, numeric)
    found = column_quantiles(df, numeric, (0.25, 0.5, 0.75))
    quart = df.sparkSession.createDataFrame([(c, *q) for c, q in found.items()], "column_name string, q25 double, median double, q75 double")
    out = stats.join(quart, "column_name", "left")
    return out.orderBy("position").select(
        "column_name", F.col("present").cast("long").alias("count"), "mean",
        F.when(F.col("present") >= 2, F.col("std")).alias("std"), "min", "q25", "median", "q75", "max")


HISTOGRAM_SCHEMA = "k int, bin int, count long"


def _bin_counts(ranges: list[tuple[float, float]], bins: int):
    """Per task: counts of each column's values in equal-width bins, the last bin closed."""
    def count(batches):
        p = len(ranges)
        totals = np.zeros((p, bins), dtype=np.int64)
        for batch in batches:
            for k, (lo, w) in enumerate(ranges):
                x = batch.column(k).to_numpy(zero_copy_only=False).astype(np.float64)
                x = x[~np.isnan(x)]
                if x.size == 0:
                    continue
                guess = np.floor((x - lo) / w)
                b = np.where(x < lo + guess * w, guess - 1, np.where(x >= lo + (guess + 1) * w, guess + 1, guess))
                b = np.clip(b, 0, bins - 1).astype(np.int64)
                totals[k] += np.bincount(b, minlength=bins)
        ks, bs = np.nonzero(totals)
        if ks.size:
            yield pa.RecordBatch.from_arrays(
                [pa.array(ks.astype(np.int32)), pa.array(bs.astype(np.int32)), pa.array(totals[ks, bs])],
                names=["k", "bin", "count"])
    return count


def column_histograms(df: DataFrame, bins: int = 10, stats: DataFrame | None = None) -> DataFrame:
    """Equal-width bin counts of every numeric column with a value; the last bin is closed.

    The ranges (one small row per column) come from :func:`column_stats`.
    One Arrow pass then counts bins per task, and a grouped sum adds up
    columns × bins rows per task.
    """
    spark = df.sparkSession
    numeric = X.numeric_columns(df)
    stats = stats if stats is not None else column_stats(df, numeric)
    ranges = stats.where(F.col("present") > 0).select(
        "column_name", "position",
        F.when(F.col("min") == F.col("max"), F.col("min") - 0.5).otherwise(F.col("min")).alias("lo"),
        F.when(F.col("min") == F.col("max"), F.col("max") + 0.5).otherwise(F.col("max")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins).orderBy("position").collect()
    if not ranges:
        return spark.createDataFrame([], "column_name string, bin int, lower double, upper double, count long")
    types = {f.name: f.dataType for f in df.schema.fields}
    values = df.select(*[X.present_value(r["column_name"], types[r["column_name"]]).alias(f"c{k}")
                         for k, r in enumerate(ranges)])
    counts = values.mapInArrow(_bin_counts([(r["lo"], r["w"]) for r in ranges], bins), HISTOGRAM_SCHEMA) \
        .groupBy("k", "bin").agg(F.sum("count").alias("count"))
    grid = spark.createDataFrame(
        [(k, r["column_name"], r["position"], b, r["lo"] + b * r["w"], r["hi"] if b == bins - 1 else r["lo"] + (b + 1) * r["w"])
         for k, r in enumerate(ranges) for b in range(bins)],
        "k int, column_name string, position int, bin int, lower double, upper double")
    out = grid.join(counts, ["k", "bin"], "left")
    return out.orderBy("position", "bin").select(
        "column_name", "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def missing_profile(df: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Missing count, percentage and rank of every column (null, or NaN in floating columns)."""
    stats = stats if stats is not None else column_stats(df)
    ranked = stats.select(
        "column_name", "position", F.col("missing").alias("missing_count"),
        (F.lit(100.0) * F.col("missing") / F.col("rows")).alias("missing_percent"))
    # One row per column: a tiny table, so the unpartitioned rank window is cheap.
    from pyspark.sql import Window
    rank = F.rank().over(Window.orderBy(F.col("missing_count").desc()))
    return ranked.withColumn("missing_rank", rank.cast("int")).orderBy("missing_rank", "position").select(
        "column_name", "missing_count", "missing_percent", "missing_rank")


def constant_columns(df: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Numeric columns whose non-missing values take at most one distinct value."""
    stats = stats if stats is not None else column_stats(df, X.numeric_columns(df))
    return stats.where(F.col("is_numeric") & F.col("min").eqNullSafe(F.col("max"))).orderBy("position") \
        .select("column_name")


def skewed_columns(df: DataFrame, threshold: float = 3.0, stats: DataFrame | None = None) -> DataFrame:
    """Numeric columns with |bias-adjusted skewness| above the threshold."""
    stats = stats if stats is not None else column_stats(df, X.numeric_columns(df))
    return stats.where(F.col("is_numeric") & (F.abs("skewness") > threshold)).orderBy("position") \
        .select("column_name", "skewness")


def class_balance(df: DataFrame, label: str = "isFraud") -> DataFrame:
    """Rows, positives, negatives, fraud rate and negatives per positive."""
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(label) == 1).alias("positives"),
        F.count_if(F.col(label) == 0).alias("negatives"),
    )
    return agg.select(
        "rows", "positives", "negatives",
        F.try_divide(F.col("positives").cast("double"), F.col("rows")).alias("fraud_rate"),
        F.try_divide(F.col("negatives").cast("double"), F.col("positives")).alias("negatives_per_positive"))


def dataset_overview(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, columns, cells, column types and missing-cell share per named table."""
    parts = []
    for name, df in tables.items():
        stats = column_stats(df)
        features = len(df.columns)
        numeric = len(X.numeric_columns(df))
        text = len(X.text_columns(df))
        parts.append(stats.agg(
            F.max("rows").cast("long").alias("rows"), F.sum("missing").cast("long").alias("missing_cells"),
        ).select(
            F.lit(name).alias("table_name"), F.coalesce("rows", F.lit(0)).alias("rows"),
            F.lit(features).cast("int").alias("features"),
            (F.coalesce("rows", F.lit(0)) * features).cast("long").alias("cells"),
            F.lit(numeric).cast("int").alias("numeric_columns"), F.lit(text).cast("int").alias("text_columns"),
            F.coalesce("missing_cells", F.lit(0)).alias("missing_cells")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    rate = F.try_divide(F.col("missing_cells").cast("double"), F.col("cells"))
    return out.withColumns({"missing_rate": rate, "density": F.lit(1.0) - rate})


INT_TYPES = (("tinyint", -128, 127), ("smallint", -32768, 32767),
             ("int", -2147483648, 2147483647), ("bigint", -(2 ** 63), 2 ** 63 - 1))


def narrow_plan(df: DataFrame, tolerance: float = 0.0005) -> list[tuple[str, str, str]]:
    """(column, source type, narrowed type) for every numeric column, from one aggregate."""
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for name, t in types.items():
        if isinstance(t, X.INTEGRAL_TYPES):
            aggs += [F.min(name).alias(f"{name}__min"), F.max(name).alias(f"{name}__max")]
        elif isinstance(t, X.FRACTIONAL_TYPES):
            v = F.col(name).cast("double")
            finite = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
            err = F.abs(v.cast("float").cast("double") - v)
            aggs.append(F.max(F.when(finite, F.when(F.isnan(err), F.lit(float("inf"))).otherwise(err)))
                        .alias(f"{name}__err"))
    row = df.agg(*aggs).first().asDict() if aggs else {}
    plan = []
    for name, t in types.items():
        if isinstance(t, X.INTEGRAL_TYPES):
            lo, hi = row[f"{name}__min"], row[f"{name}__max"]
            target = "tinyint"
            if lo is not None:
                target = next(n for n, a, b in INT_TYPES if a <= lo and hi <= b)
            plan.append((name, X.type_name(t), target))
        elif isinstance(t, X.FRACTIONAL_TYPES):
            err = row[f"{name}__err"]
            plan.append((name, X.type_name(t), "float" if err is None or err <= tolerance else "double"))
    return plan


def narrow_types(df: DataFrame, plan: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """The table with each numeric column cast to its narrowed type."""
    plan = plan if plan is not None else narrow_plan(df)
    target = {c: t for c, _, t in plan}
    return df.select(*[F.col(c).cast(target[c]).alias(c) if c in target else F.col(c) for c in df.columns])


def approx_distinct_profile(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct count of every column's non-missing values."""
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for c, t in types.items():
        v = X.nan_to_null(c) if isinstance(t, X.FRACTIONAL_TYPES) else F.col(c)
        aggs.append(F.approx_count_distinct(v, rsd).alias(c))
    row = df.agg(*aggs)
    return row.unpivot([], list(types), "column_name", "approx_distinct").select(
        "column_name", F.col("approx_distinct").cast("long"))


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct non-missing values per column."""
    columns = list(columns) if columns is not None else list(df.columns)
    out = distinct_per_column(df, columns)
    spark = df.sparkSession
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(out, "column_name", "left").select(
        "column_name", F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"))


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Mean of each column's non-missing values, from one aggregate."""
    types = {f.name: f.dataType for f in df.schema.fields}
    row = df.agg(*[F.avg(X.present_value(c, types[c])).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def fill_plan(df: DataFrame) -> list[tuple[str, float | None, int]]:
    """(column, mean used, rows filled) for every floating column."""
    cols = X.double_columns(df)
    aggs = []
    for c in cols:
        v = X.nan_to_null(c)
        aggs += [F.avg(v).alias(f"{c}__m"), F.count_if(v.isNull()).alias(f"{c}__n")]
    row = df.agg(*aggs).first().asDict()
    return [(c, row[f"{c}__m"], int(row[f"{c}__n"])) for c in cols]


def fill_missing(df: DataFrame, plan: list[tuple[str, float | None, int]] | None = None) -> DataFrame:
    """Floating columns with null and NaN replaced by the column mean; all-missing columns stay null."""
    plan = plan if plan is not None else fill_plan(df)
    fills = {c: F.coalesce(X.nan_to_null(c), F.lit(m).cast(df.schema[c].dataType)) for c, m, _ in plan}
    return df.withColumns(fills)


def typed_projection(df: DataFrame, exclude: Sequence[str] = ("isFraud",)) -> DataFrame:
    """Only the integer and floating columns, in table order, without the excluded ones."""
    return df.select(*[c for c in X.numeric_columns(df) if c not in exclude and not isinstance(
        df.schema[c].dataType, T.DecimalType)])


ship(__name__)
