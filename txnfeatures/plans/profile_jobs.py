"""Profiling and sampling jobs over the training and test transaction tables.

The ``*_SQL`` constants restate results in DuckDB SQL over views named after
the tables, as tests of the Spark plans. ``_TEXT`` lists the text columns
of the transaction tables, which the SQL leaves out of numeric profiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..functions import columns as X
from ..operators import correlation as K
from ..operators import profiling as P
from ..operators import sampling as Z
from ..session import run_dir, shared_dir
from ..sources import tables as S


def _train(spark: SparkSession, folder: str) -> DataFrame:
    return S.read_table(spark, folder, S.TRAIN_TRANSACTION)


def _test(spark: SparkSession, folder: str) -> DataFrame:
    return S.read_table(spark, folder, S.TEST_TRANSACTION)


_TEXT = "ProductCD, card4, card6, P_emaildomain, R_emaildomain, M1, M2, M3, M4, M5, M6, M7, M8, M9"
_NUMERIC_LONG = f"""l AS (
  SELECT rid, column_name, CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM (
    UNPIVOT (SELECT row_number() OVER () AS rid, * EXCLUDE ({_TEXT}) FROM train_transaction)
    ON COLUMNS(* EXCLUDE (rid)) INTO NAME column_name VALUE v) )"""
_NUMERIC_LONG_ALL = f"""l AS (
  SELECT rid, column_name, CASE WHEN isnan(s.v) THEN NULL ELSE s.v END AS v FROM (
    UNPIVOT (SELECT row_number() OVER () AS rid, {{'v': COLUMNS(* EXCLUDE ({_TEXT}))::DOUBLE}} FROM train_transaction)
    ON COLUMNS(* EXCLUDE (rid)) INTO NAME column_name VALUE s) )"""


def describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of every numeric column."""
    return P.describe_columns(_train(spark, folder))


DESCRIBE_COLUMNS_SQL = f"""
WITH {_NUMERIC_LONG_ALL}
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM l GROUP BY column_name
"""


def column_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Ten equal-width bin counts for every numeric column."""
    return P.column_histograms(_train(spark, folder))


COLUMN_HISTOGRAMS_SQL = f"""
WITH {_NUMERIC_LONG},
r AS (SELECT column_name, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
      FROM l WHERE v IS NOT NULL GROUP BY column_name),
g AS (SELECT column_name, lo, hi, b.range AS bin, lo + b.range * (hi - lo) / 10 AS lower,
             CASE WHEN b.range = 9 THEN hi ELSE lo + (b.range + 1) * (hi - lo) / 10 END AS upper
      FROM r, range(10) b)
SELECT g.column_name, CAST(g.bin AS INT) AS bin, g.lower, g.upper,
  CAST(count(l.v) AS BIGINT) AS count
FROM g LEFT JOIN l ON l.column_name = g.column_name AND l.v >= g.lower
  AND (l.v < g.upper OR (g.bin = 9 AND l.v <= g.upper))
GROUP BY g.column_name, g.bin, g.lower, g.upper
"""


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing count, percent and rank per column."""
    return P.missing_profile(_train(spark, folder))


MISSING_PROFILE_SQL = f"""
WITH {_NUMERIC_LONG_ALL},
t AS (UNPIVOT (SELECT {{'v': COLUMNS('^(ProductCD|card4|card6|P_emaildomain|R_emaildomain|M[1-9])$')}} FROM train_transaction)
      ON COLUMNS(*) INTO NAME column_name VALUE s),
m AS (SELECT column_name, count(*) FILTER (WHERE v IS NULL) AS missing_count, count(*) AS n FROM l GROUP BY 1
      UNION ALL
      SELECT column_name, count(*) FILTER (WHERE s.v IS NULL), count(*) FROM t GROUP BY 1)
SELECT column_name, CAST(missing_count AS BIGINT) AS missing_count, 100.0 * missing_count / n AS missing_percent,
  CAST(rank() OVER (ORDER BY missing_count DESC) AS INT) AS missing_rank
FROM m
"""


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise-complete Pearson correlation between every pair of numeric columns."""
    return K.correlation_long(_train(spark, folder)).select("feature1", "feature2", "correlation")


CORRELATION_MATRIX_SQL = f"""
WITH {_NUMERIC_LONG_ALL}
SELECT a.column_name AS feature1, b.column_name AS feature2,
  CASE WHEN count(a.v * b.v) >= 2 AND var_pop(a.v) FILTER (WHERE b.v IS NOT NULL) > 0
        AND var_pop(b.v) FILTER (WHERE a.v IS NOT NULL) > 0 THEN corr(a.v, b.v) END AS correlation
FROM l a JOIN l b ON a.rid = b.rid
GROUP BY a.column_name, b.column_name
"""


def high_correlation_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Column pairs with |correlation| above 0.7, first column earlier in table order."""
    return K.high_correlation_pairs(K.correlation_long(_train(spark, folder)))


def correlation_variance_topk(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation submatrix of the 50 columns whose correlations vary most."""
    shared_dir(spark)
    return K.correlation_variance_topk(K.correlation_long(_train(spark, folder)).checkpoint(), 50)


def constant_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric columns with at most one distinct non-missing value."""
    return P.constant_columns(_train(spark, folder))


CONSTANT_COLUMNS_SQL = f"""
WITH {_NUMERIC_LONG_ALL}
SELECT column_name FROM l GROUP BY column_name HAVING count(DISTINCT v) <= 1
"""


def skewed_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric columns with |bias-adjusted skewness| above 3."""
    return P.skewed_columns(_train(spark, folder))


SKEWED_COLUMNS_SQL = f"""
WITH {_NUMERIC_LONG},
s AS (SELECT column_name, count(v) AS n, var_pop(v) AS vp, skewness(v) AS g FROM l GROUP BY column_name)
SELECT column_name, g AS skewness FROM s WHERE n >= 3 AND vp > 0 AND abs(g) > 3
"""


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud rate, class counts and negatives per positive."""
    return P.class_balance(_train(spark, folder))


CLASS_BALANCE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE isFraud = 1) AS BIGINT) AS positives,
  CAST(count(*) FILTER (WHERE isFraud = 0) AS BIGINT) AS negatives,
  count(*) FILTER (WHERE isFraud = 1) / count(*) AS fraud_rate,
  CASE WHEN count(*) FILTER (WHERE isFraud = 1) > 0
       THEN count(*) FILTER (WHERE isFraud = 0) / count(*) FILTER (WHERE isFraud = 1) END AS negatives_per_positive
FROM train_transaction
"""


def dataset_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns, cells, column types and missing-cell rate of both transaction tables."""
    return P.dataset_overview({S.TRAIN_TRANSACTION: _train(spark, folder), S.TEST_TRANSACTION: _test(spark, folder)})


def narrow_types(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest type that keeps each numeric column's values; writes the narrowed table."""
    df = _train(spark, folder)
    plan = P.narrow_plan(df)
    P.narrow_types(df, plan).write.mode("overwrite").parquet(f"{run_dir(spark, 'narrow_types')}/table")
    return spark.createDataFrame(plan, "column_name string, source_type string, narrowed_type string")


def typed_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Keeps the numeric columns without the label; writes the projection."""
    df = _train(spark, folder)
    projected = P.typed_projection(df, (C.LABEL,))
    projected.write.mode("overwrite").parquet(f"{run_dir(spark, 'typed_projection')}/table")
    kept = {c: i + 1 for i, c in enumerate(projected.columns)}
    rows = [(f.name, X.type_name(f.dataType), f.name in kept, kept.get(f.name)) for f in df.schema.fields]
    return spark.createDataFrame(rows, "column_name string, data_type string, kept boolean, position int")


def fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Fills each floating column's missing values with its mean; writes the filled table."""
    df = _train(spark, folder)
    plan = P.fill_plan(df)
    filled = P.fill_missing(df, plan).select(C.ID, *X.double_columns(df))
    filled.write.mode("overwrite").parquet(f"{run_dir(spark, 'fill_missing')}/table")
    return spark.createDataFrame(plan, "column_name string, fill_value double, filled_rows bigint")


FILL_MISSING_SQL = f"""
WITH {_NUMERIC_LONG_ALL}
SELECT l.column_name, avg(v) AS fill_value, CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS filled_rows
FROM l JOIN (SELECT column_name FROM (DESCRIBE train_transaction) WHERE column_type = 'DOUBLE') d
  ON l.column_name = d.column_name
GROUP BY l.column_name
"""


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct count of every column."""
    return P.approx_distinct_profile(_train(spark, folder))


def seeded_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Writes a repeatable sample of exactly 10,000 rows (or all); returns the counts."""
    df = _train(spark, folder)
    path = f"{run_dir(spark, 'seeded_sample')}/sample"
    Z.seeded_sample(df, 10_000, 42).write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path).count()
    return spark.createDataFrame([(df.count(), written)], "input_rows bigint, sample_rows bigint")


def balanced_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all fraud rows plus as many drawn normal rows; returns per-class counts."""
    df = _train(spark, folder)
    path = f"{run_dir(spark, 'balanced_sample')}/sample"
    Z.balanced_sample(df, C.LABEL, 42).write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path).groupBy(C.LABEL).agg(F.count(F.lit(1)).alias("sample_rows"))
    inputs = df.groupBy(C.LABEL).agg(F.count(F.lit(1)).alias("input_rows"))
    return inputs.join(written, C.LABEL, "left").select(
        C.LABEL, "input_rows", F.coalesce("sample_rows", F.lit(0)).cast("long").alias("sample_rows"))


_POSITIONS = "pos AS (SELECT column_name, row_number() OVER () AS p FROM (DESCRIBE train_transaction))"
_MATRIX = """c AS (
  SELECT a.column_name AS feature1, b.column_name AS feature2,
    CASE WHEN count(a.v * b.v) >= 2 AND var_pop(a.v) FILTER (WHERE b.v IS NOT NULL) > 0
          AND var_pop(b.v) FILTER (WHERE a.v IS NOT NULL) > 0 THEN corr(a.v, b.v) END AS correlation
  FROM l a JOIN l b ON a.rid = b.rid GROUP BY a.column_name, b.column_name)"""

HIGH_CORRELATION_PAIRS_SQL = f"""
WITH {_NUMERIC_LONG_ALL}, {_POSITIONS}, {_MATRIX}
SELECT c.feature1, c.feature2, c.correlation
FROM c JOIN pos a ON c.feature1 = a.column_name JOIN pos b ON c.feature2 = b.column_name
WHERE a.p < b.p AND abs(c.correlation) > 0.7
"""

CORRELATION_VARIANCE_TOPK_SQL = f"""
WITH {_NUMERIC_LONG_ALL}, {_POSITIONS}, {_MATRIX},
v AS (SELECT feature1, var_samp(correlation) AS v, count(correlation) AS k FROM c GROUP BY feature1),
r AS (SELECT feature1, row_number() OVER (ORDER BY CASE WHEN k >= 2 THEN 0 ELSE 1 END, v DESC NULLS LAST, p) AS rk
      FROM v JOIN pos ON v.feature1 = pos.column_name),
keep AS (SELECT feature1 FROM r WHERE rk <= 50)
SELECT feature1, feature2, correlation FROM c
WHERE feature1 IN (SELECT feature1 FROM keep) AND feature2 IN (SELECT feature1 FROM keep)
"""

_SPARK_TYPE = ("CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' "
               "WHEN 'VARCHAR' THEN 'string' ELSE lower(column_type) END")


def _missing_cells(table: str) -> str:
    return f"""(SELECT count(*) FILTER (WHERE s.v IS NULL OR isnan(s.v)) FROM (
      UNPIVOT (SELECT {{'v': COLUMNS(* EXCLUDE ({_TEXT}))::DOUBLE}} FROM {table}) ON COLUMNS(*) INTO NAME k VALUE s))
    + (SELECT count(*) FILTER (WHERE s.v IS NULL) FROM (
      UNPIVOT (SELECT {{'v': COLUMNS('^(ProductCD|card4|card6|P_emaildomain|R_emaildomain|M[1-9])$')}} FROM {table})
      ON COLUMNS(*) INTO NAME k VALUE s))"""


def _overview_row(table: str) -> str:
    return f"""SELECT '{table}' AS table_name, CAST((SELECT count(*) FROM {table}) AS BIGINT) AS rows,
  CAST(count(*) AS INT) AS features, CAST((SELECT count(*) FROM {table}) * count(*) AS BIGINT) AS cells,
  CAST(count(*) FILTER (WHERE column_type IN ('BIGINT', 'INTEGER', 'DOUBLE')) AS INT) AS numeric_columns,
  CAST(count(*) FILTER (WHERE column_type = 'VARCHAR') AS INT) AS text_columns,
  CAST({_missing_cells(table)} AS BIGINT) AS missing_cells
FROM (DESCRIBE {table})"""


DATASET_OVERVIEW_SQL = f"""
WITH o AS ({_overview_row('train_transaction')} UNION ALL {_overview_row('test_transaction')})
SELECT *, missing_cells / cells AS missing_rate, 1 - missing_cells / cells AS density FROM o
"""

TYPED_PROJECTION_SQL = f"""
WITH d AS (SELECT column_name, {_SPARK_TYPE} AS data_type, row_number() OVER () AS p,
                  column_type IN ('BIGINT', 'INTEGER', 'DOUBLE') AND column_name <> 'isFraud' AS kept
           FROM (DESCRIBE train_transaction))
SELECT column_name, data_type, kept,
  CASE WHEN kept THEN CAST(sum(CAST(kept AS INT)) OVER (ORDER BY p) AS INT) END AS position
FROM d
"""

NARROW_TYPES_SQL = f"""
WITH {_NUMERIC_LONG_ALL},
d AS (SELECT column_name, column_type, {_SPARK_TYPE} AS source_type FROM (DESCRIBE train_transaction)
      WHERE column_type IN ('BIGINT', 'INTEGER', 'DOUBLE')),
s AS (SELECT column_name, min(v) AS mn, max(v) AS mx,
             max(abs(CAST(CAST(v AS FLOAT) AS DOUBLE) - v)) FILTER (WHERE NOT isinf(v)) AS err
      FROM l GROUP BY column_name)
SELECT d.column_name, d.source_type,
  CASE WHEN d.column_type = 'DOUBLE' THEN CASE WHEN s.err IS NULL OR s.err <= 0.0005 THEN 'float' ELSE 'double' END
       WHEN s.mn IS NULL OR (s.mn >= -128 AND s.mx <= 127) THEN 'tinyint'
       WHEN s.mn >= -32768 AND s.mx <= 32767 THEN 'smallint'
       WHEN s.mn >= -2147483648 AND s.mx <= 2147483647 THEN 'int' ELSE 'bigint' END AS narrowed_type
FROM d JOIN s ON d.column_name = s.column_name
"""
