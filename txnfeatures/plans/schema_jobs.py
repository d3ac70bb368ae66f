"""Schema jobs: categories, catalog, train/test comparison, alignment, diagnosis and conformance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import config as C
from ..operators import alignment as L
from ..operators import catalog as G
from ..session import run_dir
from ..sources import tables as S


def _pair(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return S.read_table(spark, folder, S.TRAIN_TRANSACTION), S.read_table(spark, folder, S.TEST_TRANSACTION)


def feature_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Category of every column of the identity-joined training table, label excluded."""
    txn = S.read_table(spark, folder, S.TRAIN_TRANSACTION)
    ident = S.read_table(spark, folder, S.TRAIN_IDENTITY)
    names = [c for c in txn.columns if c != C.LABEL] + [c for c in ident.columns if c != C.ID and c not in txn.columns]
    return G.feature_categories(spark, names)


def feature_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Per training feature: type, category, missing rates, distinct counts and train extremes."""
    train, test = _pair(spark, folder)
    return G.feature_catalog(train, test)


def train_test_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Common, train-only and test-only columns with each side's completeness."""
    train, test = _pair(spark, folder)
    return G.train_test_comparison(train, test)


def align_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Writes test rows projected onto the training schema; returns the per-column actions."""
    train, test = _pair(spark, folder)
    target = L.target_schema(train)
    path = f"{run_dir(spark, 'align_datasets')}/aligned"
    L.align_to(test, target).write.mode("overwrite").parquet(path)
    aligned = spark.read.parquet(path)
    return spark.createDataFrame(L.alignment_report(test, aligned, target), L.ALIGNMENT_SCHEMA)


def consistency_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, extra, retyped and all-null feature columns between train and test."""
    train, test = _pair(spark, folder)
    return spark.createDataFrame(L.diagnose(train, test), "column_name string, issue string, is_critical boolean")


def conform_to_model(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the trained feature set and defaults, writes conformed test rows, returns per-feature facts."""
    train, test = _pair(spark, folder)
    out = run_dir(spark, "conform_to_model")
    model = L.ModelSchema().fit(train)
    model.save(spark, f"{out}/state")
    model = L.ModelSchema.load(spark, f"{out}/state")
    model.transform(test).write.mode("overwrite").parquet(f"{out}/conformed")
    return spark.createDataFrame(model.report(test), L.CONFORM_SCHEMA)


FEATURE_CATEGORIES_SQL = """
WITH n AS (SELECT column_name AS feature_name FROM (DESCRIBE train_transaction) WHERE column_name <> 'isFraud'
           UNION ALL
           SELECT column_name FROM (DESCRIBE train_identity) WHERE column_name <> 'TransactionID'),
k AS (SELECT feature_name, lower(feature_name) AS f FROM n)
SELECT feature_name, CASE
  WHEN regexp_matches(f, 'velocity|time|hour|day|weekend|night|business|cyclical|sin|cos') THEN 'temporal'
  WHEN regexp_matches(f, 'amt|amount|transactionamt|decimal|round|log|sqrt|cbrt') THEN 'amount'
  WHEN regexp_matches(f, 'anomaly|outlier|zscore|extreme|isolation') THEN 'anomaly'
  WHEN regexp_matches(f, 'frequency|fraud_rate|_count|smooth') THEN 'frequency'
  WHEN regexp_matches(f, 'interaction|combo|_x_') THEN 'interaction'
  WHEN regexp_matches(f, 'card|addr|email|device|id') THEN 'identity'
  WHEN regexp_matches(f, 'mean|std|median|min|max|percentile|rank') THEN 'statistical'
  ELSE 'original' END AS category
FROM k
"""


_TEXT_COLUMNS = "ProductCD, card4, card6, P_emaildomain, R_emaildomain, M1, M2, M3, M4, M5, M6, M7, M8, M9"


def _completeness(table: str) -> str:
    return f"""SELECT k AS column_name, count(*) FILTER (WHERE s.v IS NOT NULL AND NOT isnan(s.v)) / count(*) AS completeness
      FROM (UNPIVOT (SELECT {{'v': COLUMNS(* EXCLUDE ({_TEXT_COLUMNS}))::DOUBLE}} FROM {table})
            ON COLUMNS(*) INTO NAME k VALUE s) GROUP BY k
    UNION ALL
    SELECT k, count(*) FILTER (WHERE s.v IS NOT NULL) / count(*)
      FROM (UNPIVOT (SELECT {{'v': COLUMNS('^(ProductCD|card4|card6|P_emaildomain|R_emaildomain|M[1-9])$')}} FROM {table})
            ON COLUMNS(*) INTO NAME k VALUE s) GROUP BY k"""


TRAIN_TEST_COMPARISON_SQL = f"""
WITH a AS ({_completeness('train_transaction')}),
b AS ({_completeness('test_transaction')}),
n AS (SELECT column_name FROM (DESCRIBE train_transaction) UNION SELECT column_name FROM (DESCRIBE test_transaction))
SELECT n.column_name, a.column_name IS NOT NULL AS in_train, b.column_name IS NOT NULL AS in_test,
  a.completeness AS train_completeness, b.completeness AS test_completeness
FROM n LEFT JOIN a ON n.column_name = a.column_name LEFT JOIN b ON n.column_name = b.column_name
WHERE n.column_name <> 'isFraud'
"""
