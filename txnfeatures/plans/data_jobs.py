"""Data-preparation and report jobs: cleaning, identity join, modeling split and operational reports.

The ``*_SQL`` constants restate results in DuckDB SQL over views named after
the tables, as tests of the Spark plans.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..operators import cleaning as Q
from ..operators import reports as P
from ..operators.joins import identity_join as join_identity
from ..session import run_dir, write_text
from ..sources import tables as S

CLEAN_TRANSACTION_COLUMNS = [
    "TransactionID", "isFraud", "TransactionDT", "TransactionAmt", "ProductCD", "card1", "card2", "card3", "card4",
    "card5", "card6", "addr1", "addr2", "dist1", "dist2", "P_emaildomain", "R_emaildomain",
    "M1", "M2", "M3", "M4", "M5", "M6", "M7", "M8", "M9",
]


def _write_clean(spark: SparkSession, job: str, raw: DataFrame, good: DataFrame, bad: DataFrame) -> str:
    out = run_dir(spark, job)
    good.write.mode("overwrite").parquet(f"{out}/clean")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    cleaned = spark.read.parquet(f"{out}/clean")
    report = {"rows_before": raw.count(), "columns_before": len(raw.columns),
              "rows_after": cleaned.count(), "columns_after": len(cleaned.columns),
              "quarantined_rows": spark.read.parquet(f"{out}/quarantine").count()}
    write_text(spark, f"{out}/report.json", json.dumps(report))
    return out


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the cleaned training transactions and quarantine; returns the cleaned key columns."""
    raw = S.read_table(spark, folder, S.TRAIN_TRANSACTION)
    good, bad = Q.clean_transactions(raw)
    out = _write_clean(spark, "clean_transactions", raw, good, bad)
    return spark.read.parquet(f"{out}/clean").select(*CLEAN_TRANSACTION_COLUMNS)


def clean_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the cleaned training identity table and quarantine; returns the cleaned rows."""
    raw = S.read_table(spark, folder, S.TRAIN_IDENTITY)
    good, bad = Q.clean_identity(raw)
    out = _write_clean(spark, "clean_identity", raw, good, bad)
    return spark.read.parquet(f"{out}/clean")


_TIDY_TEXT = "CASE WHEN trim({c}, ' \t\n\r') = '' THEN NULL ELSE trim({c}, ' \t\n\r') END"


def _clean_sql(table: str, lowered: tuple[str, ...], columns: str) -> str:
    return f"""
WITH d AS (SELECT DISTINCT * REPLACE (
  {', '.join(f"{'lower(' if c in lowered else ''}{_TIDY_TEXT.format(c=c)}{')' if c in lowered else ''} AS {c}" for c in _text(table))},
  {', '.join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in _doubles(table))}) FROM {table}),
k AS (SELECT *, count(*) OVER (PARTITION BY TransactionID) AS versions FROM d)
SELECT {columns} FROM k WHERE versions = 1
"""


def _text(table: str) -> list[str]:
    if table.endswith("transaction"):
        return ["ProductCD", "card4", "card6", "P_emaildomain", "R_emaildomain"] + [f"M{i}" for i in range(1, 10)]
    return ["id_12", "id_15", "id_16", "id_27", "id_28", "id_29", "id_30", "id_31", "id_33", "id_34", "id_35",
            "id_36", "id_37", "id_38", "DeviceType", "DeviceInfo"]


def _doubles(table: str) -> list[str]:
    if table.endswith("transaction"):
        return (["TransactionAmt", "card2", "card3", "card5", "addr1", "addr2", "dist1", "dist2"]
                + [f"C{i}" for i in range(1, 15)] + [f"D{i}" for i in range(1, 16)] + [f"V{i}" for i in range(1, 81)])
    return [f"id_{i:02d}" for i in list(range(1, 12)) + [13, 14] + list(range(17, 27)) + [32]]


CLEAN_TRANSACTIONS_SQL = _clean_sql("train_transaction", Q.LOWERED_TRANSACTION_COLUMNS,
                                    ", ".join(CLEAN_TRANSACTION_COLUMNS))
CLEAN_IDENTITY_SQL = _clean_sql("train_identity", (), "* EXCLUDE (versions)")


def identity_join(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the merged train and test tables; returns the train rows' id and identity columns."""
    out = run_dir(spark, "identity_join")
    ident_cols = None
    for split in ("train", "test"):
        txn, ident = S.split_tables(spark, folder, split)
        merged = join_identity(txn, ident)
        merged.write.mode("overwrite").parquet(f"{out}/{split}_merged")
        if split == "train":
            ident_cols = [c for c in (ident.columns if ident is not None else []) if c != C.ID]
    return spark.read.parquet(f"{out}/train_merged").select(C.ID, *ident_cols)


IDENTITY_JOIN_SQL = """
SELECT t.TransactionID, i.* EXCLUDE (TransactionID)
FROM train_transaction t LEFT JOIN train_identity i ON t.TransactionID = i.TransactionID
"""


class MissingLabelError(ValueError):
    """Raised when a modeling split is asked of a table without the label."""


def split_for_modeling(df: DataFrame, label: str = C.LABEL) -> tuple[DataFrame, DataFrame]:
    """(features without the label, id and label); fails when the label is absent."""
    if label not in df.columns:
        raise MissingLabelError(f"column {label!r} is required for a modeling split")
    return df.drop(label), df.select(C.ID, label)


def modeling_split(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the feature table without the label; returns the id and label of every row."""
    features, labels = split_for_modeling(S.read_table(spark, folder, S.TRAIN_TRANSACTION))
    out = run_dir(spark, "modeling_split")
    features.write.mode("overwrite").parquet(f"{out}/features")
    labels.write.mode("overwrite").parquet(f"{out}/labels")
    return spark.read.parquet(f"{out}/labels")


MODELING_SPLIT_SQL = "SELECT TransactionID, isFraud FROM train_transaction"


def card_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-card volume, frauds, amounts, peak past-hour velocity, active period and product count."""
    return P.card_activity_summary(S.read_table(spark, folder, S.TRAIN_TRANSACTION))


CARD_ACTIVITY_SUMMARY_SQL = """
WITH t AS (SELECT row_number() OVER () AS rid, card1, TransactionDT, isFraud, ProductCD,
                  coalesce(CASE WHEN isnan(TransactionAmt) THEN NULL ELSE TransactionAmt END, 0.0) AS a
           FROM train_transaction WHERE card1 IS NOT NULL),
v AS (SELECT a.rid, count(*) AS v FROM t a JOIN t b ON a.card1 = b.card1
        AND b.TransactionDT <= a.TransactionDT AND b.TransactionDT > a.TransactionDT - 3600 GROUP BY a.rid)
SELECT card1, CAST(count(*) AS BIGINT) AS rows, CAST(sum(isFraud) AS BIGINT) AS frauds,
  sum(isFraud) / count(*) AS fraud_rate, avg(a) AS amount_mean, max(a) AS amount_max,
  CAST(max(coalesce(v.v, 1)) AS BIGINT) AS max_velocity_1h, min(TransactionDT) AS first_dt,
  max(TransactionDT) AS last_dt, CAST(count(DISTINCT ProductCD) AS BIGINT) AS products
FROM t LEFT JOIN v ON t.rid = v.rid GROUP BY card1
"""


def email_domain_risk_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per normalized purchaser domain: volume, frauds, raw and smoothed fraud rate."""
    return P.email_domain_risk_report(S.read_table(spark, folder, S.TRAIN_TRANSACTION))


EMAIL_DOMAIN_RISK_REPORT_SQL = """
WITH p AS (SELECT avg(isFraud) AS p FROM train_transaction),
d AS (SELECT lower(trim(P_emaildomain, ' \t\n\r')) AS domain, isFraud FROM train_transaction)
SELECT domain, CAST(count(*) AS BIGINT) AS rows, CAST(sum(isFraud) AS BIGINT) AS frauds,
  sum(isFraud) / count(*) AS fraud_rate, (sum(isFraud) + 10 * any_value(p.p)) / (count(*) + 10) AS smoothed_rate
FROM d, p WHERE domain IS NOT NULL AND domain <> '' GROUP BY domain
"""


def product_hour_fraud_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, frauds and fraud rate per product code and whole hour of day."""
    return P.product_hour_fraud_rate(S.read_table(spark, folder, S.TRAIN_TRANSACTION))


PRODUCT_HOUR_FRAUD_RATE_SQL = """
SELECT ProductCD, CAST(floor(((TransactionDT % 86400 + 86400) % 86400) / 3600) AS INT) AS hour_of_day,
  CAST(count(*) AS BIGINT) AS rows, CAST(sum(isFraud) AS BIGINT) AS frauds, sum(isFraud) / count(*) AS fraud_rate
FROM train_transaction WHERE TransactionDT IS NOT NULL GROUP BY 1, 2
"""


def duplicate_transaction_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ids occurring in more than one row of train or test, with copy counts and conflicts."""
    a = P.duplicate_ids(S.read_table(spark, folder, S.TRAIN_TRANSACTION), S.TRAIN_TRANSACTION)
    b = P.duplicate_ids(S.read_table(spark, folder, S.TEST_TRANSACTION), S.TEST_TRANSACTION)
    return a.unionByName(b)


DUPLICATE_TRANSACTION_REPORT_SQL = """
WITH u AS (
  SELECT 'train_transaction' AS table_name, TransactionID, count(*) AS rows FROM train_transaction GROUP BY 1, 2
  UNION ALL SELECT 'test_transaction', TransactionID, count(*) FROM test_transaction GROUP BY 1, 2),
v AS (
  SELECT 'train_transaction' AS table_name, TransactionID, count(*) AS versions
  FROM (SELECT DISTINCT * FROM train_transaction) GROUP BY 1, 2
  UNION ALL SELECT 'test_transaction', TransactionID, count(*) FROM (SELECT DISTINCT * FROM test_transaction) GROUP BY 1, 2)
SELECT u.table_name, u.TransactionID, CAST(u.rows AS BIGINT) AS rows, CAST(v.versions AS BIGINT) AS versions,
  v.versions > 1 AS is_conflict
FROM u JOIN v ON u.table_name = v.table_name AND u.TransactionID = v.TransactionID WHERE u.rows > 1
"""


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose event time trails earlier-arrived rows' latest time by over an hour."""
    return P.late_arrivals(S.read_table(spark, folder, S.TRAIN_TRANSACTION))


LATE_ARRIVAL_REPORT_SQL = """
WITH m AS (SELECT TransactionID, max(TransactionDT) AS mx FROM train_transaction GROUP BY 1),
r AS (SELECT TransactionID, max(mx) OVER (ORDER BY TransactionID ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM m)
SELECT t.TransactionID, t.TransactionDT, CAST(r.before - t.TransactionDT AS BIGINT) AS lateness_seconds
FROM train_transaction t JOIN r ON t.TransactionID = r.TransactionID
WHERE t.TransactionDT IS NOT NULL AND r.before - t.TransactionDT > 3600
"""


def identity_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Identity coverage per product and the number of orphan identity rows."""
    return P.identity_coverage(S.read_table(spark, folder, S.TRAIN_TRANSACTION),
                               S.read_table(spark, folder, S.TRAIN_IDENTITY))


IDENTITY_COVERAGE_REPORT_SQL = """
WITH o AS (SELECT count(*) AS n FROM train_identity i
           WHERE NOT EXISTS (SELECT 1 FROM train_transaction t WHERE t.TransactionID = i.TransactionID)),
c AS (SELECT t.ProductCD, EXISTS (SELECT 1 FROM train_identity i WHERE i.TransactionID = t.TransactionID) AS has
      FROM train_transaction t)
SELECT ProductCD, CAST(count(*) AS BIGINT) AS transactions, CAST(count(*) FILTER (WHERE has) AS BIGINT) AS with_identity,
  count(*) FILTER (WHERE has) / count(*) AS coverage, CAST(any_value(o.n) AS BIGINT) AS orphan_identity_rows
FROM c, o GROUP BY ProductCD
"""


def approx_card_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate amount quartiles and 95th percentile per card, with exact row counts."""
    return P.approx_card_amount_quantiles(S.read_table(spark, folder, S.TRAIN_TRANSACTION))
