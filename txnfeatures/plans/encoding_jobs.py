"""Encoder jobs: fit on the training table, apply to training, test and landed rows.

The ``*_SQL`` constants restate each result in DuckDB SQL over views named
after the tables, as tests of the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..operators import encoding as E
from ..session import run_dir
from ..sources import csv_batch
from ..sources import tables as S


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return S.read_table(spark, folder, S.TRAIN_TRANSACTION), S.read_table(spark, folder, S.TEST_TRANSACTION)


def _rate_columns() -> list[str]:
    return [f"{c}_fraud_rate_smooth" for c in C.ENCODED_COLUMNS]


def _freq_columns() -> list[str]:
    return [f"{c}_frequency" for c in C.ENCODED_COLUMNS]


def target_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed fraud rate of each training row's category values (own label included)."""
    train, _ = _tables(spark, folder)
    enc = E.CategoryEncoder().fit(train)
    return enc.transform(train, fallback="prior").select(C.ID, *_rate_columns())


def frequency_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Training-row count of each training row's category values; 1 for a missing value."""
    train, _ = _tables(spark, folder)
    enc = E.CategoryEncoder().fit(train)
    return enc.transform(train, fallback="prior").select(C.ID, *_freq_columns())


def encoding_transfer(spark: SparkSession, folder: str) -> DataFrame:
    """Training-fitted rates and frequencies on test rows, row-weighted fallback for unseen values."""
    train, test = _tables(spark, folder)
    enc = E.CategoryEncoder().fit(train)
    return enc.transform(test, fallback="weighted").select(C.ID, *E.encoder_names(C.ENCODED_COLUMNS))


def email_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Purchaser-domain fraud rate and volume, fitted on train, on train and test rows."""
    train, test = _tables(spark, folder)
    lk = E.email_risk().fit(train)
    cols = ["split", C.ID, "email_fraud_rate", "email_frequency"]
    a = lk.transform(train, new_rows=False).withColumn("split", F.lit("train")).select(*cols)
    b = lk.transform(test, new_rows=True).withColumn("split", F.lit("test")).select(*cols)
    return a.unionByName(b)


def card_family_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Card-family (card1 in thousands) fraud rate and volume, fitted on train, on train and test."""
    train, test = _tables(spark, folder)
    train = train.withColumn("card_family", E.card_family())
    test = test.withColumn("card_family", E.card_family())
    lk = E.card_family_risk().fit(train)
    cols = ["split", C.ID, "card_family", "card_family_fraud_rate", "card_family_count"]
    a = lk.transform(train, new_rows=False).withColumn("split", F.lit("train")).select(*cols)
    b = lk.transform(test, new_rows=True).withColumn("split", F.lit("test")).select(*cols)
    return a.unionByName(b)


def rare_category_grouping(spark: SparkSession, folder: str) -> DataFrame:
    """Category values with fewer than five training rows replaced by 'rare' in train and test."""
    train, test = _tables(spark, folder)
    g = E.RareCategoryGrouper().fit(train)
    cols = ["split", C.ID, *C.ENCODED_COLUMNS]
    a = g.transform(train).withColumn("split", F.lit("train")).select(*cols)
    b = g.transform(test).withColumn("split", F.lit("test")).select(*cols)
    return a.unionByName(b)


def fit_scoring_state(train: DataFrame, path: str) -> None:
    """Fit the category encoder, e-mail risk and card-family risk, and store them under ``path``."""
    E.CategoryEncoder().fit(train).save(f"{path}/category_encoder")
    E.email_risk().fit(train).save(f"{path}/email_risk")
    E.card_family_risk().fit(train.withColumn("card_family", E.card_family())).save(f"{path}/card_family_risk")


SCORE_COLUMNS = [C.ID, *E.encoder_names(C.ENCODED_COLUMNS), "email_fraud_rate", "email_frequency",
                 "card_family", "card_family_fraud_rate", "card_family_count"]


def score_rows(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Score new rows with the state stored under ``path`` (re-read from storage)."""
    enc = E.CategoryEncoder.load(spark, f"{path}/category_encoder")
    email = E.RateLookup.load(spark, f"{path}/email_risk")
    family = E.RateLookup.load(spark, f"{path}/card_family_risk")
    out = enc.transform(rows, fallback="weighted")
    out = email.transform(out, new_rows=True)
    out = family.transform(out.withColumn("card_family", E.card_family()), new_rows=True)
    return out.select(*SCORE_COLUMNS)


def ingest_csv_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the landed CSV lines; bad lines go to a quarantine table."""
    out = run_dir(spark, "ingest_csv_batch")
    lines = S.read_table(spark, folder, S.CSV_BATCH)
    rows, bad = csv_batch.parse_lines(lines)
    rows.write.mode("overwrite").parquet(f"{out}/rows")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/rows")


def score_csv_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and store the encoders, re-read them, and score the good landed CSV rows."""
    out = run_dir(spark, "score_csv_batch")
    fit_scoring_state(S.read_table(spark, folder, S.TRAIN_TRANSACTION), f"{out}/state")
    rows, bad = csv_batch.parse_lines(S.read_table(spark, folder, S.CSV_BATCH))
    rows.write.mode("overwrite").parquet(f"{out}/rows")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return score_rows(spark, spark.read.parquet(f"{out}/rows"), f"{out}/state")


def _stats_ctes() -> str:
    parts = ["p AS (SELECT avg(isFraud) AS p, count(*) AS rows FROM train_transaction)"]
    for c in C.ENCODED_COLUMNS:
        parts.append(
            f"s_{c} AS (SELECT {c} AS v, count(*) AS n, sum(isFraud) AS s, "
            f"(sum(isFraud) + 10 * (SELECT p FROM p)) / (count(*) + 10) AS e "
            f"FROM train_transaction WHERE {c} IS NOT NULL GROUP BY {c})")
        parts.append(
            f"d_{c} AS (SELECT avg(coalesce(s_{c}.e, p.p)) AS d FROM train_transaction t "
            f"LEFT JOIN s_{c} ON t.{c} = s_{c}.v, p)")
    return ",\n".join(parts)


def _encoded_select(rows: str, fallback: str, what: str) -> str:
    cols, joins = [], []
    for c in C.ENCODED_COLUMNS:
        default = "p.p" if fallback == "prior" else f"d_{c}.d"
        if what in ("rate", "both"):
            cols.append(f"coalesce(j_{c}.e, {default}) AS {c}_fraud_rate_smooth")
        if what in ("freq", "both"):
            cols.append(f"CAST(coalesce(j_{c}.n, 1) AS BIGINT) AS {c}_frequency")
        joins.append(f"LEFT JOIN s_{c} j_{c} ON r.{c} = j_{c}.v")
    froms = ", ".join(["p"] + [f"d_{c}" for c in C.ENCODED_COLUMNS])
    return (f"SELECT r.TransactionID, {', '.join(cols)}\nFROM {rows} r {' '.join(joins)}, {froms}")


TARGET_ENCODING_SQL = f"WITH {_stats_ctes()}\n{_encoded_select('train_transaction', 'prior', 'rate')}"
FREQUENCY_ENCODING_SQL = f"WITH {_stats_ctes()}\n{_encoded_select('train_transaction', 'prior', 'freq')}"
ENCODING_TRANSFER_SQL = f"WITH {_stats_ctes()}\n{_encoded_select('test_transaction', 'weighted', 'both')}"

EMAIL_RISK_SQL = """
WITH s AS (SELECT P_emaildomain AS v, avg(isFraud) AS r, count(*) AS n FROM train_transaction
           WHERE P_emaildomain IS NOT NULL GROUP BY 1),
m AS (SELECT avg(r) AS m FROM s)
SELECT 'train' AS split, t.TransactionID, s.r AS email_fraud_rate, CAST(s.n AS BIGINT) AS email_frequency
FROM train_transaction t LEFT JOIN s ON t.P_emaildomain = s.v
UNION ALL
SELECT 'test', t.TransactionID, coalesce(s.r, m.m), CAST(coalesce(s.n, 1) AS BIGINT)
FROM test_transaction t LEFT JOIN s ON t.P_emaildomain = s.v, m
"""

CARD_FAMILY_RISK_SQL = """
WITH tr AS (SELECT TransactionID, isFraud, CAST(floor(card1 / 1000) AS BIGINT) AS f FROM train_transaction),
te AS (SELECT TransactionID, CAST(floor(card1 / 1000) AS BIGINT) AS f FROM test_transaction),
s AS (SELECT f, avg(isFraud) AS r, count(*) AS n FROM tr WHERE f IS NOT NULL GROUP BY 1),
m AS (SELECT avg(r) AS m FROM s)
SELECT 'train' AS split, tr.TransactionID, tr.f AS card_family, s.r AS card_family_fraud_rate,
  CAST(s.n AS BIGINT) AS card_family_count
FROM tr LEFT JOIN s ON tr.f = s.f
UNION ALL
SELECT 'test', te.TransactionID, te.f, coalesce(s.r, m.m), CAST(coalesce(s.n, 1) AS BIGINT)
FROM te LEFT JOIN s ON te.f = s.f, m
"""


def _rare_sql() -> str:
    ctes = [f"k_{c} AS (SELECT {c} AS v FROM train_transaction WHERE {c} IS NOT NULL GROUP BY 1 HAVING count(*) >= 5)"
            for c in C.ENCODED_COLUMNS]
    def side(table: str, split: str) -> str:
        cols = [f"CASE WHEN r.{c} IS NULL THEN NULL WHEN k_{c}.v IS NOT NULL THEN r.{c} ELSE 'rare' END AS {c}"
                for c in C.ENCODED_COLUMNS]
        joins = " ".join(f"LEFT JOIN k_{c} ON r.{c} = k_{c}.v" for c in C.ENCODED_COLUMNS)
        return f"SELECT '{split}' AS split, r.TransactionID, {', '.join(cols)} FROM {table} r {joins}"
    return f"WITH {', '.join(ctes)}\n{side('train_transaction', 'train')}\nUNION ALL\n{side('test_transaction', 'test')}"


RARE_CATEGORY_GROUPING_SQL = _rare_sql()
