"""Jobs on the past of a payment and on what changed between the training and the test period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..operators import cleaning as Q
from ..operators import drift as D
from ..operators.fitted_cleaning import FittedCleaner
from ..operators.history import card_history, past_fraud_rates
from ..session import run_dir, small_tasks, stored
from ..sources import csv_batch
from ..sources import tables as S

VELOCITIES = ["velocity_1h", "velocity_24h", "velocity_168h"]
HISTORY = ["prior_rows", "seconds_since_last", "prior_amt_mean", "prior_amt_std", "amt_deviation_from_mean"]


def new_payment_card_history(spark: SparkSession, folder: str) -> DataFrame:
    """Velocity, last payment and usual amount of the card before each landed CSV payment.

    Earlier payments come from the training table, the test table and the batch itself.
    """
    rows = stored(csv_batch.parse_lines(S.read_table(spark, folder, S.CSV_BATCH))[0], "csv-payments")
    history = [df.select(C.CARD, C.TIME, C.AMOUNT) for df in (
        rows, S.read_table(spark, folder, S.TRAIN_TRANSACTION), S.read_table(spark, folder, S.TEST_TRANSACTION))]
    placed = card_history(rows, history[0].union(history[1]).union(history[2]))
    return placed.select("file_name", "line_no", C.ID, *VELOCITIES, *HISTORY)


def fitted_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Clean all four tables with drops and fill values learned from the training tables; returns the rules applied.

    Writes the cleaned tables, the quarantined rows and the learned rules.
    """
    out, reports = run_dir(spark, "fitted_cleaning"), []
    for train, test, clean in ((S.TRAIN_TRANSACTION, S.TEST_TRANSACTION, Q.clean_transactions), (S.TRAIN_IDENTITY, S.TEST_IDENTITY, Q.clean_identity)):
        cleaner = FittedCleaner()
        for table in (train, test):
            good, bad = clean(S.read_table(spark, folder, table))
            bad.write.parquet(f"{out}/quarantine/{table}")
            if table == train:
                cleaner.fit(good).save(f"{out}/rules/{table}")
            cleaner.transform(good).write.parquet(f"{out}/clean/{table}")
            reports.append(cleaner.report(good).select(F.lit(table).alias("table_name"), "*"))
    return reports[0].union(reports[1]).union(reports[2]).union(reports[3])


def feature_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far each column shared by the training and the test payments has shifted."""
    return D.column_drift(S.read_table(spark, folder, S.TRAIN_TRANSACTION), S.read_table(spark, folder, S.TEST_TRANSACTION))


def card_amount_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How each card's amounts changed from the training to the test period."""
    return D.card_amount_drift(S.read_table(spark, folder, S.TRAIN_TRANSACTION), S.read_table(spark, folder, S.TEST_TRANSACTION))


def past_only_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows whose category rates and card history use only earlier payments; the table is written."""
    columns = [*C.ENCODED_COLUMNS, "card_family"]
    train = S.read_table(spark, folder, S.TRAIN_TRANSACTION).select(C.ID, C.LABEL, C.TIME, C.CARD, C.AMOUNT, *C.ENCODED_COLUMNS)
    path = f"{run_dir(spark, 'past_only_training_set')}/rows"
    with small_tasks(spark, train.count()):
        rated = stored(past_fraud_rates(train.withColumn("card_family", F.floor(F.col(C.CARD) / 1000)), columns), "past-rates")
        card_history(rated, rated).select(C.ID, C.LABEL, *[f"{c}_past_fraud_rate" for c in columns], *VELOCITIES, *HISTORY).write.parquet(path)
    return spark.read.parquet(path)
