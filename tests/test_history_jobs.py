"""Card history, fitted cleaning, drift and exact order statistics against plain versions of each."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from txnfeatures import session
from txnfeatures.operators.drift import column_drift
from txnfeatures.operators.fitted_cleaning import FittedCleaner
from txnfeatures.operators.history import card_history
from txnfeatures.plans import data_jobs, encoding_jobs, history_jobs
from txnfeatures.sources.tables import read_table


def _plain_history(payments, history):
    known = [(c, t, 0.0 if a is None or math.isnan(a) else a) for c, t, a in history if c is not None and t is not None]
    for key, card, t, amount in payments:
        amount = 0.0 if amount is None or math.isnan(amount) else amount
        own = [(s, a) for c, s, a in known if c == card] if card is not None and t is not None else []
        velocities = [sum(t - w < s <= t for s, _ in own) if own else 1 for w in (3600, 86400, 604800)]
        before = [(s, a) for s, a in own if s < t]
        mean = float(np.mean([a for _, a in before])) if before else None
        std = float(np.std([a for _, a in before], ddof=1)) if len(before) > 1 else None
        std = 0.0 if std is not None and std < 1e-4 else std
        distance = None if mean is None else abs(amount - mean)
        distance = 0.0 if distance is not None and distance < 1e-4 else distance
        yield key, (*velocities, len(before), t - max(s for s, _ in before) if before else None, mean, std,
                    None if std is None else distance / (std + 1e-6))


def _same(found, want):
    assert found.keys() == want.keys()
    for key, values in want.items():
        for a, b in zip(found[key], values):
            assert a == b if a is None or b is None else a == pytest.approx(b, rel=1e-7, abs=1e-7), (key, found[key], values)


def test_landed_payments_see_only_the_past(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = encoding_jobs.ingest_csv_batch(spark, folder).collect()
    history = [(r.card1, r.TransactionDT, r.TransactionAmt) for r in rows]
    for table in ("train_transaction", "test_transaction"):
        history += list(map(tuple, read_table(spark, folder, table).select("card1", "TransactionDT", "TransactionAmt").collect()))
    want = dict(_plain_history([((r.file_name, r.line_no), r.card1, r.TransactionDT, r.TransactionAmt) for r in rows], history))
    _same({(r.file_name, r.line_no): tuple(r)[3:] for r in history_jobs.new_payment_card_history(spark, folder).collect()}, want)


def test_card_history_with_ties_and_far_amounts(spark):
    rng = np.random.default_rng(3)
    rows = [(i, int(rng.integers(3)) if i % 11 else None, int(rng.integers(60)) * 50_000 if i % 7 else None,
             (1e9 if i % 2 else 1e9 + 0.5) if i % 3 == 0 else float(rng.integers(100))) for i in range(300)]
    rows += [(300, 9, 5, 7.7), (301, 9, 6, 7.7), (302, 9, 7, float("nan")), (303, 10, 1, 0.1), (304, 10, 2, 0.1), (305, 10, 3, 0.1)]
    payments = spark.createDataFrame(rows, "key long, card1 long, TransactionDT long, TransactionAmt double")
    columns = history_jobs.VELOCITIES + history_jobs.HISTORY
    found = {r.key: tuple(r)[1:] for r in card_history(payments, payments).select("key", *columns).collect()}
    _same(found, dict(_plain_history(rows, [r[1:] for r in rows])))
    later = payments.where("TransactionDT <= 1500000 or TransactionDT is null")
    earlier = {r.key: tuple(r)[1:] for r in card_history(later, later).select("key", *columns).collect()}
    assert earlier == {k: found[k] for k in earlier}


def test_cleaning_learns_from_training_rows_only(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = history_jobs.fitted_cleaning(spark, folder).toPandas()
    train = data_jobs.Q.clean_transactions(read_table(spark, folder, "train_transaction"))[0].toPandas()
    test = data_jobs.Q.clean_transactions(read_table(spark, folder, "test_transaction"))[0].toPandas()
    for table, data in (("train_transaction", train), ("test_transaction", test)):
        for r in rows[rows.table_name == table].itertuples():
            learned = train[r.column_name].dropna()
            assert r.missing_before == data[r.column_name].isna().sum()
            assert r.action == ("dropped" if train[r.column_name].isna().mean() > 0.9 else "filled")
            if r.action == "filled" and isinstance(r.fill_text, str):
                counts = learned.value_counts()
                assert r.fill_text == min(counts[counts == counts.max()].index)
            elif r.action == "filled":
                assert r.fill_number == pytest.approx(learned.median(), rel=1e-12)
    learned = [c for t in ("train_transaction", "train_identity") for c, kind in read_table(spark, folder, t).dtypes if kind in ("double", "string")]
    assert sorted(rows.column_name) == sorted(2 * learned)


def test_filled_rows_hold_no_nulls(spark, tmp_path):
    train = spark.createDataFrame([(1, 1.0, "b", None, None), (2, 4.0, "a", None, None), (3, None, "a", 1.0, None), (4, 9.0, "b", None, None)],
                                  "id long, x double, t string, rare double, empty string")
    FittedCleaner().fit(train, max_missing_share=0.7).save(str(tmp_path / "rules"))
    cleaner = FittedCleaner.load(spark, str(tmp_path / "rules"))
    new = spark.createDataFrame([(None, None, None, 2.0)], "id long, x double, t string, rare double")
    assert list(map(tuple, cleaner.transform(new).collect())) == [(None, 4.0, "a")]
    assert FittedCleaner().fit(train.limit(0)).transform(new).columns == new.columns


def test_drift_matches_numpy(spark, data_root):
    folder = os.path.join(data_root, "odd")
    train, test = (read_table(spark, folder, t) for t in ("train_transaction", "test_transaction"))
    found = {r.column_name: (r.drift, r.unseen_share) for r in history_jobs.feature_drift_report(spark, folder).collect()}
    a, b = train.toPandas(), test.toPandas()
    want = {}
    for name in [c for c in a if c in b]:
        x, y = a[name].dropna(), b[name].dropna()
        if not len(x) or not len(y):
            want[name] = (None, None)
            continue
        if a[name].dtype == object:
            p, q = x.value_counts(normalize=True), y.value_counts(normalize=True)
            drift = p.subtract(q, fill_value=0).abs().sum() / 2
        else:
            at = np.concatenate((x, y))
            drift = np.abs(np.searchsorted(np.sort(x), at, "right") / len(x) - np.searchsorted(np.sort(y), at, "right") / len(y)).max()
        want[name] = (float(drift), float((~y.isin(set(x))).mean()))
    _same(found, want)
    swapped = {r.column_name: r.drift for r in column_drift(test, train).collect()}
    assert all(swapped[c] == pytest.approx(found[c][0], abs=1e-12) for c in swapped if swapped[c] is not None)
    assert column_drift(train, train.where(F.lit(False))).where("drift is not null").isEmpty()


def test_training_values_use_only_the_past(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = read_table(spark, folder, "train_transaction").toPandas()
    times, labels = rows.TransactionDT.to_numpy(float), rows.isFraud.to_numpy(float)
    columns = {c: rows[c].to_numpy(object) for c in ("ProductCD", "card4", "card6", "P_emaildomain", "R_emaildomain", "M1", "M2", "M3")}
    columns["card_family"] = np.floor(rows.card1.to_numpy(float) / 1000)
    want = []
    for i, t in enumerate(times):
        past = times < t
        values = [None] * len(columns)
        if past.any():
            p = labels[past].mean()
            for k, column in enumerate(columns.values()):
                same = past & (column == column[i])
                values[k] = p if pd.isna(column[i]) else (labels[same].sum() + 10 * p) / (same.sum() + 10)
        want.append((int(rows.TransactionID[i]), int(rows.isFraud[i]), *(v if v is None else round(float(v), 9) for v in values)))
    found = [tuple(r[:2]) + tuple(v if v is None else round(v, 9) for v in r[2:11]) for r in history_jobs.past_only_training_set(spark, folder).collect()]
    assert sorted(map(repr, found)) == sorted(map(repr, want))


def test_past_only_training_set_takes_more_tasks_for_more_rows(spark, tmp_path, monkeypatch):
    partitions, seen = "spark.sql.shuffle.partitions", []
    before = spark.conf.get(partitions)
    stored, history = history_jobs.stored, history_jobs.card_history
    monkeypatch.setattr(session, "TASK_ROWS", 10)
    monkeypatch.setattr(history_jobs, "stored", lambda df, name: seen.append(int(spark.conf.get(partitions))) or stored(df, name))
    monkeypatch.setattr(history_jobs, "card_history", lambda *a: seen.append(int(spark.conf.get(partitions))) or history(*a))
    texts = [f"'a' {c}" for c in ("ProductCD", "card4", "card6", "P_emaildomain", "R_emaildomain", "M1", "M2", "M3")]
    rows = spark.range(200).selectExpr("id TransactionID", "cast(id % 2 as int) isFraud", "id * 60 TransactionDT", "cast(id % 5 as int) card1", "1.5D TransactionAmt", *texts)
    rows.write.parquet(str(tmp_path / "train_transaction.parquet"))
    assert history_jobs.past_only_training_set(spark, str(tmp_path)).count() == 200
    assert seen == [20, 20]
    assert spark.conf.get(partitions) == before


def test_card_drift_matches_pandas(spark, data_root):
    folder = os.path.join(data_root, "odd")
    sides = []
    for table in ("train_transaction", "test_transaction"):
        rows = read_table(spark, folder, table).select("card1", "TransactionAmt").toPandas().dropna(subset=["card1"]).fillna(0.0)
        sides.append({int(c): g.TransactionAmt for c, g in rows.groupby("card1")})
    found = {r.card1: tuple(r)[1:] for r in history_jobs.card_amount_drift(spark, folder).collect()}
    want = {}
    for card in sides[0].keys() | sides[1].keys():
        a, b = sides[0].get(card), sides[1].get(card)
        changes = [None] * 5 if a is None or b is None else [b.mean() - a.mean(), *[b.quantile(p) - a.quantile(p) for p in (0.25, 0.5, 0.75, 0.95)]]
        changes = [0.0 if c is not None and abs(c) < 1e-4 else c for c in changes]
        std = None if a is None or len(a) < 2 else (0.0 if a.std() < 1e-4 else a.std())
        shift = None if changes[0] is None or std is None else abs(changes[0]) / (std + 1e-6)
        want[card] = (0 if a is None else len(a), 0 if b is None else len(b), None if a is None else a.mean(), None if b is None else b.mean(),
                      *changes, shift, int(shift is not None and shift > 2))
    _same(found, want)
