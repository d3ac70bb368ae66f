"""Edge cases of the feature operators on small tables built in the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnfeatures.functions import columns as X
from txnfeatures.functions import ranks as R
from txnfeatures.operators import amount as A
from txnfeatures.operators import encoding as E
from txnfeatures.operators import temporal as T

SCHEMA = "TransactionID long, card1 long, TransactionDT long, TransactionAmt double, isFraud int"


def rows_by_id(df, *cols):
    return sorted(tuple(r) for r in df.select("TransactionID", *cols).collect())


def test_plain_float_text_matches_shortest_repr(spark):
    values = [50.0, 19.99, 12345678.5, 0.0, 1.099, 199.0, 1e7, 1e-4, 5e-4, 123456789.123, -2.5, 0.1 + 0.2, 3.0e15]
    df = spark.createDataFrame([(v,) for v in values], "a double")
    got = [r.t for r in df.select(X.plain_float_text("a").alias("t")).collect()]
    want = []
    for v in values:
        text = repr(v)
        if "e" in text:
            text = np.format_float_positional(v, unique=True, trim="0")
            text = text + "0" if text.endswith(".") else text
        want.append(text)
    assert got == want


def test_velocity_window_edges_copies_and_missing_keys(spark):
    rows = [
        (1, 7, 0, 1.0, 0), (2, 7, 3600, 1.0, 0),      # exactly one hour later: the first is out of (t-3600, t]
        (3, 7, 3601, 1.0, 0), (4, 7, 3601, 1.0, 0),   # same second, counted together
        (5, 7, 90000, 1.0, 0), (6, None, 10, 1.0, 0), (7, 7, None, 1.0, 0),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = rows_by_id(T.card_velocity(df), "velocity_1h", "velocity_24h", "velocity_168h")
    assert got == [(1, 1, 1, 1), (2, 1, 2, 2), (3, 3, 4, 4), (4, 3, 4, 4), (5, 1, 3, 5), (6, 1, 1, 1), (7, 1, 1, 1)]


def test_velocity_spans_bucket_boundaries(spark):
    week = 604800
    times = [week - 10, week - 5, week, week + 3000, 2 * week + 1]
    df = spark.createDataFrame([(i, 1, t, 1.0, 0) for i, t in enumerate(times)], SCHEMA)
    got = rows_by_id(T.card_velocity(df), "velocity_1h", "velocity_168h")
    brute = []
    for i, t in enumerate(times):
        brute.append((i, sum(1 for u in times if t - 3600 < u <= t), sum(1 for u in times if t - week < u <= t)))
    assert got == brute


def test_time_gaps_with_copies_and_ties(spark):
    rows = [(1, 5, 100, 1.0, 0), (2, 5, 200, 1.0, 0), (2, 5, 200, 1.0, 0), (3, 5, 200, 1.0, 0),
            (4, 5, 500, 1.0, 0), (5, None, 150, 1.0, 0), (6, 5, None, 1.0, 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = rows_by_id(T.time_gaps(df), "time_since_last_txn", "time_to_next_txn")
    assert got == [(1, 0, 100), (2, 0, 0), (2, 100, 0), (3, 0, 300), (4, 300, 0), (5, 0, 0), (6, 0, 0)]


def test_time_gaps_across_day_buckets(spark):
    times = [10, 86390, 86410, 5 * 86400 + 7]
    df = spark.createDataFrame([(i, 3, t, 1.0, 0) for i, t in enumerate(times)], SCHEMA)
    got = rows_by_id(T.time_gaps(df), "time_since_last_txn", "time_to_next_txn")
    assert got == [(0, 0, 86380), (1, 86380, 20), (2, 20, 5 * 86400 + 7 - 86410), (3, 5 * 86400 + 7 - 86410, 0)]


def test_amount_rank_average_ties(spark):
    amounts = [10.0, 20.0, 20.0, 50.0, 100.0]
    df = spark.createDataFrame([(i, 1, i, a, 0) for i, a in enumerate(amounts)] + [(9, None, 1, 5.0, 0)], SCHEMA)
    got = rows_by_id(A.amount_rank(df), "amt_rank_within_card")
    assert got == [(0, 0.2), (1, 0.5), (2, 0.5), (3, 0.8), (4, 1.0), (9, None)]


def test_exact_quantiles_with_a_hot_group_match_numpy(spark):
    rng = random.Random(7)
    data = [("hot", float(rng.randint(0, 500))) for _ in range(3000)]
    data += [(f"k{g}", float(rng.randint(0, 50))) for g in range(40) for _ in range(rng.randint(1, 9))]
    df = spark.createDataFrame(data, "k string, v double").repartition(5)
    got = {r.k: (r.rows, r.q1, r.q2, r.q3) for r in
           R.quantiles(df, ["k"], "v", (0.25, 0.5, 0.95), ("q1", "q2", "q3"), ).collect()}
    groups: dict[str, list[float]] = {}
    for k, v in data:
        groups.setdefault(k, []).append(v)
    for k, vals in groups.items():
        want = np.quantile(np.array(vals), [0.25, 0.5, 0.95])
        assert got[k][0] == len(vals)
        assert np.allclose(got[k][1:], want)


def test_card_stats_single_row_and_null_card(spark):
    df = spark.createDataFrame([(1, 8, 1, 30.0, 0), (2, None, 2, float("nan"), 0)], SCHEMA)
    out = {r.TransactionID: r for r in A.card_amount_stats(df).collect()}
    assert out[1].card_amt_std is None and out[1].card_amt_median == 30.0 and out[1].card_amt_count == 1
    assert out[2].card_amt_mean is None
    dev = {r.TransactionID: (r.amt_deviation_from_mean, r.is_amt_outlier) for r in A.amount_deviation(df).collect()}
    assert dev == {1: (None, 0), 2: (None, 0)}


def test_encoder_fallbacks_and_law(spark):
    train = spark.createDataFrame(
        [(1, "a", 1), (2, "a", 0), (3, "b", 0), (4, None, 1), (5, "a", 0)],
        "TransactionID long, ProductCD string, isFraud int")
    test = spark.createDataFrame([(10, "a"), (11, "z"), (12, None)], "TransactionID long, ProductCD string")
    enc = E.CategoryEncoder(columns=("ProductCD",)).fit(train)
    p = 2 / 5
    enc_a, enc_b = (1 + 10 * p) / (3 + 10), (0 + 10 * p) / (1 + 10)
    weighted = (3 * enc_a + enc_b + p) / 5
    got = {r.TransactionID: (r.ProductCD_fraud_rate_smooth, r.ProductCD_frequency)
           for r in enc.transform(test, fallback="weighted").collect()}
    assert got[10] == pytest.approx((enc_a, 3)) and got[11][1] == 1 and got[12][1] == 1
    assert got[11][0] == pytest.approx(weighted) and got[12][0] == pytest.approx(weighted)
    own = {r.TransactionID: r.ProductCD_fraud_rate_smooth for r in enc.transform(train, fallback="prior").collect()}
    assert own[4] == pytest.approx(p)
    for rid in (1, 2, 5):
        assert min(p, 1 / 3) <= own[rid] <= max(p, 1 / 3)


def test_rate_lookup_unseen_gets_unweighted_mean(spark):
    train = spark.createDataFrame([(1, "x", 1), (2, "x", 1), (3, "y", 0), (4, None, 1)],
                                  "TransactionID long, P_emaildomain string, isFraud int")
    test = spark.createDataFrame([(9, "q"), (8, None), (7, "y")], "TransactionID long, P_emaildomain string")
    lk = E.email_risk().fit(train)
    got = {r.TransactionID: (r.email_fraud_rate, r.email_frequency) for r in lk.transform(test, True).collect()}
    assert got == {9: (0.5, 1), 8: (0.5, 1), 7: (0.0, 1)}
    own = {r.TransactionID: (r.email_fraud_rate, r.email_frequency) for r in lk.transform(train, False).collect()}
    assert own[4] == (None, None) and own[1] == (1.0, 2)


def test_keyed_join_spreads_null_keys(spark):
    df = spark.createDataFrame([(i, None if i % 2 else 1, i, 1.0, 0) for i in range(200)], SCHEMA)
    table = spark.createDataFrame([(1, 5.0)], "card1 long, x double")
    out = X.keyed_join(df, table, ["card1"], {"x": F.lit(-1.0)})
    assert out.count() == 200
    assert sorted({r.x for r in out.collect()}) == [-1.0, 5.0]
    nulls = df.where("card1 IS NULL").withColumn(
        "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(1024)) + 1)
    assert nulls.select("_salt").distinct().count() > 50


def test_coerce_numeric_turns_junk_into_null(spark):
    df = spark.createDataFrame([("12.5",), ("abc",), ("NaN",), (None,), (" 7 ",)], "s string")
    got = [r.v for r in df.select(X.coerce_numeric("s").alias("v")).collect()]
    assert got == [12.5, None, None, None, 7.0]
