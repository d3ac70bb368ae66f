"""Nearest-neighbour mutual information against a comparison of all rows."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from txnfeatures import session
from txnfeatures.operators import neighbor_information
from txnfeatures.operators.neighbor_information import farthest_within, neighbor_mutual_information


def _digamma(n):
    return sum(1 / i for i in range(1, n)) - 0.5772156649015329


def _plain(values, labels):
    x = np.array([v if v is not None and math.isfinite(v) else 0.0 for v in values], float)
    y = np.array(labels)
    keep = np.array([(y == label).sum() > 1 for label in y], bool)
    x, y = x[keep], y[keep]
    total = 0.0
    for i in range(len(x)):
        away = np.abs(x - x[i])
        others = np.arange(len(x)) != i
        same = np.sort(away[others & (y == y[i])])
        d = same[min(3, len(same)) - 1]
        total += _digamma(int((same <= d).sum())) - _digamma(int((y == y[i]).sum())) - _digamma(int((away[others] <= d).sum()))
    score = _digamma(len(x)) + total / len(x)
    return score if score >= 1e-6 else 0.0


def test_scores_match_a_comparison_of_all_rows(spark):
    rng = np.random.default_rng(4)
    n = 400
    label = [int(v) for v in rng.choice([0, 0, 0, 0, 1, 2], n)]
    label[17], label[18], label[19] = 5, 6, 6  # one label without a neighbour, one with a single neighbour
    columns = {
        "telling": [float(v) for v in rng.normal(size=n) + np.array(label)],
        "noise": [float(v) for v in rng.normal(size=n)],
        "steps": [float(v) for v in rng.integers(0, 40, n) / 10],
        "odd": [[None, math.nan, math.inf, -0.0, 1e308, -1e308, 1e-300, 0.1, 0.3, -5e9][v] for v in rng.integers(0, 10, n)],
        "constant": [7.0] * n,
    }
    names = list(columns)
    df = spark.createDataFrame(list(zip(label, *columns.values())), "isFraud int, " + ", ".join(f"{c} double" for c in names))
    df = df.withColumn("copy", F.col("telling")).repartition(7)
    found = {r.feature: r for r in neighbor_mutual_information(df).collect()}
    for name in names:
        assert abs(found[name].mutual_info - _plain(columns[name], label)) < 1e-9, name
    assert found["copy"].mi_rank == found["telling"].mi_rank == 1 and min(found[c].mi_rank for c in names[1:]) == 3
    assert [(r.mutual_info, r.mi_rank) for r in neighbor_mutual_information(df.limit(0), features=["noise"]).collect()] == [(0.0, 1)]


def test_tasks_grow_in_number_with_the_rows(spark, monkeypatch):
    partitions, seen = "spark.sql.shuffle.partitions", []
    before = spark.conf.get(partitions)
    stored = neighbor_information.stored
    monkeypatch.setattr(session, "TASK_ROWS", 10)
    monkeypatch.setattr(neighbor_information, "stored", lambda df, name: seen.append(int(spark.conf.get(partitions))) or stored(df, name))
    df = spark.range(300).selectExpr("cast(id % 2 as int) isFraud", "cast(id % 17 as double) amount")
    neighbor_mutual_information(df).collect()
    assert min(seen) == 30
    assert spark.conf.get(partitions) == before


def test_edges_hold_under_rounding():
    rng = np.random.default_rng(8)
    x = np.concatenate([rng.normal(size=500), -10.0 ** rng.uniform(-5, 12, 500), [0.0, -0.0, 1e308]])
    distance = np.where(rng.random(len(x)) < 0.5, np.abs(x), 10.0 ** rng.uniform(-20, 9, len(x)))
    edge, beyond = farthest_within(x, distance), farthest_within(x, distance, 1)
    assert (edge - x <= distance).all() and (beyond - x > distance).all() and (np.nextafter(edge, np.inf) == beyond).all()
