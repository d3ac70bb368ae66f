"""Feature selection, importances and class contrast on small tables with results worked out by hand."""

from __future__ import annotations

import pytest
from txnfeatures.operators import analysis as N
from txnfeatures.sources import tables as S


@pytest.fixture(scope="module")
def table(spark):
    """``a``, ``b`` and ``c`` rise together, ``d`` does not, ``e`` never changes."""
    rows = [(i, i % 2, float(i), 2.0 * i, i + (0.5 if i == 3 else 0.0), float(i * 7 % 5), 1.0, "x") for i in range(10)]
    return spark.createDataFrame(rows, "TransactionID long, isFraud int, a double, b double, c double, d double, e double, f string")


def test_class_contrast(spark):
    df = spark.createDataFrame([(1, 4.0, 1.0), (1, 6.0, 1.0), (0, 1.0, 1.0), (0, None, 1.0), (0, 3.0, 1.0)],
                               "isFraud int, v double, same double")
    v, same = N.class_contrast(df, ["v", "same"]).collect()
    assert (v.mean_fraud, v.mean_normal, v.difference) == (5.0, 2.0, 3.0)
    assert v.correlation == pytest.approx(1.5 / 3.25 ** 0.5)  # covariance 0.75, variances 3.25 and 0.25
    assert (same.difference, same.correlation) == (0.0, None)


def test_importance_insights():
    scores = [("TransactionAmt", 0.2), ("hour_sin", 0.4), ("velocity_1h", 0.2), ("browser_type", 0.3), ("card1", 0.0)]
    got = N.importance_insights(scores)
    assert got["category_importance"] == pytest.approx({"temporal": 0.3, "amount": 0.2, "device": 0.3})
    assert got["best_category"] in ("temporal", "device")
    assert got["top_features"] == ["hour_sin", "browser_type", "TransactionAmt"] and got["engineered_in_top_10"] == 3
