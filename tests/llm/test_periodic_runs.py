"""Periodic runs against a comparison at every distance, on small invented texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from txnfeatures.llm.periodic_runs import with_periodic_runs


def _plain_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for x in range(len(words) - period + 1):
            same = x + period < len(words) and words[x] == words[x + period]
            if same and start is None:
                start = x
            elif not same and start is not None:
                if x - start >= 2 * period:
                    found.setdefault((start, x + period - start), period)
                start = None
    return sorted((s, n, q) for (s, n), q in found.items() if n >= 24)


def _texts():
    rng = random.Random(21)
    for _ in range(400):
        words = [f"W{rng.randrange(rng.choice((2, 3, 60)))}" for _ in range(rng.randint(1, 300))]
        for _ in range(rng.randint(0, 3)):
            start = rng.randrange(len(words))
            period = rng.randint(1, 1 + len(words) // 3)
            if rng.random() < 0.4:  # a repeated passage that itself begins with a repeated phrase
                for i in range(start, min(start + period, len(words))):
                    words[i] = words[start + (i - start) % (1 + period // 7)]
            for i in range(start, rng.randint(start, len(words))):
                words[i] = words[start + (i - start) % period]
        yield rng.choice((" ", "\n", " \t ")).join(words)


@pytest.fixture(scope="module")
def docs(spark):
    texts = [*_texts(), None, "", " \n", "a " * 30_000, "ab " * 23, "Ab ab " * 12, "ab " * 24, "é é " * 30, "ab " * 24]
    return spark.createDataFrame([(i if i % 9 else None, t, "old", "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string, _periodic string")


def test_runs_match_a_comparison_at_every_distance(docs):
    rows = with_periodic_runs(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        words = (row.text or "").encode().split()
        assert row.n_words == len(words)
        if len(words) > 1000:
            assert [tuple(r) for r in row.runs] == [(0, 30_000, 1)] and row.collapsed == "a"
            continue
        runs = _plain_runs(words)
        assert [tuple(r) for r in row.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()


def test_columns_of_the_same_name_are_replaced(docs):
    found = with_periodic_runs(docs)
    assert found.columns == ["doc_id", "text", "_periodic", "n_words", "runs", "collapsed"]
    assert found.where(F.col("_periodic") != "x").isEmpty()
    assert with_periodic_runs(docs.limit(0)).count() == 0
