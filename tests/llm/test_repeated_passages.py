"""Repeated passages against a search through all windows, on small invented texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from txnfeatures.llm.repeated_passages import without_repeated_passages

SCHEMA = "doc_id long, text string, row string, origin long, n_words string"


def _documents():
    rng = random.Random(31)
    passages = [[f"W{rng.randrange(900)}" for _ in range(n)] for n in (49, 50, 51, 80, 200, 600)]
    texts = []
    for i in range(120):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.randint(0, 90))]
        for _ in range(rng.randint(0, 3)):
            passage = list(rng.choice(passages))
            for _ in range(rng.randint(0, 2)):  # copies that differ in a word or two, or stop early
                passage[rng.randrange(len(passage))] = f"x{i}"
            cut = rng.choice((0, 0, 7))
            words += passage[cut: len(passage) - cut]
        texts.append(rng.choice((" ", "\n")).join(words))
    return [*texts, None, "", " \t", texts[5], "so " * 70, "So " * 70, "so " * 60]


def _plain(rows):
    first = {}
    for doc_id, words in rows:
        for i in range(len(words) - 49):
            window = tuple(words[i:i + 50])
            first[window] = min(first.get(window, doc_id), doc_id)
    for doc_id, words in rows:
        covered = {j for i in range(len(words) - 49) if first[tuple(words[i:i + 50])] < doc_id for j in range(i, i + 50)}
        yield doc_id, " ".join(w for j, w in enumerate(words) if j not in covered), len(words), len(covered)


def test_passages_match_a_search_through_all_windows(spark):
    texts = _documents()
    ids = random.Random(4).sample(range(1000), len(texts))
    docs = spark.createDataFrame([(i, t, "r", 7, "old") for i, t in zip(ids, texts)], SCHEMA).repartition(5)
    want = sorted(_plain([(i, (t or "").split()) for i, t in zip(ids, texts)]))
    for shard_bytes in (1 << 20, 5_000):
        found = without_repeated_passages(docs, shard_bytes=shard_bytes)
        assert found.columns == ["doc_id", "row", "origin", "text", "n_words", "n_removed"]
        assert sorted((r.doc_id, r.text, r.n_words, r.n_removed) for r in found.collect()) == want


def test_rows_without_an_id_and_rows_of_one_id(spark):
    passage, other = " ".join(f"a{i}" for i in range(60)), " ".join(f"b{i}" for i in range(60))
    docs = spark.createDataFrame(
        [(None, passage, "", 0, ""), (None, passage, "", 0, ""), (3, passage, "", 0, ""), (3, passage, "", 0, ""), (3, other, "", 0, ""),
         (4, f"{other} end", "", 0, ""), (5, f"x {passage}", "", 0, "")], SCHEMA)
    rows = without_repeated_passages(docs).select("doc_id", "n_removed").collect()
    assert sorted(map(tuple, rows), key=str) == [(3, 0), (3, 0), (3, 0), (4, 60), (5, 60), (None, 0), (None, 0)]
    assert without_repeated_passages(docs.where(F.lit(False))).count() == 0
