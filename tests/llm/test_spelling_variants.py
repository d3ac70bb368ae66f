"""Spelling variants against a comparison of all pairs, on invented words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from txnfeatures.llm.spelling_variants import near_words, spelling_variants, word_counts


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.fixture(scope="module")
def counts():
    rng = random.Random(41)
    stems = ["".join(rng.choices("abcéÿ", k=rng.randint(7, 12))) for _ in range(60)]
    found = Counter({w: rng.choice((2, 30, 400)) for w in stems})
    for stem in stems * 3:
        i, letter = rng.randrange(len(stem)), rng.choice("abcéÿ")
        word = rng.choice((stem[:i] + stem[i + 1:], stem[:i] + letter + stem[i:], stem[:i] + letter + stem[i + 1:]))
        if len(word) >= 7:
            found[word] += rng.choice((1, 2, 3, 40))
    found.update({"aaaaaaa": 2, "aaaaaaaa": 20, "aaaaaaaaa": 200, "aaaaaaaaaa": 2000, "z" * 3000: 2, "z" * 2999: 20})
    return found


@pytest.mark.parametrize("shard_words", [50_000, 20])
def test_near_words_match_all_pairs(spark, counts, shard_words):
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    want = {(a, b, counts[b]) for a in counts for b in counts if a != b and _one_edit(a, b)}
    found = near_words(words, shard_words=shard_words).collect()
    assert set(map(tuple, found)) == want and len(found) == len(want)


def test_forms_lead_to_the_most_frequent_spelling(spark, counts):
    rng = random.Random(43)
    spoken = [w if i % 2 else w.replace("a", "A") for w, n in counts.items() for i in range(n)]
    rng.shuffle(spoken)
    texts = [rng.choice((" ", ", ", "1")).join(spoken[i:i + 50]) for i in range(0, len(spoken), 50)]
    docs = spark.createDataFrame([(t, "x") for t in [*texts, None, "", "short words only"]], "text string, word string")
    seen = {w: n for w, n in counts.items() if n >= 2}
    form = {}
    for word, n in seen.items():
        near = [v for v in seen if v != word and _one_edit(word, v)]
        best = min(near, key=lambda v: (-seen[v], v), default=None)
        form[word] = (len(near), best if best and seen[best] >= 10 * n else None)
    rows = spelling_variants(docs).collect()
    assert {r.word: (r.n_near, r.form) for r in rows} == form
    for row in rows:
        root = row.word
        while form[root][1]:
            root = form[root][1]
        assert (row.n, row.root, row.form_n) == (seen[row.word], root, seen.get(row.form))
    assert spelling_variants(docs.limit(0)).count() == 0
    assert word_counts(docs.limit(0)).count() == 0
