"""Group the spellings of a word: find all pairs of words that differ by one letter.

An edit of one letter lies in one half of a word, so the other half is found as it
is. Both searches run on FM-indexes over the delimited vocabulary: an interval of
suffix ranks holds all places where the letters matched so far occur, and one more
letter narrows it. One search matches the right half exactly and grows over the left
half, allowing one error. The other matches the left half and grows to the right,
in the index of the mirrored words.

The vocabulary grows with the corpus, so it is cut into shards by the text of the
half that must match. Every word is searched for in the two shards of its own halves.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship
from .tables import written

ship(__name__)

LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 7
SHARD_WORDS = 50_000
HELD_WORDS = 200_000
SEARCHED_AT_ONCE = 8_192

_END, _DELIMITER, _FIRST_LETTER = 0, 1, 2


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pattern, counts = re.compile(f"[{LETTERS}]{{{MIN_LETTERS},}}"), Counter()

    def flushed() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])
        counts.clear()
        return batch

    for batch in batches:
        for text in batch.column(0):
            # Lowering bytes changes A to Z alone.
            counts.update(pattern.findall((text.as_py() or "").encode().lower().decode()))
            if len(counts) > HELD_WORDS:
                yield flushed()
    yield flushed()


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): runs of at least seven Latin letters, with A to Z lowered, and their occurrences in all texts."""
    return docs.select(F.col(text).alias("text")).mapInArrow(_counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class SuffixRanks:
    """FM-index of a delimited vocabulary, searched from the end of a pattern to its beginning."""

    def __init__(self, words: list[str]) -> None:
        letters = np.frombuffer(("\0" + "\0".join(words) + "\0").encode("utf-32-le"), np.uint32)
        self.alphabet = np.unique(letters)[1:]
        text = np.append(self.codes(letters), _END)
        text[:-1][letters == 0] = _DELIMITER
        self.size = len(text)
        self.suffixes = self._sorted_suffixes(text)
        self.heads = np.flatnonzero(text == _DELIMITER)
        self.preceding = text[self.suffixes - 1]
        order = np.argsort(self.preceding, kind="stable")
        # A letter's n-th place among the preceding letters is its n-th rank: one search finds both.
        self.steps = self.preceding[order] * self.size + order
        self.step_of = np.empty_like(order)
        self.step_of[order] = np.arange(self.size)

    def codes(self, letters: np.ndarray) -> np.ndarray:
        """Dense codes of letters; those outside the alphabet get one that occurs nowhere."""
        if not len(self.alphabet):
            return np.full(len(letters), _FIRST_LETTER)
        at = np.minimum(np.searchsorted(self.alphabet, letters), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == letters, at, len(self.alphabet)) + _FIRST_LETTER

    def _sorted_suffixes(self, text: np.ndarray) -> np.ndarray:
        rank, reach = text.astype(np.int64), 1
        while True:
            following = np.zeros(self.size, np.int64)
            following[:-reach] = rank[reach:] + 1
            keys = rank * (self.size + _FIRST_LETTER + len(self.alphabet) + 1) + following
            order = np.argsort(keys, kind="stable")
            new = np.concatenate(([0], np.cumsum(keys[order][1:] != keys[order][:-1])))
            if new[-1] == self.size - 1:
                return order
            rank[order] = new
            reach *= 2

    def before(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranks of the suffixes that a letter and then a suffix of the given interval make."""
        new_low, many = self.step_of[np.minimum(low, self.size - 1)], np.flatnonzero(high - low != 1)
        new_high = new_low + (self.preceding[np.minimum(low, self.size - 1)] == letter)
        base = letter[many] * self.size
        new_low[many] = np.searchsorted(self.steps, base + low[many])
        new_high[many] = np.searchsorted(self.steps, base + high[many])
        return new_low, new_high

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(interval, letter) for the distinct letters that stand before the suffixes of each interval."""
        codes = len(self.alphabet) + _FIRST_LETTER
        sizes = high - low
        wide, narrow = np.flatnonzero(sizes > codes), np.flatnonzero(sizes <= codes)
        sizes = sizes[narrow]
        owner = np.repeat(narrow, sizes)
        ranks = np.arange(len(owner)) + np.repeat(low[narrow] - np.cumsum(sizes) + sizes, sizes)
        pairs = np.unique(owner * codes + self.preceding[ranks])
        pairs = np.concatenate((pairs[pairs % codes >= _FIRST_LETTER], (wide[:, None] * codes + np.arange(_FIRST_LETTER, codes)).ravel()))
        return pairs // codes, pairs % codes

    def one_edit_away(self, queries: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, word) indices that differ by one edit before the query's last ``exact`` letters."""
        found = [(np.zeros(0, np.int64),) * 2]
        for first in range(0, len(queries), SEARCHED_AT_ONCE):
            part = slice(first, first + SEARCHED_AT_ONCE)
            for query, word in self._searched(queries[part], exact[part]):
                found.append((query + first, word))
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def _searched(self, queries: list[str], exact: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        letters = self.codes(np.frombuffer("".join(queries).encode("utf-32-le"), np.uint32))
        left = np.array([len(q) for q in queries], np.int64)
        heads = np.cumsum(left) - left
        query = np.arange(len(queries))
        low, high = self.before(
            np.full(len(queries), _DELIMITER), np.zeros(len(queries), np.int64), np.full(len(queries), self.size))
        for step in range(int(exact.max(initial=0))):
            on = np.flatnonzero((exact > step) & (high > low))
            left[on] -= 1
            low[on], high[on] = self.before(letters[heads[on] + left[on]], low[on], high[on])
        alive = high > low
        clean = (query[alive], left[alive], low[alive], high[alive])
        edited = tuple(a[:0] for a in clean)
        while len(clean[0]) or len(edited[0]):
            query, left, low, high = edited
            done = left == 0
            first, last = self.before(np.full(done.sum(), _DELIMITER), low[done], high[done])
            hit = last > first
            yield query[done][hit], np.searchsorted(self.heads, self.suffixes[first[hit]])
            edited = [self._matched(letters, heads, *(a[~done] for a in edited))]
            owner, letter = self.letters_before(clean[2], clean[3])
            query, left, low, high = (a[owner] for a in clean)
            low, high = self.before(letter, low, high)
            grown = high > low
            query, left, low, high, letter = query[grown], left[grown], low[grown], high[grown], letter[grown]
            replaced = left > 0
            replaced[replaced] = letters[heads[query[replaced]] + left[replaced] - 1] != letter[replaced]
            more = clean[1] > 0
            edited += [(query, left, low, high),
                       (query[replaced], left[replaced] - 1, low[replaced], high[replaced]),
                       (clean[0][more], clean[1][more] - 1, clean[2][more], clean[3][more])]
            edited = tuple(np.concatenate(parts) for parts in zip(*edited))
            clean = self._matched(letters, heads, *(a[more] for a in clean))

    def _matched(self, letters, heads, query, left, low, high) -> tuple[np.ndarray, ...]:
        low, high = self.before(letters[heads[query] + left - 1], low, high)
        alive = high > low
        return query[alive], left[alive] - 1, low[alive], high[alive]


def _near_in_shard(rows: pa.Table) -> pa.Table:
    words, counts, asked = (rows[name].to_pylist() for name in ("word", "n", "asked"))
    mirrored = rows["mirrored"][0].as_py()
    known = {w: n for w, n, a in zip(words, counts, asked) if not a}
    queries = [w for w, a in zip(words, asked) if a]
    vocabulary, sizes = list(known), np.array([len(q) for q in queries], np.int64)
    if not vocabulary or not queries:
        return pa.table({"word": pa.array([], pa.string()), "near": pa.array([], pa.string()), "near_n": pa.array([], pa.int64())})
    turn = -1 if mirrored else 1
    index = SuffixRanks([w[::turn] for w in vocabulary])
    query, near = index.one_edit_away([q[::turn] for q in queries], sizes // 2 if mirrored else sizes - sizes // 2)
    query, near = np.unique(np.stack((query, near), 1), axis=0).T
    found = pa.array(vocabulary, pa.string()).take(pa.array(near))
    return pa.table({"word": pa.array(queries, pa.string()).take(pa.array(query)), "near": found,
                     "near_n": pa.array([known[w] for w in found.to_pylist()], pa.int64())})


def _half_key(word: Column, mirrored: bool, letters: Column) -> Column:
    half = F.substring(word, F.lit(1), letters) if mirrored else F.substring(word, F.length(word) - letters + 1, letters)
    return F.xxhash64(F.lit(mirrored), half)


def near_words(words: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """(word, near, near_n) for all pairs that differ by one inserted, deleted or replaced letter.

    ``words`` holds distinct words and their counts ``n``. A half shared by more words
    than a shard holds is spread over several shards, and its words are searched for in each.
    """
    size = F.length("word")
    kinds = []
    for mirrored in (True, False):
        own = F.floor(size / 2) if mirrored else F.ceil(size / 2)
        # The word searched for may be one letter shorter or longer, so its half may be as well.
        halves = F.array(F.floor((size - 1) / 2), F.floor((size + 1) / 2)) if mirrored else F.array(F.ceil((size - 1) / 2), F.ceil((size + 1) / 2))
        for asked, lengths in ((True, F.array(own)), (False, halves)):
            kinds.append(words.select("word", "n", F.lit(mirrored).alias("mirrored"), F.lit(asked).alias("asked"),
                                      F.explode(lengths.cast("array<int>")).alias("half"))
                         .withColumn("key", _half_key(F.col("word"), mirrored, F.col("half"))).drop("half"))
    rows = kinds[0].union(kinds[1]).union(kinds[2]).union(kinds[3])
    crowded = written(rows.where("not asked").groupBy("key").count().where(F.col("count") > shard_words)
                      .select("key", F.ceil(F.col("count") / shard_words).cast("int").alias("parts")), "crowded-halves")
    parts = F.coalesce("parts", F.lit(1))
    shards = 1 + words.count() * 4 // shard_words
    placed = rows.join(crowded, "key", "left").withColumn("part", F.explode(
        F.when(F.col("asked"), F.sequence(F.lit(0), parts - 1)).otherwise(F.array(F.pmod(F.xxhash64("word"), parts).cast("int")))))
    return (
        placed.select("word", "n", "mirrored", "asked", F.pmod(F.xxhash64("key", "part"), F.lit(shards)).alias("shard"))
        .groupBy("mirrored", "shard").applyInArrow(_near_in_shard, "word string, near string, near_n long").distinct())


def spelling_variants(docs: DataFrame, text: str = "text", min_count: int = 2, dominance: int = 10) -> DataFrame:
    """(word, n, n_near, form, form_n, root): every word with the spelling it is most likely a variant of.

    Words are runs of seven or more Latin letters that occur at least ``min_count``
    times. ``form`` is the near word with the highest count (ties: the first in code
    point order), if it is at least ``dominance`` times as frequent; else null.
    ``root`` follows forms to the last one. Null texts have no words; other columns
    are not read, and repeated rows count again. Without words the table is empty.
    """
    words = written(word_counts(docs, text).where(F.col("n") >= min_count), "words")
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    is_variant = -F.col("best.order") >= dominance * F.col("n")
    forms = written(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_variant, F.col("best.near")).alias("form"),
        F.when(is_variant, -F.col("best.order")).alias("form_n")), "word-forms")
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # every round doubles the forms followed, and counts rise tenfold with each form
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        followed = written(roots.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"), "onward"), "word-roots")
        roots = followed.drop("onward")
        if followed.where("onward is not null").isEmpty():
            break
    return forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
