"""Find stretches of text that repeat the same words over and over.

A run is a stretch of words with a period ``q``: words ``q`` apart are equal. It
holds at least three periods and cannot be made longer. Comparing a text with
itself at every distance takes time that grows with its square, so distances are
proposed by string synchronising sets. For fragments of 6, 12, 24, ... words, a hash
selects positions by the words around them alone, so equal surroundings are
selected alike. Two selected positions with equal surroundings propose their
distance as a period, which the words then confirm and extend.

Inside highly periodic regions nothing is selected. Their periods are small: those
of up to eight words come from direct comparison, larger ones from a smaller scale.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.shipping import ship
from .exact_words import exact_words, kept_texts, sliding_minimum
from .words import combine, mix

ship(__name__)

DIRECT = 8
FIRST_SCALE = 6
PERIODS = 3
SHORTEST = 24

_UNSELECTED = np.uint64(0xFFFFFFFFFFFFFFFF)


def _stretches(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first, stop) of every unbroken stretch of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], marks, [False])).astype(np.int8)))
    return edges[::2], edges[1::2]


def _smallest_periods(runs: list[np.ndarray]) -> np.ndarray:
    """Rows (start, stop, period) with the smallest period of each stretch; multiples of a period are dropped."""
    rows = np.concatenate(runs)
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:, :2] != rows[:-1, :2]).any(1)
    return rows[new]


def synchronising_positions(names: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """Positions selected by the ``2 * scale`` words that follow them.

    ``names`` holds a hash of the ``scale`` words from each position on. A position
    is selected if the least hash among the next ``scale + 1`` positions is at either
    end. Positions whose fragment has a period of up to a third of the scale are
    passed over; ``runs`` must hold all runs of such periods.
    """
    rank = mix(names)
    periodic = runs[(runs[:, 2] * 3 <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
    marks = np.zeros(len(names) + 1, np.int64)
    np.add.at(marks, periodic[:, 0], 1)
    np.add.at(marks, periodic[:, 1] - scale + 1, -1)
    rank[np.cumsum(marks[:-1]) > 0] = _UNSELECTED
    least = sliding_minimum(rank, scale + 1)
    return np.flatnonzero((least < _UNSELECTED) & ((least == rank[: len(least)]) | (least == rank[scale:])))


def _proposals(places: np.ndarray, contexts: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, distance) of selected places with equal contexts, 1.5 to 3 scales apart."""
    order = np.argsort(contexts, kind="stable")
    places, contexts = places[order], contexts[order]
    found, lag = [(places[:0], places[:0])], 1
    while lag < len(places):
        distance = places[lag:] - places[:-lag]
        near = (contexts[lag:] == contexts[:-lag]) & (distance < 3 * scale)
        if not near.any():
            break
        near &= 2 * distance >= 3 * scale
        found.append((places[:-lag][near], distance[near]))
        lag += 1
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _reach(words: np.ndarray, at: np.ndarray, period: np.ndarray, step: int) -> np.ndarray:
    """How many positions from ``at`` on, in the direction of ``step``, equal the word one period later."""
    reach, going, width = np.zeros(len(at), np.int64), np.arange(len(at)), 16
    while len(going):
        index = (at[going] + step * reach[going])[:, None] + step * np.arange(width)
        same = words[np.clip(index, 0, len(words) - 1)] == words[np.clip(index + period[going][:, None], 0, len(words) - 1)]
        whole = same.all(1)
        reach[going] += np.where(whole, width, same.argmin(1))
        going, width = going[whole], min(2 * width, 4096)
    return reach


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Rows (start, stop, period) of all runs of three periods or more, by start.

    ``words`` may hold many texts. A word that occurs nowhere else must stand before
    the first, between any two and after the last. No text is longer than ``longest``.
    """
    runs = [np.zeros((0, 3), np.int64)]
    for period in range(1, min(DIRECT, longest // PERIODS) + 1):
        start, stop = _stretches(words[period:] == words[:-period])
        keep = stop - start >= (PERIODS - 1) * period
        runs.append(np.stack((start[keep], stop[keep] + period, np.full(keep.sum(), period)), 1))
    found, scale = _smallest_periods(runs), FIRST_SCALE
    names = combine(words, tuple(range(scale)))
    while 2 * longest >= 3 * PERIODS * scale and len(names) > scale:
        contexts = combine(names, (0, scale))
        places = synchronising_positions(names, scale, found)
        place, period = _proposals(places, contexts[places], scale)
        if len(place):
            order = np.lexsort((place, period))
            place, period = place[order], period[order]
            new = np.ones(len(place), bool)
            new[1:] = (period[1:] != period[:-1]) | (place[1:] > place[:-1] + 2 * scale)
            last = np.append(np.flatnonzero(new)[1:], len(place)) - 1
            start, stop, period = place[new], place[last] + 2 * scale, period[new]
            start = start - _reach(words, start - 1, period, -1)
            stop = stop + _reach(words, stop, period, 1)
            keep = stop - start >= (PERIODS - 1) * period
            found = _smallest_periods([found, np.stack((start, stop + period, period), 1)[keep]])
        names, scale = contexts, 2 * scale
    return found


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_RESULT = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(_RUN)), ("collapsed", pa.string())])


@F.arrow_udf(T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("runs", T.ArrayType(T.StructType([T.StructField(field.name, T.LongType()) for field in _RUN]))),
    T.StructField("collapsed", T.StringType())]))
def _periodic(texts: pa.Array) -> pa.Array:
    parts = []
    for block in exact_words(texts):
        sizes = np.diff(block.bounds)
        shift = np.arange(1, len(block) + 1)
        words = mix(np.arange(len(block.hashes) + len(block) + 1, dtype=np.uint64))
        words[np.arange(len(block.hashes)) + np.repeat(shift, sizes)] = block.hashes
        runs = find_runs(words, int(sizes.max(initial=0)))
        runs = runs[runs[:, 1] - runs[:, 0] >= SHORTEST]
        heads = block.bounds[:-1] + shift
        owner = np.searchsorted(heads, runs[:, 0], "right") - 1
        marks = np.zeros(len(words) + 1, np.int64)
        np.add.at(marks, runs[:, 0] + runs[:, 2], 1)
        np.add.at(marks, runs[:, 1], -1)
        repeated = np.cumsum(marks)[np.arange(len(block.hashes)) + np.repeat(shift, sizes)] > 0
        values = pa.StructArray.from_arrays(
            [pa.array(runs[:, 0] - heads[owner]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])], fields=list(_RUN))
        offsets = pa.array(np.searchsorted(owner, np.arange(len(block) + 1)).astype(np.int32))
        parts.append(pa.StructArray.from_arrays(
            [pa.array(sizes.astype(np.int64)), pa.ListArray.from_arrays(offsets, values), pa.array(kept_texts(block, ~repeated), pa.binary()).cast(pa.string())],
            fields=list(_RESULT)))
    return pa.concat_arrays(parts) if parts else pa.array([], _RESULT)


def with_periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add each text's number of words, its runs and the text with every run cut to its first period.

    ``runs`` lists (start, length, period) in words, by start, then period: all
    maximal stretches of at least 24 words that hold their smallest period three
    times or more. ``collapsed`` joins the words that remain by one space. Null and
    blank texts have no words, no runs and an empty ``collapsed``. Every row is
    treated by itself, so repeated rows and missing ids need no care. Columns named
    like the three new ones are replaced.
    """
    new = ("n_words", "runs", "collapsed")
    others = [F.col(c).alias(f"_{i}") for i, c in enumerate(docs.columns)]
    kept = [F.col(f"_{i}").alias(c) for i, c in enumerate(docs.columns) if c not in new]
    return docs.select(*others, _periodic(F.col(text)).alias("found")).select(*kept, *[F.col("found")[name].alias(name) for name in new])
