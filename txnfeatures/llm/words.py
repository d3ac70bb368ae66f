"""Hash the words of many texts at once.

Texts arrive as Arrow columns inside Spark tasks. Their bytes are hashed with
array operations over whole blocks of documents, so no Python code runs per
word. A word's hash depends on its bytes alone: equal words get equal 64-bit
hashes in every task of every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.shipping import ship

ship(__name__)

SPACES = (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20)
BLOCK_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class WordBlock:
    """Word hashes of consecutive texts; text ``i`` owns ``hashes[bounds[i]:bounds[i + 1]]``.

    ``first`` is the row of the block's first text. Word ``w`` starts at ``data[starts[w]]``.
    """

    first: int
    hashes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def owners(self) -> np.ndarray:
        """The text index, within the block, of every word."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))


def byte_classes(letters_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(code per byte, whether the byte is dropped before words are cut).

    White space has code 0. ASCII capitals get the code of their small letter.
    With ``letters_only``, ASCII punctuation and control bytes are dropped, so
    ``"The,"`` and ``the`` are one word.
    """
    codes = _BYTE_CODES.copy()
    codes[65:91] = codes[97:123]
    codes[list(SPACES)] = 0
    dropped = np.zeros(256, bool)
    if letters_only:
        dropped[:128] = True
        for keep in (range(48, 58), range(65, 91), range(97, 123), SPACES):
            dropped[list(keep)] = False
    return codes, dropped


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


class _Powers:
    """Powers of the multiplier and of its inverse, grown to the longest block seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            for name, base in (("up", _MULTIPLIER), ("down", _INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up, self.down


_powers = _Powers()


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts, offset of each text and the end); a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]: bounds[-1]], bounds - bounds[0]


def blocks(bounds: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of consecutive texts of at most ``limit`` bytes, or a single longer text."""
    start, n = 0, len(bounds) - 1
    while start < n:
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1)
        yield start, end
        start = end


def span_hashes(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of each run ``codes[starts[i]:starts[i + 1]]``, whatever its place; zero codes add nothing."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _powers.upto(len(codes))
    return mix(np.add.reduceat(codes * up[: len(codes)], starts) * down[starts])


def hash_words(texts: pa.Array | pa.ChunkedArray, letters_only: bool = False, limit: int = BLOCK_BYTES) -> Iterator[WordBlock]:
    """Word hashes of all texts, in blocks of at most ``limit`` bytes or one text."""
    codes, dropped = byte_classes(letters_only)
    data, offsets = text_bytes(texts)
    for first, last in blocks(offsets, limit):
        part, edges = data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
        if letters_only:
            keep = ~dropped[part]
            edges = np.concatenate(([0], np.cumsum(keep)))[edges]
            part = part[keep]
        coded = codes[part]
        inside = coded != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        heads = edges[:-1][edges[:-1] < len(part)]
        begins[heads] = inside[heads]
        starts = np.flatnonzero(begins)
        yield WordBlock(first, span_hashes(coded, starts), np.searchsorted(starts, edges), part, starts)


_PLACES = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def combine(hashes: np.ndarray, places: tuple[int, ...]) -> np.ndarray:
    """One hash per position for the words at the given places after it, in order."""
    n = len(hashes) - places[-1]
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k, place in enumerate(places):
        total += hashes[place: place + n] * _PLACES[k]
    return mix(total)


@F.arrow_udf(T.LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    counts = []
    spaces = np.zeros(256, bool)
    spaces[list(SPACES)] = True
    data, offsets = text_bytes(texts)
    for first, last in blocks(offsets):
        part, edges = data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
        inside = ~spaces[part]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        heads = edges[:-1][edges[:-1] < len(part)]
        begins[heads] = inside[heads]
        counts.append(np.diff(np.searchsorted(np.flatnonzero(begins), edges)))
    return pa.array(np.concatenate(counts) if counts else np.zeros(0, np.int64), pa.int64())
