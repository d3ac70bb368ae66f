"""Words of many texts as 64-bit hashes, told apart by case.

A word is a run of characters other than ASCII white space, taken unchanged.
Like the folded hashes in ``words``, a hash depends on the word's bytes alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ..functions.shipping import ship
from .words import BLOCK_BYTES, SPACES, WordBlock, blocks, span_hashes, text_bytes

ship(__name__)

_CODES = np.random.default_rng(7340033).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[list(SPACES)] = 0


def exact_words(texts: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[WordBlock]:
    """Word hashes of all texts, in blocks of at most ``limit`` bytes or one text; a null text has no words."""
    data, offsets = text_bytes(texts)
    for first, last in blocks(offsets, limit):
        part, edges = data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
        coded = _CODES[part]
        begins = coded != 0
        inside = begins.copy()
        begins[1:] &= ~inside[:-1]
        heads = edges[:-1][edges[:-1] < len(part)]
        begins[heads] = inside[heads]
        starts = np.flatnonzero(begins)
        yield WordBlock(first, span_hashes(coded, starts), np.searchsorted(starts, edges), part, starts)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach:])


def kept_texts(block: WordBlock, kept: np.ndarray) -> list[bytes]:
    """Each text's kept words, joined by one space; ``kept`` marks words of the block."""
    data, edges = block.data.tobytes(), np.append(block.starts, len(block.data))
    texts = []
    for first, last in zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist()):
        # A word that fills its text to the end touches the next text's first word; the edges tell them apart.
        words = data[edges[first]: edges[last]].split() if last > first else []
        if not kept[first:last].all():
            words = [words[i] for i in np.flatnonzero(kept[first:last]).tolist()]
        texts.append(b" ".join(words))
    return texts
