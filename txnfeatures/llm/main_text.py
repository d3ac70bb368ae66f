"""Extract a page's main text with a linear-chain conditional random field.

The page's leaf blocks form the chain. Each block's features are the tags and
class words around it and the shape of its text. Transition weights let
neighbours decide together, so a one-word paragraph inside an article stays.
The weights are fitted on labelled pages; Viterbi finds the best labelling.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship
from .labelled_pages import labelled_pages
from .page_blocks import Block, leaf_blocks

ship(__name__)

STEPS = 120
RATE = 0.3
PENALTY = 1e-4
#: Tags that say what a part of a page is for.
PURPOSE = frozenset("article main section aside nav header footer form".split())


def _container(path: tuple[str, ...]) -> tuple[str, ...]:
    """The marks of the nearest element around a block that says what it is for."""
    end = len(path)
    while end and path[end - 1][0] != "." and path[end - 1] not in PURPOSE:
        end -= 1
    start = end
    while start and path[start - 1][0] == ".":
        start -= 1
    return path[max(start - 1, 0):end]


def features(block: Block) -> set[str]:
    """Names of the features that a block has."""
    words = block.text.count(" ") + 1
    found = {"bias", f"last:{block.path[-1] if block.path else ''}", f"words:{min(words.bit_length(), 7)}",
             f"linked:{round(4 * block.linked / len(block.text))}"}
    found.update(f"in:{mark}" for mark in block.path if mark not in ("html", "body", "div"))
    found.update(f"nearest:{mark}" for mark in _container(block.path) if mark != "div")
    if block.text[-1] in ".!?:;\"”»…":
        found.add("ends as a sentence")
    if "©" in block.text:
        found.add("copyright sign")
    return found


@dataclass
class ChainModel:
    """Weights for label 1 by feature, and scores of label pairs (row: earlier label)."""

    weights: dict[str, float]
    transitions: tuple[tuple[float, float], tuple[float, float]]

    def decode(self, blocks: list[Block]) -> list[int]:
        """The most likely label of every block (Viterbi)."""
        if not blocks:
            return []
        (a00, a01), (a10, a11) = self.transitions
        scores = [sum(self.weights.get(f, 0.0) for f in features(b)) for b in blocks]
        off, on, back = 0.0, scores[0], []
        for score in scores[1:]:
            to_off, to_on = (off + a00 < on + a10), (off + a01 < on + a11)
            back.append((int(to_off), int(to_on)))
            off, on = max(off + a00, on + a10), max(off + a01, on + a11) + score
        labels = [int(on > off)]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]


def _marginals(scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over padded chains: P(label 1) per place, and expected counts of label pairs."""
    pages, longest = scores.shape
    both = np.stack((np.zeros_like(scores), scores), 2)
    inside = np.arange(longest) < lengths[:, None]
    forward, backward = np.zeros((pages, longest, 2)), np.zeros((pages, longest, 2))
    forward[:, 0] = both[:, 0]
    for t in range(1, longest):
        forward[:, t] = np.logaddexp.reduce(forward[:, t - 1, :, None] + transitions, 1) + both[:, t]
    for t in range(longest - 2, -1, -1):
        onward = np.logaddexp.reduce(transitions + (both[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
        backward[:, t] = np.where(inside[:, t + 1, None], onward, 0)
    total = np.logaddexp.reduce(forward[np.arange(pages), lengths - 1], 1)
    on = np.exp(forward[:, :, 1] + backward[:, :, 1] - total[:, None]) * inside
    pairs = np.exp(forward[:, :-1, :, None] + transitions + (both + backward)[:, 1:, None, :] - total[:, None, None, None])
    return on, (pairs * inside[:, 1:, None, None]).sum((0, 1))


def fit_chain(pages: list[list[Block]], steps: int = STEPS) -> ChainModel:
    """Maximise the penalised likelihood of the labels of labelled pages by gradient steps."""
    pages = [blocks for blocks in pages if blocks]
    names = sorted({f for blocks in pages for b in blocks for f in features(b)})
    number = {name: i for i, name in enumerate(names)}
    lengths = np.array([len(blocks) for blocks in pages])
    given = np.zeros((len(pages), lengths.max(), len(names)), np.float32)
    labels = np.zeros(given.shape[:2])
    for p, blocks in enumerate(pages):
        for t, block in enumerate(blocks):
            given[p, t, [number[f] for f in features(block)]] = 1
            labels[p, t] = block.label or 0
    inside = np.arange(lengths.max() - 1) < lengths[:, None] - 1
    before, after = labels[:, :-1], labels[:, 1:]
    seen = np.array([[((before == i) & (after == j) & inside).sum() for j in (0, 1)] for i in (0, 1)], float)
    flat, n = given.reshape(-1, len(names)), lengths.sum()
    weights, moves = np.zeros(len(names)), np.zeros((2, 2))
    mean, spread = np.zeros(len(names) + 4), np.zeros(len(names) + 4)
    for step in range(1, steps + 1):
        on, pairs = _marginals((flat @ weights.astype(np.float32)).reshape(labels.shape).astype(float), moves, lengths)
        slope = np.concatenate((((labels - on).ravel().astype(np.float32) @ flat) / n - PENALTY * weights, ((seen - pairs) / n - PENALTY * moves).ravel()))
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        change = RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-6)
        weights, moves = weights + change[:-4], moves + change[-4:].reshape(2, 2)
    return ChainModel(dict(zip(names, weights.tolist())), tuple(map(tuple, moves.tolist())))


@cache
def default_model() -> ChainModel:
    """The model fitted on the built-in labelled pages."""
    return fit_chain([leaf_blocks(page) for page in labelled_pages()])


def main_text(page: str | None, model: ChainModel) -> str:
    """The blocks that the model takes for the article, joined by blank lines."""
    blocks = leaf_blocks(page or "")
    return "\n\n".join(b.text for b, label in zip(blocks, model.decode(blocks)) if label)


def extract_main_text(pages: DataFrame, model: ChainModel | None = None, page_id: str = "page_id", url: str = "url",
                      html: str = "html") -> DataFrame:
    """(page_id, url, text, n_chars) for every page.

    Null and empty pages, and pages without an article, give an empty text. Rows
    are independent, so repeated rows and null ids pass through.
    """
    model = model or default_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), model) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    given = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"), F.col(html).cast("string").alias("html"))
    return given.mapInArrow(run, "page_id long, url string, text string, n_chars long")
