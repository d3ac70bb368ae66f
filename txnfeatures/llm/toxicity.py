"""Score texts for toxicity with two class-conditional Kneser-Ney models.

One model is fitted on toxic texts, one on ordinary texts. Both predict the next
letter of a word from the seven before it, so unseen inflections of a known
insult still count. Where a class has not seen a letter after its context, both
models back off to the same shared continuation counts. Rare expressions
therefore score about zero instead of swinging to one side.

A word's ratio is its log-likelihood under the toxic model minus that under the
ordinary one. A text's evidence is how far its words' ratios exceed a floor,
divided by its number of words, so that language and topic, which shift every
word a little, do not add up. A logistic curve, fitted on labelled texts that
the models have not counted, turns the evidence into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship
from .tables import written_alone
from .words import WordBlock, hash_words, mix

ship(__name__)

DISCOUNT = 0.75
LETTERS = 64.0
FLOOR = 4.0
RECENT = 1 << 20
COUNTED_BYTES = 1 << 22
CURVE_ROWS = 20_000
BEGIN, END = 1, 2
SHORT_BITS = 5 * 8


def letter_grams(block: WordBlock, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(eight-byte grams of the given words, where each word's grams start).

    A gram packs a letter into the lowest byte and the letters before it into
    the higher ones. Words carry a begin and an end mark.
    """
    ends = np.append(block.starts[1:], len(block.data))
    starts, ends = block.starts[words], ends[words]
    lengths = ends - starts + 1
    first = np.concatenate(([0], np.cumsum(lengths)[:-1])).astype(np.int64)
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    at = np.repeat(starts, lengths) + place
    letters = np.append(block.data, 0)[at].astype(np.uint64)
    capital = (letters >= 65) & (letters <= 90)
    letters[capital] += np.uint64(32)
    last = place == np.repeat(lengths, lengths) - 1
    letters[last | (letters == 32) | ((letters >= 9) & (letters <= 13))] = END
    grams = letters.copy()
    for back in range(1, 8):
        earlier = np.zeros_like(letters)
        earlier[back:] = letters[:-back]
        earlier[place < back] = 0
        earlier[place == back - 1] = BEGIN
        grams |= earlier << np.uint64(8 * back)
    grams[letters == END] = np.where(np.roll(letters, 1)[letters == END] == END, 0, grams[letters == END])
    return grams, first


@dataclass
class GramRatios:
    """Log-likelihood ratios by gram, in the order of the grams; a gram that no text had has the ratio 0."""

    grams: np.ndarray
    ratios: np.ndarray

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        if not len(self.grams):
            return np.zeros(len(grams), np.float32)
        places = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        return np.where(self.grams[places] == grams, self.ratios[places], np.float32(0))


@dataclass
class ToxicityModel:
    """The log-likelihood ratio of every gram, and the curve that turns evidence into a score."""

    ratios: GramRatios
    curve: np.ndarray


class WordRatios:
    """The log-likelihood ratio of words. Ratios of recent words are kept by hash, in a table of fixed size."""

    def __init__(self, ratios: GramRatios) -> None:
        self.ratios = ratios
        self.known, self.kept = np.zeros(RECENT, np.uint64), np.zeros(RECENT, np.float32)

    def __call__(self, block: WordBlock) -> np.ndarray:
        places = (block.hashes & np.uint64(RECENT - 1)).astype(np.int64)
        found = self.kept[places]
        new = np.flatnonzero(self.known[places] != block.hashes)
        if len(new):
            hashes, first, inverse = np.unique(block.hashes[new], return_index=True, return_inverse=True)
            grams, starts = letter_grams(block, new[first])
            fresh = np.add.reduceat(self.ratios(grams), starts)
            found[new] = fresh[inverse]
            places = (hashes & np.uint64(RECENT - 1)).astype(np.int64)
            self.known[places], self.kept[places] = hashes, fresh
        return found


def evidence(ratios: WordRatios, texts: pa.Array) -> np.ndarray:
    """Per text: 1, the log of its mean excess ratio, of its share of telling words, and of their number."""
    rows = []
    for block in hash_words(texts, letters_only=True):
        excess = np.maximum(ratios(block) - FLOOR, 0)
        owners, n = block.owners(), np.maximum(np.diff(block.bounds), 1)
        hits = np.bincount(owners, excess > 0, len(block))
        rows.append(np.column_stack((np.ones(len(block)), np.log(np.bincount(owners, excess, len(block)) / n + 1e-3),
                                     np.log(hits / n + 1e-3), np.log1p(np.minimum(hits, 4)))))
    return np.concatenate(rows) if rows else np.zeros((0, 4))


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
        for block in hash_words(batch.column(0), letters_only=True, limit=COUNTED_BYTES):
            if not len(block.hashes):
                continue
            owners = block.owners()
            once = np.unique(mix(block.hashes + owners.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
            labels = toxic[block.first: block.first + len(block)][owners[once]]
            _, first, inverse = np.unique(block.hashes[once], return_index=True, return_inverse=True)
            first = once[first]
            grams, starts = letter_grams(block, first)
            sizes = np.diff(np.append(starts, len(grams)))
            keys, place = np.unique(grams, return_inverse=True)
            counts = [np.bincount(place, np.repeat(np.bincount(inverse, labels == c, len(first)), sizes), len(keys))
                      for c in (1, 0)]
            keep = keys != 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[keep].view(np.int64)), *(pa.array(c[keep].astype(np.int64)) for c in counts)],
                names=["gram", "toxic", "ordinary"])


def _likelihood(name: str, backoff: Column) -> Column:
    """Interpolated Kneser-Ney: discounted counts, and the freed mass spread by the backoff distribution."""
    count, total, kinds = F.col(name), F.col(f"{name}_total"), F.col(f"{name}_kinds")
    return F.when(total > 0, (F.greatest(count - DISCOUNT, F.lit(0.0)) + DISCOUNT * kinds * backoff) / total).otherwise(backoff)


def fit_ratios(labelled: DataFrame) -> GramRatios:
    """The log-likelihood ratio of every letter gram, from the counts of all labelled texts (text, toxic).

    The counts stay distributed. The model that tasks receive has twelve bytes for
    every distinct gram, so it grows with the vocabulary and rare expressions keep
    their own ratio in a corpus of any size.
    """
    counts = written_alone(
        labelled.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(_gram_counts, "gram long, toxic long, ordinary long")
        .groupBy("gram").agg(F.sum("toxic").cast("double").alias("toxic"), F.sum("ordinary").cast("double").alias("ordinary")), "toxicity-grams")
    both, context = (F.col("toxic") + F.col("ordinary")).alias("both"), F.shiftrightunsigned("gram", 8).alias("context")
    short = F.col("gram").bitwiseAND((1 << SHORT_BITS) - 1).alias("short")
    classes = ("toxic", "ordinary", "both")
    contexts = written_alone(
        counts.select(context, "toxic", "ordinary", both).groupBy("context").agg(
            *[F.sum(c).alias(f"{c}_total") for c in classes],
            *[F.sum((F.col(c) > 0).cast("double")).alias(f"{c}_kinds") for c in classes]),
        "toxicity-contexts")
    continued = counts.groupBy(short).agg(F.count(F.lit(1)).alias("n")).withColumn("before", F.shiftright("short", 8))
    continued = written_alone(continued, "toxicity-continuations")
    spread = written_alone(continued.groupBy("before").agg(F.sum("n").alias("all"), F.count(F.lit(1)).alias("kinds")), "toxicity-continuations")
    continuation = (F.col("n") - DISCOUNT + DISCOUNT * F.col("kinds") / LETTERS) / F.col("all")
    # The narrow join comes first, so that the second one moves few columns.
    backed = counts.select("*", short).join(continued.join(spread, "before").select("short", continuation.alias("continuation")), "short")
    joined = backed.select("gram", "toxic", "ordinary", "continuation", context).join(contexts, "context").select("*", both)
    shared = _likelihood("both", F.col("continuation"))
    ratio = F.log(_likelihood("toxic", shared) / _likelihood("ordinary", shared)).cast("float")
    found = joined.select("gram", ratio.alias("ratio")).toArrow()
    grams = found["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    return GramRatios(grams[order], found["ratio"].to_numpy()[order])


def fit_curve(rows: np.ndarray, toxic: np.ndarray, steps: int = 30, ridge: float = 1e-2) -> np.ndarray:
    """Logistic regression by Newton's method; with a single class it predicts nearly that class."""
    curve = np.zeros(rows.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ curve, -30, 30)))
        slope = rows.T @ (toxic - p) - ridge * curve
        bend = (rows * (p * (1 - p))[:, None]).T @ rows + ridge * np.eye(len(curve))
        curve = curve + np.linalg.solve(bend, slope)
    return curve


def fit_toxicity(labelled: DataFrame, curve_rows: int = CURVE_ROWS) -> ToxicityModel:
    """Fit both language models and the score curve on texts with a 0/1 label (text, toxic).

    A tenth of the texts, chosen by the hash of the text, is kept out of the
    counts. The curve is fitted on at most ``curve_rows`` of them. Rows without a
    label are ignored; null texts count as empty.
    """
    rows = labelled.where("toxic is not null").select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
    rows = rows.withColumn("_part", F.pmod(F.xxhash64("text"), F.lit(10)))
    ratios = fit_ratios(rows.where("_part <> 0"))
    # Plain arrays: workers can read them without this package.
    shared = rows.sparkSession.sparkContext.broadcast((ratios.grams, ratios.ratios))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordRatios(GramRatios(*shared.value))
        for batch in batches:
            found = evidence(words, batch.column(0))
            yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in found.T), batch.column(1)], names=["a", "b", "c", "d", "toxic"])

    sample = rows.where("_part = 0").select("text", "toxic").mapInArrow(features, "a double, b double, c double, d double, toxic int")
    sample = sample.limit(curve_rows).toPandas().to_numpy(np.float64)
    if not len(sample):
        return ToxicityModel(ratios, np.array([-5.0, 0.0, 0.0, 0.0]))
    return ToxicityModel(ratios, fit_curve(sample[:, :4], sample[:, 4]))


def toxicity_score(model: ToxicityModel, text: Column, df: DataFrame) -> Column:
    """Score of a text column between 0 and 1; null and empty texts get the score of a text without evidence."""
    shared, curve = df.sparkSession.sparkContext.broadcast((model.ratios.grams, model.ratios.ratios)), model.curve

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = WordRatios(GramRatios(*shared.value))
        for texts in batches:
            yield pa.array(1 / (1 + np.exp(-np.clip(evidence(words, texts) @ curve, -30, 30))))

    return score(text)
