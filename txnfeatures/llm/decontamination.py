"""Find benchmark passages in documents with spaced seeds.

A seed is the hash of six words at fixed places of a short span; the words
between them are ignored. Several masks leave out different places, so a passage
with replaced words still shares seeds with its original.

1. The seeds of all benchmark items fill a filter of bounded size. Documents are
   read once, and only positions whose seed may be in the filter go on, each with
   the hashed words around it.
2. Those seeds are joined with the benchmark's seeds. A match fixes how document
   and item line up.
3. Along that line, words are compared one by one. The best stretch may contain
   replaced words anywhere, as long as half of its words agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.shipping import ship
from .tables import written
from .words import combine, hash_words, mix

ship(__name__)

#: Places of the compared words. They cover runs, and replacements of every second to fifth word.
MASKS = ((0, 1, 2, 3, 4, 5), (0, 1, 2, 3, 5, 6), (0, 1, 2, 4, 5, 6), (0, 1, 3, 4, 6, 7), (0, 2, 4, 6, 8, 10))
DENSITY = 0.5  # share of agreeing words that a stretch needs; every second word may be replaced
SEED_BITS = 128  # a passing seed takes the words around it along, so few may pass by chance
MOST_BITS = 1 << 28

ITEM_SCHEMA = "item_id string, words binary, seeds array<long>, places array<int>"
REGION_SCHEMA = "doc_id long, begin long, words binary, seeds array<long>, places array<int>"


def seeds_of(words: np.ndarray) -> Iterator[np.ndarray]:
    """For every mask, the seed at each position of a run of hashed words."""
    for m, mask in enumerate(MASKS):
        yield mix(combine(words, mask) + np.uint64(m + 1))


def _items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: dict[str, list] = {"words": [], "seeds": [], "places": []}
        for block in hash_words(batch.column(1), letters_only=True):
            for start, end in zip(block.bounds[:-1], block.bounds[1:]):
                words = block.hashes[start:end]
                seeds = list(seeds_of(words))
                out["words"].append(words.tobytes())
                out["seeds"].append(np.concatenate(seeds).view(np.int64))
                out["places"].append(np.concatenate([np.arange(len(s), dtype=np.int32) for s in seeds]))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(out["words"], pa.binary()), pa.array(out["seeds"], pa.list_(pa.int64())),
             pa.array(out["places"], pa.list_(pa.int32()))], names=["item_id", *out])


def seed_filter(seeds: DataFrame) -> np.ndarray:
    """Bits of all seeds (two each): ``SEED_BITS`` a seed, at most ``MOST_BITS``, whatever the benchmark's size.

    Beyond that size the filter lets more through; the join that follows is exact.
    """
    bits = 1 << 16
    wanted = min(MOST_BITS, SEED_BITS * seeds.count())
    while bits < wanted:
        bits *= 2
    both = seeds.select(F.explode(F.array(F.col("seed"), F.shiftright("seed", 32))).alias("seed"))
    bit = F.col("seed").bitwiseAND(bits - 1)
    filled = (
        both.groupBy(F.shiftright(bit, 5).alias("cell"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast((seed & {bits - 1}) & 31 as int))")).alias("bits")).toArrow())
    out = np.zeros(bits // 32, np.uint32)
    out[filled["cell"].to_numpy()] = filled["bits"].to_numpy().astype(np.uint32)
    return out


def _contains(filled: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    def has(values: np.ndarray) -> np.ndarray:
        bit = (values & np.uint64(len(filled) * 32 - 1)).astype(np.int64)
        return (filled[bit >> 5] >> (bit & 31).astype(np.uint32)) & 1 == 1
    found = np.flatnonzero(has(seeds))
    return found[has(seeds[found] >> np.uint64(32))]


def _regions(shared, reach: int):
    """Per document, the stretches around seeds in the filter, ``reach`` words to either side."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for block in hash_words(batch.column(1), letters_only=True):
                rows, at, seeds = [], [], []
                for m, found in enumerate(seeds_of(block.hashes)):
                    hits = _contains(shared.value, found)
                    owner = np.searchsorted(block.bounds, hits, "right") - 1
                    hits = hits[hits + MASKS[m][-1] < block.bounds[owner + 1]]
                    at.append(hits)
                    seeds.append(found[hits])
                at, seeds = np.concatenate(at), np.concatenate(seeds)
                if not len(at):
                    continue
                order = np.argsort(at, kind="stable")
                at, seeds = at[order], seeds[order].view(np.int64)
                owner = np.searchsorted(block.bounds, at, "right") - 1
                cuts = np.flatnonzero((np.diff(at) > reach) | (np.diff(owner) > 0)) + 1
                for start, end in zip(np.append(0, cuts), np.append(cuts, len(at))):
                    low, high = block.bounds[owner[start]], block.bounds[owner[start] + 1]
                    begin = max(low, at[start] - reach)
                    words = block.hashes[begin: min(high, at[end - 1] + reach)]
                    rows.append((ids[block.first + owner[start]], int(begin - low), words.tobytes(), seeds[start:end],
                                 (at[start:end] - begin).astype(np.int32)))
                kinds = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 names=["doc_id", "begin", "words", "seeds", "places"])
    return run


def best_stretch(document: np.ndarray, item: np.ndarray, shift: int, density: float = DENSITY) -> tuple[int, int, int]:
    """(first item word, end, agreeing words) of the best stretch with item word 0 at ``document[shift]``.

    Of all stretches in which at least ``density`` of the words agree, it is the one with the most agreeing words.
    """
    first, end = max(0, -shift), min(len(item), len(document) - shift)
    if end <= first:
        return 0, 0, 0
    equal = document[first + shift: end + shift] == item[first:end]
    agreeing = np.concatenate(([0], np.cumsum(equal)))
    surplus = agreeing - density * np.arange(len(agreeing))
    starts = np.searchsorted(-np.minimum.accumulate(surplus), -surplus - 1e-9)  # the earliest start for every end
    stop = int(np.argmax(agreeing - agreeing[starts]))
    inside = np.flatnonzero(equal[starts[stop]: stop])
    if not len(inside):
        return first, first, 0
    return first + int(starts[stop] + inside[0]), first + stop, len(inside)


@F.pandas_udf(T.StructType([T.StructField(c, T.IntegerType()) for c in ("first", "stop", "agreeing", "item_words")]))
def _aligned(document: pd.Series, item: pd.Series, shift: pd.Series, density: pd.Series) -> pd.DataFrame:
    rows = []
    for d, i, s, share in zip(document, item, shift, density):
        i = np.frombuffer(i, np.uint64)
        rows.append((*best_stretch(np.frombuffer(d, np.uint64), i, s, share), len(i)))
    return pd.DataFrame(rows, columns=["first", "stop", "agreeing", "item_words"])


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.6, min_words: int = 20,
                       doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document and benchmark item that the document contains.

    Columns: ``doc_id``, ``item_id`` (text), ``first_word`` (of the document, from
    0), ``words`` (length of the stretch), ``agreeing_words``, ``item_words`` and
    ``places`` (how many alignments qualify; the other columns describe the
    best). A document contains an item when a stretch agrees in at least
    ``min_share`` of the item's words, or in ``min_words`` words; half of the
    stretch's own words must agree. Words are runs of
    letters and digits in any case. Items of fewer than six words have no seed
    and are not searched. Null texts, ids and repeated rows are allowed; a
    repeated item counts once, and documents without an id form one document.
    """
    items = written(
        benchmark.select(F.col(item_id).cast("string").alias("item_id"), F.col(item_text).cast("string").alias("text"))
        .where("text is not null").distinct().mapInArrow(_items, ITEM_SCHEMA), "benchmark-items")
    pairs = F.explode(F.arrays_zip("seeds", "places"))
    seeds = written(items.select("item_id", "words", pairs.alias("s"))
                    .select("item_id", F.xxhash64("words").alias("version"), F.col("s.seeds").alias("seed"), F.col("s.places").alias("place"))
                    .distinct(), "benchmark-seeds")
    reach = items.agg(F.coalesce(F.max(F.length("words")), F.lit(0)) / 8).first()[0]
    shared = docs.sparkSession.sparkContext.broadcast(seed_filter(seeds.select("seed").distinct()))
    regions = written(
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
        .mapInArrow(_regions(shared, int(reach) + 1), REGION_SCHEMA)
        .withColumn("region", F.xxhash64("doc_id", "begin", "words")), "benchmark-regions")
    lined_up = written(
        regions.select("region", pairs.alias("s")).select("region", F.col("s.seeds").alias("seed"), F.col("s.places").alias("at"))
        .join(seeds, "seed").select("region", "item_id", "version", (F.col("at") - F.col("place")).alias("shift")).distinct(),
        "benchmark-alignments")
    compared = (
        lined_up.join(regions.select("region", "doc_id", "begin", "words"), "region")
        .join(items.select("item_id", F.xxhash64("words").alias("version"), F.col("words").alias("_item")).distinct(), ["item_id", "version"])
        .withColumn("_found", _aligned("words", "_item", "shift", F.lit(float(min(DENSITY, min_share)))))
        .select("doc_id", "item_id", (F.col("begin") + F.col("shift") + F.col("_found.first")).alias("first_word"),
                (F.col("_found.stop") - F.col("_found.first")).alias("words"),
                F.col("_found.agreeing").alias("agreeing_words"), F.col("_found.item_words").alias("item_words")))
    held = compared.where((F.col("agreeing_words") >= min_words) | (F.col("agreeing_words") >= min_share * F.col("item_words"))).distinct()
    best = F.max_by(F.struct("first_word", "words", "agreeing_words", "item_words"), F.struct("agreeing_words", -F.col("first_word")))
    return held.groupBy("doc_id", "item_id").agg(best.alias("b"), F.count(F.lit(1)).alias("places")).select("doc_id", "item_id", "b.*", "places")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """The documents that contain no benchmark item; columns and other rows stay as they are."""
    found = written(benchmark_overlaps(docs, benchmark, doc_id=doc_id, **options).select(F.col("doc_id").alias("_found")).distinct(),
                    "benchmark-documents")
    return docs.join(found, docs[doc_id].cast("long") == found["_found"], "left_anti")
