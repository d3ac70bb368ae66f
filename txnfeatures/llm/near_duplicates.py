"""Find near-duplicate documents with b-bit MinHash.

Steps:

1. Each text becomes its set of word shingles. Texts with equal sets are one
   class from here on, so thousands of exact copies cost one row.
2. A class keeps the minima of many hash functions. Runs of full minima name
   its bands. Only the lowest two bits of each minimum are stored, packed into
   a few integers.
3. Classes that share a band are candidates. Counting equal bits, corrected for
   bits that agree by chance, estimates their similarity. Only pairs that might
   reach the threshold are confirmed on the full shingle sets.
4. Every class is first compared with the smallest class of each of its bands.
   That settles most groups at a cost linear in their size. Members of a band
   that are still in different components are then compared pair by pair, in
   blocks of bounded size, so no link is lost. Their signatures are longer, so
   few pairs short of the threshold have to be confirmed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship
from .components import connected_components
from .tables import written
from .words import combine, hash_words

ship(__name__)

BANDS = 32
ROWS_PER_BAND = 5
HASHES = BANDS * ROWS_PER_BAND
LONG_HASHES = 1024
CHANCE = 0.25  # two unequal minima agree in their two lowest bits this often
BLOCK = 512

_seeds = np.random.default_rng(7).integers(0, 1 << 32, (2, LONG_HASHES), dtype=np.uint64).astype(np.uint32)
FACTORS, SHIFTS = _seeds[0] | np.uint32(1), _seeds[1]

SIDE = ("node", "component", "n_shingles", "bands", "signature")
SKETCH_SCHEMA = "doc_id long, n_shingles long, set_key binary, bands array<long>, planes array<long>"


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle of all its words."""
    for block in hash_words(texts):
        shingles = combine(block.hashes, tuple(range(width)))
        for start, end in zip(block.bounds[:-1], block.bounds[1:]):
            if end - start >= width:
                yield np.unique(shingles[start: end - width + 1])
            else:
                yield combine(block.hashes[start:end], tuple(range(end - start))) if end > start else np.zeros(0, np.uint64)


def minima(sets: list[np.ndarray], hashes: int = HASHES) -> np.ndarray:
    """Smallest value of every hash function over each (non-empty) set; one row per set."""
    starts = np.concatenate(([0], np.cumsum([len(s) for s in sets])[:-1]))
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((hashes, len(sets)), np.uint32)
    hashed = np.empty_like(values)
    for k in range(hashes):
        np.multiply(values, FACTORS[k], out=hashed)
        np.add(hashed, SHIFTS[k], out=hashed)
        np.minimum.reduceat(hashed, starts, out=out[k])
    return out.T


def band_keys(low: np.ndarray) -> np.ndarray:
    """One 64-bit key per band from the full minima of its rows."""
    rows = low.reshape(len(low), BANDS, ROWS_PER_BAND).astype(np.uint64)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2]).copy()
    for r in range(ROWS_PER_BAND):
        key = (key ^ rows[:, :, r]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(32)
    return key.view(np.int64)


def packed_bits(low: np.ndarray) -> np.ndarray:
    """The two lowest bits of every (scrambled) minimum: one bit plane after the other, as 64-bit integers."""
    scrambled = low * np.uint32(0x9E3779B1)
    planes = np.zeros((len(low), 2, -(-low.shape[1] // 64) * 64), np.uint8)
    planes[:, 0, :low.shape[1]] = (scrambled >> np.uint32(30)) & 1
    planes[:, 1, :low.shape[1]] = scrambled >> np.uint32(31)
    return np.packbits(planes, axis=2).view(np.int64).reshape(len(low), planes.shape[2] // 32)


def _lists(rows: np.ndarray, present: np.ndarray) -> pa.Array:
    sizes = np.where(present, rows.shape[1], 0)
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)),
                                    pa.array(rows.ravel()))


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, lows, waiting = [], [], [], []
            for s in shingle_sets(batch.column(1), width):
                sizes.append(len(s))
                keys.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                if len(s):
                    waiting.append(s)
                if sum(map(len, waiting[-64:])) > 1 << 15 or len(waiting) >= 64:
                    lows.append(minima(waiting))
                    waiting = []
            if waiting:
                lows.append(minima(waiting))
            low = np.concatenate(lows) if lows else np.zeros((0, HASHES), np.uint32)
            present = np.array(sizes) > 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 _lists(band_keys(low), present), _lists(packed_bits(low), present)],
                names=["doc_id", "n_shingles", "set_key", "bands", "planes"])
    return run


def _set_bytes(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                sets = [s.tobytes() for s in shingle_sets(part.column(1), width)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary())], names=["node", "shingles"])
    return run


def _long_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 64):
            part = batch.slice(start, 64)
            low = minima([np.frombuffer(s.as_buffer(), np.uint64) for s in part.column(1)], LONG_HASHES)
            yield pa.RecordBatch.from_arrays([part.column(0), _lists(packed_bits(low), np.ones(len(low), bool))], names=["node", "signature"])


def may_reach(left: Column, right: Column, percent: int, hashes: int) -> Column:
    """Whether packed signatures allow the similarity ``percent``.

    The similarity is estimated as the share of agreeing minima beyond chance.
    Pairs up to five standard errors below the threshold pass.
    """
    words = -(-hashes // 64)
    differing = sum(
        F.bit_count((left[i].bitwiseXOR(right[i])).bitwiseOR(left[i + words].bitwiseXOR(right[i + words]))) for i in range(words))
    agree = CHANCE + (1 - CHANCE) * percent / 100
    least = agree - 5 * (agree * (1 - agree) / hashes) ** 0.5
    return differing <= int((1 - least) * hashes)


def _overlap(percent: int):
    @F.pandas_udf("boolean")
    def linked(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            at = np.minimum(np.searchsorted(b, a), len(b) - 1)
            common = int((b[at] == a).sum())
            out.append(100 * common >= percent * (len(a) + len(b) - common))
        return pd.Series(out, dtype=bool)
    return linked


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("_left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("_right"))
    return pairs.join(left, "a").join(right, "b").where(_overlap(percent)("_left", "_right")).select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when ``100 * |common shingles| >= percent * |all
    shingles|``. ``component_id`` is the smallest id that links lead to, and
    ``kept`` marks the document with that id. Null and empty texts, and texts of
    white space, have no shingle and stand alone. Repeated rows with one id give
    repeated rows. A row without an id stands alone, with a null
    ``component_id``, and is kept. Other columns are ignored.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    sketches = written(texts.mapInArrow(_sketches(width), SKETCH_SCHEMA), "near-duplicate-sketches")
    classes = written(
        sketches.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("node")).where("node is not null"),
        "near-duplicate-classes")
    nodes = written(
        sketches.join(classes, (F.col("doc_id") == F.col("node")) & (sketches.set_key == classes.set_key))
        .select("node", "n_shingles", "bands", "planes"), "near-duplicate-nodes")

    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = written(banded.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last"))
                     .where("first < last").select("band", "first"), "near-duplicate-bands")
    members = written(banded.join(shared, "band"), "near-duplicate-members")
    pairs = members.where("node > first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    needed = members.select("node").distinct()
    sets = written(
        texts.join(needed, F.col("doc_id") == F.col("node"), "left_semi")
        .mapInArrow(_set_bytes(width), "node long, shingles binary"), "near-duplicate-sets")
    bits = nodes.select("node", "planes")
    likely = (
        pairs.join(bits.select(F.col("node").alias("a"), F.col("planes").alias("_a")), "a")
        .join(bits.select(F.col("node").alias("b"), F.col("planes").alias("_b")), "b")
        .where(may_reach(F.col("_a"), F.col("_b"), percent, HASHES)).select("a", "b"))
    links = written(_confirm(likely, sets, percent), "near-duplicate-links")
    groups = written(connected_components(links), "near-duplicate-groups")

    placed = written(
        members.join(groups, "node", "left").select("band", "node", F.coalesce("component", "node").alias("component")),
        "near-duplicate-placed")
    unsettled = written(
        placed.groupBy("band").agg(F.min("component").alias("_low"), F.max("component").alias("_high"),
                                   F.count(F.lit(1)).alias("_members"))
        .where("_low < _high").select("band", F.ceil(F.col("_members") / BLOCK).cast("int").alias("_blocks")),
        "near-duplicate-unsettled")
    unsettled_members = written(placed.join(unsettled, "band"), "near-duplicate-open")
    signatures = written(
        sets.join(unsettled_members.select("node").distinct(), "node", "left_semi").mapInArrow(_long_signatures, "node long, signature array<long>"),
        "near-duplicate-signatures")
    sides = unsettled_members.join(nodes.select("node", "n_shingles", "bands"), "node").join(signatures, "node")
    left = sides.select("band", F.pmod(F.xxhash64("node"), F.col("_blocks")).cast("int").alias("block"),
                        *[F.col(c).alias(f"a_{c}") for c in SIDE])
    right = sides.select("band", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("block"),
                         *[F.col(c).alias(f"b_{c}") for c in SIDE])
    compared = (
        left.join(right, (left.band == right.band) & (left.block == right.block)
                  & (F.col("a_node") < F.col("b_node")) & (F.col("a_component") != F.col("b_component"))
                  & (100 * F.least("a_n_shingles", "b_n_shingles") >= percent * F.greatest("a_n_shingles", "b_n_shingles"))
                  & may_reach(F.col("a_signature"), F.col("b_signature"), percent, LONG_HASHES)
                  & (F.array_min(F.array_intersect("a_bands", "b_bands")) == left.band))  # a pair counts in one of its bands
        .select(F.col("a_node").alias("a"), F.col("b_node").alias("b")).distinct())
    more = written(_confirm(compared.join(likely, ["a", "b"], "left_anti"), sets, percent), "near-duplicate-links")
    if not more.isEmpty():
        groups = written(connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
                                              .union(more)), "near-duplicate-groups")

    of_class = written(classes.join(groups, "node", "left")
                       .select("set_key", F.coalesce("component", "node").alias("component")), "near-duplicate-classes")
    grouped = (
        sketches.where("set_key is not null").join(of_class, "set_key", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("component")).alias("component_id")))
    alone = sketches.where("set_key is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.union(alone).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, doc_id: str = "doc_id",
                            text: str = "text") -> DataFrame:
    """The documents without all but the first of each group; columns stay as they are.

    Of rows that repeat an id, all or none stay. Rows without an id stay.
    """
    groups = near_duplicate_groups(docs, width, percent, doc_id, text)
    copies = written(groups.where("not kept").select(F.col("doc_id").alias("_copy")).distinct(), "near-duplicate-copies")
    return docs.join(copies, docs[doc_id].cast("long") == copies["_copy"], "left_anti")
