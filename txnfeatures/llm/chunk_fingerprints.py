"""Fingerprint texts by content-defined chunks.

A gear hash of the last sixteen bytes decides where a chunk ends, so an edit
moves only the chunks around it. The rule is normalised: a strict condition
below the normal chunk size and a loose one above it keep lengths close
together. The fingerprint is the set of chunk digests with their lengths.
Likeness is the length of the common chunks over that of the longer text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.shipping import ship
from .tables import written
from .words import blocks, span_hashes, text_bytes

ship(__name__)

SHORTEST, NORMAL, LONGEST = 16, 48, 256
STRICT, LOOSE = np.uint32(0xFF << 24), np.uint32(0xF << 28)
LENGTH_BITS = np.uint64(16)
DOCS_AT_ONCE = 256
RANGES = 4  # ranges of ids per partition
EDIT_SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
               "near_edited double, near_next double")

_gear_rng = np.random.default_rng(1009)
GEAR = _gear_rng.integers(0, 1 << 32, 256, dtype=np.uint64).astype(np.uint32)
DIGEST = _gear_rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def gear_hash(data: np.ndarray) -> np.ndarray:
    """At every byte, the gear hash of it and the fifteen before it."""
    rolled = GEAR[data]
    for span in (1, 2, 4, 8):
        rolled[span:] += rolled[:-span] << np.uint32(span)
    return rolled


def _next_place(found: np.ndarray) -> np.ndarray:
    """For every position, the next one at or after it where ``found`` holds, else a position past the end."""
    places = np.where(found, np.arange(len(found), dtype=np.int32), np.int32(len(found) + LONGEST))
    return np.minimum.accumulate(places[::-1])[::-1]


def chunk_starts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start of every chunk, index of each text's first chunk) for texts ``data[bounds[i]:bounds[i + 1]]``."""
    n = len(data)
    rolled = np.append(gear_hash(data), np.full(LONGEST, 1 << 31, np.uint32)) if n else np.zeros(0, np.uint32)
    strict, loose = _next_place(rolled & STRICT == 0)[SHORTEST - 1:], _next_place(rolled & LOOSE == 0)[NORMAL - 1:]
    here = np.arange(n, dtype=np.int32)
    cut = np.where(strict[:n] < here + NORMAL - 1, strict[:n], np.minimum(loose[:n], here + LONGEST - 1)) + 1
    follow = memoryview(np.ascontiguousarray(cut, np.int32))
    starts, firsts = [], []
    for at, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        firsts.append(len(starts))
        while at < end:
            starts.append(at)
            at = follow[at]
    return np.array(starts, np.int64), np.array([*firsts, len(starts)])


def chunk_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per text, its distinct chunks as sorted integers: a 48-bit digest above a 16-bit length."""
    data, offsets = text_bytes(texts)
    for first, last in blocks(offsets):
        part, bounds = data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
        starts, firsts = chunk_starts(part, bounds)
        lengths = np.diff(np.append(starts, len(part))).astype(np.uint64)
        chunks = (span_hashes(DIGEST[part], starts) >> LENGTH_BITS << LENGTH_BITS) | lengths
        for start, end in zip(firsts[:-1], firsts[1:]):
            yield np.unique(chunks[start:end])


def fingerprint(chunks: np.ndarray) -> str:
    """Sixteen hexadecimal digits per chunk, sorted; empty for an empty text."""
    return chunks.astype(">u8").tobytes().hex()


def likeness(left: np.ndarray, right: np.ndarray) -> float:
    """Length of the common chunks over that of all chunks of the longer set: 1 for equal sets, 0 for disjoint ones."""
    if not len(left) or not len(right):
        return float(len(left) == len(right))
    mask = np.uint64(0xFFFF)
    at = np.minimum(np.searchsorted(right, left), len(right) - 1)
    common = int((left[right[at] == left] & mask).sum())
    return common / max(int((left & mask).sum()), int((right & mask).sum()))


def text_fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint) of every text. Null and empty texts have an empty fingerprint."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                part = batch.slice(at, DOCS_AT_ONCE)
                prints = [fingerprint(c) for c in chunk_sets(part.column(1))]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(prints, pa.string())], names=["doc_id", "fingerprint"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(
        run, "doc_id long, fingerprint string")


def with_next(docs: DataFrame) -> DataFrame:
    """Deal (doc_id, text) out so that each document is followed, in its partition, by the next one in id order.

    Ids are cut into ranges at their quantiles. The first document of each range
    also goes, marked ``ahead``, to the end of the range before it; the very first
    one follows the last. Null ids come first. The texts are shuffled once.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.withColumn("place", F.coalesce("doc_id", F.lit(-(1 << 63))))
    steps = [k / (RANGES * n) for k in range(1, RANGES * n)]
    edges = np.unique(np.array(docs.agg(F.percentile_approx("place", steps, 100_000)).first()[0] or [], np.int64))

    @F.arrow_udf("int")
    def range_of(places: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(edges, places.to_numpy(zero_copy_only=False), "right").astype(np.int32))

    heads = docs.select("place", range_of("place").alias("range")).groupBy("range").agg(F.min("place").alias("head"))
    earlier = F.coalesce(F.lag("range").over(Window.orderBy("range")), F.max("range").over(Window.partitionBy()))
    heads = written(heads.select("head", earlier.alias("earlier")), "fingerprint-ranges")
    here = F.struct(range_of("place").alias("range"), F.lit(False).alias("ahead"))
    there = F.struct(F.col("earlier").alias("range"), F.lit(True).alias("ahead"))
    return (
        docs.join(F.broadcast(heads), F.col("place") == F.col("head"), "left")  # one row per range
        .select("doc_id", "text", "place", F.explode(F.when(F.col("earlier").isNull(), F.array(here)).otherwise(F.array(here, there))).alias("to"))
        .select("to.range", "to.ahead", "doc_id", "text", "place")
        .repartition(n, "range").sortWithinPartitions("range", "ahead", "place").drop("place"))


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of each document and of its edited text, and their likeness to each other and to the next document."""
    kept: list[tuple] = []
    for batch in (b.slice(at, DOCS_AT_ONCE) for b in batches for at in range(0, b.num_rows, DOCS_AT_ONCE)):
        ranges, ahead, ids, texts = (batch.column(i).to_pylist() for i in range(4))
        rows = kept + [(r, a, i, t or "", c) for r, a, i, t, c in zip(ranges, ahead, ids, texts, chunk_sets(batch.column(3)))]
        pairs = [(row, after) for row, after in zip(rows, rows[1:]) if not row[1] and row[0] == after[0]]
        kept = rows[-1:]
        edited = []
        for (_, _, _, text, _), (_, _, _, following, _) in pairs:
            moved = len(text) // 4
            edited.append(text[: len(text) - moved] + following[:moved])
        changed = list(chunk_sets(pa.array(edited, pa.string())))
        out = [(row[2], len(row[3]), hashlib.sha256(text.encode()).hexdigest(), fingerprint(row[4]), fingerprint(chunks),
                likeness(row[4], chunks), likeness(row[4], after[4]))
               for (row, after), text, chunks in zip(pairs, edited, changed)]
        columns = list(zip(*out)) if out else [[]] * 7
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[c.split()[0] for c in EDIT_SCHEMA.split(", ")])


def edit_resistance(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text next to an edited version of it and to an unrelated text.

    The edited text is the document with its last quarter replaced by the start
    of the next document in id order (after the last: the first). Returns
    ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints, ``near_edited`` and
    ``near_next``. Null texts count as empty. Rows that repeat an id follow each
    other in any order.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return with_next(texts).mapInArrow(_compared, EDIT_SCHEMA)
