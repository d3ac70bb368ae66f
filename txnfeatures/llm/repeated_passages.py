"""Remove passages of 50 words or more that an earlier document already has.

The search has three parts.

1. *Find and confirm.* Of every 50 consecutive words, the 12-word phrase with the least
   hash is noted, so equal windows note equal phrases. Only where a phrase occurs in
   several documents are windows hashed, and windows that several documents share are
   confirmed. Neighbouring windows that always occur together are joined, so a passage
   is as long as its copies allow, and no window lies in two passages. Windows meet by
   64-bit hashes; two that meet by chance can hide a copy, but never remove a word.
2. *Compile.* Documents are dealt into shards of bounded size. Each shard gets one
   Aho-Corasick automaton of the passages that its documents can hold.
3. *Stream.* All documents of a shard run through its automaton, which finds every
   occurrence of every passage. What an earlier document has is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship
from .exact_words import exact_words, kept_texts, sliding_minimum
from .tables import written_alone
from .words import WordBlock, combine, mix, span_hashes

ship(__name__)

WINDOW = 50
PHRASE = 12
SHARD_BYTES = 16 << 20

_CODE = np.uint64(0xFFFFFFFF)


def _window_hashes(hashes: np.ndarray) -> np.ndarray:
    """A hash of the 50 words from each position on, built from hashes of 12, 24 and 48."""
    twelve = combine(hashes, tuple(range(12)))
    return combine(combine(combine(twelve, (0, 12)), (0, 24)), (0, 2))


def _windows(block: WordBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, text, least phrase) of every window that lies in one text."""
    if len(block.hashes) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    phrases = sliding_minimum(combine(block.hashes, tuple(range(PHRASE))), WINDOW - PHRASE + 1)
    owners = block.owners()
    start = np.flatnonzero(owners[: len(phrases)] == owners[WINDOW - 1:])
    return start, owners[start], phrases[start].view(np.int64)


def _noted_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for block in exact_words(batch.column(1)):
            _, text, phrase = _windows(block)
            new = np.ones(len(text), bool)
            new[1:] = (phrase[1:] != phrase[:-1]) | (text[1:] != text[:-1])
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(text[new] + block.first)), pa.array(phrase[new])], names=["id", "phrase"])


def _shared_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, shared = batch.column(0), batch.column(2)
        for block in exact_words(batch.column(1)):
            start, text, phrase = _windows(block)
            listed = shared.slice(block.first, len(block))
            owner = np.repeat(np.arange(len(block)), np.diff(listed.offsets.to_numpy()))
            pairs = np.stack((owner, listed.flatten().to_numpy()), 1)
            known = np.isin(mix(phrase.view(np.uint64) + text.astype(np.uint64)), mix(pairs[:, 1].view(np.uint64) + pairs[:, 0].astype(np.uint64)))
            start, text = start[known], text[known]
            if not len(start):
                continue
            words = np.concatenate((block.hashes, [0])).astype(np.uint64) & _CODE
            before = np.where(start > block.bounds[text], words[start - 1], 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(_window_hashes(block.hashes)[start].view(np.int64)), ids.take(pa.array(text + block.first)),
                 pa.array(before.astype(np.uint32).view(np.int32))], names=["window", "id", "before"])


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = {name: [] for name in ("window", "origin", "words", "whole")}
        ids, firsts = batch.column(0), batch.column(2)
        for block in exact_words(batch.column(1)):
            if len(block.hashes) < WINDOW:
                continue
            hashes = _window_hashes(block.hashes)
            for text in range(len(block)):
                listed = firsts[block.first + text].values
                window, n, same_before = (listed.field(name).to_numpy(zero_copy_only=False) for name in ("window", "n", "same_before"))
                first, stop = block.bounds[text], block.bounds[text + 1]
                own = hashes[first: max(first, stop - WINDOW + 1)].view(np.int64)
                order = np.minimum(np.searchsorted(window, own), len(window) - 1)
                place = np.flatnonzero(window[order] == own)
                if not len(place):  # another row of the same id holds them
                    continue
                order, place = order[place], place + first
                new = np.ones(len(order), bool)
                # Equally many windows, each of them after the same word: the two always occur together.
                new[1:] = (np.diff(place) != 1) | (np.diff(n[order]) != 0) | ~same_before[order][1:]
                start, stop = place[new], place[np.append(np.flatnonzero(new)[1:], len(place)) - 1] + WINDOW
                out["window"] += window[order][new].tolist()
                out["origin"] += [ids[block.first + text].as_py()] * len(start)
                out["words"] += [(block.hashes[a:b] & _CODE).astype(np.uint32).view(np.int32) for a, b in zip(start, stop)]
                out["whole"] += _span_checks(block.hashes, start, stop).tolist()
        yield pa.RecordBatch.from_arrays(
            [pa.array(out["window"], pa.int64()), pa.array(out["origin"], ids.type),
             pa.array(out["words"], pa.list_(pa.int32())), pa.array(out["whole"], pa.int64())], names=list(out))


def _span_checks(hashes: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A hash of the words of each span, whatever its place."""
    return span_hashes(np.append(hashes, np.uint64(0)), np.stack((start, stop), 1).ravel())[::2].view(np.int64)


class _Automaton:
    """Aho-Corasick automaton over word codes; every passage knows the first document that has it."""

    def __init__(self) -> None:
        self.trie = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        self.lengths, self.origins, self.wholes = [], [], []

    def add(self, rows: pa.RecordBatch) -> None:
        for words, origin, whole in zip(rows["words"], rows["origin"].to_pylist(), rows["whole"].to_pylist()):
            codes = words.values.to_numpy().view(np.uint32)
            self.trie.add_word(tuple(codes.tolist()), len(self.lengths))
            self.lengths.append(len(codes))
            self.origins.append(origin)
            self.wholes.append(whole)

    def covered(self, block: WordBlock, ids: list) -> np.ndarray:
        """Which words of the block lie in a passage of an earlier document."""
        marks = np.zeros(len(block.hashes) + 1, np.int64)
        if self.lengths:
            if self.trie.kind != ahocorasick.AHOCORASICK:
                self.trie.make_automaton()
            codes = (block.hashes & _CODE).tolist()
            starts, stops, found = [], [], []
            for doc_id, first, last in zip(ids, block.bounds[:-1].tolist(), block.bounds[1:].tolist()):
                if doc_id is None or last - first < WINDOW:
                    continue
                for end, passage in self.trie.iter(tuple(codes[first:last])):
                    if self.origins[passage] < doc_id:
                        starts.append(first + end + 1 - self.lengths[passage])
                        stops.append(first + end + 1)
                        found.append(self.wholes[passage])
            if found:
                starts, stops = np.array(starts), np.array(stops)
                same = _span_checks(block.hashes, starts, stops) == np.array(found)
                np.add.at(marks, starts[same], 1)
                np.add.at(marks, stops[same], -1)
        return np.cumsum(marks[:-1]) > 0


def _streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard, automaton = None, _Automaton()
    for batch in batches:
        keys = np.stack((batch["shard"].to_numpy(), batch["is_text"].to_numpy(zero_copy_only=False)), 1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
        for first, stop in zip(cuts[:-1], cuts[1:]):
            if first == stop:
                continue
            rows = batch.slice(first, stop - first)
            if shard != keys[first, 0]:
                shard, automaton = keys[first, 0], _Automaton()
            if not keys[first, 1]:
                automaton.add(rows)
                continue
            n_words, n_removed, kept = [], [], []
            ids = rows["origin"].to_pylist()
            for block in exact_words(rows["text"]):
                covered = automaton.covered(block, ids[block.first: block.first + len(block)])
                sums = np.concatenate(([0], np.cumsum(covered)))
                n_words.append(np.diff(block.bounds))
                n_removed.append(np.diff(sums[block.bounds]))
                kept += kept_texts(block, ~covered)
            yield pa.RecordBatch.from_arrays(
                [rows["row"], pa.array(kept, pa.binary()).cast(pa.string()), pa.array(np.concatenate(n_words).astype(np.int64)),
                 pa.array(np.concatenate(n_removed).astype(np.int64))], names=["row", "kept", "n_words", "n_removed"])


def shared_passages(docs: DataFrame, shards: int) -> DataFrame:
    """(shard, origin, words, whole): the passages that documents of each shard hold, with their first document.

    ``docs`` has the columns ``id`` and ``text``.
    """
    id_type = docs.schema["id"].dataType.simpleString()
    known = docs.where("id is not null and text is not null")
    noted = written_alone(known.mapInArrow(_noted_phrases, f"id {id_type}, phrase long"), "noted-phrases")
    recurring = written_alone(noted.groupBy("phrase").agg(F.min("id").alias("low"), F.max("id").alias("high"))
                        .where("low < high").select("phrase"), "recurring-phrases")
    by_text = noted.join(recurring, "phrase").groupBy("id").agg(F.collect_set("phrase").alias("phrases"))
    windows = written_alone(
        known.join(by_text, "id").select("id", "text", "phrases")
        .mapInArrow(_shared_windows, f"window long, id {id_type}, before int"), "shared-windows")
    first = written_alone(
        windows.groupBy("window").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count(F.lit(1)).alias("n"),
                                      (F.min("before") == F.max("before")).alias("same_before"))
        .where("first < last").drop("last"), "first-windows")
    by_text = first.groupBy(F.col("first").alias("id")).agg(F.sort_array(F.collect_list(F.struct("window", "n", "same_before"))).alias("firsts"))
    passages = written_alone(
        known.join(by_text, "id").select("id", "text", "firsts")
        .mapInArrow(_passages, f"window long, origin {id_type}, words array<int>, whole long").dropDuplicates(["window"]), "passages")
    held = written_alone(
        windows.select("window", shard_of("id", shards)).join(passages.select("window"), "window").distinct(), "held-passages")
    return held.join(passages, "window").select("shard", "origin", "words", "whole")


def shard_of(name: str, shards: int):
    return F.pmod(F.xxhash64(name), F.lit(shards)).cast("int").alias("shard")


def without_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The documents without the passages of 50 words or more that a document with a smaller id has.

    ``text`` becomes the words that remain, joined by one space; ``n_words`` and
    ``n_removed`` count the words before and those removed. Whether a window recurs is
    judged on the given texts, not on what is left of them. Rows without an id neither
    lose words nor cost others any, and rows with the same id don't affect each other.
    A null text has no words and becomes empty. Columns named like the new ones are
    replaced.
    """
    shards = 1 + (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // shard_bytes
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    passages = shared_passages(texts, shards)
    others = [c for c in docs.columns if c not in (text, "n_words", "n_removed")]
    row = F.struct(*[F.col(c).alias(f"_{i}") for i, c in enumerate(others)])
    rows = docs.select(F.col(key).alias("origin"), F.col(text).alias("text"), row.alias("row")).select(
        shard_of("origin", shards), F.lit(True).alias("is_text"), "origin", "text", "row")
    streamed = (
        rows.unionByName(passages.withColumn("is_text", F.lit(False)), allowMissingColumns=True)
        .repartition(shards, "shard").sortWithinPartitions("shard", "is_text")
        .mapInArrow(_streamed, f"row {rows.schema['row'].dataType.simpleString()}, kept string, n_words long, n_removed long"))
    return streamed.select(*[F.col("row")[f"_{i}"].alias(c) for i, c in enumerate(others)], F.col("kept").alias(text), "n_words", "n_removed")
