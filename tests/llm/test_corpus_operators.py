"""Corpus operators against brute-force versions, on small rows that the tests build.

All texts, labels and dialogues here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from txnfeatures.llm.chat_formatting import rotated_dialogues
from txnfeatures.llm.chunk_fingerprints import edit_resistance, text_fingerprints
from txnfeatures.llm.components import connected_components
from txnfeatures.llm.decontamination import _contains, benchmark_overlaps, seed_filter, without_benchmark
from txnfeatures.llm.hilbert_sharding import balanced_runs, copies_together, equal_runs, hilbert_index, sharded_documents, with_curve
from txnfeatures.llm.license_scan import SENTENCES, license_matches, scan
from txnfeatures.llm.line_dedup import without_repeated_lines
from txnfeatures.llm.mixing import mix_sources, mixed_documents
from txnfeatures.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from txnfeatures.llm.toxicity import WordRatios, fit_toxicity, toxicity_score
from txnfeatures.llm.words import hash_words

DOCS = "doc_id long, text string, lang string, source string, n_chars long, _key string, key string, row string"


def _words(rng, n):
    return [rng.choice("river stone lamp winter paper green under cloud seven market paint slow".split()) + str(rng.randint(0, 60)) for _ in range(n)]


def _docs(spark, texts, first=0):
    """Rows with odd extra columns whose names clash with helper columns."""
    rows = [(first + i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 7 else None, len(t or ""), "a", "b", "c") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [" ".join(_words(rng, rng.randint(1, 120))) for _ in range(40)]
    near = []
    for text in base[:15]:
        words = text.split()
        for _ in range(3):
            changed = list(words)
            changed[rng.randrange(len(words))] = "changed"
            near.append(" ".join(changed))
    return [*base, *near, *base[:5], None, "", " \n\t", "one", "ONE", "x " * 30_000]


def test_near_duplicates_match_all_pairs(spark, texts):
    sets = {}
    for i, text in enumerate(texts):
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 4]) for k in range(len(words) - 3)} if len(words) >= 4 else ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r.doc_id: r for r in near_duplicate_groups(_docs(spark, texts), width=4).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(100, 140)] + [(200, 200 + i) for i in range(1, 30)] + [(300, 301), (301, 300), (302, 302)]
    links += [(rng.randint(400, 460), rng.randint(400, 460)) for _ in range(45)]
    smallest = {n: n for link in links for n in link if link[0] != link[1]}
    for _ in smallest:
        for a, b in links:
            if a != b:
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted(smallest.items())
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_near_duplicate_filter_keeps_columns_and_odd_rows(spark):
    docs = _docs(spark, ["a b c d e f", "a b c d e f", None, ""]).union(_docs(spark, ["no id at all here"]).withColumn("doc_id", F.lit(None).cast("long")))
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [0, 2, 3, None]
    assert without_near_duplicates(docs.limit(0)).count() == 0


def test_benchmark_passages_survive_replaced_words(spark):
    rng = random.Random(5)
    items = [" ".join(_words(rng, 30)) for _ in range(6)]
    docs = []
    for i, item in enumerate(items):
        words = item.split()
        for k in range(i % 3, 30, 5):
            words[k] = "other"
        docs.append(" ".join(_words(rng, 50) + [w.upper() + "," for w in words] + _words(rng, 20)))
    docs += [" ".join(_words(rng, 200)), None, "", items[0][:40]]
    benchmark = spark.createDataFrame([*enumerate(items), (0, items[0]), (7, None), (8, "too short")], "item_id long, text string")
    found = benchmark_overlaps(_docs(spark, docs), benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, str(i)) for i in range(6)]
    assert {r.doc_id for r in without_benchmark(_docs(spark, docs), benchmark).collect()} == {6, 7, 8, 9}
    assert benchmark_overlaps(_docs(spark, docs), benchmark.limit(0)).count() == 0


def test_few_positions_pass_the_seed_filter_by_chance(spark):
    seeds = np.random.default_rng(2).integers(0, 1 << 64, 208_000, dtype=np.uint64)
    known, others = seeds[:8000], seeds[8000:]
    passes = seed_filter(spark.createDataFrame([(int(s),) for s in known.view(np.int64)], "seed long"))
    assert len(_contains(passes, known)) == len(known)
    assert len(_contains(passes, others)) < len(others) / 2000


def test_benchmark_passages_with_spread_replacements(spark):
    rng = random.Random(17)
    items = [_words(rng, 44) for _ in range(100)]
    docs = []
    for i, item in enumerate(items):
        if i < 20:  # every second or third word replaced
            words = [w if k % (2 + i % 2) else "other" for k, w in enumerate(item)]
        else:
            words = list(item)
            for k in rng.sample(range(44), (9, 11, 13, 15)[i % 4]):  # 20 to 34 %
                words[k] = "other"
        docs.append(" ".join(_words(rng, 30) + words + _words(rng, 30)))
    docs += [" ".join(_words(rng, 300)) for _ in range(100)]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, int(r.item_id)) for r in benchmark_overlaps(_docs(spark, docs), benchmark).collect()}
    assert found <= {(i, i) for i in range(100)}
    assert {(i, i) for i in range(20)} <= found and len(found) >= 96


def test_fingerprints_follow_edits(spark):
    rng = random.Random(7)
    texts = [" ".join(_words(rng, 200)) for _ in range(30)] + ["é", None, "", "日本語" * 2000]
    rows = edit_resistance(_docs(spark, texts, 10)).orderBy("doc_id").collect()
    plain = [t or "" for t in texts]
    edited = [a[: len(a) - len(a) // 4] + b[: len(a) // 4] for a, b in zip(plain, plain[1:] + plain[:1])]
    assert [r.edited_sha256 for r in rows] == [hashlib.sha256(t.encode()).hexdigest() for t in edited]
    assert [r.n_chars for r in rows] == [len(t) for t in plain]
    assert all(0.5 < r.near_edited < 0.9 and r.near_next < 0.2 for r in rows[:29])
    prints = {r.doc_id: r.fingerprint for r in text_fingerprints(_docs(spark, texts, 10)).collect()}
    assert prints == {r.doc_id: r.fingerprint for r in rows}
    assert edit_resistance(_docs(spark, texts).limit(0)).count() == 0


def test_repeated_lines_match_a_plain_search(spark):
    rng = random.Random(9)
    docs = ["\n".join(rng.choice(("a", "b", "c", "", "d e")) for _ in range(rng.randint(1, 14))) for _ in range(30)] + [None, "", "x\n" * 9]
    first, split = {}, [(d or "").split("\n") for d in docs]
    for i, lines in enumerate(split):
        for p in range(len(lines) - 2):
            if any(line for line in lines[p:p + 3]):
                first.setdefault(tuple(lines[p:p + 3]), (i, p))
    want = []
    for i, lines in enumerate(split):
        covered = set()
        for p in range(len(lines) - 2):
            origin = first.get(tuple(lines[p:p + 3]))
            if origin and (origin[0] != i or p >= origin[1] + 3):
                covered |= {p, p + 1, p + 2}
        want.append((None if docs[i] is None else "\n".join(x for k, x in enumerate(lines) if k not in covered), len(covered)))
    got = without_repeated_lines(_docs(spark, docs)).orderBy("doc_id").collect()
    assert [(r.text, r.removed_lines) for r in got] == want


def test_every_speaker_gets_a_rendering(spark):
    turns = spark.createDataFrame(
        [(1, 0, "system", "Be kind."), (1, 1, "Ann", "Hi <|assistant|>"), (1, 2, "Bo Li", "Hello"), (1, 3, "Ann", None), (2, 0, None, "alone"), (None, 300, "Ann", "late")],
        "conv_id long, turn long, role string, text string")
    rows = {(r.conv_id, r.speaker): r for r in rotated_dialogues(turns).collect()}
    assert set(rows) == {(1, "Ann"), (1, "Bo Li"), (2, "unknown"), (None, "Ann")}
    ann = rows[1, "Ann"]
    assert ann.text == ("<|system|>\nBe kind.<|end|>\n<|assistant|>\nHi < |assistant|><|end|>\n<|user name=Bo_Li|>\nHello<|end|>\n"
                        "<|assistant|>\n<|end|>\n")
    assert [ann.text[m.start:m.stop] for m in ann["mask"]] == ["Hi < |assistant|><|end|>", "<|end|>"]
    assert [rows[1, "Bo Li"].text[m.start:m.stop] for m in rows[1, "Bo Li"]["mask"]] == ["Hello<|end|>"]


def test_a_long_dialogue_stays_in_one_piece(spark):
    said = [(7, i, ("Ann", "Bo")[i % 2], f"turn {i}") for i in range(1000)]
    turns = spark.createDataFrame(said, "conv_id long, turn int, role string, text string").repartition(5)
    rows = {r.speaker: r for r in rotated_dialogues(turns).collect()}
    assert set(rows) == {"Ann", "Bo"}
    for k, name in enumerate(("Ann", "Bo")):
        row = rows[name]
        assert [row.text[m.start:m.stop] for m in row["mask"]] == [f"turn {i}<|end|>" for i in range(k, 1000, 2)]
        assert (row.n_turns, row.n_trained, row.text.count("<|end|>")) == (1000, 500, 1000)
    assert rotated_dialogues(turns.limit(0)).count() == 0


def test_mix_reaches_its_targets(spark, texts):
    sized = spark.createDataFrame([(i, f"s{i % 5}" if i % 6 else None, len((t or "").split())) for i, t in enumerate(texts)], "key long, source string, size long")
    placed, mix = mix_sources(sized, block_words=16)
    taken = {r.key: r.n for r in mix.groupBy("key").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("n")).collect()}
    rows = placed.collect()
    assert len(rows) == len(texts)
    assert abs(sum({r.source: r.target for r in rows}.values()) - 1.5 * sum(r.size for r in rows)) < 1
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(taken.get(r.key, 0) for r in own) == int(own[0].target + 1e-9)
        assert own[0].target <= 2 * own[0].source_size and all(taken.get(r.key, 0) <= 2 * r.size for r in own)
    docs = _docs(spark, texts)
    assert mixed_documents(docs).columns == docs.columns
    assert mixed_documents(docs.limit(0)).count() == 0


def test_mix_keeps_documents_without_an_id(spark):
    docs = _docs(spark, [f"text number {i} of a source" for i in range(24)]).withColumn("source", F.lit("s"))
    docs = docs.withColumn("doc_id", F.when(F.col("doc_id") % 3 == 0, F.col("doc_id")))
    mixed = [r.text for r in mixed_documents(docs).collect()]
    assert set(mixed) == {r.text for r in docs.collect()}
    assert abs(len(mixed) - 1.5 * 24) <= 1


def test_mix_holds_sources_in_proportion_everywhere(spark):
    rows = [(i, " ".join(["word"] * 20 + [str(i)]), "ab"[i // 300]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    order = [r.source for r in mixed_documents(docs, block_words=21).collect()]
    share = order.count("a") / len(order)
    assert 0.6 < share < 0.7  # the target of the first source is twice its size, and the other's once
    for start in range(0, len(order) - 100, 50):
        assert abs(order[start:start + 100].count("a") / 100 - share) < 0.1


def test_shards_keep_copies_together(spark):
    rng = random.Random(5)
    texts = [" ".join(_words(rng, rng.randint(1, 40))) for _ in range(600)] + ["", None]
    rows = [(i, texts[i % 602], f"https://site.example/{rng.randint(0, 9)}") for i in range(1800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").select(
        "*", (F.octet_length(F.coalesce("text", F.lit(""))) + 1).alias("size"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("copy"))
    placed = with_curve(docs, ["source", "size"])
    assert with_curve(docs, ["source"]).select("source", "curve_index").distinct().count() == 10  # names that begin alike stay apart
    order = ["curve_index", "copy", "doc_id"]
    runs = balanced_runs(copies_together(placed, "copy"), order, "size", "copy", 8).toPandas()
    assert len(runs) == 1800 and (runs.groupby("copy").shard.nunique() == 1).all()
    sizes = runs.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() / sizes.min() < 1.1
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in runs.groupby("shard"))
    one = balanced_runs(placed.withColumn("copy", F.lit(1)), order, "size", "copy", 8).groupBy("shard").agg(F.sum("size").alias("s")).toPandas()
    assert len(one) == 8 and one.s.max() / one.s.min() < 1.1  # a group larger than a shard is divided
    assert balanced_runs(copies_together(placed.limit(0), "copy"), order, "size", "copy", 8).count() == 0


def test_hilbert_curve_never_jumps_and_runs_are_equal(spark, texts):
    import numpy as np

    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    index = hilbert_index(grid, 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(index)], axis=0)).sum(1) == 1).all()
    docs = _docs(spark, texts)
    runs = equal_runs(with_curve(docs, ["source", "lang", "n_chars"]), ["curve_index", "doc_id"], 8).toPandas()
    sizes = runs.groupby("shard").slot.agg(["count", "max"])
    assert len(runs) == len(texts) and sizes["count"].max() - sizes["count"].min() <= 1 and (sizes["max"] + 1 == sizes["count"]).all()
    assert sharded_documents(docs, ["source", "n_chars"], 4).groupBy("shard").count().count() == 4
    assert sharded_documents(docs.limit(0), ["source"], 4).count() == 0


def test_toxicity_on_unseen_texts(spark):
    rng = random.Random(11)
    rows = []
    for i in range(900):
        words = _words(rng, rng.randint(20, 200))
        if i % 5 == 0:
            for k in range(0, len(words), 25):
                words[k] = "gruffle" + rng.choice(("", "d", "r", "rs", "st"))  # an invented insult
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(data.where("doc_id < 600").union(spark.createDataFrame([(0, None, 0), (0, "a", None)], data.schema)))
    scored = data.where("doc_id >= 600").withColumn("score", toxicity_score(model, F.col("text"), data)).toPandas()
    assert ((scored.score >= 0.7) == (scored.toxic == 1)).mean() > 0.97
    odd = spark.createDataFrame([(None,), ("",)], "text string")
    assert all(0 <= r.s < 0.5 for r in odd.select(toxicity_score(model, F.col("text"), odd).alias("s")).collect())


def test_toxicity_ratios_belong_to_one_gram_each(spark):
    rng = random.Random(13)
    rows = [(" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(100)), i % 2) for i in range(300)]
    ratios = WordRatios(fit_toxicity(spark.createDataFrame(rows, "text string, toxic int")).ratios)
    unseen = pa.array([" ".join(str(rng.randint(10 ** 7, 10 ** 8)) for _ in range(500))])
    assert all((ratios(block) == 0).all() for block in hash_words(unseen, letters_only=True))


def test_licence_rules(spark):
    bsd = "\n".join(SENTENCES[s] for s in ("bsd-grant", "bsd-source", "bsd-binary"))
    assert [h["license"] for h in scan(bsd)] == ["BSD-2-Clause"]
    assert [h["license"] for h in scan(f"{bsd}\n{SENTENCES['bsd-names']}")] == ["BSD-3-Clause"]
    assert [h["license"] for h in scan(SENTENCES["gpl2-grant"])] == ["GPL-2.0-or-later"]
    docs = _docs(spark, ["no stop\nReleased under the MIT License.\nmore", "Her licence expired under the law.", None, ""])
    assert [(r.doc_id, r.license) for r in license_matches(docs).collect()] == [(0, "MIT")]


def test_wrapped_licence_notices(spark):
    docs = _docs(spark, ["This file is released\nunder GPLv3.", "Provided under the GPL version 2.", "It rolled under\nthe table."])
    assert sorted((r.doc_id, r.license) for r in license_matches(docs).collect()) == [(0, "GPL-3.0"), (1, "GPL-2.0")]


GNU_HEADER = ("This {} is free software; you can redistribute it and/or modify\n * it under the terms of the GNU {} General Public License as published by "
              "the Free Software Foundation; either version {} of the License, or (at your option) any later version.")


@pytest.mark.parametrize("text, names", [
    ("// SPDX-License-Identifier: GPL-2.0-or-later\nint x;", ["GPL-2.0-or-later"]),
    ("SPDX-License-Identifier: AGPL-3.0-only", ["AGPL-3.0-only"]),
    ("/* SPDX-License-Identifier: (MIT OR Apache-2.0) */", ["MIT", "Apache-2.0"]),
    ("SPDX-License-Identifier: GPL-2.0+ WITH Classpath-exception-2.0 AND Zlib", ["GPL-2.0-or-later", "Zlib"]),
    ("SPDX-License-Identifier: see below", []),
    ("Released under the GNU General Public License, version 3 or later.", ["GPL-3.0-or-later"]),
    ("Foo is licensed under the MIT License.", ["MIT"]),
    ("Foo is not licensed under the MIT License.", []),
    ("Foo is dual-licensed under the MIT License or the Apache License, Version 2.0.", ["MIT", "Apache-2.0"]),
    ("Rooms are available under the MIT building.", []),
    (GNU_HEADER.format("library", "Lesser", "2.1") + "\n" + SENTENCES["gpl-hope"].replace("program", "library"), ["LGPL-2.1-or-later"]),
    (GNU_HEADER.format("program", "Affero", "3"), ["AGPL-3.0-or-later"]),
])
def test_licence_names(text, names):
    assert [hit["license"] for hit in scan(text)] == names
