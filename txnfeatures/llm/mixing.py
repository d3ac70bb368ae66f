"""Mix sources to target weights with a low-discrepancy schedule.

The mix is a row of equal slots of ``block_words`` words. The multiples of the
golden ratio, taken modulo 1, fall evenly into any interval. Each slot's point
picks the source whose share of the mix covers it, so every stretch of the mix
holds the sources in proportion. A source's documents are shuffled by a hash and
cut into blocks of equal length; its n-th slot takes its n-th block, starting
over when the source is used more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import running_total, written
from .words import word_count

BLOCK_WORDS = 256
CELLS = 1024
GOLDEN = 0.6180339887498949
GOLDEN_STEP = (GOLDEN * (1 << 20)) % 1.0  # position after 2^20 steps, kept apart for precision


def source_targets(sized: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Per source: its number, size, target words and place in the mix (``low`` to ``high``).

    Sources in order of their names, null last, take the weights in turn.
    Together they get ``share`` times all words. No target exceeds ``most``
    times its source: what is above goes to the others by weight.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = written(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", number)
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))),
        "mix-sources")
    limit = most * F.col("source_size")
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        capped = limit <= level * F.col("weight")
        n, taken, weight = sources.agg(
            F.count(F.when(capped, 1)), F.coalesce(F.sum(F.when(capped, limit)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~capped, F.col("weight"))), F.lit(0.0))).first()
        if n == full or not weight:
            break
        level, full = (total - taken) / weight, n
    targets = sources.withColumn("target", F.least(limit, level * F.col("weight")))
    order = Window.orderBy("source_no")
    words = F.sum("target").over(Window.partitionBy())
    return written(
        targets.withColumn("high", F.sum("target").over(order) / F.when(words > 0, words))
        .withColumn("low", F.lag("high", 1, 0.0).over(order)), "mix-targets")


def slot_point(slot: Column) -> Column:
    """The fractional part of ``slot`` times the golden ratio."""
    point = F.pmod(slot, F.lit(1 << 20)) * GOLDEN + F.floor(slot / (1 << 20)) * GOLDEN_STEP
    return point - F.floor(point)


def source_schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(slot, source_no, turn): which source fills each slot, and with which of its blocks.

    The sequence may leave a source a slot or two short of its target or give it
    too many. Surplus slots are dropped, and missing ones are added at the end.
    """
    slots = targets.agg(F.ceil(F.coalesce(F.sum("target"), F.lit(0.0)) / block_words)).first()[0]
    cells = targets.where("low < high").select(
        "source_no", "low", F.when(F.col("high") > 1 - 1e-12, 2.0).otherwise(F.col("high")).alias("high"),
        F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))).alias("cell"))
    points = targets.sparkSession.range(slots).select(F.col("id").alias("slot"), slot_point(F.col("id")).alias("point"))
    picked = (
        points.withColumn("cell", F.floor(F.col("point") * CELLS)).join(cells, "cell").where("low <= point and point < high")
        .select("slot", "source_no", F.lit(1).alias("_one")))
    turns = written(running_total(picked, "source_no", ["slot"], "_one", "turn", F.floor(F.col("slot") / (1 << 14)))
                    .select("slot", "source_no", "turn"), "mix-slots")
    wanted = targets.select("source_no", F.ceil(F.floor("target") / block_words).alias("_wanted"))
    given = turns.groupBy("source_no").agg(F.count(F.lit(1)).alias("_given"))
    missing = (
        wanted.join(given, "source_no", "left").withColumn("_given", F.coalesce("_given", F.lit(0))).where("_given < _wanted")
        .select("source_no", F.explode(F.sequence("_given", F.col("_wanted") - 1)).alias("turn"))
        .select((F.lit(slots) + F.col("turn")).alias("slot"), "source_no", "turn"))
    return turns.join(wanted, "source_no").where("turn < _wanted").drop("_wanted").unionByName(missing)


def placed_documents(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Shuffle each source's documents and add the words before each one (``start``)."""
    ordered = sized.withColumn("_order", F.xxhash64("key", "size"))
    return (
        running_total(ordered, "source", ["_order", "key"], "size", "start").drop("_order")
        .join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source"))


def mix_sources(sized: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Schedule a mix of documents given as (key, source, size in words).

    Returns (documents, mix). The first adds ``source_size``, ``target`` and
    ``start`` to every document. The second has one row per document part in
    the mix: ``slot``, ``key``, ``from_word`` and ``to_word`` (exclusive) within
    the document. Each source's parts add up to its target, rounded down.
    Documents without words take no part. The same input gives the same mix.
    """
    sized = written(sized.select("key", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size")), "mix-documents")
    targets = source_targets(sized, weights, share, most)
    placed = written(placed_documents(sized, targets), "mix-placed")
    rounds = int(most) + (most > int(most))
    begin = F.col("start") + F.col("_round") * F.col("source_size")
    parts = (
        placed.withColumn("_round", F.explode(F.array(*[F.lit(r).cast("long") for r in range(rounds)])))
        .withColumn("_begin", begin)
        .withColumn("_end", F.least(F.col("_begin") + F.col("size"), F.floor("target")))
        .where("_begin < _end")
        .withColumn("turn", F.explode(F.sequence(F.floor(F.col("_begin") / block_words), F.floor((F.col("_end") - 1) / block_words))))
        .select("source_no", "turn", "key",
                (F.greatest("_begin", F.col("turn") * block_words) - F.col("_begin")).alias("from_word"),
                (F.least("_end", (F.col("turn") + 1) * block_words) - F.col("_begin")).alias("to_word")))
    schedule = source_schedule(targets, block_words)
    return placed, parts.join(schedule, ["source_no", "turn"]).select("slot", "key", "from_word", "to_word")


def mixed_documents(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", **options) -> DataFrame:
    """The documents of the mix: each whole, once for every time that the mix takes at least half its words.

    They come in the order of their slots, so every stretch of the written files
    holds the sources in proportion. Columns are those of ``docs``. Documents that the mix leaves out, and those
    without words, go. Documents may lack an id or share one: rows are told apart
    by id, source and text together.
    """
    row_key = F.xxhash64(F.col(key), F.col(source), F.col(text))
    sized = docs.select(row_key.alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    placed, mix = mix_sources(sized, **options)
    copies = written(
        mix.groupBy("key").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("_taken"), F.min("slot").alias("_first"), F.max("slot").alias("_last"))
        .join(placed.groupBy("key").agg(F.sum("size").alias("_size")), "key")
        .select(F.col("key").alias("_key"), F.floor(F.col("_taken") / F.col("_size") + 0.5).cast("int").alias("_copies"), "_first", "_last")
        .where("_copies > 0"), "mix-copies")
    between = (F.col("_last") - F.col("_first")) / F.greatest(F.col("_copies") - 1, F.lit(1))
    return (
        docs.select(row_key.alias("key"), F.struct("*").alias("row")).join(copies, F.col("key") == F.col("_key"))
        .select("row", F.explode(F.transform(F.sequence(F.lit(0), F.col("_copies") - 1), lambda i: F.col("_first") + i * between)).alias("_slot"))
        .repartitionByRange("_slot").sortWithinPartitions("_slot").select("row.*"))
