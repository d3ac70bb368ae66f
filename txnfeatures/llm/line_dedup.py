"""Remove passages of three or more lines that occurred before.

Every run of three consecutive lines is hashed. Windows that repeat anywhere in
the corpus keep their first place, in order of document id and line. Each later
place covers its three lines; covered lines that touch merge into stretches,
which are cut from the document. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import packed, written

WINDOW = 3


def repeated_stretches(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, first, stop): stretches of lines, counted from 0, that repeat earlier text.

    A window of blank lines never counts. Nor does one that overlaps its own first
    place, so a line repeated many times keeps its first three copies.
    """
    lines = F.split(F.col(text), "\n")
    starts = F.when(F.size(lines) >= WINDOW, F.sequence(F.lit(0), F.size(lines) - WINDOW)).otherwise(F.array().cast("array<int>"))
    window = F.transform("_starts", lambda i: F.when(
        F.exists(F.slice("_lines", i + 1, WINDOW), lambda line: F.trim(line) != ""),
        F.xxhash64(*[F.get("_lines", i + k) for k in range(WINDOW)])))
    windows = written(
        docs.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), lines.alias("_lines"), starts.alias("_starts"))
        .select("key", F.posexplode(window).alias("at", "window")).where("window is not null"), "line-windows")
    place = F.struct("key", "at")
    repeated = written(
        windows.groupBy("window").agg(F.min(place).alias("origin"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
        "line-repeats")
    later = (
        windows.join(repeated, "window")
        .where((F.col("key") != F.col("origin.key")) | (F.col("at") >= F.col("origin.at") + WINDOW)).select("key", "at").distinct())
    order = Window.partitionBy("key").orderBy("at")
    begins = F.coalesce((F.col("at") > F.lag("at").over(order) + WINDOW).cast("int"), F.lit(0))
    return (
        later.withColumn("_begins", begins).withColumn("_stretch", F.sum("_begins").over(order))
        .groupBy("key", "_stretch").agg(F.min("at").alias("first"), (F.max("at") + WINDOW).alias("stop")).drop("_stretch"))


def without_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with repeated passages cut from ``text``, plus ``n_lines`` and ``removed_lines``.

    Documents of fewer than three lines, null texts and rows without an id stay as
    they are (a null text has 0 lines). Rows that repeat an id are one document to
    the search, and each loses the lines found. Columns of the same names are
    replaced.
    """
    cuts = written(
        repeated_stretches(docs, doc_id, text).groupBy("key").agg(F.sort_array(F.collect_list(F.struct("first", "stop"))).alias("_cuts")),
        "line-cuts").withColumnRenamed("key", "_key")
    lines, n = F.col("_lines"), F.size("_lines")
    edges = F.concat(F.array(F.struct(F.lit(0).alias("first"), F.lit(0).alias("stop"))), "_cuts")
    kept = F.flatten(F.transform(edges, lambda cut, i: F.slice(
        lines, cut["stop"] + 1,
        F.greatest(F.coalesce(F.get(F.col("_cuts.first"), i), n) - F.least(cut["stop"], n), F.lit(0)))))
    removed = F.aggregate("_cuts", F.lit(0), lambda total, cut: total + F.least(cut["stop"], n) - F.least(cut["first"], n))
    joined = (
        packed(docs, doc_id).join(cuts, F.col("key") == F.col("_key"), "left")
        .withColumn("_lines", F.when(F.col("_cuts").isNotNull(), F.split(F.col("row")[text], "\n"))))
    n_lines = F.coalesce(F.regexp_count(F.col("row")[text], F.lit("\n")) + 1, F.lit(0))
    others = [F.col("row")[c].alias(c) for c in docs.columns if c not in (text, "n_lines", "removed_lines")]
    return joined.select(*others, F.when(F.col("_cuts").isNull(), F.col("row")[text]).otherwise(F.array_join(kept, "\n")).alias(text),
                         n_lines.alias("n_lines"), F.coalesce(removed, F.lit(0)).alias("removed_lines"))
