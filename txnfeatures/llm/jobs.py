"""One job per corpus operator: read its tables from a folder and return its report.

Every function takes ``(spark, folder)``. The tables are named
``<folder>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .chat_formatting import rotated_dialogues
from .chunk_fingerprints import edit_resistance
from .decontamination import benchmark_overlaps
from .hilbert_sharding import balanced_runs, copies_together, with_curve
from .license_scan import license_matches
from .line_dedup import without_repeated_lines
from .main_text import extract_main_text
from .mixing import mix_sources
from .near_duplicates import near_duplicate_groups
from .repeated_passages import without_repeated_passages
from .toxicity import fit_toxicity, toxicity_score
from .words import word_count

TOXIC_SCORE = 0.7
SHARDS = 8


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the place and length of the overlap."""
    return benchmark_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose four-word shingles overlap by 80 % or more, and keep the first of each group."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), width=4, percent=80)


def curve_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Cut the documents into eight runs of equal size along a Hilbert curve over source, language and size; copies stay together."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"), "source", "lang")
    placed = copies_together(with_curve(docs, ["source", "lang", "size"]), "text_hash")
    runs = balanced_runs(placed, ["curve_index", "text_hash", "doc_id"], "size", "text_hash", SHARDS)
    return runs.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"), "curve_index")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document. A third of the ids is held out: their labels are never learnt from."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    # Labels grow with the corpus, so they are never broadcast: small inputs run the plan of large ones.
    labelled = docs.where(~held_out).join(labels.select("doc_id", "toxic").hint("merge"), "doc_id")
    model = fit_toxicity(labelled.select("text", "toxic"))
    return (
        docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity_score(model, F.col("text"), docs).alias("score"))
        .withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes and from which slot on, with its source's size and target."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("key"), "source", word_count(F.col("text")).alias("size"))
    placed, mix = mix_sources(docs)
    taken = mix.groupBy("key").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"), F.min("slot").alias("first_slot"))
    return placed.join(taken, "key", "left").select(
        F.col("key").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source", "first_slot")


def fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document, and show how close it stays to an edited version and to the next document."""
    return edit_resistance(read_table(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without passages of three or more lines that an earlier place already has."""
    return without_repeated_lines(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages that an earlier document has, and a digest of the others."""
    cut = without_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation, rendered once for each participant with its loss mask."""
    return rotated_dialogues(read_table(spark, folder, "conversations"))


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice, header or text in the documents."""
    return license_matches(read_table(spark, folder, "documents"))
