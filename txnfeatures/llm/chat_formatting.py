"""Render dialogues once for every participant.

In a participant's rendering its own turns are the assistant's. The others
appear as named users, and system turns stay instructions. Only the
participant's own words count for training; the mask lists where they stand.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYSTEM = "system"
TURNS_PER_PIECE = 256


def _header(turn: Column, speaker: Column) -> Column:
    name = F.regexp_replace(turn["name"], r"[<>|\s]+", "_")
    return (
        F.when(turn["name"] == SYSTEM, F.lit("<|system|>\n"))
        .when(turn["name"] == speaker, F.lit("<|assistant|>\n"))
        .otherwise(F.concat(F.lit("<|user name="), name, F.lit("|>\n"))))


END = "<|end|>\n"


def _joined(pieces: DataFrame) -> DataFrame:
    """Join the rendered pieces of each dialogue, and move their mask spans to their place in the whole."""
    empty = F.struct(F.lit(0).alias("length"), F.array().cast("array<struct<start:int,stop:int>>").alias("mask"))
    moved = F.aggregate("pieces", empty, lambda done, piece: F.struct(
        (done["length"] + F.char_length(piece["text"])).alias("length"),
        F.concat(done["mask"], F.transform(piece["mask"], lambda span: F.struct(
            (span["start"] + done["length"]).alias("start"), (span["stop"] + done["length"]).alias("stop")))).alias("mask")))
    return (
        pieces.groupBy("conv_id", "speaker")
        .agg(F.sort_array(F.collect_list(F.struct("piece_no", "text", "mask"))).alias("pieces"),
             F.sum("n_turns").cast("int").alias("n_turns"), F.sum("n_trained").cast("int").alias("n_trained"))
        .select("conv_id", "speaker", F.array_join("pieces.text", "").alias("text"), moved["mask"].alias("mask"), "n_turns", "n_trained"))


def rotated_dialogues(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role",
                      text: str = "text", turns_per_piece: int = TURNS_PER_PIECE) -> DataFrame:
    """One row per conversation and participant.

    ``text`` is the whole rendered dialogue. ``mask`` lists the spans (``start``,
    ``stop``, in characters) that the participant spoke, each with the end mark
    that follows. ``n_turns`` and ``n_trained`` count turns.

    Turns follow their number, then speaker and text. A long dialogue is rendered
    in pieces of ``turns_per_piece`` turn numbers, which are then joined; this
    doesn't change the result. A null text counts as empty, a null speaker is
    called ``unknown``, and a null turn number comes first. Turns without a
    conversation form one dialogue. System turns have no rendering of their own.
    Repeated rows stay repeated. Marks inside a text are broken up with a space, so
    a text cannot pose as another speaker.
    """
    said = F.replace(F.coalesce(F.col(text).cast("string"), F.lit("")), F.lit("<|"), F.lit("< |"))
    number = F.floor(F.col(turn) / turns_per_piece).cast("long")
    rows = turns.select(
        F.col(conversation).alias("conv_id"), F.coalesce(number, F.lit(-(1 << 63))).alias("piece_no"),
        F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(speaker).cast("string"), F.lit("unknown")).alias("name"), said.alias("said")).alias("t"))
    parts = rows.groupBy("conv_id", "piece_no").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    speakers = (
        rows.select(F.col("conv_id").alias("_conv"), F.col("t.name").alias("speaker")).where(F.col("speaker") != SYSTEM).distinct())
    each = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv")
    pieces = F.transform("turns", lambda t: F.struct(
        F.concat(_header(t, F.col("speaker")), t["said"], F.lit(END)).alias("piece"),
        F.char_length(_header(t, F.col("speaker"))).alias("skip"),
        (t["name"] == F.col("speaker")).alias("own")))
    begin = F.transform("pieces", lambda p, i: F.aggregate(
        F.slice("pieces", 1, i), F.lit(0), lambda total, q: total + F.char_length(q["piece"])))
    spans = F.transform(F.arrays_zip("pieces", "begin"), lambda z: F.when(z["pieces"]["own"], F.struct(
        (z["begin"] + z["pieces"]["skip"]).alias("start"),
        (z["begin"] + F.char_length(z["pieces"]["piece"]) - 1).alias("stop"))))
    return _joined(
        each.withColumn("pieces", pieces).withColumn("begin", begin)
        .select("conv_id", "piece_no", "speaker", F.array_join(F.col("pieces.piece"), "").alias("text"),
                F.filter(spans, lambda s: s.isNotNull()).alias("mask"), F.size("turns").alias("n_turns"),
                F.size(F.filter("pieces", lambda p: p["own"])).alias("n_trained")))
