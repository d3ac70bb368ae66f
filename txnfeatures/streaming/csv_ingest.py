"""Streaming ingest of landed CSV lines, with checkpointed restarts.

Lines arrive in any grouping and order of micro-batches, and a file's lines
may be split across them. Each micro-batch goes through the batch parser
(:mod:`txnfeatures.sources.csv_batch`). A file's header is its non-blank line
with the smallest line number. Until the whole file has arrived that is
provisional, so the header lines themselves are stored per file. They join the
file's next micro-batch: if a smaller line number arrives, the old header is
parsed there as the data line it turned out to be.

Exactly once: ``foreachBatch`` writes batch ``N`` into folders named
``batch_id=N``, overwriting them. If Spark replays a batch after a failure,
the replay replaces its own earlier output instead of adding to it. The
checkpoint records which batches are complete, so a restart continues after
the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from ..session import path_exists
from ..sources import csv_batch


LINE_COLUMNS = ("file_name", "line_no", "line", "received_at")


def _known_headers(spark: SparkSession, headers_dir: str, lines: DataFrame, batch_id: int) -> DataFrame:
    """Header lines, as of the batches before this one, of the files that have lines in this one."""
    schema = StructType([*lines.schema.fields, StructField("batch_id", LongType())])
    known = spark.read.schema(schema).parquet(headers_dir).where(F.col("batch_id") < batch_id)
    latest = known.groupBy("file_name").agg(F.max("batch_id").alias("batch_id"))
    return known.join(latest, ["file_name", "batch_id"]).join(
        lines.select("file_name").distinct(), "file_name", "left_semi").select(*LINE_COLUMNS)


def process_batch(spark: SparkSession, lines: DataFrame, batch_id: int, out_dir: str) -> None:
    """Parse one micro-batch and write its typed rows, its quarantine and the headers that it changed."""
    headers_dir = f"{out_dir}/headers"
    lines = lines.select(*LINE_COLUMNS)
    candidates = lines.withColumn("_new", F.lit(True))
    if path_exists(spark, headers_dir):
        candidates = candidates.union(_known_headers(spark, headers_dir, lines, batch_id).withColumn("_new", F.lit(False)))
    candidates = candidates.persist()
    heads = csv_batch.headers(candidates)
    data = csv_batch.data_lines(candidates, heads).persist()
    classified = csv_batch.classify(data)
    csv_batch.typed_rows(classified).write.mode("overwrite").parquet(f"{out_dir}/rows/batch_id={batch_id}")
    csv_batch.quarantine_rows(classified).write.mode("overwrite").parquet(
        f"{out_dir}/quarantine/batch_id={batch_id}")
    data.unpersist()
    header_lines = candidates.join(heads, "file_name").where(F.col("line_no") == F.col("_header_no"))
    changed = header_lines.where("_new").select("file_name").distinct()
    header_lines.join(changed, "file_name", "left_semi").select(*LINE_COLUMNS).write.mode("overwrite").parquet(
        f"{headers_dir}/batch_id={batch_id}")
    candidates.unpersist()


def start_ingest(spark: SparkSession, lines: DataFrame, out_dir: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Start the ingest of a streaming DataFrame of landed lines into ``out_dir``."""
    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: process_batch(spark, batch, batch_id, out_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/rows").drop("batch_id")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/quarantine").drop("batch_id")
