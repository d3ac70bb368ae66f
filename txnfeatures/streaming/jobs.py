"""Streaming jobs over the stored tables, read as file streams.

Each job reads one stored table as a stream, runs until the available input
is consumed (``availableNow``) and returns the sink's final contents. The
functions under them take any streaming source, so a landing folder or a
message queue can feed the same code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import config as C
from ..functions import columns as X
from ..operators import encoding as E
from ..session import is_folder, run_dir
from ..sources import tables as S
from . import csv_ingest


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A stored table read as a file stream, whether it is a folder of part files or a single file."""
    schema = S.read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = S.table_path(folder, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def stream_ingest_csv_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Landed CSV lines ingested as a stream; the same rows and quarantine as the batch ingest."""
    out = run_dir(spark, "stream_ingest_csv_batch")
    q = csv_ingest.start_ingest(spark, table_stream(spark, folder, S.CSV_BATCH), f"{out}/sink", f"{out}/checkpoint")
    q.awaitTermination()
    return csv_ingest.read_rows(spark, f"{out}/sink")


def start_scoring(spark: SparkSession, source: DataFrame, encoder: E.CategoryEncoder, sink: str,
                  checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Score a stream with a fitted encoder into a Parquet sink (exactly once through its commit log)."""
    scored = encoder.transform(source, fallback="weighted").select(
        C.ID, *E.encoder_names(encoder.columns))
    writer = scored.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink)


def stream_score_test(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows arriving as a stream, scored with encoders fitted once on the training table."""
    out = run_dir(spark, "stream_score_test")
    E.CategoryEncoder().fit(S.read_table(spark, folder, S.TRAIN_TRANSACTION)).save(f"{out}/state")
    encoder = E.CategoryEncoder.load(spark, f"{out}/state")
    q = start_scoring(spark, table_stream(spark, folder, S.TEST_TRANSACTION), encoder, f"{out}/sink",
                      f"{out}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{out}/sink")


def hourly_activity(source: DataFrame, card: str = C.CARD, time: str = C.TIME, label: str = C.LABEL,
                    watermark_seconds: int | None = None) -> DataFrame:
    """Per card and tumbling event-time hour: rows, zero-filled amount sum and frauds.

    Without a watermark every row counts however late, and the window state
    grows with the number of (card, hour) windows. With a watermark, state
    older than it is dropped, and so are rows later than it.
    """
    keyed = source.where(F.col(card).isNotNull() & F.col(time).isNotNull())
    if watermark_seconds is not None:
        keyed = keyed.withColumn("_event", F.timestamp_seconds(F.col(time))).withWatermark(
            "_event", f"{int(watermark_seconds)} seconds")
        window = F.window("_event", "1 hour")
        grouped = keyed.groupBy(card, window.alias("_w"))
        start = F.unix_seconds(F.col("_w.start"))
    else:
        grouped = keyed.groupBy(card, (F.floor(F.col(time) / 3600) * 3600).cast("long").alias("window_start"))
        start = F.col("window_start")
    agg = grouped.agg(F.count(F.lit(1)).alias("rows"), F.sum(X.amount_or_zero()).alias("amount_sum"),
                      F.sum(label).cast("long").alias("frauds"))
    return agg.select(card, start.cast("long").alias("window_start"), "rows", "amount_sum", "frauds")


def start_hourly_activity(spark: SparkSession, source: DataFrame, sink: str, checkpoint: str,
                          available_now: bool = True, watermark_seconds: int | None = None) -> StreamingQuery:
    """Run the hourly aggregate in update mode; each micro-batch writes its changed windows once."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    writer = hourly_activity(source, watermark_seconds=watermark_seconds).writeStream.outputMode("update") \
        .option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_windows(spark: SparkSession, sink: str, card: str = C.CARD) -> DataFrame:
    """Current value of each window: its update from the latest micro-batch."""
    updates = spark.read.parquet(sink)
    latest = updates.groupBy(card, "window_start").agg(
        F.max_by(F.struct("rows", "amount_sum", "frauds"), F.col("_batch")).alias("v"))
    return latest.select(card, "window_start", "v.rows", "v.amount_sum", "v.frauds")


def stream_card_hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per card and event-time hour, from the training table read as a stream; late rows update windows."""
    out = run_dir(spark, "stream_card_hourly_activity")
    q = start_hourly_activity(spark, table_stream(spark, folder, S.TRAIN_TRANSACTION), f"{out}/sink",
                              f"{out}/checkpoint")
    q.awaitTermination()
    return latest_windows(spark, f"{out}/sink")


STREAM_CARD_HOURLY_ACTIVITY_SQL = """
SELECT card1, CAST(floor(TransactionDT / 3600) * 3600 AS BIGINT) AS window_start, CAST(count(*) AS BIGINT) AS rows,
  sum(coalesce(CASE WHEN isnan(TransactionAmt) THEN NULL ELSE TransactionAmt END, 0.0)) AS amount_sum,
  CAST(sum(isFraud) AS BIGINT) AS frauds
FROM train_transaction WHERE card1 IS NOT NULL AND TransactionDT IS NOT NULL GROUP BY 1, 2
"""
