"""Sources, cleaning, sampling, schema, estimator and streaming behaviour.

Jobs without a SQL statement of their result are checked against brute-force
pandas versions, exact round trips or their stated error bounds.
"""

from __future__ import annotations

import csv
import json
import math
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import csv_plain_parser as plain
from compare import data_dir, rows_of
from txnfeatures.config import FeatureConfig
from txnfeatures.operators import profiling as P
from txnfeatures.operators import reports as RP
from txnfeatures.operators import sampling as Z
from txnfeatures.plans import build_jobs, data_jobs, encoding_jobs, feature_jobs
from txnfeatures.sources import csv_batch
from txnfeatures.sources import tables as S
from txnfeatures.streaming import csv_ingest
from txnfeatures.streaming import jobs as stream_jobs

HEADER = ",".join(name for name, _ in plain.COLUMNS)


def line_rows(lines, name="f.csv"):
    return [{"line_id": i, "file_name": name, "line_no": i + 1, "received_at": pd.Timestamp("2026-01-01"),
             "line": text} for i, text in enumerate(lines)]


def test_csv_parse_odd_lines_match_plain_parser(spark):
    # Made-up landed lines covering the dirty cases a file may hold.
    lines = [
        "\ufeff" + HEADER + "\r",
        "100,5000,12.50,W,9500.0,1.0,2.0,visa,3.0,debit,87.0,87.0,,,a.example,,1,1,0,T,F,T\r",
        '101,5001,"1,234.50",W,9500,1.0,2.0," Visa ",3.0,credit,87.0,87.0,NaN,n/a,"b.example ",,1,1,0,T,,\r',
        '102,5002,"46,00",C,12,1.0,2.0,visa,3.0,debit,87.0,87.0,-,NULL,c.example,,1,1,0,,,',
        "",
        "103,not-a-time,1.0,W,12,1.0,2.0,visa,3.0,debit,87.0,87.0,,,d,,1,1,0,T,T,T",
        "104,5004,1.0,W,12,1.0,2.0,visa,3.0,debit,87.0,87.0,,,d,,1,1,0,T,T,T,extra",
        "105,5005,1.0,W",
        "106.0,5006, 7 ,W,12,1.0,2.0,visa,3.0,debit,87.0,87.0,,,e,,1,1,0,T,T,T",
        "101,5001,\"1,234.50\",W,9500,1.0,2.0,\" Visa \",3.0,credit,87.0,87.0,NaN,n/a,\"b.example \",,1,1,0,T,,\r",
    ]
    rows = line_rows(lines)
    lines_df = spark.createDataFrame(pd.DataFrame(rows))
    good, bad = csv_batch.parse_lines(lines_df)
    want_good, want_bad = plain.parse(rows)
    got = rows_of(good.toPandas())
    assert got == rows_of(pd.DataFrame(want_good, columns=good.columns))
    assert sorted((r.file_name, r.line_no) for r in bad.collect()) == sorted(want_bad)
    parsed = {r.line_no: r for r in good.collect()}
    assert parsed[3].TransactionAmt == 1234.5 and parsed[3].card4 == "Visa" and parsed[3].dist1 is None
    assert parsed[4].TransactionAmt is None
    assert parsed[9].TransactionID == 106 and parsed[9].TransactionAmt == 7.0


def test_csv_fields_match_the_standard_parser(spark):
    # Made-up lines; an unclosed quote holds the rest of its line.
    lines = ["a,b,c", 'a,"b,c",d', 'a,"b,c', '"a","b","c,d', ",,", '"",x,""', "a", '"x,y",",",z,"1,2,3"']
    df = spark.createDataFrame([(i, text) for i, text in enumerate(lines)], "i int, line string")
    got = df.orderBy("i").select(csv_batch.split_fields(F.col("line")).alias("f")).collect()
    assert [r.f for r in got] == [next(csv.reader([text])) for text in lines]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_csv_parse_of_stored_lines_matches_plain_parser(spark, scale):
    folder = data_dir(scale)
    good, bad = csv_batch.parse_lines(S.read_table(spark, folder, S.CSV_BATCH))
    pdf = pd.read_parquet(os.path.join(folder, "txn_csv_batch.parquet"))
    want_good, want_bad = plain.parse(pdf.to_dict("records"))
    assert rows_of(good.toPandas()) == rows_of(pd.DataFrame(want_good, columns=good.columns))
    assert sorted((r.file_name, r.line_no) for r in bad.collect()) == sorted(want_bad)


def test_stream_ingest_survives_a_restart_without_loss_or_duplicates(spark):
    folder = data_dir("odd")
    pdf = pd.read_parquet(os.path.join(folder, "txn_csv_batch.parquet")).sort_values("line_id")
    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="ingest-")
    chunks = np.array_split(pdf, 6)
    for i, chunk in enumerate(chunks[:3]):
        chunk.to_parquet(os.path.join(landing, f"part-{i:03d}.parquet"), index=False)
    schema = S.read_table(spark, folder, S.CSV_BATCH).schema

    def run():
        source = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        csv_ingest.start_ingest(spark, source, f"{work}/sink", f"{work}/checkpoint").awaitTermination()

    run()
    for i, chunk in enumerate(chunks[3:], start=3):
        chunk.to_parquet(os.path.join(landing, f"part-{i:03d}.parquet"), index=False)
    run()
    batch_rows, batch_bad = csv_batch.parse_lines(S.read_table(spark, folder, S.CSV_BATCH))
    streamed = csv_ingest.read_rows(spark, f"{work}/sink")
    assert rows_of(streamed.toPandas()) == rows_of(batch_rows.toPandas())
    assert csv_ingest.read_quarantine(spark, f"{work}/sink").count() == batch_bad.count()


def test_stream_ingest_accepts_headers_that_arrive_late(spark):
    # Made-up lines of two files. Batches are in reverse order, a header is repeated, and one batch is replayed.
    def data(i):
        return f"{i},5000,1.0,W,12,1.0,2.0,visa,3.0,debit,87.0,87.0,,,d.example,,1,1,0,T,T,T"

    rows = [*line_rows(["", HEADER, *map(data, range(1, 6)), "bad,line"], "a.csv"),
            *line_rows([HEADER, *map(data, range(11, 15))], "b.csv")]
    rows += [rows[1], rows[3]]
    lines = pd.DataFrame(rows)
    want_good, want_bad = csv_batch.parse_lines(spark.createDataFrame(lines))
    out = tempfile.mkdtemp(prefix="late-headers-")
    for batch_id, part in enumerate(np.array_split(np.arange(len(rows))[::-1], 3)):
        for _ in range(2 if batch_id == 1 else 1):
            csv_ingest.process_batch(spark, spark.createDataFrame(lines.iloc[part]), batch_id, out)
    assert rows_of(csv_ingest.read_rows(spark, out).toPandas()) == rows_of(want_good.toPandas())
    assert rows_of(csv_ingest.read_quarantine(spark, out).toPandas()) == rows_of(want_bad.toPandas())


def test_stream_hourly_activity_counts_late_rows(spark):
    folder = data_dir("odd")
    got = stream_jobs.stream_card_hourly_activity(spark, folder)
    train = S.read_table(spark, folder, S.TRAIN_TRANSACTION)
    assert got.count() == train.where("card1 IS NOT NULL AND TransactionDT IS NOT NULL").select(
        "card1", F.floor(F.col("TransactionDT") / 3600)).distinct().count()
    assert got.agg(F.sum("rows")).first()[0] == train.where(
        "card1 IS NOT NULL AND TransactionDT IS NOT NULL").count()


def test_seeded_sample_is_exact_and_repeatable(spark):
    df = S.read_table(spark, data_dir("odd"), S.TRAIN_TRANSACTION)
    a = Z.seeded_take(df, 1000, 42, ("TransactionID",))
    b = Z.seeded_take(df.repartition(7), 1000, 42, ("TransactionID",))
    assert a.count() == 1000
    assert rows_of(a.toPandas()) == rows_of(b.toPandas())
    assert Z.seeded_take(df, 10**7, 42).count() == df.count()


def test_seeded_take_refines_large_samples(spark, monkeypatch):
    monkeypatch.setattr(Z, "SMALL", 50)
    df = spark.range(20000).withColumn("v", F.col("id") % 13)
    got = Z.seeded_take(df, 777, 3)
    assert got.count() == 777
    draws = df.withColumn("_d", Z.draw(df, 3)).orderBy("_d").limit(777)
    assert sorted(r.id for r in got.collect()) == sorted(r.id for r in draws.collect())


def test_balanced_sample_counts(spark):
    df = S.read_table(spark, data_dir("odd"), S.TRAIN_TRANSACTION)
    out = Z.balanced_sample(df)
    pos = df.where("isFraud = 1").count()
    assert out.where("isFraud = 1").count() == pos
    assert out.where("isFraud = 0").count() == pos


def test_approximations_stay_within_their_bounds(spark):
    df = S.read_table(spark, data_dir("odd"), S.TRAIN_TRANSACTION)
    approx = {r.column_name: r.approx_distinct for r in P.approx_distinct_profile(df).collect()}
    exact = {r.column_name: r.distinct_values for r in P.distinct_counts(df).collect()}
    for c, e in exact.items():
        assert abs(approx[c] - e) <= max(2, 0.06 * e), c
    q = RP.approx_card_amount_quantiles(df).collect()
    pdf = df.select("card1", F.coalesce(F.nanvl("TransactionAmt", F.lit(None)), F.lit(0.0)).alias("a")).toPandas()
    groups = {k: np.sort(g["a"].to_numpy()) for k, g in pdf.dropna(subset=["card1"]).groupby("card1")}
    for r in q:
        vals = groups[r.card1]
        n = len(vals)
        assert r.rows == n
        for p, v in ((0.25, r.amt_q25), (0.5, r.amt_q50), (0.75, r.amt_q75), (0.95, r.amt_q95)):
            positions = np.flatnonzero(vals == v)
            assert positions.size > 0
            assert np.min(np.abs(positions - p * (n - 1))) <= max(1, 0.01 * n)


def test_modeling_split_needs_the_label(spark):
    df = spark.createDataFrame([(1, 2.0)], "TransactionID long, x double")
    with pytest.raises(data_jobs.MissingLabelError):
        data_jobs.split_for_modeling(df)


def test_score_csv_batch_reloads_state(spark):
    folder = data_dir("odd")
    train = S.read_table(spark, folder, S.TRAIN_TRANSACTION).select("ProductCD", "P_emaildomain", "isFraud").toPandas()
    scored = encoding_jobs.score_csv_batch(spark, folder)
    good, _ = csv_batch.parse_lines(S.read_table(spark, folder, S.CSV_BATCH))
    assert scored.count() == good.count()
    product = train.groupby("ProductCD").isFraud.agg(["sum", "count"])
    rates = (product["sum"] + 10 * train.isFraud.mean()) / (product["count"] + 10)
    unseen = train.ProductCD.map(rates).fillna(train.isFraud.mean()).mean()
    email = train.groupby("P_emaildomain").isFraud.agg(["mean", "count"])
    rows = good.select("TransactionID", "ProductCD", "P_emaildomain").toPandas()
    want = sorted((r.TransactionID, round(rates.get(r.ProductCD, unseen), 9), product["count"].get(r.ProductCD, 1),
                   round(email["mean"].get(r.P_emaildomain, email["mean"].mean()), 9), email["count"].get(r.P_emaildomain, 1))
                  for r in rows.itertuples())
    got = sorted((r.TransactionID, round(r.ProductCD_fraud_rate_smooth, 9), r.ProductCD_frequency,
                  round(r.email_fraud_rate, 9), r.email_frequency) for r in scored.collect())
    assert got == want


def test_build_writes_metadata_and_fits_a_damaged_model_again(spark, tmp_path):
    config = FeatureConfig(forest_trees=5)
    root = str(tmp_path / "build")
    tables, _ = build_jobs.feature_build(spark, data_dir("sf0.001"), root, config=config)
    features, selected = tables["features_train"].columns, tables["selected_train"].columns
    assert set(selected) < set(features) and "isFraud" in selected and "isFraud" not in tables["selected_test"].columns
    assert tables["selected_train"].count() == tables["merged_train"].count()

    catalog = build_jobs.export_metadata(spark, tables, str(tmp_path / "metadata"))
    assert catalog.count() > 0
    listed = (tmp_path / "metadata/feature_list.txt").read_text().split()
    assert set(selected) - {"isFraud", "TransactionID"} == set(listed) - {"TransactionID"}
    mapping = json.loads((tmp_path / "metadata/column_mapping.json").read_text())
    assert "hour_sin" not in mapping["original_columns"] and "ProductCD" in mapping["original_features"]
    build_jobs.export_csv(tables, str(tmp_path / "csv"))
    assert S.csv_scan(spark, str(tmp_path / "csv/selected_test.csv")).count() == tables["selected_test"].count()

    part = next((tmp_path / "build/model").glob("*/category_encoder/stats/part-*"))
    part.write_bytes(b"\xff" * part.stat().st_size)
    _, log = build_jobs.feature_build(spark, data_dir("sf0.001"), root, stop_after="model", config=config)
    assert {stage: status for stage, status, _ in log}.pop("model") == "computed"


def test_build_reads_csv_tables(spark, tmp_path):
    stored = {}
    for split in ("train", "test"):
        for kind in ("transaction", "identity"):
            df = S.read_table(spark, data_dir("sf0.001"), f"{split}_{kind}")
            df.write.option("header", True).csv(str(tmp_path / f"{split}_{kind}.csv"))
            stored[f"{split}_{kind}"] = df
    tables, _ = build_jobs.feature_build(spark, str(tmp_path), str(tmp_path / "build"), stop_after="merged_test", file_format="csv")
    ids = stored["train_transaction"].select("TransactionID").distinct()
    assert tables["merged_train"].select("TransactionID").exceptAll(ids).isEmpty()
    assert tables["merged_train"].count() == ids.count()


def test_resumed_build_reuses_finished_stages(spark):
    folder = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="build-")
    build_jobs.feature_build(spark, folder, root, stop_after="merged_test", select=False)
    tables, log = build_jobs.feature_build(spark, folder, root, select=False)
    status = dict((s, st) for s, st, _ in log)
    assert status["clean_train_transaction"] == "reused" and status["merged_test"] == "reused"
    assert status["features_train"] == "computed" and status["model"] == "computed"
    assert tables["features_train"].count() == tables["merged_train"].count()
    _, again = build_jobs.feature_build(spark, folder, root, select=False)
    assert {st for _, st, _ in again} == {"reused"}


def test_only_an_absent_identity_table_is_left_out(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "train_transaction.parquet"))
    assert S.split_tables(spark, str(tmp_path))[1] is None
    (tmp_path / "train_identity.parquet").write_text("not a table")
    with pytest.raises(Exception, match="(?i)parquet"):
        S.split_tables(spark, str(tmp_path))[1].count()


def test_a_table_of_part_files_streams_like_a_single_file(spark, tmp_path):
    spark.range(0, 100, 1, 5).write.parquet(str(tmp_path / "many.parquet"))
    query = stream_jobs.table_stream(spark, str(tmp_path), "many").writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "state")) \
        .trigger(availableNow=True).start(str(tmp_path / "sink"))
    query.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "sink")).distinct().count() == 100


def test_scans_of_per_card_jobs_stay_narrow(spark):
    for job in (feature_jobs.card_velocity, feature_jobs.amount_deviation, feature_jobs.amount_rank):
        plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
        assert "V80" not in plan
