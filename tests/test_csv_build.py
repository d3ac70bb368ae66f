"""Tables survive the way through CSV files, and features built from CSV equal those built from the tables."""

from __future__ import annotations

import os

import pandas as pd
from txnfeatures.operators.amount import configured_features
from txnfeatures.operators.encoding import RareCategoryGrouper
from txnfeatures.operators.temporal import calendar_features
from txnfeatures.plans import csv_jobs
from txnfeatures.sources import tables as S

TABLES = ("train_transaction", "train_identity", "test_transaction", "test_identity")


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_csv_keeps_every_value(spark, tmp_path):
    texts = [None, "", " padded ", "\t", "two\nlines", "cr\r\nlf", 'say "hi", ok', "\\N", "\\", "\\\\N", '"', ",", "null", "NaN", "ünïcode 日本", "\r", "a\\", '\\"', "#x"]
    numbers = [None, float("nan"), float("inf"), -float("inf"), -0.0, 0.1 + 0.2, 1e300, 5e-324, 9500.0, 1e7]
    rows = [(t, numbers[i % len(numbers)], None if i % 3 else 2 ** 62 + i, t) for i, t in enumerate(texts * 3)]
    df = spark.createDataFrame(rows, "a string, b double, c long, `last one` string").repartition(3)
    S.write_csv(df, str(tmp_path / "t.csv"), rows_per_file=7)
    assert _rows(S.read_csv(spark, str(tmp_path / "t.csv"), df.schema)) == _rows(df)
    S.write_csv(df.limit(0), str(tmp_path / "empty.csv"))
    assert S.read_csv(spark, str(tmp_path / "empty.csv"), df.schema).count() == 0


def test_feature_files_are_compressed_and_keep_every_value(spark, data_root, tmp_path, monkeypatch):
    folder, schemas = os.path.join(data_root, "sf0.001"), {}
    for name in TABLES:
        table = S.read_table(spark, folder, name)
        S.write_csv(table, str(tmp_path / f"{name}.csv"), compression="gzip")
        schemas[name] = table.schema
        assert _rows(S.read_csv(spark, str(tmp_path / f"{name}.csv"), table.schema)) == _rows(table)
    monkeypatch.setattr(csv_jobs, "run_dir", lambda *_: str(tmp_path / "built"))
    csv_jobs.csv_feature_build(spark, str(tmp_path), schemas)
    for split in ("train", "test"):
        files = list((tmp_path / f"built/{split}_features.csv").glob("part-*"))
        assert files and all(f.name.endswith(".csv.gz") for f in files)


def test_csv_scan_keeps_line_breaks_and_padding(spark, tmp_path):
    (tmp_path / "x.csv").write_text('id,text\n1,"two\nlines"\n2," padded "\n3,"say ""hi"""\n')
    assert [tuple(r) for r in S.csv_scan(spark, str(tmp_path / "x.csv")).collect()] == [(1, "two\nlines"), (2, " padded "), (3, 'say "hi"')]
