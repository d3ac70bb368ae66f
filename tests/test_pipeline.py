"""The feature pipeline: keyed narrow path equals the wide path; the output carries every feature family."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from compare import data_dir
from txnfeatures.config import FeatureConfig
from txnfeatures.plans.pipeline import FeaturePipeline, entity_features
from txnfeatures.sources import tables as S


def test_columns_without_a_part_in_features_are_copied_by_few_steps(spark, tmp_path):
    """Lookups join a narrow projection; the other columns pass through the join on the row key alone."""
    txn, _ = S.split_tables(spark, data_dir("sf0.001"), "train")
    txn.withColumn("bystander", F.lit(1)).withColumn("_row", F.monotonically_increasing_id()).write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    model = FeaturePipeline(FeatureConfig(forest_trees=3)).fit(rows.drop("_row"))
    shown = spark.conf.get("spark.sql.debug.maxToStringFields")
    spark.conf.set("spark.sql.debug.maxToStringFields", "5000")
    try:
        plan = model.transform(rows, training_rows=True, row_key="_row")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.debug.maxToStringFields", shown)
    assert 1 <= sum("Project [" in line and "bystander#" in line for line in plan.splitlines()) <= 3
    assert "Join" not in below(plan, "ArrowEvalPython")  # rows are scored where they are read, not where a join gathers them


def below(plan: str, step: str) -> str:
    """The part of a printed plan that feeds the first ``step``."""
    lines = plan.splitlines()
    first = next(i for i, line in enumerate(lines) if step in line)
    depths = [re.search("[A-Za-z]", line).start() if re.search("[A-Za-z]", line) else 0 for line in lines]
    last = next((i for i in range(first + 1, len(lines)) if depths[i] <= depths[first]), len(lines))
    return "\n".join(lines[first:last])


def test_a_heavy_card_has_the_same_features_when_its_rows_are_spread(spark):
    rows = spark.range(600).selectExpr(
        "id as TransactionID", "if(id % 7 = 0, null, if(id % 3 = 0, id % 50, 99)) as card1", "id * 977 as TransactionDT", "cast(id % 13 as double) as TransactionAmt")
    plain, spread = (entity_features(rows, FeatureConfig(), heavy=heavy) for heavy in ([], [99]))
    assert "explode" in spread._jdf.queryExecution().executedPlan().toString()
    key = "TransactionID"
    assert spread.toPandas().sort_values(key, ignore_index=True).round(9).equals(plain.toPandas().sort_values(key, ignore_index=True).round(9))
