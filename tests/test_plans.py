"""Physical-plan properties: hot groups are split, Python runs only where it must."""

from __future__ import annotations

from compare import data_dir
from txnfeatures.operators.profiling import column_stats, distinct_counts
from txnfeatures.plans import encoding_jobs, feature_jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_velocity_windows_are_bucketed(spark):
    plan = plan_of(feature_jobs.card_velocity(spark, data_dir("sf0.001")))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    assert all("_b#" in line for line in windows)


def test_gap_window_reuses_the_join_partitioning(spark):
    plan = plan_of(feature_jobs.time_gaps(spark, data_dir("sf0.001")))
    row_windows = [line for line in plan.splitlines() if "row_number()" in line]
    assert row_windows and all("_salt" in line for line in row_windows)


def test_feature_plans_stay_in_the_jvm(spark):
    folder = data_dir("sf0.001")
    for job in (feature_jobs.card_velocity, feature_jobs.card_amount_stats, feature_jobs.category_crosses,
                feature_jobs.amount_patterns, feature_jobs.behavior_consistency):
        plan = plan_of(job(spark, folder))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_encoded_rows_come_from_one_scan(spark):
    """Fitted counts are stored, so that attaching them does not read the training rows again."""
    folder = data_dir("sf0.001")
    for job in (encoding_jobs.target_encoding, encoding_jobs.frequency_encoding):
        scans = [line for line in plan_of(job(spark, folder)).splitlines() if "FileScan" in line]
        assert sum("train_transaction" in line for line in scans) == 1


def test_a_column_profile_reads_the_table_once(spark, tmp_path):
    spark.range(50).selectExpr("id", "id / 7 as part", "cast(id % 3 as string) as text").write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    assert plan_of(column_stats(rows)).count("FileScan") == 1


def test_distinct_values_are_counted_exactly_across_batches(spark):
    rows = spark.range(0, 30_000, 1, 3).selectExpr(
        "id as key", "if(id % 5 = 0, double('NaN'), if(id % 2 = 0, 0.0D, -0.0D)) as zero", "cast(id % 7 as double) as few",
        "if(id % 2 = 0, null, cast(id % 9000 as string)) as text", "cast(null as string) as nothing")
    found = {r.column_name: r.distinct_values for r in distinct_counts(rows).collect()}
    assert found == {"key": 30_000, "zero": 1, "few": 7, "text": 4_500, "nothing": 0}
