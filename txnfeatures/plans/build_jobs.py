"""End-to-end jobs: the feature build, its resumable form, metadata export and analysis reports.

The build runs these stages:

1. clean the four inputs;
2. join identity onto transactions, storing a row key that lets per-card
   features attach through one join;
3. align test to train;
4. fit the feature pipeline on train and apply it to both tables;
5. check train and test agree (a critical mismatch stops the build);
6. select features;
7. write the feature tables and their metadata.

Every stage is stored through :func:`txnfeatures.sources.stages.cached_stage`,
so a restarted build reuses what finished and computes only the rest.
"""

from __future__ import annotations

import json

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..functions import columns as X
from ..operators import alignment as L
from ..operators import analysis as N
from ..operators import catalog as G
from ..operators import cleaning as Q
from ..operators import correlation as K
from ..operators import profiling as P
from ..operators import selection as Z
from ..operators.joins import identity_join
from ..session import run_dir, write_text
from ..sources import tables as S
from ..sources.stages import attempts, cached_stage, list_files, listed_files_remain, new_attempt
from .pipeline import FeaturePipeline

STAGES = ("clean_train_transaction", "clean_train_identity", "clean_test_transaction", "clean_test_identity",
          "merged_train", "merged_test", "aligned_test", "model", "features_train", "features_test",
          "selection", "selected_train", "selected_test")

BUILD_LOG_SCHEMA = "stage string, status string, rows bigint"

# Stored row key of the written pipeline input; unique per row, dropped from the features.
ROW_KEY = "_row"


def _fit_stage(spark: SparkSession, root: str, train: DataFrame, log: list, config: C.FeatureConfig) -> FeaturePipeline:
    for name in attempts(spark, f"{root}/model"):
        path = f"{root}/model/{name}"
        if listed_files_remain(spark, path):
            try:
                model = FeaturePipeline.load(spark, path)
                for table in (model.encoder.stats, model.email.table, model.family.table, model.rare.kept):
                    table.write.format("noop").mode("overwrite").save()
            except (PySparkException, Py4JJavaError, ValueError):  # a damaged model is fitted again
                continue
            log.append(("model", "reused", 0))
            return model
    path = f"{root}/model/{new_attempt()}"
    FeaturePipeline(config).fit(train).save(spark, path)
    list_files(spark, path)
    log.append(("model", "computed", 0))
    return FeaturePipeline.load(spark, path)  # stored tables, so that the fit does not run again on every use


def feature_build(spark: SparkSession, folder: str, root: str, stop_after: str | None = None,
                  select: bool = True, config: C.FeatureConfig = C.FeatureConfig(),
                  file_format: str = "parquet") -> tuple[dict[str, DataFrame], list[tuple]]:
    """Run (or resume) the build under ``root``; returns the stage tables and a log of reused / computed.

    ``file_format`` is that of the input tables, ``parquet`` or ``csv``. Give a
    build with another ``config`` a root of its own.
    """
    log: list[tuple] = []
    out: dict[str, DataFrame] = {}

    def stage(name, compute):
        out[name] = cached_stage(spark, root, name, compute, log)
        return name == stop_after

    for split in ("train", "test"):
        raw_txn, raw_ident = S.split_tables(spark, folder, split, file_format=file_format)
        if stage(f"clean_{split}_transaction", lambda t=raw_txn: Q.unique_rows(t, lowered=Q.LOWERED_TRANSACTION_COLUMNS)):
            return out, log
        if raw_ident is not None and stage(f"clean_{split}_identity", lambda i=raw_ident: Q.unique_rows(i)):
            return out, log
    for split in ("train", "test"):
        ident = out.get(f"clean_{split}_identity")
        if stage(f"merged_{split}", lambda s=split, i=ident: identity_join(out[f"clean_{s}_transaction"], i)
                 .withColumn(ROW_KEY, F.monotonically_increasing_id())):
            return out, log
    target = L.target_schema(out["merged_train"])
    if stage("aligned_test", lambda: L.align_to(out["merged_test"], target)):
        return out, log
    model = _fit_stage(spark, root, out["merged_train"].drop(ROW_KEY), log, config)
    if stop_after == "model":
        return out, log
    if stage("features_train", lambda: model.transform(out["merged_train"], training_rows=True, row_key=ROW_KEY)):
        return out, log
    if stage("features_test", lambda: model.transform(out["aligned_test"], training_rows=False, row_key=ROW_KEY)):
        return out, log
    L.require_consistent(L.diagnose(out["features_train"], out["features_test"]))
    if not select:
        return out, log

    def selection() -> DataFrame:
        chosen, scores = Z.select_features(out["features_train"], max_missing_share=config.max_missing_share,
                                           threshold=config.correlation_threshold)
        rows = [(f, k, r, scores.get(f)) for f, k, r in chosen]
        return spark.createDataFrame(rows, "feature_name string, kept boolean, reason string, importance double")

    if stage("selection", selection):
        return out, log
    kept = [r["feature_name"] for r in out["selection"].where("kept").collect()]
    keep_train = [c for c in out["features_train"].columns if c in kept or c in (C.ID, C.LABEL)]
    keep_test = [c for c in keep_train if c in out["features_test"].columns]
    if stage("selected_train", lambda: out["features_train"].select(*keep_train)):
        return out, log
    stage("selected_test", lambda: out["features_test"].select(*keep_test))
    return out, log


def export_csv(tables: dict[str, DataFrame], out_dir: str) -> None:
    """Write the selected feature tables as CSV folders with a header; ``read_csv`` gets every value back."""
    for name in ("selected_train", "selected_test"):
        S.write_csv(tables[name], f"{out_dir}/{name}.csv")


def export_metadata(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the feature catalog, category counts, importance table, summary, column mapping and lists."""
    train, test = tables["features_train"], tables["features_test"]
    sel = tables["selection"]
    G.feature_catalog(train, test).write.mode("overwrite").parquet(f"{out_dir}/feature_catalog")
    catalog = spark.read.parquet(f"{out_dir}/feature_catalog")  # so that the tables are profiled once
    catalog.groupBy("category").count().write.mode("overwrite").json(f"{out_dir}/category_counts")
    rows = sel.collect()
    selection = [(r["feature_name"], r["kept"], r["reason"]) for r in rows]
    scores = {r["feature_name"]: r["importance"] for r in rows if r["importance"] is not None}
    Z.importance_table(spark, selection, scores, train).write.mode("overwrite").parquet(f"{out_dir}/importance_table")
    Z.selection_summary(spark, train, test, selection).coalesce(1).write.mode("overwrite").json(
        f"{out_dir}/selection_summary")
    original = [c for c in tables["merged_train"].columns if c != ROW_KEY]
    kept = [f for f, k, _ in selection if k]
    mapping = {"original_columns": original, "selected_features": kept,
               "engineered_features": [c for c in kept if c not in original],
               "original_features": [c for c in kept if c in original]}
    write_text(spark, f"{out_dir}/column_mapping.json", json.dumps(mapping, indent=1))
    write_text(spark, f"{out_dir}/feature_list.txt", "\n".join(kept) + "\n")
    write_text(spark, f"{out_dir}/all_features.txt", "\n".join(c for c in train.columns if c != C.LABEL) + "\n")
    return catalog


def feature_engineering_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """Train and test rows with all engineered features; encoders and the forest fitted on train only.

    The identity-joined tables are written once, with a stored row key, and
    read back. The pipeline's derived tables then scan stored Parquet (with
    column pruning) instead of repeating the join, and the per-card features
    attach to the wide rows through one join on the key.
    """
    out = run_dir(spark, "feature_engineering_train_test")
    merged = {}
    for split in ("train", "test"):
        txn, ident = S.split_tables(spark, folder, split)
        identity_join(txn, ident).withColumn(ROW_KEY, F.monotonically_increasing_id()).write.parquet(
            f"{out}/{split}_merged")
        merged[split] = spark.read.parquet(f"{out}/{split}_merged")
    model = FeaturePipeline().fit(merged["train"].drop(ROW_KEY))
    model.save(spark, f"{out}/model")
    model = FeaturePipeline.load(spark, f"{out}/model")
    model.transform(merged["train"], training_rows=True, row_key=ROW_KEY).write.parquet(f"{out}/train_features")
    model.transform(merged["test"], training_rows=False, row_key=ROW_KEY).write.parquet(f"{out}/test_features")
    a = spark.read.parquet(f"{out}/train_features").withColumn("split", F.lit("train"))
    b = spark.read.parquet(f"{out}/test_features").withColumn("split", F.lit("test"))
    return a.unionByName(b, allowMissingColumns=True)


def end_to_end_feature_build(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, join, align, fit, validate, select and write (also as CSV); returns the selected training features."""
    root = run_dir(spark, "end_to_end_feature_build")
    tables, _ = feature_build(spark, folder, root)
    export_metadata(spark, tables, f"{root}/metadata")
    export_csv(tables, f"{root}/csv")
    return tables["selected_train"]


def resume_feature_build(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt a build after its model stage, restart it, and report which stages were reused."""
    root = run_dir(spark, "resume_feature_build")
    feature_build(spark, folder, root, stop_after="model", select=False)
    _, log = feature_build(spark, folder, root, select=False)
    return spark.createDataFrame(log, BUILD_LOG_SCHEMA)


def feature_metadata_export(spark: SparkSession, folder: str) -> DataFrame:
    """Build features, then write their catalog, categories, importances, summary, mapping and lists."""
    root = run_dir(spark, "feature_metadata_export")
    tables, _ = feature_build(spark, folder, root)
    return export_metadata(spark, tables, f"{root}/metadata")


REPORT_SCHEMA = "report string, rows bigint, path string"


def _save(spark: SparkSession, out: str, name: str, df: DataFrame, log: list) -> DataFrame:
    df.write.mode("overwrite").parquet(f"{out}/{name}")
    back = spark.read.parquet(f"{out}/{name}")
    log.append((name, back.count(), f"{out}/{name}"))
    return back


def exploration_report(spark: SparkSession, folder: str) -> DataFrame:
    """Narrowed types, missing profile, column summary, correlations, high pairs, constant and skewed columns."""
    out = run_dir(spark, "exploration_report")
    log: list[tuple] = []
    for name in (S.TRAIN_TRANSACTION, S.TRAIN_IDENTITY):
        df = S.read_table(spark, folder, name)
        plan = P.narrow_plan(df)
        narrowed = _save(spark, out, f"{name}_narrowed", P.narrow_types(df, plan), log)
        _save(spark, out, f"{name}_narrow_plan",
              spark.createDataFrame(plan, "column_name string, source_type string, narrowed_type string"), log)
        stats = P.column_stats(narrowed).cache()
        _save(spark, out, f"{name}_missing_profile", P.missing_profile(narrowed, stats), log)
        _save(spark, out, f"{name}_describe", P.describe_columns(narrowed), log)
        matrix = _save(spark, out, f"{name}_correlation", K.correlation_long(narrowed), log)
        _save(spark, out, f"{name}_high_pairs", K.high_correlation_pairs(matrix), log)
        _save(spark, out, f"{name}_constant_columns", P.constant_columns(narrowed, stats), log)
        _save(spark, out, f"{name}_skewed_columns", P.skewed_columns(narrowed, stats=stats), log)
        stats.unpersist()
    return spark.createDataFrame(log, REPORT_SCHEMA)


def feature_analysis_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build features, rank them against the label, and write rate, histogram, correlation, contrast and insight views."""
    root = run_dir(spark, "feature_analysis_report")
    tables, _ = feature_build(spark, folder, f"{root}/build", select=False)
    train = tables["features_train"]
    log: list[tuple] = []
    mi = _save(spark, root, "mutual_information", N.mutual_information(train), log)
    top = N.top_features(mi, 10)
    _save(spark, root, "fraud_rate_by_hour", N.fraud_rate_by_hour(train, floor_hour=True), log)
    _save(spark, root, "class_histogram", N.class_histogram(train), log)
    _save(spark, root, "fraud_rate_by_velocity", N.fraud_rate_by_velocity(train), log)
    _save(spark, root, "top_feature_correlation", K.correlation_long(train, top).select(
        "feature1", "feature2", "correlation"), log)
    _save(spark, root, "class_contrast", N.class_contrast(train, top), log)
    scores = [(r["feature"], float(r["mutual_info"])) for r in mi.orderBy("_pos").collect()]
    insight = N.importance_insights(scores)
    write_text(spark, f"{root}/importance_insights.json", json.dumps(insight))
    _save(spark, root, "night_lift", N.night_lift(train), log)
    _save(spark, root, "train_test_comparison", G.train_test_comparison(train, tables["features_test"]), log)
    _save(spark, root, "categories", G.feature_categories(spark, [c for c in train.columns if c != C.LABEL]), log)
    return spark.createDataFrame(log, REPORT_SCHEMA)
