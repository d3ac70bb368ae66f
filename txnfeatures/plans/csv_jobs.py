"""Build the configured feature tables from CSV files and write them as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import config as C
from ..operators.amount import configured_features
from ..operators.encoding import RareCategoryGrouper
from ..operators.joins import identity_join
from ..operators.temporal import calendar_features
from ..session import path_exists, run_dir, stored
from ..sources import tables as S

CALENDAR = ["TransactionDT_dayofweek", "TransactionDT_hour_sin", "TransactionDT_hour_cos", "TransactionDT_dow_sin", "TransactionDT_dow_cos",
            "TransactionDT_month_sin", "TransactionDT_is_weekend", "TransactionDT_time_of_day"]
CROSSES = ["ends_with_95", "card_family_amt_interaction", "ProductCD_card4_combo", "P_emaildomain_R_emaildomain_combo", "addr1_addr2_combo"]
SETTINGS = C.FeatureConfig(amount_percentiles=(0.25, 0.75, 0.95))


def csv_feature_build(spark: SparkSession, folder: str, schemas: dict[str, T.StructType], config: C.FeatureConfig = SETTINGS) -> DataFrame:
    """Calendar features, configured extras and grouped rare categories of both splits, from CSV to CSV.

    ``folder`` holds ``<table>.csv`` as ``sources.tables.write_csv`` writes it, and ``schemas``
    the columns of each table. An absent identity table leaves its columns out. Card
    percentiles cover a split's own rows. Categories are rare by their count in the merged
    training rows; crosses keep the original text. The feature files are gzipped. Returns the added and grouped columns of
    the written files, one row per row.
    """
    out, merged = run_dir(spark, "csv_feature_build"), {}
    for split in ("train", "test"):
        txn, ident = (f"{split}_transaction", f"{split}_identity")
        identity = S.read_csv(spark, f"{folder}/{ident}.csv", schemas[ident]) if path_exists(spark, f"{folder}/{ident}.csv") else None
        merged[split] = stored(identity_join(S.read_csv(spark, f"{folder}/{txn}.csv", schemas[txn]), identity), f"merged-{split}")
    rare = RareCategoryGrouper(config.encoded_columns, config.min_category_frequency).fit(merged["train"])
    percentiles = [f"card_amt_p{round(p * 100)}" for p in config.amount_percentiles]
    built = []
    for split, rows in merged.items():
        features = configured_features(calendar_features(rows, origin=config.calendar_origin), percentiles=config.amount_percentiles)
        path, features = f"{out}/{split}_features.csv", rare.transform(features)
        S.write_csv(features, path, compression="gzip")
        built.append(S.read_csv(spark, path, features.schema).select(
            F.lit(split).alias("split"), C.ID, *CALENDAR, *percentiles, *CROSSES, *config.encoded_columns))
    return built[0].unionByName(built[1])
