"""Operational reports over the payment tables: card activity, e-mail domain
risk, product-hour rates, duplicate ids, late arrivals, identity coverage
and approximate card quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions import columns as X
from .temporal import velocity_table


def card_activity_summary(df: DataFrame, card: str = C.CARD, time: str = C.TIME, label: str = C.LABEL) -> DataFrame:
    """Per card: volume, frauds, rate, amount mean and max, peak past-hour velocity, active period, products."""
    keyed = df.where(F.col(card).isNotNull())
    a = X.amount_or_zero()
    base = keyed.groupBy(card).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(label).cast("long").alias("frauds"),
        F.avg(a).alias("amount_mean"), F.max(a).alias("amount_max"),
        F.min(time).alias("first_dt"), F.max(time).alias("last_dt"),
        F.count_distinct("ProductCD").alias("products"))
    peak = velocity_table(keyed, (3600,), ("velocity_1h",), card, time).groupBy(card).agg(
        F.max("velocity_1h").alias("max_velocity_1h"))
    return base.join(peak, card, "left").select(
        card, "rows", "frauds", (F.col("frauds") / F.col("rows")).alias("fraud_rate"), "amount_mean", "amount_max",
        F.coalesce("max_velocity_1h", F.lit(1)).cast("long").alias("max_velocity_1h"),
        "first_dt", "last_dt", F.col("products").cast("long"))


def email_domain_risk_report(df: DataFrame, column: str = "P_emaildomain", label: str = C.LABEL,
                             alpha: float = 10.0) -> DataFrame:
    """Per trimmed, lower-cased purchaser domain: volume, frauds, raw and smoothed fraud rate."""
    prior = df.agg(F.avg(label).alias("p")).first()["p"]
    domain = F.lower(F.regexp_replace(F.col(column), r"^\s+|\s+$", ""))
    grouped = df.select(domain.alias("domain"), label).where(
        F.col("domain").isNotNull() & (F.col("domain") != "")).groupBy("domain").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(label).cast("long").alias("frauds"))
    return grouped.select(
        "domain", "rows", "frauds", (F.col("frauds") / F.col("rows")).alias("fraud_rate"),
        ((F.col("frauds") + F.lit(alpha * prior)) / (F.col("rows") + F.lit(alpha))).alias("smoothed_rate"))


def product_hour_fraud_rate(df: DataFrame, time: str = C.TIME, label: str = C.LABEL) -> DataFrame:
    """Rows, frauds and fraud rate per product code and whole hour of day."""
    hour = F.floor(F.pmod(F.col(time), F.lit(86400)) / 3600).cast("int")
    return df.where(F.col(time).isNotNull()).groupBy("ProductCD", hour.alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(label).cast("long").alias("frauds")).withColumn(
        "fraud_rate", F.col("frauds") / F.col("rows"))


def duplicate_ids(df: DataFrame, table_name: str, key: str = C.ID) -> DataFrame:
    """Ids found in more than one row, with their row count and number of distinct versions."""
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = versions.groupBy(key).agg(F.sum("_n").cast("long").alias("rows"),
                                       F.count(F.lit(1)).cast("long").alias("versions"))
    return per_id.where(F.col("rows") > 1).select(
        F.lit(table_name).alias("table_name"), key, "rows", "versions", (F.col("versions") > 1).alias("is_conflict"))


def late_arrivals(df: DataFrame, threshold: int = 3600, order: str = C.ID, time: str = C.TIME,
                  partitions: int | None = None) -> DataFrame:
    """Rows whose event time trails the latest earlier-arrived event time by more than the threshold.

    Arrival order is the id. The running maximum over all smaller ids is a
    prefix maximum. Rows are range-partitioned by id, each partition keeps its
    own running maximum, and a small table of partition maxima carries the
    offsets. Rows sharing an id land in one partition and do not see each other.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.select(order, time)
    ranged = rows.repartitionByRange(max(n, 1), F.col(order)).withColumn("_pid", F.spark_partition_id())
    from ..session import shared_dir

    shared_dir(spark)
    ranged = ranged.checkpoint(eager=True)
    local = ranged.withColumn("_local_max", F.max(time).over(
        Window.partitionBy("_pid").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)))
    part = ranged.groupBy("_pid").agg(F.max(time).alias("_part_max"))
    # One row per partition: a small table, so the unpartitioned window is cheap.
    offsets = part.withColumn("_before", F.max("_part_max").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).select("_pid", "_before")
    joined = local.join(F.broadcast(offsets), "_pid")
    latest = F.greatest(F.col("_local_max"), F.col("_before"))
    lateness = latest - F.col(time)
    return joined.where(F.col(time).isNotNull() & (lateness > threshold)).select(
        order, time, lateness.cast("long").alias("lateness_seconds"))


def identity_coverage(txn: DataFrame, identity: DataFrame, key: str = C.ID) -> DataFrame:
    """Per product: transactions, those with identity rows, coverage, and the count of orphan identity rows."""
    ids = identity.select(key).distinct().withColumn("_has", F.lit(True))
    per = txn.join(ids, key, "left").groupBy("ProductCD").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if(F.col("_has").isNotNull()).alias("with_identity"))
    orphans = identity.join(txn.select(key).distinct(), key, "left_anti").count()
    return per.select("ProductCD", "transactions", "with_identity",
                      (F.col("with_identity") / F.col("transactions")).alias("coverage"),
                      F.lit(orphans).cast("long").alias("orphan_identity_rows"))


def approx_card_amount_quantiles(df: DataFrame, card: str = C.CARD, accuracy: int = 10000) -> DataFrame:
    """Per card: exact row count and approximate amount quartiles and 95th percentile.

    ``percentile_approx`` keeps a bounded summary per group and merges the
    summaries map-side, so a hot card costs no more memory than any other. Its
    rank error is at most rows / accuracy.
    """
    a = X.amount_or_zero()
    q = F.percentile_approx(a, [0.25, 0.5, 0.75, 0.95], accuracy)
    out = df.where(F.col(card).isNotNull()).groupBy(card).agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return out.select(card, "rows", *[F.col("_q")[i].alias(n) for i, n in
                                      enumerate(["amt_q25", "amt_q50", "amt_q75", "amt_q95"])])
