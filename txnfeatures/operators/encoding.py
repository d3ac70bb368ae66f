"""Category encoders fitted on training rows and applied to any rows.

* :class:`CategoryEncoder` gives smoothed fraud rates and frequencies per
  category value, with a row-weighted fallback for values unseen at fit time.
* :class:`RateLookup` gives the unsmoothed rate and volume of one key. It is
  used for the purchaser e-mail domain and the card family.
* :class:`RareCategoryGrouper` folds infrequent values into one bucket.

Fitting is one grouped aggregate over an unpivoted ``(column, value)`` table,
partially combined map-side, so a hot value never reaches one task. The fitted
state is a lookup table plus a few scalars. Fitting writes the table to the
shared folder, so the training rows are read once however many columns are
encoded. Spark chooses the join from the size of the written table: a small
one is broadcast, a large one is joined by shuffle, where rows with a null key
spread over many partitions.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..functions import columns as X
from ..session import read_text, stored, write_text


@dataclass
class CategoryEncoder:
    """Smoothed fraud rate ``(s + alpha * p) / (n + alpha)`` and frequency ``n`` per value."""

    columns: tuple[str, ...] = C.ENCODED_COLUMNS
    alpha: float = 10.0
    label: str = C.LABEL
    prior: float | None = None
    train_rows: int = 0
    defaults: dict[str, float] = field(default_factory=dict)
    stats: DataFrame | None = None

    def fit(self, train: DataFrame) -> "CategoryEncoder":
        """Count rows and label sums per (column, value); values compare as exact text."""
        long = train.select(
            F.col(self.label).alias("_y"),
            *[F.col(c).cast("string").alias(c) for c in self.columns],
        ).unpivot(["_y"], list(self.columns), "column", "value")
        grouped = long.groupBy("column", "value").agg(
            F.count(F.lit(1)).alias("n"), F.sum("_y").alias("s"))
        totals = train.agg(F.count(F.lit(1)).alias("rows"), F.avg(self.label).alias("p")).first()
        self.train_rows, self.prior = int(totals["rows"]), float(totals["p"])
        stats = grouped.where(F.col("value").isNotNull()).withColumn(
            "enc", (F.col("s") + F.lit(self.alpha * self.prior)) / (F.col("n") + F.lit(self.alpha)))
        self.stats = stored(stats.select("column", "value", F.col("n").cast("long").alias("n"),
                                         F.col("s").cast("long").alias("s"), "enc"), "category-encoder")
        summary = self.stats.groupBy("column").agg(
            F.sum("n").alias("rows"),
            F.sum(F.col("n") * F.col("enc")).alias("weighted")).collect()
        by_column = {r["column"]: r for r in summary}
        for c in self.columns:
            r = by_column.get(c)
            seen_rows = int(r["rows"]) if r else 0
            weighted = float(r["weighted"]) if r else 0.0
            nulls = self.train_rows - seen_rows
            self.defaults[c] = (weighted + nulls * self.prior) / self.train_rows if self.train_rows else None
        return self

    def lookup(self, column: str) -> DataFrame:
        return self.stats.where(F.col("column") == column).select(
            F.col("value").alias(column), "n", "s", "enc")

    def transform(self, df: DataFrame, fallback: str = "weighted", leave_one_out: bool = False) -> DataFrame:
        """Add ``{c}_fraud_rate_smooth`` and ``{c}_frequency`` for each encoded column.

        ``fallback='weighted'`` gives unseen and missing values the row-weighted
        mean training encoding, as for new rows. ``fallback='prior'`` gives them
        the training fraud rate, as for the training rows themselves.
        ``leave_one_out`` takes a training row's own label out of its encoding.
        """
        out = df
        for c in self.columns:
            if c not in df.columns:
                continue
            key = f"_key_{c}"
            lk = self.lookup(c).withColumnRenamed(c, key).select(
                key, F.col("n").alias(f"_n_{c}"), F.col("s").alias(f"_s_{c}"), F.col("enc").alias(f"_e_{c}"))
            out = X.keyed_join(out.withColumn(key, F.col(c).cast("string")), lk, [key])
            if fallback == "prior":
                default = F.lit(self.prior)
            else:
                default = F.lit(self.defaults[c])
            enc = F.col(f"_e_{c}")
            if leave_one_out and self.label in df.columns:
                enc = (F.col(f"_s_{c}") - F.col(self.label) + F.lit(self.alpha * self.prior)) / (
                    F.col(f"_n_{c}") - 1 + F.lit(self.alpha))
            out = out.withColumns({
                f"{c}_fraud_rate_smooth": F.when(F.col(key).isNull(), F.lit(self.prior) if fallback == "prior" else default)
                .otherwise(F.coalesce(enc, default)).cast("double"),
                f"{c}_frequency": F.coalesce(F.col(f"_n_{c}"), F.lit(1)).cast("long"),
            }).drop(key, f"_n_{c}", f"_s_{c}", f"_e_{c}")
        return out

    def save(self, path: str) -> None:
        self.stats.write.mode("overwrite").parquet(f"{path}/stats")
        state = {"columns": list(self.columns), "alpha": self.alpha, "label": self.label, "prior": self.prior,
                 "train_rows": self.train_rows, "defaults": self.defaults}
        write_text(self.stats.sparkSession, f"{path}/state.json", json.dumps(state))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryEncoder":
        state = json.loads(read_text(spark, f"{path}/state.json"))
        enc = cls(columns=tuple(state["columns"]), alpha=state["alpha"], label=state["label"],
                  prior=state["prior"], train_rows=state["train_rows"], defaults=state["defaults"])
        enc.stats = spark.read.parquet(f"{path}/stats")
        return enc


@dataclass
class RateLookup:
    """Unsmoothed fraud rate and row count of one key, fitted on training rows.

    Training rows with a missing key get nulls. New rows with an unseen or
    missing key get the unweighted mean of the fitted rates and a count of 1.
    """

    key: str
    rate_name: str
    count_name: str
    label: str = C.LABEL
    mean_rate: float | None = None
    table: DataFrame | None = None

    def fit(self, train: DataFrame, key_expr=None) -> "RateLookup":
        keyed = train.select((key_expr if key_expr is not None else F.col(self.key)).alias(self.key), self.label)
        self.table = stored(
            keyed.where(F.col(self.key).isNotNull()).groupBy(self.key)
            .agg(F.avg(self.label).alias(self.rate_name), F.count(F.lit(1)).cast("long").alias(self.count_name)),
            "rate-lookup")
        self.mean_rate = self.table.agg(F.avg(self.rate_name)).first()[0]
        return self

    def transform(self, df: DataFrame, new_rows: bool) -> DataFrame:
        out = X.keyed_join(df, self.table, [self.key])
        if new_rows:
            out = out.withColumns({
                self.rate_name: F.coalesce(F.col(self.rate_name), F.lit(self.mean_rate).cast("double")),
                self.count_name: F.coalesce(F.col(self.count_name), F.lit(1).cast("long")),
            })
        return out

    def save(self, path: str) -> None:
        self.table.write.mode("overwrite").parquet(f"{path}/table")
        state = {"key": self.key, "rate_name": self.rate_name, "count_name": self.count_name,
                 "label": self.label, "mean_rate": self.mean_rate}
        write_text(self.table.sparkSession, f"{path}/state.json", json.dumps(state))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RateLookup":
        state = json.loads(read_text(spark, f"{path}/state.json"))
        lk = cls(**state)
        lk.table = spark.read.parquet(f"{path}/table")
        return lk


def card_family(card: str = C.CARD):
    """floor(card / 1000), null for a null card."""
    return F.floor(F.col(card) / 1000).cast("long")


def email_risk(key: str = "P_emaildomain") -> RateLookup:
    return RateLookup(key, "email_fraud_rate", "email_frequency")


def card_family_risk() -> RateLookup:
    return RateLookup("card_family", "card_family_fraud_rate", "card_family_count")


@dataclass
class RareCategoryGrouper:
    """Values seen fewer than ``min_count`` times in training become ``rare``."""

    columns: tuple[str, ...] = C.ENCODED_COLUMNS
    min_count: int = 5
    bucket: str = "rare"
    kept: DataFrame | None = None

    def save(self, path: str) -> None:
        self.kept.write.mode("overwrite").parquet(f"{path}/kept")
        state = {"columns": list(self.columns), "min_count": self.min_count, "bucket": self.bucket}
        write_text(self.kept.sparkSession, f"{path}/state.json", json.dumps(state))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RareCategoryGrouper":
        state = json.loads(read_text(spark, f"{path}/state.json"))
        return cls(tuple(state["columns"]), state["min_count"], state["bucket"], spark.read.parquet(f"{path}/kept"))

    def fit(self, train: DataFrame) -> "RareCategoryGrouper":
        long = train.select(*[F.col(c).cast("string").alias(c) for c in self.columns]).unpivot(
            [], list(self.columns), "column", "value")
        counts = long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
        self.kept = stored(counts.where(F.col("n") >= self.min_count).select("column", "value"), "frequent-categories")
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        out = df
        for c in self.columns:
            if c not in df.columns:
                continue
            key = f"_rare_{c}"
            lk = self.kept.where(F.col("column") == c).select(F.col("value").alias(key), F.lit(True).alias(f"_k_{c}"))
            out = X.keyed_join(out.withColumn(key, F.col(c).cast("string")), lk, [key])
            out = out.withColumn(
                c, F.when(F.col(c).isNull(), F.col(c)).when(F.col(f"_k_{c}"), F.col(c)).otherwise(F.lit(self.bucket))
            ).drop(key, f"_k_{c}")
        return out


def encoder_names(columns: Sequence[str]) -> list[str]:
    """Output columns of :class:`CategoryEncoder`, rate then frequency per column."""
    names = []
    for c in columns:
        names += [f"{c}_fraud_rate_smooth", f"{c}_frequency"]
    return names
