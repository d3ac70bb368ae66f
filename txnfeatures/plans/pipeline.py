"""The feature pipeline: time, amount, device, encoding, interaction and anomaly
features, fitted on training rows and applied to any rows.

Only the encoders and the isolation forest are fitted. Entity features
(velocity, gaps, card statistics, rank, z-score, consistency) are computed on
the table they are applied to, test included.

To keep the shuffles few, per-card results are gathered into one per-card
table, and per-(card, second) results into one per-(card, second) table. Each
table is joined once, and with a row key the wide rows take part in one join.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions import columns as X
from ..functions import ranks as R
from ..operators import amount as A
from ..operators import anomaly as Y
from ..operators import device as D
from ..operators import encoding as E
from ..operators import interactions as I
from ..operators import temporal as T
from ..session import read_text, write_text


def entity_features(df: DataFrame, cfg: C.FeatureConfig, card: str = C.CARD, time: str = C.TIME,
                    amount: str = C.AMOUNT, row_id: str = C.ID, heavy: list | None = None) -> DataFrame:
    """Velocity, gaps, card amount statistics, deviation, rank and behaviour consistency.

    ``heavy`` names cards whose many rows are spread over tasks.
    """
    windows = [h * 3600 for h in cfg.velocity_windows_hours]
    names = [f"velocity_{h}h" for h in cfg.velocity_windows_hours]
    per_second = T.velocity_table(df, windows, names, card, time).join(
        T._neighbour_times(df, card, time, 86400), [card, time])
    same_second = Window.partitionBy(card, time, "_salt")

    def gaps(joined: DataFrame) -> DataFrame:
        position = F.row_number().over(same_second.orderBy(F.col(row_id).asc()))
        first, last = position == 1, position == F.count(F.lit(1)).over(same_second)
        since = F.when(first & F.col("_prev_time").isNotNull(), F.col(time) - F.col("_prev_time"))
        until = F.when(last & F.col("_next_time").isNotNull(), F.col("_next_time") - F.col(time))
        return joined.withColumns({
            "time_since_last_txn": F.coalesce(since, F.lit(0)).cast("long"),
            "time_to_next_txn": F.coalesce(until, F.lit(0)).cast("long"),
        }).drop("_prev_time", "_next_time")

    defaults = {n: F.lit(1).cast("long") for n in names}
    defaults.update({"time_since_last_txn": F.lit(0).cast("long"), "time_to_next_txn": F.lit(0).cast("long")})
    out = X.keyed_join(df, per_second, [card, time], defaults, on_keyed=gaps).drop("_prev_time", "_next_time")

    parts = {
        "TransactionDT_hour": X.hour_of_day(time),
        "is_weekend": X.is_weekend(X.day_of_week(time)),
        "TransactionAmt": X.amount_or_zero(amount),
    }
    rows = df.where(F.col(card).isNotNull()).select(card, *[v.alias(f"_{k}") for k, v in parts.items()])
    aggs = [
        F.avg("_TransactionAmt").alias("card_amt_mean"), F.stddev_samp("_TransactionAmt").alias("card_amt_std"),
        F.min("_TransactionAmt").alias("card_amt_min"), F.max("_TransactionAmt").alias("card_amt_max"),
        F.count(F.lit(1)).alias("card_amt_count"),
    ]
    for k in parts:
        s = F.stddev_samp(f"_{k}")
        aggs += [s.alias(f"{k}_user_std"), (F.lit(1.0) / (s + F.lit(cfg.epsilon))).alias(f"{k}_consistency")]
    per_card = rows.groupBy(card).agg(*aggs)
    fractions = [0.5, 0.25, 0.75] + [p for p in cfg.amount_percentiles if p not in (0.25, 0.5, 0.75)]
    qnames = ["card_amt_median", "card_amt_q25", "card_amt_q75"] + [
        f"card_amt_p{int(round(p * 100))}" for p in cfg.amount_percentiles if p not in (0.25, 0.5, 0.75)]
    ranked_values = R.prefix_counts(R.value_counts(rows, [card], "_TransactionAmt"), [card], "_TransactionAmt")
    quant = R.quantiles_from(ranked_values, [card], "_TransactionAmt", fractions, qnames).drop("rows")
    out = X.spread_join(out, per_card.join(quant, card), card, heavy=heavy or [])
    a = X.amount_or_zero(amount)
    dev = F.abs(a - F.col("card_amt_mean")) / (F.col("card_amt_std") + F.lit(cfg.epsilon))
    out = out.withColumns({"amt_deviation_from_mean": dev,
                           "is_amt_outlier": X.flag(dev > cfg.outlier_threshold)})
    ranked = R.average_ranks_from(ranked_values, [card], "_TransactionAmt").withColumnRenamed(
        "_TransactionAmt", A.AMOUNT0).withColumnRenamed("avg_rank_fraction", "amt_rank_within_card")
    out = X.keyed_join(A.with_amount0(out, amount), ranked, [card, A.AMOUNT0]).drop(A.AMOUNT0)
    return out


def row_features(df: DataFrame, cfg: C.FeatureConfig, moments: tuple) -> DataFrame:
    """Row-level time, amount, device and interaction features."""
    out = T.clock_parts(df)
    out = T.time_flags(out, floor_clock=cfg.floor_clock)
    out = T.cyclical_encoding(out)
    out = T.calendar_features(out, origin=cfg.calendar_origin)
    out = A.amount_transforms(out)
    out = A.amount_patterns(out, endings=("99", "95"))
    out = A.amount_time_ratios(out)
    out = A.amount_zscore(out, threshold=cfg.zscore_threshold, moments=moments)
    out = D.device_features(out)
    out = D.free_email_flag(out)
    out = I.amount_time_interactions(out)
    out = I.category_crosses(out, [*I.CROSSES, *[(f"{a}_{b}_combo", a, b) for a, b in cfg.crosses]])
    out = I.match_flags(out)
    out = I.distance_features(out, cfg.epsilon)
    return out


@dataclass
class FeaturePipeline:
    """Fit on training rows with :meth:`fit`; apply to any rows with :meth:`transform`."""

    config: C.FeatureConfig = field(default_factory=C.FeatureConfig)
    encoder: E.CategoryEncoder | None = None
    email: E.RateLookup | None = None
    family: E.RateLookup | None = None
    rare: E.RareCategoryGrouper | None = None
    forest: Y.IsolationForest | None = None

    def fit(self, train: DataFrame) -> "FeaturePipeline":
        """Fit the encoders, risk lookups and forest; each reads the persisted training rows once."""
        cfg = self.config
        self.encoder = E.CategoryEncoder(cfg.encoded_columns, cfg.smoothing_alpha).fit(train)
        self.email = E.email_risk().fit(train)
        self.family = E.card_family_risk().fit(train.withColumn("card_family", E.card_family()))
        self.rare = E.RareCategoryGrouper(cfg.encoded_columns, cfg.min_category_frequency).fit(train)
        self.forest = Y.IsolationForest(cfg.forest_trees, cfg.forest_sample, cfg.forest_depth, cfg.seed,
                                        cfg.contamination).fit(train)
        return self

    def transform(self, df: DataFrame, training_rows: bool, row_key: str | None = None) -> DataFrame:
        """All features for ``df``.

        Encodings and crosses use the categories as they came. In the output,
        values rarer than ``min_category_frequency`` in training are grouped.

        With ``row_key``, a stored column unique per row, all lookups join a
        narrow projection, and their results attach to the wide rows through
        one join on that key. Wide rows are then shuffled and copied once, not
        once per lookup. The key is dropped from the output.
        """
        cfg = self.config
        moments = A.amount_moments(df)
        heavy = X.heavy_keys(df, C.CARD)
        original = [c for c in df.columns if c != row_key]
        if row_key is None:
            out = self.rare.transform(self._look_up(row_features(df, cfg, moments), training_rows, heavy))
            ordered = out.columns
        else:
            grouped = [c for c in self.rare.columns if c in original]
            needed = dict.fromkeys([row_key, C.ID, C.CARD, C.TIME, C.AMOUNT, self.email.key, *self.encoder.columns, *grouped, self.encoder.label])
            narrow = self.rare.transform(self._look_up(df.select(*[c for c in needed if c in df.columns]), training_rows, heavy))
            found = [c for c in narrow.columns if c not in needed]
            narrow = narrow.select(row_key, *found, *[F.col(c).alias(f"_grouped_{c}") for c in grouped])
            out = row_features(df.join(narrow, row_key), cfg, moments)
            added = [c for c in out.columns if c not in (row_key, *original, *narrow.columns)]
            out = out.withColumns({c: F.col(f"_grouped_{c}") for c in grouped})
            ordered = [self.family.key, self.email.key, *original, *added, *found]
        out = out.withColumn("card_family_amt_interaction", F.col("card_family") * X.amount_or_zero())
        out = I.behavior_interactions(out)
        combined = ["card_family_amt_interaction", "amt_rank_hour_interaction", "velocity_amt_interaction"]
        last = ["anomaly_score", "isolation_anomaly"]
        return out.select(*dict.fromkeys([c for c in ordered if c not in last] + combined + last))

    def _look_up(self, df: DataFrame, training_rows: bool, heavy: list) -> DataFrame:
        """Attach what other rows or the fitted state tell: the anomaly score, card features, encodings and rates.

        Rows are scored first, while they are dealt evenly; the joins gather them by card.
        """
        out = entity_features(self.forest.transform(df), self.config, heavy=heavy)
        out = self.encoder.transform(out, fallback="prior" if training_rows else "weighted",
                                     leave_one_out=self.config.leave_one_out and training_rows)
        out = self.email.transform(out, new_rows=not training_rows)
        return self.family.transform(out.withColumn("card_family", E.card_family()), new_rows=not training_rows)

    def save(self, spark: SparkSession, path: str) -> None:
        self.encoder.save(f"{path}/category_encoder")
        self.email.save(f"{path}/email_risk")
        self.family.save(f"{path}/card_family_risk")
        self.rare.save(f"{path}/rare_categories")
        self.forest.save(f"{path}/isolation_forest")
        write_text(spark, f"{path}/config.json", json.dumps(self.config.__dict__, default=list))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeaturePipeline":
        raw = json.loads(read_text(spark, f"{path}/config.json"))
        for k, v in list(raw.items()):
            if isinstance(v, list):
                raw[k] = tuple(v)
        return cls(C.FeatureConfig(**raw), E.CategoryEncoder.load(spark, f"{path}/category_encoder"),
                   E.RateLookup.load(spark, f"{path}/email_risk"), E.RateLookup.load(spark, f"{path}/card_family_risk"),
                   E.RareCategoryGrouper.load(spark, f"{path}/rare_categories"),
                   Y.IsolationForest.load(spark, f"{path}/isolation_forest"))
