"""Amount features: transforms, printed-number patterns, per-card statistics,
deviation, rank within the card, time ratios, table z-score and per-card
behaviour consistency.

Per-card statistics are grouped aggregates, partially combined on the map
side, then joined back to the rows. Exact quantiles and ranks come from
:mod:`txnfeatures.functions.ranks`, which never holds one card in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..functions import columns as X
from ..functions import ranks as R

AMOUNT0 = "_amount0"


def with_amount0(df: DataFrame, amount: str = C.AMOUNT) -> DataFrame:
    return df.withColumn(AMOUNT0, X.amount_or_zero(amount))


def amount_transforms(df: DataFrame, amount: str = C.AMOUNT) -> DataFrame:
    """ln(1 + a), square root, fractional part and a round-amount flag."""
    a = X.amount_or_zero(amount)
    decimal = a % 1.0
    return df.withColumns({
        "TransactionAmt_log": X.safe_log1p(a),
        "TransactionAmt_sqrt": X.safe_sqrt(a),
        "TransactionAmt_decimal": decimal,
        "is_round_amount": X.flag(decimal == 0),
    })


def amount_patterns(df: DataFrame, amount: str = C.AMOUNT, endings: Sequence[str] = ("99",)) -> DataFrame:
    """Printed-length and ending flags of the amount's shortest decimal text."""
    a = X.amount_or_zero(amount)
    text = X.plain_float_text(a)
    cols = {
        "amount_digits": F.length(text).cast("int"),
        "is_even_amount": X.flag(a % 2 == 0),
        "ends_with_00": X.flag(a % 100 == 0),
    }
    for e in endings:
        cols[f"ends_with_{e}"] = X.flag(text.endswith(e))
    return df.withColumns(cols)


def card_amount_table(df: DataFrame, card: str = C.CARD, amount: str = C.AMOUNT,
                      fractions: Sequence[float] = (0.5, 0.25, 0.75),
                      names: Sequence[str] = ("card_amt_median", "card_amt_q25", "card_amt_q75"),
                      moments: bool = True) -> DataFrame:
    """Per non-null card: amount mean, sample deviation, extremes, count and exact quantiles."""
    rows = with_amount0(df.where(F.col(card).isNotNull()), amount).select(card, AMOUNT0)
    table = R.quantiles(rows, [card], AMOUNT0, fractions, names).drop("rows")
    if moments:
        stats = rows.groupBy(card).agg(
            F.avg(AMOUNT0).alias("card_amt_mean"),
            F.stddev_samp(AMOUNT0).alias("card_amt_std"),
            F.min(AMOUNT0).alias("card_amt_min"),
            F.max(AMOUNT0).alias("card_amt_max"),
            F.count(F.lit(1)).alias("card_amt_count"),
        )
        table = stats.join(table, card)
    return table


def card_amount_stats(df: DataFrame, card: str = C.CARD, amount: str = C.AMOUNT) -> DataFrame:
    """Attach the card's amount statistics to each of its rows; null for a null card."""
    table = card_amount_table(df, card, amount)
    return X.spread_join(df, table, card)


def amount_deviation(df: DataFrame, card: str = C.CARD, amount: str = C.AMOUNT,
                     threshold: float = 2.0, epsilon: float = 1e-6) -> DataFrame:
    """|a - card mean| / (card sample deviation + epsilon), and an outlier flag above the threshold."""
    rows = with_amount0(df.where(F.col(card).isNotNull()), amount)
    stats = rows.groupBy(card).agg(F.avg(AMOUNT0).alias("_mean"), F.stddev_samp(AMOUNT0).alias("_std"))
    joined = X.spread_join(df, stats, card)
    dev = F.abs(X.amount_or_zero(amount) - F.col("_mean")) / (F.col("_std") + F.lit(epsilon))
    return joined.withColumns({
        "amt_deviation_from_mean": dev,
        "is_amt_outlier": X.flag(dev > threshold),
    }).drop("_mean", "_std")


def amount_rank(df: DataFrame, card: str = C.CARD, amount: str = C.AMOUNT) -> DataFrame:
    """Average rank of the amount within its card divided by the card's row count."""
    rows = with_amount0(df.where(F.col(card).isNotNull()), amount).select(card, AMOUNT0)
    table = R.average_ranks(rows, [card], AMOUNT0).withColumnRenamed("avg_rank_fraction", "amt_rank_within_card")
    joined = X.keyed_join(with_amount0(df, amount), table, [card, AMOUNT0])
    return joined.drop(AMOUNT0)


def amount_time_ratios(df: DataFrame, amount: str = C.AMOUNT, time: str = C.TIME) -> DataFrame:
    """Amount per hour of day plus one, and amount times the weekend flag."""
    a = X.amount_or_zero(amount)
    hour = X.hour_of_day(time)
    weekend = X.is_weekend(X.day_of_week(time))
    return df.withColumns({
        "amt_per_hour": a / (hour + 1),
        "amt_weekend_ratio": a * weekend,
    })


def amount_moments(df: DataFrame, amount: str = C.AMOUNT) -> tuple[float | None, float | None]:
    """Table mean and population deviation of the zero-filled amount (one small aggregate)."""
    row = df.select(X.amount_or_zero(amount).alias("a")).agg(
        F.avg("a").alias("m"), F.stddev_pop("a").alias("s")).first()
    return row["m"], row["s"]


def amount_zscore(df: DataFrame, amount: str = C.AMOUNT, threshold: float = 3.0,
                  moments: tuple[float | None, float | None] | None = None) -> DataFrame:
    """|a - m| / sigma against the whole table (population deviation), and an extreme flag."""
    m, s = moments if moments is not None else amount_moments(df, amount)
    a = X.amount_or_zero(amount)
    if m is None or s is None or s == 0:
        z = F.lit(None).cast("double")
    else:
        z = F.abs(a - F.lit(m)) / F.lit(s)
    return df.withColumns({"amt_zscore": z, "is_amt_extreme": X.flag(z > threshold)})


def behavior_consistency(df: DataFrame, card: str = C.CARD, amount: str = C.AMOUNT,
                         time: str = C.TIME, epsilon: float = 1e-6) -> DataFrame:
    """Per-card sample deviation of hour, weekend flag and amount, and 1 / (deviation + epsilon)."""
    parts = {
        "TransactionDT_hour": X.hour_of_day(time),
        "is_weekend": X.is_weekend(X.day_of_week(time)),
        "TransactionAmt": X.amount_or_zero(amount),
    }
    rows = df.where(F.col(card).isNotNull()).select(card, *[v.alias(f"_{k}") for k, v in parts.items()])
    aggs = []
    for k in parts:
        s = F.stddev_samp(f"_{k}")
        aggs += [s.alias(f"{k}_user_std"), (F.lit(1.0) / (s + F.lit(epsilon))).alias(f"{k}_consistency")]
    table = rows.groupBy(card).agg(*aggs)
    return X.spread_join(df, table, card)


def configured_features(df: DataFrame, card: str = C.CARD, amount: str = C.AMOUNT,
                        percentiles: Sequence[float] = (0.25, 0.75, 0.95)) -> DataFrame:
    """Configured extras: card amount percentiles, a 95 ending, card family times amount and crosses."""
    names = [f"card_amt_p{int(round(p * 100))}" for p in percentiles]
    table = card_amount_table(df, card, amount, percentiles, names, moments=False)
    joined = X.spread_join(df, table, card)
    a = X.amount_or_zero(amount)
    family = F.floor(F.col(card) / 1000)
    return joined.withColumns({
        "ends_with_95": X.flag(X.plain_float_text(a).endswith("95")),
        "card_family_amt_interaction": family * a,
        "ProductCD_card4_combo": X.cross(df, "ProductCD", "card4"),
        "P_emaildomain_R_emaildomain_combo": X.cross(df, "P_emaildomain", "R_emaildomain"),
        "addr1_addr2_combo": X.cross(df, "addr1", "addr2"),
    })
