"""The state of a card just before each of its payments: how many, the latest, and their usual amount.

Payments of one second count as simultaneous, so the state holds for a whole
``(card, second)``. Rows are first combined per second. Running sums then go over
one-week buckets, and a small table of bucket totals carries them from week to week.
A card with a third of all payments is so summed in many tasks.

Sums of squares lose digits when amounts lie far from zero. All sums are therefore of
distances from the card's first amount, which no later payment changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions import columns as X
from ..functions.ranks import prefix_sums
from ..session import stored
from .temporal import velocity_table

BUCKET_SECONDS = 604800
NEGLIGIBLE = 0.0001


def prior_payments(history: DataFrame, card: str = C.CARD, time: str = C.TIME, amount: str = C.AMOUNT) -> DataFrame:
    """Per distinct (card, second): ``prior_rows``, ``prior_time``, ``prior_amt_mean`` and ``prior_amt_std`` of all earlier seconds.

    Rows without a card or time are left out; a missing amount counts as 0. Without
    earlier rows the last three are null; with one, the sample deviation is.
    """
    a = X.amount_or_zero(amount)
    seconds = (
        history.where(F.col(card).isNotNull() & F.col(time).isNotNull()).groupBy(card, time)
        .agg(F.count(F.lit(1)).alias("_n"), F.avg(a).alias("_mean"), (F.var_pop(a) * F.count(F.lit(1))).alias("_spread"))
        .withColumn("_bucket", F.floor(F.col(time) / F.lit(BUCKET_SECONDS))))
    weeks = seconds.groupBy(card, "_bucket").agg(
        F.sum("_n").alias("_week_n"), F.max(time).alias("_week_last"), F.min_by("_mean", time).alias("_week_first"),
        (F.sum(F.col("_n") * F.col("_mean")) / F.sum("_n")).alias("_week_mean"))
    order = Window.partitionBy(card).orderBy("_bucket")
    weeks = weeks.select(card, "_bucket", F.first("_week_first").over(order).alias("_origin"),
                         F.max("_week_last").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("_week_before"))
    distance = F.col("_mean") - F.col("_origin")
    placed = seconds.join(weeks, [card, "_bucket"]).withColumns({
        "_sum": F.col("_n") * distance, "_squares": F.col("_spread") + F.col("_n") * distance * distance})
    totals = placed.groupBy(card, "_bucket").agg(*[F.sum(c).alias(f"{c}_week") for c in ("_n", "_sum", "_squares")])
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(card, "_bucket", *[F.coalesce(F.sum(f"{c}_week").over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("_n", "_sum", "_squares")])
    inside = Window.partitionBy(card, "_bucket").orderBy(time).rowsBetween(Window.unboundedPreceding, -1)
    running = placed.join(totals, [card, "_bucket"]).select(
        card, time, "_origin", F.coalesce(F.max(time).over(inside), "_week_before").alias("prior_time"),
        *[(F.col(f"{c}_before") + F.coalesce(F.sum(c).over(inside), F.lit(0))).alias(c) for c in ("_n", "_sum", "_squares")])
    n = F.col("_n")
    deviation = F.sqrt(F.greatest(F.col("_squares") - F.col("_sum") * F.col("_sum") / F.greatest(n, F.lit(1)), F.lit(0.0)) / F.greatest(n - 1, F.lit(1)))
    return running.select(
        card, time, n.cast("long").alias("prior_rows"), "prior_time",
        F.when(n > 0, F.col("_origin") + F.col("_sum") / F.greatest(n, F.lit(1))).alias("prior_amt_mean"),
        F.when(n > 1, negligible_as_zero(deviation)).alias("prior_amt_std"))


def negligible_as_zero(value: Column) -> Column:
    """0 for values that rounding alone may cause."""
    return F.when(F.abs(value) < NEGLIGIBLE, F.lit(0.0)).otherwise(value)


def card_history(payments: DataFrame, history: DataFrame, windows: Sequence[int] = (3600, 86400, 604800),
                 names: Sequence[str] = ("velocity_1h", "velocity_24h", "velocity_168h"),
                 card: str = C.CARD, time: str = C.TIME, amount: str = C.AMOUNT) -> DataFrame:
    """Attach to every payment its card's velocity and the state of the card before it.

    ``history`` must hold the payments themselves too. Velocities count its rows in
    ``(t - w, t]``, the payment included. ``prior_rows``, ``seconds_since_last``,
    ``prior_amt_mean``, ``prior_amt_std`` and ``amt_deviation_from_mean`` cover rows
    strictly before ``t``, so no later payment changes them. A payment without a card
    or time has velocities of 1 and no history.
    """
    history = history.select(card, time, amount)
    cards = payments.select(card).where(F.col(card).isNotNull()).distinct()
    history = history.join(cards, card, "left_semi")
    state = velocity_table(history, windows, names, card, time).join(prior_payments(history, card, time, amount), [card, time])
    joined = X.keyed_join(payments, state, [card, time], {**{n: F.lit(1).cast("long") for n in names}, "prior_rows": F.lit(0).cast("long")})
    distance = negligible_as_zero(F.abs(X.amount_or_zero(amount) - F.col("prior_amt_mean")))
    return joined.withColumns({
        "seconds_since_last": F.col(time) - F.col("prior_time"),
        "amt_deviation_from_mean": distance / (F.col("prior_amt_std") + 0.000001),
    }).drop("prior_time")


def past_fraud_rates(df: DataFrame, columns: Sequence[str], alpha: float = 10.0, time: str = C.TIME, label: str = C.LABEL) -> DataFrame:
    """Add ``{c}_past_fraud_rate``: the smoothed fraud rate of the row's value among rows of earlier seconds.

    The rate is ``(s + alpha * p) / (n + alpha)`` for ``n`` earlier rows with the value, of
    which ``s`` are frauds, and ``p`` for a missing value; ``p`` is the fraud rate of all
    earlier rows. Rows without a time, or before all others, get null. A row's own label
    and later rows change nothing.
    """
    everything = F.lit("").alias("_all")
    values = df.where(F.col(time).isNotNull()).select(F.col(time).alias("_time"), F.col(label).cast("long").alias("_label"), everything,
                                                      *[F.col(c).cast("string").alias(c) for c in columns])
    counts = (
        values.unpivot(["_time", "_label"], ["_all", *columns], "_column", "_value").where("_value is not null")
        .groupBy("_column", "_value", "_time").agg(F.count(F.lit(1)).alias("_n"), F.sum("_label").alias("_s")))
    counts = stored(counts, "values-by-second")
    upto = prefix_sums(counts.withColumnsRenamed({"_n": "_n_upto", "_s": "_s_upto"}), ["_column", "_value"], "_time", ["_n_upto", "_s_upto"])
    past = stored(counts.join(upto, ["_column", "_value", "_time"]).select(
        "_column", "_value", F.col("_time").alias(time), (F.col("_n_upto") - F.col("_n")).alias("_n"), (F.col("_s_upto") - F.col("_s")).alias("_s")), "past-counts")
    overall = past.where("_column = '_all' and _n > 0").select(time, (F.col("_s") / F.col("_n")).alias("_p"))
    out = X.keyed_join(df, overall, [time])
    for c in columns:
        own = past.where(F.col("_column") == c).select(F.col("_value").alias("_key"), time, "_n", "_s")
        joined = X.keyed_join(out.withColumn("_key", F.col(c).cast("string")), own, ["_key", time])
        rate = (F.coalesce("_s", F.lit(0)) + alpha * F.col("_p")) / (F.coalesce("_n", F.lit(0)) + alpha)
        out = joined.withColumn(f"{c}_past_fraud_rate", rate).drop("_key", "_n", "_s")
    return out.drop("_p")
