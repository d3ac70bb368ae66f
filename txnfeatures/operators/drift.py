"""How far each column's distribution has shifted between two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..functions import columns as X
from ..functions.ranks import prefix_sums
from ..session import stored
from .amount import card_amount_table
from .history import negligible_as_zero


def _value_counts(before: DataFrame, after: DataFrame, columns: list[str], numeric: bool) -> DataFrame:
    """(column_name, value, n_before, n_after) for every distinct value of either table."""
    sides = []
    for df, own, other in ((before, "n_before", "n_after"), (after, "n_after", "n_before")):
        types = {f.name: f.dataType for f in df.schema.fields}
        values = df.select(*[(X.present_value(c, types[c]) if numeric else F.col(c).cast("string")).alias(c) for c in columns])
        counts = values.unpivot([], columns, "column_name", "value").where("value is not null").groupBy("column_name", "value").count()
        sides.append(counts.select("column_name", "value", F.col("count").alias(own), F.lit(0).cast("long").alias(other)))
    return stored(sides[0].unionByName(sides[1]).groupBy("column_name", "value").agg(
        F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after")), "value-counts")


def column_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """(column_name, drift, unseen_share) for every column of both tables.

    For numbers, drift is the largest difference between the two shares of values up
    to any number. For other types it is half the sum of the differences of every
    value's share. ``unseen_share`` is the share of later values that no earlier row
    has. Null and NaN are left out; a column without values in either table gets nulls.
    A column that is numeric in one table only is compared as text.
    """
    numeric = set(X.numeric_columns(before)) & set(X.numeric_columns(after))
    shared = [c for c in before.columns if c in after.columns]
    drifts = []
    for columns, is_number in (([c for c in shared if c in numeric], True), ([c for c in shared if c not in numeric], False)):
        if not columns:
            continue
        counts = _value_counts(before, after, columns, is_number)
        totals = counts.groupBy("column_name").agg(
            F.sum("n_before").alias("all_before"), F.sum("n_after").alias("all_after"),
            F.sum(F.when(F.col("n_before") == 0, F.col("n_after")).otherwise(0)).alias("unseen"))
        compared = prefix_sums(counts, ["column_name"], "value", ["n_before", "n_after"]) if is_number else counts
        distance = F.abs(F.col("n_before") / F.col("all_before") - F.col("n_after") / F.col("all_after"))
        both = totals.where("all_before > 0 and all_after > 0")
        drift = compared.join(F.broadcast(both), "column_name").groupBy("column_name").agg(  # one row per column
            (F.max(distance) if is_number else F.sum(distance) / 2).alias("drift"), F.first(F.col("unseen") / F.col("all_after")).alias("unseen_share"))
        drifts.append(drift)
    names = before.sparkSession.createDataFrame([(c,) for c in shared], "column_name string")
    if not drifts:
        return names.select("column_name", F.lit(None).cast("double").alias("drift"), F.lit(None).cast("double").alias("unseen_share"))
    found = drifts[0] if len(drifts) == 1 else drifts[0].unionByName(drifts[1])
    at_most_one = F.when(F.col("drift") > 1, F.lit(1.0)).otherwise(F.col("drift"))  # sums of shares may round up
    return names.join(found, "column_name", "left").select("column_name", at_most_one.alias("drift"), "unseen_share")


CARD_QUANTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q95": 0.95}


def card_amount_drift(before: DataFrame, after: DataFrame, card: str = C.CARD, amount: str = C.AMOUNT, limit: float = 2.0) -> DataFrame:
    """Per card of either table, how its amounts changed, and whether it moved.

    ``shift`` is the change of the mean in standard deviations of the earlier amounts, and
    ``moved`` is 1 where it exceeds ``limit``. A card without rows in one table has no
    changes; one with a single earlier row has no shift. Missing amounts count as 0.
    """
    sides = []
    for df, side in ((before, "train"), (after, "test")):
        known = df.where(F.col(card).isNotNull()).select(card, amount)
        stats = card_amount_table(known, card, amount, list(CARD_QUANTILES.values()), list(CARD_QUANTILES))
        sides.append(stats.select(card, F.col("card_amt_count").alias(f"{side}_rows"), F.col("card_amt_mean").alias(f"{side}_mean"),
                                  F.col("card_amt_std").alias(f"{side}_std"), *[F.col(q).alias(f"{side}_{q}") for q in CARD_QUANTILES]))
    change = {q: negligible_as_zero(F.col(f"test_{q}") - F.col(f"train_{q}")) for q in ("mean", *CARD_QUANTILES)}
    shift = F.abs(change["mean"]) / (negligible_as_zero(F.col("train_std")) + 0.000001)
    return sides[0].join(sides[1], card, "full").select(
        card, *[F.coalesce(f"{s}_rows", F.lit(0)).cast("long").alias(f"{s}_rows") for s in ("train", "test")], "train_mean", "test_mean",
        *[c.alias(f"{q}_change") for q, c in change.items()], shift.alias("shift"), X.flag(shift > limit).alias("moved"))
