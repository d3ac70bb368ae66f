"""Repeatable samples drawn by seeded row hashes.

A row's draw is ``xxhash64(seed, row values)`` mapped to [0, 1), so the same
seed and input select the same rows under any partitioning or order. An
exact sample of ``k`` rows keeps the ``k`` smallest draws. The cut-off is
found without a global sort:

1. Count rows per bucket of draws, and keep every bucket wholly below the
   cut-off.
2. Narrow the bucket holding the cut-off the same way, until it is small.
3. Take the last few rows of that bucket in hash order.

Identical copies draw the same value and are interchangeable, so the sample
is the same multiset of rows whichever copy a tie keeps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DRAW = "_draw"
BUCKETS = 4096
SMALL = 100_000


def draw(df: DataFrame, seed: int) -> Column:
    """A 53-bit integer draw per row from the seed and every column value."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    return F.shiftrightunsigned(h, 11)


def seeded_take(df: DataFrame, k: int, seed: int = 42, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Exactly min(k, rows) rows: those with the smallest seeded draws.

    Draws are integers, so bucket edges and range filters agree exactly.
    """
    keyed = df.withColumn(DRAW, draw(df, seed))
    lo, hi, need = 0, 1 << 53, int(k)
    pieces = []
    while need > 0:
        window = keyed.where((F.col(DRAW) >= lo) & (F.col(DRAW) < hi))
        width = max(1, -(-(hi - lo) // BUCKETS))
        counts = window.groupBy(F.expr(f"({DRAW} - {lo}) div {width}").alias("b")).count().collect()
        counts = sorted((int(r["b"]), int(r["count"])) for r in counts)
        total = sum(c for _, c in counts)
        if total <= need:  # all rows are wanted, so none has to be sorted
            pieces.append(window)
            break
        if total <= SMALL or width == 1:
            pieces.append(window.orderBy(DRAW, *tiebreak).limit(need))
            break
        below = 0
        for b, c in counts:
            if below + c >= need:
                cut = lo + b * width
                if below:
                    pieces.append(keyed.where((F.col(DRAW) >= lo) & (F.col(DRAW) < cut)))
                need -= below
                lo, hi = cut, min(hi, cut + width)
                break
            below += c
    if not pieces:
        return df.limit(0)
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out.drop(DRAW)


def seeded_sample(df: DataFrame, n: int = 10_000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, fixed by the seed."""
    ties = [c for c in ("TransactionID", "TransactionDT") if c in df.columns]
    return seeded_take(df, n, seed, ties)


def balanced_sample(df: DataFrame, label: str = "isFraud", seed: int = 42) -> DataFrame:
    """Every positive row plus as many negatives as there are positives (or all negatives)."""
    counts = {r[label]: int(r["count"]) for r in df.groupBy(label).count().collect()}
    positives, negatives = counts.get(1, 0), counts.get(0, 0)
    ties = [c for c in ("TransactionID", "TransactionDT") if c in df.columns]
    neg = seeded_take(df.where(F.col(label) == 0), min(positives, negatives), seed, ties)
    return df.where(F.col(label) == 1).unionByName(neg)
