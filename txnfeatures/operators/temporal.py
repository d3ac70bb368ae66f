"""Time features: clock parts, time flags, cyclic encodings, calendar fields,
per-card velocity and gaps between a card's transactions.

Per-card work never sorts a card's raw rows in one task. Rows are first
counted per distinct ``(card, second)``. The time span of a card is then cut
into buckets one window long, so a hot card is spread over many window
partitions. Each bucket also carries a copy of the previous bucket's counts,
so that a window reaching back past the bucket start still finds its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions import columns as X


def clock_parts(df: DataFrame, time: str = C.TIME) -> DataFrame:
    """Fractional hour of day, day of week, week number, days since start and hour of week."""
    t = F.col(time).cast("double")
    hour = X.hour_of_day(time)
    day = X.day_of_week(time)
    return df.withColumns({
        "TransactionDT_hour": hour,
        "TransactionDT_day": day,
        "TransactionDT_week": F.coalesce(t / F.lit(604800.0), F.lit(0.0)),
        "days_since_start": t / F.lit(86400.0),
        "hour_of_week": day * 24 + hour,
    })


def time_flags(df: DataFrame, time: str = C.TIME, floor_clock: bool = False) -> DataFrame:
    """Weekend, night, business-hour and peak-hour flags from the (unfloored) hour and day."""
    hour = X.hour_of_day(time, floor_clock)
    day = X.day_of_week(time, floor_clock)
    return df.withColumns({
        "is_weekend": X.is_weekend(day),
        "is_night": X.is_night(hour),
        "is_business_hours": X.is_business_hours(hour),
        "is_peak_hours": X.is_peak_hours(hour),
    })


def cyclical_encoding(df: DataFrame, time: str = C.TIME) -> DataFrame:
    """Sine and cosine of the hour of day (period 24) and day of week (period 7)."""
    hour = X.hour_of_day(time)
    day = X.day_of_week(time)
    two_pi = 2.0 * 3.141592653589793
    return df.withColumns({
        "hour_sin": F.sin(two_pi * hour / 24.0),
        "hour_cos": F.cos(two_pi * hour / 24.0),
        "day_sin": F.sin(two_pi * day / 7.0),
        "day_cos": F.cos(two_pi * day / 7.0),
    })


def calendar_features(df: DataFrame, time: str = C.TIME, origin: str = "2017-12-01 00:00:00") -> DataFrame:
    """Weekday, cyclic hour / weekday / month, weekend flag and six-hour part of the event instant.

    The instant is ``origin`` plus the event seconds, with no time zone.
    """
    instant = F.timestamp_add("SECOND", F.col(time), F.lit(origin).cast("timestamp_ntz"))
    h = F.hour(instant)
    w = F.weekday(instant)
    m = F.month(instant)
    two_pi = 2.0 * 3.141592653589793
    known = F.col(time).isNotNull()
    return df.withColumns({
        "TransactionDT_dayofweek": w.cast("int"),
        "TransactionDT_hour_sin": F.sin(two_pi * h / 24.0),
        "TransactionDT_hour_cos": F.cos(two_pi * h / 24.0),
        "TransactionDT_dow_sin": F.sin(two_pi * w / 7.0),
        "TransactionDT_dow_cos": F.cos(two_pi * w / 7.0),
        "TransactionDT_month_sin": F.sin(two_pi * m / 12.0),
        "TransactionDT_is_weekend": F.when(known, X.flag(w.isin(5, 6))),
        "TransactionDT_time_of_day": F.floor(h / 6).cast("int"),
    })


def _second_counts(df: DataFrame, card: str, time: str) -> DataFrame:
    """Rows per distinct (card, second); rows missing either are left out."""
    return (
        df.where(F.col(card).isNotNull() & F.col(time).isNotNull())
        .groupBy(card, time).agg(F.count(F.lit(1)).alias("_n"))
    )


def velocity_table(df: DataFrame, windows: Sequence[int] = (3600, 86400, 604800),
                   names: Sequence[str] = ("velocity_1h", "velocity_24h", "velocity_168h"),
                   card: str = C.CARD, time: str = C.TIME) -> DataFrame:
    """Per distinct (card, second): rows of the card in (t - w, t] for each window w.

    Each count is the difference of two running sums, the rows up to t minus
    the rows up to t - w, so it is linear in rows rather than rows times
    window. Buckets one longest window wide split a hot card; every bucket
    also holds a copy of the bucket before it.
    """
    span = int(max(windows))
    counts = _second_counts(df, card, time)
    bucket = F.floor(F.col(time) / F.lit(span))
    own = counts.withColumn("_b", bucket).withColumn("_own", F.lit(True))
    previous = counts.withColumn("_b", bucket + 1).withColumn("_own", F.lit(False))
    both = own.unionByName(previous)
    ordered = Window.partitionBy(card, "_b").orderBy(time)
    upto = F.sum("_n").over(ordered.rangeBetween(Window.unboundedPreceding, 0))
    cols = {}
    for w, name in zip(windows, names):
        before = F.sum("_n").over(ordered.rangeBetween(Window.unboundedPreceding, -int(w)))
        cols[name] = (upto - F.coalesce(before, F.lit(0))).cast("long")
    return both.withColumns(cols).where("_own").select(card, time, *names)


def card_velocity(df: DataFrame, windows: Sequence[int] = (3600, 86400, 604800),
                  names: Sequence[str] = ("velocity_1h", "velocity_24h", "velocity_168h"),
                  card: str = C.CARD, time: str = C.TIME) -> DataFrame:
    """Attach the card's row counts over each past window; 1 for rows without card or time."""
    table = velocity_table(df, windows, names, card, time)
    joined = X.keyed_join(df, table, [card, time], {n: F.lit(1).cast("long") for n in names})
    return joined


def _neighbour_times(df: DataFrame, card: str, time: str, bucket_seconds: int) -> DataFrame:
    """Per distinct (card, second): the card's previous and next distinct seconds.

    Lag and lead run per (card, day bucket); a bucket's first and last rows take
    their neighbour from a small table of bucket extremes.
    """
    times = df.where(F.col(card).isNotNull() & F.col(time).isNotNull()).select(card, time).distinct()
    times = times.withColumn("_b", F.floor(F.col(time) / F.lit(bucket_seconds)))
    local = Window.partitionBy(card, "_b").orderBy(time)
    times = times.withColumns({
        "_prev": F.lag(time).over(local),
        "_next": F.lead(time).over(local),
    })
    extremes = times.groupBy(card, "_b").agg(F.min(time).alias("_lo"), F.max(time).alias("_hi"))
    across = Window.partitionBy(card).orderBy("_b")
    extremes = extremes.select(
        card, "_b",
        F.lag("_hi").over(across).alias("_prev_bucket_hi"),
        F.lead("_lo").over(across).alias("_next_bucket_lo"),
    )
    return (
        times.join(extremes, [card, "_b"])
        .select(
            card, time,
            F.coalesce("_prev", "_prev_bucket_hi").alias("_prev_time"),
            F.coalesce("_next", "_next_bucket_lo").alias("_next_time"),
        )
    )


def time_gaps(df: DataFrame, card: str = C.CARD, time: str = C.TIME, row_id: str = C.ID,
              bucket_seconds: int = 86400) -> DataFrame:
    """Seconds since the card's previous transaction and until its next; 0 at the ends.

    The order is time, then id. Rows at the same second are 0 seconds apart, so
    only the first row of a second (by id) has a gap to the past and only the
    last one a gap to the future. The position within a second comes from a
    window keyed by (card, second), which hashes a hot card over many tasks.
    """
    neighbours = _neighbour_times(df, card, time, bucket_seconds)
    same_second = Window.partitionBy(card, time, "_salt")

    def gaps(joined: DataFrame) -> DataFrame:
        position = F.row_number().over(same_second.orderBy(F.col(row_id).asc()))
        first = position == 1
        last = position == F.count(F.lit(1)).over(same_second)
        since = F.when(first & F.col("_prev_time").isNotNull(), F.col(time) - F.col("_prev_time"))
        until = F.when(last & F.col("_next_time").isNotNull(), F.col("_next_time") - F.col(time))
        return joined.withColumns({
            "time_since_last_txn": F.coalesce(since, F.lit(0)).cast("long"),
            "time_to_next_txn": F.coalesce(until, F.lit(0)).cast("long"),
        }).drop("_prev_time", "_next_time")

    zero = F.lit(0).cast("long")
    return X.keyed_join(df, neighbours, [card, time],
                        {"time_since_last_txn": zero, "time_to_next_txn": zero},
                        on_keyed=gaps).drop("_prev_time", "_next_time")
