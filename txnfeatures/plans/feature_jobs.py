"""Per-row feature jobs over the stored payment tables.

Each job takes ``(spark, folder)``, where the folder holds the tables as
``<name>.parquet``. It returns ``TransactionID`` plus the job's feature
columns, one row per input row. The ``*_SQL`` constants state the same
results in DuckDB SQL over views named after the tables. They exist to test
the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import config as C
from ..operators import amount as A
from ..operators import device as D
from ..operators import interactions as I
from ..operators import temporal as T
from ..operators.joins import identity_join
from ..sources import tables as S


def train(spark: SparkSession, folder: str) -> DataFrame:
    return S.read_table(spark, folder, S.TRAIN_TRANSACTION)


def train_joined(spark: SparkSession, folder: str) -> DataFrame:
    return identity_join(train(spark, folder), S.read_table(spark, folder, S.TRAIN_IDENTITY))


# Reusable SQL pieces: the zero-filled amount, and the unfloored hour and day.
_AMT0 = "coalesce(CASE WHEN isnan(TransactionAmt) THEN NULL ELSE TransactionAmt END, 0.0)"
_HOUR = "coalesce(((TransactionDT / 3600.0) % 24 + 24) % 24, 0.0)"
_DAY = "coalesce(((TransactionDT / 86400.0) % 7 + 7) % 7, 0.0)"


def clock_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Fractional hour, day of week, week, days since start and hour of week."""
    return T.clock_parts(train(spark, folder)).select(
        C.ID, "TransactionDT_hour", "TransactionDT_day", "TransactionDT_week", "days_since_start", "hour_of_week")


CLOCK_PARTS_SQL = f"""
SELECT TransactionID, {_HOUR} AS TransactionDT_hour, {_DAY} AS TransactionDT_day,
       coalesce(TransactionDT / 604800.0, 0.0) AS TransactionDT_week,
       TransactionDT / 86400.0 AS days_since_start,
       {_DAY} * 24 + {_HOUR} AS hour_of_week
FROM train_transaction
"""


def time_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Weekend, night, business-hour and peak-hour flags."""
    return T.time_flags(train(spark, folder)).select(
        C.ID, "is_weekend", "is_night", "is_business_hours", "is_peak_hours")


TIME_FLAGS_SQL = f"""
SELECT TransactionID,
  CAST({_DAY} IN (5.0, 6.0) AS INT) AS is_weekend,
  CAST({_HOUR} >= 22 OR {_HOUR} <= 6 AS INT) AS is_night,
  CAST({_HOUR} BETWEEN 9 AND 17 AS INT) AS is_business_hours,
  CAST({_HOUR} IN (12.0, 13.0, 18.0, 19.0, 20.0) AS INT) AS is_peak_hours
FROM train_transaction
"""


def cyclical_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Sine and cosine of hour of day and day of week."""
    return T.cyclical_encoding(train(spark, folder)).select(C.ID, "hour_sin", "hour_cos", "day_sin", "day_cos")


CYCLICAL_ENCODING_SQL = f"""
SELECT TransactionID, sin(2 * pi() * {_HOUR} / 24) AS hour_sin, cos(2 * pi() * {_HOUR} / 24) AS hour_cos,
       sin(2 * pi() * {_DAY} / 7) AS day_sin, cos(2 * pi() * {_DAY} / 7) AS day_cos
FROM train_transaction
"""


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar fields of origin + event seconds."""
    return T.calendar_features(train(spark, folder)).select(
        C.ID, "TransactionDT_dayofweek", "TransactionDT_hour_sin", "TransactionDT_hour_cos",
        "TransactionDT_dow_sin", "TransactionDT_dow_cos", "TransactionDT_month_sin",
        "TransactionDT_is_weekend", "TransactionDT_time_of_day")


CALENDAR_FEATURES_SQL = """
WITH x AS (
  SELECT TransactionID, TIMESTAMP '2017-12-01 00:00:00' + to_seconds(TransactionDT) AS ts FROM train_transaction)
SELECT TransactionID, CAST((isodow(ts) - 1) AS INT) AS TransactionDT_dayofweek,
  sin(2 * pi() * hour(ts) / 24) AS TransactionDT_hour_sin, cos(2 * pi() * hour(ts) / 24) AS TransactionDT_hour_cos,
  sin(2 * pi() * (isodow(ts) - 1) / 7) AS TransactionDT_dow_sin, cos(2 * pi() * (isodow(ts) - 1) / 7) AS TransactionDT_dow_cos,
  sin(2 * pi() * month(ts) / 12) AS TransactionDT_month_sin,
  CAST(isodow(ts) >= 6 AS INT) AS TransactionDT_is_weekend,
  CAST(floor(hour(ts) / 6) AS INT) AS TransactionDT_time_of_day
FROM x
"""


def card_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the card in the past hour, day and week, up to and including this second."""
    return T.card_velocity(train(spark, folder)).select(C.ID, "velocity_1h", "velocity_24h", "velocity_168h")


CARD_VELOCITY_SQL = """
WITH t AS (SELECT row_number() OVER () AS rid, TransactionID, card1, TransactionDT FROM train_transaction)
SELECT a.TransactionID,
  CAST(count(*) FILTER (WHERE b.TransactionDT > a.TransactionDT - 3600) AS BIGINT) AS velocity_1h,
  CAST(count(*) FILTER (WHERE b.TransactionDT > a.TransactionDT - 86400) AS BIGINT) AS velocity_24h,
  CAST(count(*) AS BIGINT) AS velocity_168h
FROM t a JOIN t b
  ON a.card1 = b.card1 AND b.TransactionDT <= a.TransactionDT AND b.TransactionDT > a.TransactionDT - 604800
GROUP BY a.rid, a.TransactionID
UNION ALL
SELECT TransactionID, 1, 1, 1 FROM t WHERE card1 IS NULL OR TransactionDT IS NULL
"""


def time_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds since the card's previous transaction and until its next."""
    return T.time_gaps(train(spark, folder)).select(C.ID, "time_since_last_txn", "time_to_next_txn")


TIME_GAPS_SQL = """
WITH k AS (SELECT TransactionID, card1, TransactionDT FROM train_transaction
           WHERE card1 IS NOT NULL AND TransactionDT IS NOT NULL)
SELECT TransactionID,
  CAST(coalesce(TransactionDT - lag(TransactionDT) OVER w, 0) AS BIGINT) AS time_since_last_txn,
  CAST(coalesce(lead(TransactionDT) OVER w - TransactionDT, 0) AS BIGINT) AS time_to_next_txn
FROM k WINDOW w AS (PARTITION BY card1 ORDER BY TransactionDT, TransactionID)
UNION ALL
SELECT TransactionID, 0, 0 FROM train_transaction WHERE card1 IS NULL OR TransactionDT IS NULL
"""


def amount_transforms(spark: SparkSession, folder: str) -> DataFrame:
    """Log, square root, fractional part and roundness of the amount."""
    return A.amount_transforms(train(spark, folder)).select(
        C.ID, "TransactionAmt_log", "TransactionAmt_sqrt", "TransactionAmt_decimal", "is_round_amount")


AMOUNT_TRANSFORMS_SQL = f"""
WITH x AS (SELECT TransactionID, {_AMT0} AS a FROM train_transaction)
SELECT TransactionID, CASE WHEN a > -1 THEN ln(1 + a) END AS TransactionAmt_log,
  CASE WHEN a >= 0 THEN sqrt(a) END AS TransactionAmt_sqrt,
  a - trunc(a) AS TransactionAmt_decimal, CAST(a - trunc(a) = 0 AS INT) AS is_round_amount
FROM x
"""


def amount_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Digit count and even / hundreds / ninety-nine endings of the printed amount."""
    return A.amount_patterns(train(spark, folder)).select(
        C.ID, "amount_digits", "is_even_amount", "ends_with_00", "ends_with_99")


AMOUNT_PATTERNS_SQL = f"""
WITH x AS (SELECT TransactionID, {_AMT0} AS a FROM train_transaction),
y AS (SELECT TransactionID, a, CASE WHEN a = trunc(a) AND abs(a) < 1e15 THEN CAST(CAST(a AS HUGEINT) AS VARCHAR) || '.0'
                                    ELSE CAST(a AS VARCHAR) END AS s FROM x)
SELECT TransactionID, CAST(length(s) AS INT) AS amount_digits, CAST(a % 2 = 0 AS INT) AS is_even_amount,
  CAST(a % 100 = 0 AS INT) AS ends_with_00, CAST(suffix(s, '99') AS INT) AS ends_with_99
FROM y
"""


def card_amount_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The card's amount mean, deviation, extremes, count, median and quartiles on each row."""
    return A.card_amount_stats(train(spark, folder)).select(
        C.ID, C.CARD, "card_amt_mean", "card_amt_std", "card_amt_min", "card_amt_max", "card_amt_count",
        "card_amt_median", "card_amt_q25", "card_amt_q75")


CARD_AMOUNT_STATS_SQL = f"""
WITH r AS (SELECT TransactionID, card1, {_AMT0} AS a FROM train_transaction),
s AS (SELECT card1, avg(a) AS m, stddev_samp(a) AS sd, min(a) AS mn, max(a) AS mx, count(*) AS n,
             quantile_cont(a, 0.5) AS med, quantile_cont(a, 0.25) AS q25, quantile_cont(a, 0.75) AS q75
      FROM r WHERE card1 IS NOT NULL GROUP BY card1)
SELECT r.TransactionID, r.card1, s.m AS card_amt_mean, s.sd AS card_amt_std, s.mn AS card_amt_min,
  s.mx AS card_amt_max, CAST(s.n AS BIGINT) AS card_amt_count, s.med AS card_amt_median,
  s.q25 AS card_amt_q25, s.q75 AS card_amt_q75
FROM r LEFT JOIN s ON r.card1 = s.card1
"""


def amount_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Distance from the card's mean in card deviations, and an outlier flag."""
    return A.amount_deviation(train(spark, folder)).select(C.ID, "amt_deviation_from_mean", "is_amt_outlier")


AMOUNT_DEVIATION_SQL = f"""
WITH r AS (SELECT TransactionID, card1, {_AMT0} AS a FROM train_transaction),
s AS (SELECT card1, avg(a) AS m, stddev_samp(a) AS sd FROM r WHERE card1 IS NOT NULL GROUP BY card1),
d AS (SELECT r.TransactionID, abs(r.a - s.m) / (s.sd + 0.000001) AS dev FROM r LEFT JOIN s ON r.card1 = s.card1)
SELECT TransactionID, dev AS amt_deviation_from_mean, CAST(coalesce(dev > 2, false) AS INT) AS is_amt_outlier FROM d
"""


def amount_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Average-rank fraction of the amount within its card."""
    return A.amount_rank(train(spark, folder)).select(C.ID, "amt_rank_within_card")


AMOUNT_RANK_SQL = f"""
WITH r AS (SELECT TransactionID, card1, {_AMT0} AS a FROM train_transaction)
SELECT TransactionID,
  CASE WHEN card1 IS NOT NULL THEN
    (rank() OVER w + count(*) OVER (w RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) / 2.0
      / count(*) OVER (PARTITION BY card1) END AS amt_rank_within_card
FROM r WINDOW w AS (PARTITION BY card1 ORDER BY a)
"""


def amount_time_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Amount per hour of day and amount times the weekend flag."""
    return A.amount_time_ratios(train(spark, folder)).select(C.ID, "amt_per_hour", "amt_weekend_ratio")


AMOUNT_TIME_RATIOS_SQL = f"""
SELECT TransactionID, {_AMT0} / ({_HOUR} + 1) AS amt_per_hour,
  {_AMT0} * CAST({_DAY} IN (5.0, 6.0) AS INT) AS amt_weekend_ratio
FROM train_transaction
"""


def amount_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Absolute z-score against the whole table, and an extreme flag above 3."""
    return A.amount_zscore(train(spark, folder)).select(C.ID, "amt_zscore", "is_amt_extreme")


AMOUNT_ZSCORE_SQL = f"""
WITH r AS (SELECT TransactionID, {_AMT0} AS a FROM train_transaction),
s AS (SELECT avg(a) AS m, stddev_pop(a) AS sd FROM r),
z AS (SELECT TransactionID, CASE WHEN sd > 0 THEN abs(a - m) / sd END AS z FROM r, s)
SELECT TransactionID, z AS amt_zscore, CAST(coalesce(z > 3, false) AS INT) AS is_amt_extreme FROM z
"""


def behavior_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Per-card spread of hour, weekend flag and amount, and its inverse."""
    return A.behavior_consistency(train(spark, folder)).select(
        C.ID, "TransactionDT_hour_user_std", "TransactionDT_hour_consistency", "is_weekend_user_std",
        "is_weekend_consistency", "TransactionAmt_user_std", "TransactionAmt_consistency")


BEHAVIOR_CONSISTENCY_SQL = f"""
WITH r AS (SELECT TransactionID, card1, {_HOUR} AS h, CAST({_DAY} IN (5.0, 6.0) AS INT) AS w, {_AMT0} AS a
           FROM train_transaction),
s AS (SELECT card1, stddev_samp(h) AS sh, stddev_samp(w) AS sw, stddev_samp(a) AS sa
      FROM r WHERE card1 IS NOT NULL GROUP BY card1)
SELECT r.TransactionID, sh AS TransactionDT_hour_user_std, 1 / (sh + 0.000001) AS TransactionDT_hour_consistency,
  sw AS is_weekend_user_std, 1 / (sw + 0.000001) AS is_weekend_consistency,
  sa AS TransactionAmt_user_std, 1 / (sa + 0.000001) AS TransactionAmt_consistency
FROM r LEFT JOIN s ON r.card1 = s.card1
"""


def device_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Mobile and desktop flags on the identity-joined training rows."""
    return D.device_flags(train_joined(spark, folder)).select(C.ID, "is_mobile", "is_desktop")


_JOINED = "(SELECT t.TransactionID, t.card1, t.ProductCD, i.* EXCLUDE (TransactionID) FROM train_transaction t LEFT JOIN train_identity i ON t.TransactionID = i.TransactionID)"

DEVICE_FLAGS_SQL = f"""
SELECT TransactionID, CAST(coalesce(DeviceType = 'mobile', false) AS INT) AS is_mobile,
  CAST(coalesce(DeviceType = 'desktop', false) AS INT) AS is_desktop
FROM {_JOINED}
"""


def browser_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Browser copy and exact common-browser flag on the identity-joined rows."""
    return D.browser_flags(train_joined(spark, folder)).select(C.ID, "browser_type", "is_common_browser")


BROWSER_FLAGS_SQL = f"""
SELECT TransactionID, id_31 AS browser_type,
  CAST(coalesce(lower(id_31) IN ('chrome', 'safari', 'firefox', 'edge'), false) AS INT) AS is_common_browser
FROM {_JOINED}
"""


def screen_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Resolution copy and common-width flag on the identity-joined rows."""
    return D.screen_flags(train_joined(spark, folder)).select(C.ID, "screen_width", "is_common_resolution")


SCREEN_FLAGS_SQL = f"""
SELECT TransactionID, id_33 AS screen_width, 0 AS is_common_resolution FROM {_JOINED}
"""


def os_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Operating-system copy and Windows / iOS / Android flags on the identity-joined rows."""
    return D.os_flags(train_joined(spark, folder)).select(C.ID, "os_type", "is_windows", "is_ios", "is_android")


OS_FLAGS_SQL = f"""
SELECT TransactionID, id_30 AS os_type,
  CAST(coalesce(contains(id_30, 'Windows'), false) AS INT) AS is_windows,
  CAST(coalesce(contains(id_30, 'iOS'), false) AS INT) AS is_ios,
  CAST(coalesce(contains(id_30, 'Android'), false) AS INT) AS is_android
FROM {_JOINED}
"""


def free_email_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the purchaser domain is a large free webmail domain."""
    return D.free_email_flag(train(spark, folder)).select(C.ID, "is_free_email")


FREE_EMAIL_FLAG_SQL = """
SELECT TransactionID,
  CAST(coalesce(P_emaildomain IN ('gmail.com', 'yahoo.com', 'hotmail.com', 'outlook.com'), false) AS INT) AS is_free_email
FROM train_transaction
"""


def amount_time_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Amount times hour and times the weekend, night and business-hour flags."""
    return I.amount_time_interactions(train(spark, folder)).select(
        C.ID, "amt_hour_interaction", "amt_weekend_interaction", "amt_night_interaction", "amt_business_interaction")


AMOUNT_TIME_INTERACTIONS_SQL = f"""
SELECT TransactionID, {_AMT0} * {_HOUR} AS amt_hour_interaction,
  {_AMT0} * CAST({_DAY} IN (5.0, 6.0) AS INT) AS amt_weekend_interaction,
  {_AMT0} * CAST({_HOUR} >= 22 OR {_HOUR} <= 6 AS INT) AS amt_night_interaction,
  {_AMT0} * CAST({_HOUR} BETWEEN 9 AND 17 AS INT) AS amt_business_interaction
FROM train_transaction
"""


def category_crosses(spark: SparkSession, folder: str) -> DataFrame:
    """Text crosses of card, product, billing codes, e-mail domains and browser."""
    return I.category_crosses(train_joined(spark, folder)).select(
        C.ID, "card_product_combo", "addr_combo", "email_domains_combo", "card_browser_combo")


_FTXT = "CASE WHEN {c} IS NULL OR isnan({c}) THEN 'nan' WHEN {c} = trunc({c}) AND abs({c}) < 1e15 THEN CAST(CAST({c} AS HUGEINT) AS VARCHAR) || '.0' ELSE CAST({c} AS VARCHAR) END"

CATEGORY_CROSSES_SQL = f"""
SELECT t.TransactionID,
  coalesce(CAST(t.card1 AS VARCHAR), 'nan') || '_' || coalesce(t.ProductCD, 'nan') AS card_product_combo,
  {_FTXT.format(c='t.addr1')} || '_' || {_FTXT.format(c='t.addr2')} AS addr_combo,
  coalesce(t.P_emaildomain, 'nan') || '_' || coalesce(t.R_emaildomain, 'nan') AS email_domains_combo,
  coalesce(CAST(t.card1 AS VARCHAR), 'nan') || '_' || coalesce(i.id_31, 'nan') AS card_browser_combo
FROM train_transaction t LEFT JOIN train_identity i ON t.TransactionID = i.TransactionID
"""


def match_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Billing-code mismatch and equal e-mail domain flags."""
    return I.match_flags(train(spark, folder)).select(C.ID, "addr_mismatch", "email_domain_match")


MATCH_FLAGS_SQL = """
SELECT TransactionID,
  CAST(NOT coalesce(NOT isnan(addr1) AND NOT isnan(addr2) AND addr1 = addr2, false) AS INT) AS addr_mismatch,
  CAST(coalesce(P_emaildomain = R_emaildomain, false) AS INT) AS email_domain_match
FROM train_transaction
"""


def distance_features(spark: SparkSession, folder: str) -> DataFrame:
    """Ratio, sum and absolute difference of the two distances."""
    return I.distance_features(train(spark, folder)).select(C.ID, "dist_ratio", "dist_sum", "dist_diff")


DISTANCE_FEATURES_SQL = """
WITH x AS (SELECT TransactionID, CASE WHEN isnan(dist1) THEN NULL ELSE dist1 END AS d1,
                  CASE WHEN isnan(dist2) THEN NULL ELSE dist2 END AS d2 FROM train_transaction)
SELECT TransactionID, CASE WHEN d2 + 0.000001 <> 0 THEN d1 / (d2 + 0.000001) END AS dist_ratio,
  d1 + d2 AS dist_sum, abs(d1 - d2) AS dist_diff
FROM x
"""


def behavior_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Card amount rank times hour, and past-hour velocity times log amount."""
    df = T.card_velocity(A.amount_rank(train(spark, folder)), windows=(3600,), names=("velocity_1h",))
    return I.behavior_interactions(df).select(C.ID, "amt_rank_hour_interaction", "velocity_amt_interaction")


BEHAVIOR_INTERACTIONS_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, TransactionID, card1, TransactionDT, {_AMT0} AS a, {_HOUR} AS h
           FROM train_transaction),
rk AS (SELECT rid, CASE WHEN card1 IS NOT NULL THEN
         (rank() OVER w + count(*) OVER (w RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) / 2.0
         / count(*) OVER (PARTITION BY card1) END AS rnk
       FROM r WINDOW w AS (PARTITION BY card1 ORDER BY a)),
v AS (SELECT a.rid, count(*) AS v FROM r a JOIN r b ON a.card1 = b.card1
        AND b.TransactionDT <= a.TransactionDT AND b.TransactionDT > a.TransactionDT - 3600 GROUP BY a.rid)
SELECT r.TransactionID, rk.rnk * r.h AS amt_rank_hour_interaction,
  coalesce(v.v, 1) * CASE WHEN r.a > -1 THEN ln(1 + r.a) END AS velocity_amt_interaction
FROM r JOIN rk ON r.rid = rk.rid LEFT JOIN v ON r.rid = v.rid
"""


def configured_features(spark: SparkSession, folder: str) -> DataFrame:
    """Configured card percentiles, 95 ending, card family times amount and three crosses."""
    return A.configured_features(train(spark, folder)).select(
        C.ID, "card_amt_p25", "card_amt_p75", "card_amt_p95", "ends_with_95", "card_family_amt_interaction",
        "ProductCD_card4_combo", "P_emaildomain_R_emaildomain_combo", "addr1_addr2_combo")


CONFIGURED_FEATURES_SQL = f"""
WITH r AS (SELECT *, {_AMT0} AS a FROM train_transaction),
s AS (SELECT card1, quantile_cont(a, 0.25) AS p25, quantile_cont(a, 0.75) AS p75, quantile_cont(a, 0.95) AS p95
      FROM r WHERE card1 IS NOT NULL GROUP BY card1),
y AS (SELECT r.*, s.p25, s.p75, s.p95, CASE WHEN a = trunc(a) AND abs(a) < 1e15 THEN CAST(CAST(a AS HUGEINT) AS VARCHAR) || '.0'
                                  ELSE CAST(a AS VARCHAR) END AS atext
      FROM r LEFT JOIN s ON r.card1 = s.card1)
SELECT TransactionID, p25 AS card_amt_p25, p75 AS card_amt_p75, p95 AS card_amt_p95,
  CAST(suffix(atext, '95') AS INT) AS ends_with_95,
  floor(card1 / 1000) * a AS card_family_amt_interaction,
  coalesce(ProductCD, 'nan') || '_' || coalesce(card4, 'nan') AS ProductCD_card4_combo,
  coalesce(P_emaildomain, 'nan') || '_' || coalesce(R_emaildomain, 'nan') AS P_emaildomain_R_emaildomain_combo,
  {_FTXT.format(c='addr1')} || '_' || {_FTXT.format(c='addr2')} AS addr1_addr2_combo
FROM y
"""
