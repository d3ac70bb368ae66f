"""Column expressions shared by the feature operators.

All helpers return JVM-side ``Column`` expressions, so they stay inside
whole-stage code generation and are safe under ANSI mode (no expression
raises on bad input; invalid math returns null).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import config as C

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FRACTIONAL_TYPES = (T.FloatType, T.DoubleType)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(cond: Column) -> Column:
    """1 where the condition holds, 0 where it fails or is null."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; other values, nulls included, pass through."""
    c = col_of(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def coerce_numeric(c: str | Column) -> Column:
    """Text or numbers as double: unparseable values, NaN and null all become null."""
    return nan_to_null(col_of(c).cast("string").try_cast("double"))


def missing(c: str | Column, data_type: T.DataType | None = None) -> Column:
    """Null, or NaN for floating columns."""
    c = col_of(c)
    if data_type is None or isinstance(data_type, FRACTIONAL_TYPES):
        if data_type is None:
            return c.isNull()
        return c.isNull() | F.isnan(c)
    return c.isNull()


def amount_or_zero(c: str | Column = C.AMOUNT) -> Column:
    """The amount with null and NaN read as 0."""
    return F.coalesce(nan_to_null(c), F.lit(0.0))


def hour_of_day(t: str | Column = C.TIME, floor: bool = False) -> Column:
    """(t / 3600) mod 24 with real division; 0 when the time is null."""
    t = col_of(t)
    h = F.pmod(t.cast("double") / F.lit(3600.0), F.lit(24.0))
    if floor:
        h = F.floor(h).cast("double")
    return F.coalesce(h, F.lit(0.0))


def day_of_week(t: str | Column = C.TIME, floor: bool = False) -> Column:
    """(t / 86400) mod 7 with real division; 0 when the time is null."""
    t = col_of(t)
    d = F.pmod(t.cast("double") / F.lit(86400.0), F.lit(7.0))
    if floor:
        d = F.floor(d).cast("double")
    return F.coalesce(d, F.lit(0.0))


def is_weekend(day: Column) -> Column:
    return flag(day.isin(5.0, 6.0))


def is_night(hour: Column) -> Column:
    return flag((hour >= 22) | (hour <= 6))


def is_business_hours(hour: Column) -> Column:
    return flag((hour >= 9) & (hour <= 17))


def is_peak_hours(hour: Column) -> Column:
    return flag(hour.isin(*[float(h) for h in C.PEAK_HOURS]))


def safe_log1p(a: Column) -> Column:
    """ln(1 + a), null when a <= -1."""
    return F.when(a > -1, F.log1p(a))


def safe_sqrt(a: Column) -> Column:
    """Square root, null when a < 0."""
    return F.when(a >= 0, F.sqrt(a))


def plain_float_text(c: str | Column) -> Column:
    """The shortest decimal text of a double, never in exponent form.

    The text has at least one digit after the point: 50 -> '50.0',
    1.0E7 -> '10000000.0', 1.0E-4 -> '0.0001'. NaN prints 'nan' and
    infinities 'inf' / '-inf'; null stays null.
    """
    s = col_of(c).cast("double").cast("string")
    pattern = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(s, pattern, 1)
    digits = F.concat(F.regexp_extract(s, pattern, 2), F.regexp_extract(s, pattern, 3))
    exp = F.regexp_extract(s, pattern, 4).cast("int")
    padded = F.rpad(digits, F.greatest(F.length(digits), exp + 1), F.lit("0"))
    int_part = F.substring(padded, F.lit(1), exp + 1)
    frac_raw = F.regexp_replace(F.substring(padded, exp + 2, F.lit(100000)), "0+$", "")
    frac = F.when(frac_raw == "", F.lit("0")).otherwise(frac_raw)
    positive = F.concat(sign, int_part, F.lit("."), frac)
    negative = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), F.regexp_replace(digits, "0+$", ""))
    expanded = F.when(exp >= 0, positive).otherwise(negative)
    return (
        F.when(s == "NaN", F.lit("nan"))
        .when(s == "Infinity", F.lit("inf"))
        .when(s == "-Infinity", F.lit("-inf"))
        .when(s.contains("E"), expanded)
        .otherwise(s)
    )


def print_part(c: str | Column, data_type: T.DataType) -> Column:
    """Text of one value as the feature crosses print it: 'nan' for missing.

    Integers print without a fraction ('9500'), doubles as the shortest
    decimal with a fraction digit ('87.0'), text unchanged.
    """
    c = col_of(c)
    if isinstance(data_type, FRACTIONAL_TYPES):
        text = plain_float_text(c)
    elif isinstance(data_type, INTEGRAL_TYPES):
        text = c.cast("string")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("nan"))


def cross(df: DataFrame, a: str, b: str) -> Column:
    """'a_b' text cross of two columns, missing parts printed as 'nan'."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return F.concat(print_part(a, types[a]), F.lit("_"), print_part(b, types[b]))


def type_name(data_type: T.DataType) -> str:
    """Spark SQL name of a type: bigint, int, double, string, ..."""
    return data_type.simpleString()


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    """Integer and floating columns, in table order."""
    return [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude
    ]


def text_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, T.StringType) and f.name not in exclude
    ]


def double_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, FRACTIONAL_TYPES) and f.name not in exclude
    ]


def present_value(name: str, data_type: T.DataType) -> Column:
    """The value as double with NaN and null both null, for numeric profiling."""
    c = F.col(name).cast("double")
    if isinstance(data_type, FRACTIONAL_TYPES):
        return nan_to_null(c)
    return c


def long_numeric(df: DataFrame, columns: list[str], keep: tuple[str, ...] = (),
                 name: str = "column_name", value: str = "value") -> DataFrame:
    """Unpivot numeric columns into (keep..., column_name, value) rows, missing as null."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    prepared = df.select(*keep, *[present_value(c, types[c]).alias(c) for c in columns])
    return prepared.unpivot(list(keep), columns, name, value)


def category_of(name: Column) -> Column:
    """First-match category of a feature name, from :data:`config.CATEGORY_RULES`."""
    lowered = F.lower(name)
    expr = None
    for category, words in C.CATEGORY_RULES:
        cond = None
        for w in words:
            hit = lowered.contains(w)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return expr.otherwise(F.lit(C.DEFAULT_CATEGORY))


def category_for(name: str) -> str:
    """The same first-match rule in plain Python, for names known on the driver."""
    lowered = name.lower()
    for category, words in C.CATEGORY_RULES:
        if any(w in lowered for w in words):
            return category
    return C.DEFAULT_CATEGORY


def keyed_join(df: DataFrame, table: DataFrame, keys: list[str], defaults: dict[str, Column] | None = None,
               on_keyed=None) -> DataFrame:
    """Left-join a lookup keyed by ``keys`` without sending null-key rows to one task.

    Rows with a null key cannot match, but hash partitioning would put them
    all in one partition. A salt column joins the keys: 0 for keyed rows, a
    hash of the row's id and time for the others, and 0 on every lookup row.
    Null-key rows spread over many partitions and still match nothing. It is
    one join, so the upstream plan runs once. ``on_keyed`` may add a window
    partitioned by ``keys + ["_salt"]``, which reuses the join's partitioning.
    Unmatched rows get ``defaults`` (null otherwise).
    """
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else (cond & c)
    marks = [c for c in (C.ID, C.TIME) if c in df.columns] or df.columns  # few columns, so scans stay narrow
    salt = F.when(cond, F.lit(0)).otherwise(F.xxhash64(*[F.col(c) for c in marks]))
    joined = df.withColumn("_salt", salt.cast("long")).join(
        table.withColumn("_salt", F.lit(0).cast("long")), [*keys, "_salt"], "left")
    if on_keyed is not None:
        joined = on_keyed(joined)
    if defaults:
        joined = joined.withColumns({c: F.coalesce(F.col(c), d) for c, d in defaults.items()})
    return joined.drop("_salt")


def heavy_keys(df: DataFrame, key: str, share: float = 0.01) -> list:
    """The values of ``key`` that hold more than ``share`` of all rows: at most ``1 / share`` of them."""
    counts = df.groupBy(key).count()
    top = counts.orderBy(F.col("count").desc()).limit(int(1 / share) + 1).collect()
    limit = share * df.count()
    return [r[0] for r in top if r[0] is not None and r["count"] > limit]


def spread_join(df: DataFrame, table: DataFrame, key: str, parts: int = 32, heavy: list | None = None) -> DataFrame:
    """Left-join a lookup by one key, with the rows of heavy keys spread over ``parts`` tasks.

    Lookup rows of heavy keys are copied once per part, and their rows pick a part by
    their hash, so the join stays balanced without broadcasts or adaptive execution.
    Rows without a key spread as in :func:`keyed_join`. ``heavy`` gives the heavy keys if they are known.
    """
    if heavy is None:
        heavy = heavy_keys(df.select(key), key)
    if not heavy:
        return keyed_join(df, table, [key])
    marks = F.xxhash64(*[F.col(c) for c in ([c for c in (C.ID, C.TIME) if c in df.columns] or df.columns)])
    part = F.when(F.col(key).isNull(), marks).when(F.col(key).isin(heavy), F.pmod(marks, F.lit(parts))).otherwise(F.lit(0))
    copies = F.when(F.col(key).isin(heavy), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    copied = table.withColumn("_salt", F.explode(copies)).withColumn("_salt", F.col("_salt").cast("long"))
    return df.withColumn("_salt", part.cast("long")).join(copied, [key, "_salt"], "left").drop("_salt")
