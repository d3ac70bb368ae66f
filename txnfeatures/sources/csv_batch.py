"""Parse landed CSV lines into typed transaction rows and a quarantine table.

Each input row is one raw text line of a landing file. The parse uses built-in
string functions only. Lines are split once, into a stored array of fields,
which the typed rows and the quarantine both read. The steps are:

* Per file, the first non-blank line is the header; it and blank lines yield
  nothing. A leading byte-order mark and one trailing carriage return are
  dropped.
* Fields split on commas outside double quotes, and the quotes are stripped.
  Quotes are paired from the left, so an unclosed quote holds the rest of its line.
* A data line is good when it has exactly as many fields as the header
  columns and its id and time parse as integers. Every other data line is
  quarantined with a reason.
* Numeric fields accept padding, null spellings (NaN, n/a, NULL, -, empty),
  integers printed with a zero fraction (9500.0) and thousands separators in
  groups of three digits before the point (1,234.50). Anything else becomes
  null. Text fields are trimmed, and empty text becomes null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..session import stored

THOUSANDS = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?$"
INTEGER = r"^[+-]?[0-9]+$"
ZERO_FRACTION = r"^([+-]?[0-9]+)\.0*$"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def tidy_line(line: Column) -> Column:
    """Drop a leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r$", "")


def split_fields(line: Column) -> Column:
    """The fields of a CSV line, without quotes, in time linear in the line's length.

    Every second piece between quotes lies outside them. Commas there become
    line feeds, which a single line cannot hold, and those cut the fields.
    """
    pieces = F.transform(F.split(line, '"', -1), lambda piece, i: F.when(i % 2 == 0, F.translate(piece, ",", "\n")).otherwise(piece))
    return F.split(F.array_join(pieces, ""), "\n", -1)


def _number_text(field: Column) -> Column:
    """Trimmed numeric text with thousands separators removed."""
    s = F.trim(field)
    return F.when(s.rlike(THOUSANDS), F.regexp_replace(s, ",", "")).otherwise(s)


def parse_double(field: Column) -> Column:
    s = _number_text(field)
    return F.when(s.rlike(DECIMAL), s.try_cast("double"))


def parse_long(field: Column) -> Column:
    s = _number_text(field)
    return (
        F.when(s.rlike(INTEGER), s.try_cast("bigint"))
        .when(s.rlike(ZERO_FRACTION), F.regexp_extract(s, ZERO_FRACTION, 1).try_cast("bigint"))
    )


def parse_text(field: Column) -> Column:
    s = F.trim(field)
    return F.when(s != "", s)


def headers(lines: DataFrame) -> DataFrame:
    """Per file, the line number of its first non-blank line."""
    return (
        lines.where(F.trim(tidy_line(F.col("line"))) != "")
        .groupBy("file_name").agg(F.min("line_no").alias("_header_no"))
    )


def data_lines(lines: DataFrame, header_table: DataFrame) -> DataFrame:
    """The data lines with their ``_fields``; blank lines and header lines are removed.

    ``header_table`` maps ``file_name`` to ``_header_no``.
    """
    tidy = tidy_line(F.col("line"))
    joined = lines.join(header_table, "file_name", "left")
    data = joined.where((F.trim(tidy) != "") & (F.col("line_no") != F.coalesce(F.col("_header_no"), F.lit(-1))))
    return data.withColumn("_fields", split_fields(tidy))


def classify(data: DataFrame, columns: Sequence[tuple[str, str]] = C.CSV_COLUMNS) -> DataFrame:
    """Type the fields of every data line; adds ``_good`` and ``_reason``.

    ``data`` should be stored or persisted: each column refers to ``_fields``,
    and the optimizer would otherwise split the line anew for each.
    """
    typed = {}
    for i, (name, kind) in enumerate(columns):
        field = F.col("_fields")[i]
        if kind == "bigint":
            typed[name] = parse_long(field)
        elif kind == "double":
            typed[name] = parse_double(field)
        else:
            typed[name] = parse_text(field)
    n = len(columns)
    id_name, time_name = columns[0][0], columns[1][0]
    count_ok = F.size("_fields") == n
    data = data.withColumns({k: F.when(count_ok, v) for k, v in typed.items()})
    reason = (
        F.when(~count_ok, F.lit("field_count"))
        .when(F.col(id_name).isNull(), F.lit("bad_id"))
        .when(F.col(time_name).isNull(), F.lit("bad_time"))
    )
    return data.withColumn("_reason", reason).withColumn("_good", F.col("_reason").isNull())


def typed_rows(classified: DataFrame, columns: Sequence[tuple[str, str]] = C.CSV_COLUMNS) -> DataFrame:
    return classified.where("_good").select(
        *[F.col(name).cast(kind) for name, kind in columns],
        "file_name", F.col("line_no").cast("long"), F.col("received_at").cast("timestamp_ntz"))


def quarantine_rows(classified: DataFrame) -> DataFrame:
    return classified.where(~F.col("_good")).select(
        "file_name", F.col("line_no").cast("long"), "line", F.col("_reason").alias("reason"))


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantine) of a batch of landed lines."""
    classified = classify(stored(data_lines(lines, headers(lines)), "csv-fields"))
    return typed_rows(classified), quarantine_rows(classified)
