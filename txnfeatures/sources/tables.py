"""Readers for the payment tables and their CSV and Parquet forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import path_exists

TRAIN_TRANSACTION = "train_transaction"
TEST_TRANSACTION = "test_transaction"
TRAIN_IDENTITY = "train_identity"
TEST_IDENTITY = "test_identity"
CSV_BATCH = "txn_csv_batch"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table, by name, from a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(table_path(folder, name))


def split_tables(spark: SparkSession, folder: str, split: str = "train", identity: bool = True,
                 file_format: str = "parquet") -> tuple[DataFrame, DataFrame | None]:
    """The transaction table of a split and, when present, its identity table.

    Tables are ``<name>.parquet`` or, with ``file_format="csv"``, ``<name>.csv``.
    Only an absent path counts as no identity table; one that cannot be read raises.
    """
    if file_format not in ("parquet", "csv"):
        raise ValueError(f"unknown table format: {file_format}")
    read = csv_scan if file_format == "csv" else lambda s, path: s.read.parquet(path)
    txn, ident = (f"{folder.rstrip('/')}/{split}_{kind}.{file_format}" for kind in ("transaction", "identity"))
    return read(spark, txn), read(spark, ident) if identity and path_exists(spark, ident) else None


def csv_scan(spark: SparkSession, path: str, schema: str | T.StructType | None = None) -> DataFrame:
    """A CSV file or folder with a header; typed by ``schema`` when given, else inferred.

    Quoted values may hold line breaks and doubled quotes, and padding is kept. A file
    is then read by one task, so large tables should come as many files.
    """
    reader = _csv_options(spark.read).option("multiLine", True)
    return (reader.schema(schema) if schema else reader.option("inferSchema", True)).csv(path)


def _csv_options(io):
    return io.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                      positiveInf="Infinity", negativeInf="-Infinity")


NULL_MARK = "\\N"


def write_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000, compression: str = "none") -> None:
    """Write a table as CSV files from which :func:`read_csv` gets every value back.

    CSV cannot tell null from empty text. Null is written as ``\\N`` here, and text that
    begins with a backslash gets a second one in front. ``compression`` is a codec of
    Spark's CSV writer, such as ``gzip``; readers tell it from the file names.
    """
    marked = [F.when(F.col(f.name).startswith("\\"), F.concat(F.lit("\\"), f.name)).otherwise(F.col(f.name)).alias(f.name)
              if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields]
    _csv_options(df.select(*marked).write).options(nullValue=NULL_MARK, emptyValue="", quoteAll=True, maxRecordsPerFile=rows_per_file,
                                               compression=compression).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """Read a table that :func:`write_csv` wrote."""
    df = _csv_options(spark.read).options(multiLine=True, nullValue=NULL_MARK, emptyValue="", mode="FAILFAST").schema(schema).csv(path)
    return df.select(*[F.when(F.col(f.name).startswith("\\"), F.expr(f"substring(`{f.name}`, 2)")).otherwise(F.col(f.name)).alias(f.name)
                       if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields])
