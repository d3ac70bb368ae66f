"""A cleaner that learns from training rows: which columns to drop, and what to fill the others with."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..functions import columns as X
from ..functions.selection import column_quantiles
from ..session import stored

RULES = "column_name string, action string, fill_number double, fill_text string"


@dataclass
class FittedCleaner:
    """Drops columns that are mostly missing in training and fills the rest with training values.

    Double columns are filled with the training median, text columns with the most
    frequent training text (ties: the first by code point). Other types and the id
    columns stay as they are. Nothing is learned from rows given to :meth:`transform`.
    """

    rules: DataFrame | None = None

    def fit(self, train: DataFrame, max_missing_share: float = C.FeatureConfig.max_missing_share) -> "FittedCleaner":
        """Learn from cleaned training rows. Of an empty table every column is kept, and nothing can be filled."""
        spark, doubles, texts = train.sparkSession, X.double_columns(train), X.text_columns(train)
        known = train.agg(F.count(F.lit(1)), *[F.count(c) for c in (*doubles, *texts)]).first()
        rows, present = known[0], dict(zip((*doubles, *texts), known[1:]))
        # Counts, not shares, so a column at exactly the limit is kept.
        dropped = {c for c, n in present.items() if rows - n > max_missing_share * rows + 1e-9 * rows}
        kept = [c for c in texts if c not in dropped]
        medians = column_quantiles(train, [c for c in doubles if c not in dropped], [0.5])
        numbers = spark.createDataFrame(
            [(c, "dropped" if c in dropped else "filled", medians.get(c, [None])[0], None) for c in doubles]
            + [(c, "dropped", None, None) for c in texts if c in dropped], RULES)
        names = spark.createDataFrame([(c,) for c in kept], "column_name string")
        if kept:
            counts = train.select(*kept).unpivot([], kept, "column_name", "text").where("text is not null").groupBy("column_name", "text").count()
            common = counts.groupBy("column_name").agg(F.min(F.struct((-F.col("count")).alias("order"), "text")).alias("first"))
            names = names.join(common, "column_name", "left").withColumn("fill_text", F.col("first.text"))
        else:
            names = names.withColumn("fill_text", F.lit(None).cast("string"))
        filled = names.select("column_name", F.lit("filled").alias("action"), F.lit(None).cast("double").alias("fill_number"), "fill_text")
        self.rules = stored(numbers.union(filled), "cleaning-rules")
        return self

    def save(self, path: str) -> None:
        self.rules.write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FittedCleaner":
        return cls(spark.read.schema(RULES).parquet(path))

    def transform(self, df: DataFrame) -> DataFrame:
        """Drop and fill the columns of cleaned rows; learned columns that the rows lack are passed over."""
        rules = [r for r in self.rules.collect() if r.column_name in df.columns]  # one row per column
        fills = {r.column_name: r.fill_text if r.fill_number is None else r.fill_number for r in rules if r.action == "filled"}
        filled = df.drop(*[r.column_name for r in rules if r.action == "dropped"])
        return filled.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in fills.items() if v is not None})

    def report(self, df: DataFrame) -> DataFrame:
        """The rule of each learned column of ``df``, with ``missing_before``, its nulls in ``df``."""
        learned = [r.column_name for r in self.rules.select("column_name").collect() if r.column_name in df.columns]
        nulls = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in learned]) if learned else df.limit(0)
        counts = df.sparkSession.createDataFrame(
            [(c, n) for c, n in zip(learned, nulls.first() or [])], "column_name string, missing_before long")
        return counts.join(self.rules, "column_name").select("column_name", "action", "missing_before", "fill_number", "fill_text")
