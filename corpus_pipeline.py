"""Clean, deduplicate, decontaminate, mix and shard a text corpus.

Each stage takes the documents that its predecessor kept and the folder of the
other tables (``labels``, ``benchmark``). ``run`` applies all stages, writing each
one's documents to the cluster's shared folder before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnfeatures.llm.decontamination import without_benchmark
from txnfeatures.llm.hilbert_sharding import sharded_documents
from txnfeatures.llm.mixing import mixed_documents
from txnfeatures.llm.near_duplicates import without_near_duplicates
from txnfeatures.llm.tables import written
from txnfeatures.llm.toxicity import fit_toxicity, toxicity_score
from txnfeatures.sources.tables import read_table

REJECTED_SCORE = 0.7
SHARDS = 8


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below the limit, by a model fitted on the labelled ones."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    model = fit_toxicity(docs.join(labels, "doc_id").select("text", "toxic"))
    return docs.where(toxicity_score(model, F.col("text"), docs) < REJECTED_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of exact and near copies."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents without a benchmark passage."""
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that every source reaches its target."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents out in shards that a filter on source, language or length can skip."""
    return sharded_documents(docs, ["source", "lang", "n_chars"], SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the sharded documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
