"""From raw documents to shards for training, in five stages.

Each stage is a function of (spark, docs, tables) that returns the documents it keeps, with
the columns of ``documents``; the last one adds each document's shard and slot. ``run``
writes a stage's result as Parquet before the next one reads it, so a lost executor costs
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickbar.llm.decontamination import without_benchmark_documents
from tickbar.llm.mixing import mix_sources
from tickbar.llm.near_copies import without_near_copies
from tickbar.llm.quality import learn_quality, with_quality
from tickbar.llm.sharding import with_shards
from tickbar.session import new_run_dir


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier takes for good."""
    model = learn_quality(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return with_quality(docs, model).where("score >= 0.5").select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_copies(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return without_benchmark_documents(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def mixed_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents repeated so that small sources weigh more, in random order."""
    return mix_sources(docs).select(*docs.columns)


def sharded_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with their place in 16 shards of nearly the same size, repeats of a document apart."""
    return with_shards(docs, 16, copies_apart=True)


STAGES = [
    ("quality", good_documents),
    ("near_copies", distinct_documents),
    ("decontamination", unseen_documents),
    ("mixing", mixed_documents),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables."""
    docs, folder = spark.read.parquet(f"{tables}/documents.parquet"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
