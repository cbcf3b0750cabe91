"""The corpus pipeline: from raw documents to shards of clean, mixed training text.

Every stage takes the session, the documents that the stage before kept, and the folder of
the input tables. Its result is written as Parquet and read again for the next one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.byte_cnn import fit, score_documents
from starmart.llm.hash_ring import ring_shards
from starmart.llm.phrase_index import benchmark_overlap
from starmart.llm.queries import MIX_WEIGHTS, SHARDS
from starmart.llm.simhash_anchors import near_duplicates
from starmart.llm.source_mix import mix_sources, word_count
from starmart.session import fresh_work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier, trained on all labels, rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return score_documents(docs, fit(docs, labels)).where("score >= 0.5").drop("score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id of each group of near duplicates.

    Documents without an id stay.
    """
    copies = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents with a passage of a benchmark item; documents without an id stay."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaked = benchmark_overlap(docs, items).where("n_hit > 0").select("doc_id")
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights; a document may come twice or not at all."""
    return mix_sources(docs, word_count("text"), MIX_WEIGHTS, shards=SHARDS)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every row a shard and a slot in it; the copies of a document go to places of their own."""
    copies = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    numbered = docs.withColumn("_copy", F.row_number().over(copies))
    return ring_shards(numbered, SHARDS, key=("doc_id", "_copy")).drop("_copy")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_documents),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = fresh_work_dir(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
