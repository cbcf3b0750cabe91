"""Corpus jobs over the text tables: each one applies an operator to its whole table.

Every job takes the session and the folder of the input tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_work_dir
from .byte_cnn import fit, score_documents
from .hash_ring import ring_shards
from .line_templates import drop_recurring_lines
from .phrase_index import benchmark_overlap
from .phrase_mining import mine_phrases
from .sequence_files import read_documents, write_sequences
from .sequence_packing import pack_documents
from .simhash_anchors import near_duplicates
from .source_divergence import source_divergence
from .source_mix import place_documents, plan_mix, word_count
from .url_templates import judge_urls
from .vector_links import linked_vectors

SHARDS = 8
MIX_WEIGHTS = (3, 1, 2)
BLOCKED_URLS = ("net/", "example.com/de/")
ALLOWED_URLS = ("example.net/en/", "org/fr/")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _unsigned_crc(text: str) -> Column:
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document on a ring of eight shards.

    The shards' row counts differ by one at most, which the column ``law`` states as
    ``rows``. ``grown_shard`` is null: it is for layouts that the key alone decides.
    """
    docs = _table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        _unsigned_crc("text").alias("text_crc32"),
    )
    return ring_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from every document."""
    docs = _table(spark, data_dir, "documents")
    docs = docs.select("doc_id", "source", word_count("text").alias("size"))
    plan = plan_mix(docs, F.col("size"), MIX_WEIGHTS, shards=SHARDS)
    taken = F.col("size") * F.size("shards")
    return place_documents(docs, plan).select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"), "source", "shards"
    )


def documents_with_benchmark_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark passages found in every document."""
    found = benchmark_overlap(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "n_near",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document, in hex, and its group of near duplicates."""
    found = near_duplicates(_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def _tokenizer_json(path: str | None) -> str:
    """A JSON file of the tokenizers library: ``path``, or ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as source:
        return source.read()


def encode_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where the token files have every document, read back from the files."""
    docs = _table(spark, data_dir, "documents")
    return read_documents(spark, write_sequences(docs, fresh_work_dir(spark, "tokens"), _tokenizer_json(tokenizer)))


def pack_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 1,024 tokens."""
    pieces = pack_documents(_table(spark, data_dir, "documents"), _tokenizer_json(tokenizer), length=1024)
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    return pieces.select(
        "doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.col("offset").cast("long").alias("offset"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links of every embedding within its label, and whether it stays as the first of its group."""
    found = linked_vectors(_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, from a model that never saw the held-out third of the labels."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    model = fit(docs, _table(spark, data_dir, "labels"), usable=fold != 1)
    return score_documents(docs, model).select(
        "doc_id", (fold == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to block or allow every page by its URL."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, BLOCKED_URLS, ALLOWED_URLS).select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return drop_recurring_lines(_table(spark, data_dir, "documents"))


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and by which terms."""
    return source_divergence(_table(spark, data_dir, "documents"))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return mine_phrases(_table(spark, data_dir, "documents"))
