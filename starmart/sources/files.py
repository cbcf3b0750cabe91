"""Object listing and raw-text scans, for storage paths and for line tables.

A key prefix is a plain string prefix, not a folder: ``log_data`` covers
``log_data/...`` and ``log_data_backfill/...`` alike. Each function comes in
two forms: one over real files under a base URI (any Hadoop-compatible file
system), and one over a table of raw lines ``(path, line_no, line)`` that
stands for the same objects.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in whatever storage Spark reads it from."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(at).isDirectory()


def _relative(path_col, base: str):
    base = base.rstrip("/") + "/"
    stripped = F.regexp_replace(path_col, r"^file:(//)?", "")
    plain_base = base.replace("file://", "").replace("file:", "")
    return F.when(stripped.startswith(plain_base), F.substring(stripped, len(plain_base) + 1, 1 << 30)).otherwise(path_col)


def _prefix_glob(base: str, prefix: str) -> str:
    return os.path.join(base.rstrip("/"), prefix + "*")


# ---------------------------------------------------------------- storage form


def list_files(spark: SparkSession, base: str, prefix: str) -> DataFrame:
    """``(path, length)`` of every object whose key starts with ``prefix``.

    Uses the binary-file source without reading contents, so only the file
    listing is touched. Paths are relative to ``base``.
    """
    df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(_prefix_glob(base, prefix))
    )
    return df.select(_relative(F.col("path"), base).alias("path"), F.col("length"))


def read_texts(spark: SparkSession, base: str, prefix: str) -> DataFrame:
    """``(path, text)``: each object under the prefix as one string."""
    df = spark.read.option("recursiveFileLookup", "true").text(_prefix_glob(base, prefix), wholetext=True)
    return df.select(
        _relative(F.col("_metadata.file_path"), base).alias("path"), F.col("value").alias("text")
    )


def read_lines(spark: SparkSession, base: str, prefix: str) -> DataFrame:
    """``(path, line)`` for every line of every object under the prefix; large objects are split."""
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .text(_prefix_glob(base, prefix))
    )
    return lines.select(
        _relative(F.col("_metadata.file_path"), base).alias("path"), F.col("value").alias("line")
    )


# ----------------------------------------------------------- line-table form


def lines_under_prefix(lines: DataFrame, prefix: str) -> DataFrame:
    """Every raw line whose object key begins with ``prefix`` (case-sensitive)."""
    return lines.where(F.col("path").startswith(F.lit(prefix)))


def object_sizes(lines: DataFrame, prefix: str) -> DataFrame:
    """``(path, length)``: UTF-8 bytes of each object, one newline per line."""
    return (
        lines_under_prefix(lines, prefix)
        .groupBy("path")
        .agg(F.sum(F.octet_length("line") + F.lit(1)).cast("bigint").alias("length"))
    )


def object_texts(lines: DataFrame) -> DataFrame:
    """``(path, text)``: each object's lines in order, joined by newlines.

    One object is one group; its lines are ordered by ``line_no`` inside the
    aggregate, so no global sort is needed.
    """
    return lines.groupBy("path").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("line_no", "line"))),
                lambda s: s["line"],
            ),
            "\n",
        ).alias("text")
    )
