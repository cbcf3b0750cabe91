"""Recurring lines removed by a log-template tree.

As in log parsing (He et al., 2017: Drain), lines go down a tree of fixed depth: first by
their number of words, then by their first LEADING words. Fields with digits are wildcards
from the start. In a leaf, a word that few documents have at its place is a variable field
and becomes a wildcard too. What is left is the line's template. Templates that recur in
many documents, and in which fixed words prevail, are dropped from all of them. Lines that
recur word for word need no template: they are dropped whatever their length or digits.

Everything is built from DataFrame functions. Only lines in leaves that many documents
reach are taken apart into fields, and lines travel as hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root

LEADING = 3
SMALL = 1_000_000  # leaves or lines whose hashes may be sent to all tasks; more are joined by a shuffle
WILDCARD = "<*>"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _words(line: Column) -> Column:
    return F.split(F.btrim(line, F.lit(" \t\r")), r"\s+")


def _fields(line: Column) -> Column:
    """The words of a line, those with digits as wildcards."""
    masked = F.regexp_replace(line, r"(?<!\S)[^\s\d]*+\d\S*", WILDCARD)
    return _words(F.when(line.rlike(r"\d"), masked).otherwise(line))


def _placed(docs: DataFrame) -> DataFrame:
    """The lines of all texts: the text's hash, the line's place, and the line."""
    return docs.where("text IS NOT NULL").select(F.xxhash64("text").alias("doc"), F.posexplode(_lines(F.col("text"))).alias("at", "raw"))


def _parsed(docs: DataFrame, min_words: int) -> DataFrame:
    """The lines of all texts: the text's hash, the line's place, its words, and its leaf."""
    lines = _placed(docs).select("doc", "at", _fields(F.col("raw")).alias("words")).where(F.size("words") >= min_words)
    return lines.withColumn("leaf", F.xxhash64(F.size("words"), F.slice("words", 1, LEADING)))


def repeated_lines(docs: DataFrame, min_docs: int) -> DataFrame:
    """Lines that at least ``min_docs`` different texts have word for word: ``doc`` and ``at``.

    White space between words does not count, and blank lines are no lines.
    """
    lines = _placed(docs).where(F.col("raw").rlike(r"\S")).select("doc", "at", F.xxhash64(_words(F.col("raw"))).alias("line"))
    common = lines.select("line", "doc").distinct().groupBy("line").count()
    common = common.where(F.col("count") >= min_docs).select("line").checkpoint()
    common = F.broadcast(common) if common.count() <= SMALL else common
    return lines.join(common, "line").select("doc", "at")


def recurring_templates(docs: DataFrame, min_docs: int, min_words: int, min_fixed: float) -> DataFrame:
    """Lines whose template recurs: ``doc``, the hash of the text, and ``at``, the line's place.

    A template recurs if at least ``min_docs`` documents with different texts have it. It
    needs ``min_words`` words, and of those after the leading ones, which all lines of a leaf
    share, at least the part ``min_fixed`` has to be fixed.
    """
    # The documents of a leaf: counted as distinct pairs, which are combined before the shuffle.
    busy = _parsed(docs, min_words).select("leaf", "doc").distinct().groupBy("leaf").count()
    busy = busy.where(F.col("count") >= min_docs).select("leaf").checkpoint()
    busy = F.broadcast(busy) if busy.count() <= SMALL else busy
    inside = _parsed(docs, min_words).join(busy, "leaf").withColumn("line", F.xxhash64("words")).checkpoint()

    # One copy of each line with the number of documents that have it, then its words.
    distinct = inside.select("leaf", "line", "words", "doc").distinct()
    distinct = distinct.groupBy("leaf", "line").agg(F.first("words").alias("words"), F.count("*").alias("docs"))
    fields = distinct.checkpoint().select("leaf", "line", "docs", F.posexplode("words").alias("place", "word"))
    fixed = fields.groupBy("leaf", "place", "word").agg(F.sum("docs").alias("at_place"))
    fixed = fixed.where((F.col("at_place") >= min_docs) & (F.col("word") != WILDCARD)).drop("at_place").checkpoint()
    marks = fields.join(fixed, ["leaf", "place", "word"])
    # A template is known by its leaf and the places and words that are fixed in it.
    mark = F.xxhash64("place", "word").cast("decimal(20,0)")
    templates = fields.groupBy("leaf", "line").agg(F.count("*").alias("n_words")).join(
        marks.groupBy("leaf", "line").agg(F.sum(mark).alias("template"), F.count_if(F.col("place") >= LEADING).alias("n_fixed")), ["leaf", "line"]
    )
    templates = templates.where(F.col("n_fixed") >= min_fixed * (F.col("n_words") - LEADING))
    templates = templates.select("leaf", "line", "template").checkpoint()
    seen = inside.select("leaf", "line", "doc", "at").join(templates, ["leaf", "line"]).checkpoint()
    common = seen.select("leaf", "template", "doc").distinct().groupBy("leaf", "template").count()
    common = common.where(F.col("count") >= min_docs).checkpoint()
    return seen.join(common, ["leaf", "template"]).select("doc", "at")


def recurring_lines(docs: DataFrame, min_docs: int = 10, min_words: int = 5, min_fixed: float = 0.6) -> DataFrame:
    """Lines that recur word for word or by their template: ``doc`` and ``at``, each pair once.

    ``min_words`` and ``min_fixed`` only limit which different lines a template may unite.
    """
    templates = recurring_templates(docs, min_docs, min_words, min_fixed)
    return repeated_lines(docs, min_docs).union(templates).distinct()


def drop_recurring_lines(docs: DataFrame, min_docs: int = 10, min_words: int = 5, min_fixed: float = 0.6) -> DataFrame:
    """``docs`` without the lines that recur across documents, word for word or by their template.

    Adds ``n_dropped``, the number of lines taken from the text. Other lines keep their order
    and wording. Copies of a text count as one document, so copying alone makes no line recur.
    Null texts stay null. Rows with equal or null ids are handled by their text. An empty table
    stays empty. A column named ``n_dropped`` is replaced.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.drop("n_dropped")
    dropped = recurring_lines(docs, min_docs, min_words, min_fixed)
    dropped = dropped.groupBy("doc").agg(F.collect_list("at").alias("_at")).checkpoint()
    joined = docs.withColumn("_doc", F.xxhash64("text")).join(dropped.withColumnRenamed("doc", "_doc"), "_doc", "left")
    joined = joined.withColumn("_lines", F.when(F.col("_at").isNotNull(), _lines(F.col("text"))))
    # The places are compared as hashed sets, so long texts take time in proportion to their lines.
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_at")
    text = F.coalesce(F.array_join(F.transform(kept, lambda at: F.get("_lines", at)), "\n"), "text")
    return joined.withColumns({"text": text, "n_dropped": F.coalesce(F.size("_at"), F.lit(0))}).select(
        *(F.col(f"`{c}`") for c in docs.columns), "n_dropped"
    )
