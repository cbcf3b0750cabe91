"""Conversations rebuilt from messages that quote each other.

A quoted line starts with a ``>`` for each level at which it was quoted. The lines of one
level are a passage. Its text, with case and white space evened out, is hashed and joined to
the messages whose own text is the same. A message answers the one that it quotes at the
lowest level found; deeper levels tell apart messages with the same text. Following the answers up gives each message its conversation and depth.

Everything is built from DataFrame functions, and a message is parsed within its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.sequence import ordered_scan
from ..session import checkpoint_root

_MARKS = r"^[ \t]*((?:>[ \t]*)*)"


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 1), "[^>]", ""))


def passage(lines: Column, level: Column) -> Column:
    """The words of the lines quoted at ``level``; level 0 is the message's own text."""
    own = F.filter(lines, lambda line: line["level"] == level)
    return F.btrim(F.array_join(F.transform(own, lambda line: line["words"]), "\n"), F.lit(" \t\r\n"))


def _mark(text: Column) -> Column:
    """The hash of a passage; null if it has no text."""
    even = F.btrim(F.regexp_replace(F.lower(text), r"\s+", " "))
    return F.when(even != "", F.sha2(even.cast("binary"), 256))


def _chain(marks: Column, start: Column, length: Column) -> Column:
    """A hash of ``length`` successive marks from ``start``; null if the first has no text."""
    part = F.transform(F.slice(marks, start, length), lambda mark: F.coalesce(mark, F.lit("-")))
    return F.when(F.element_at(marks, start).isNotNull(), F.sha2(F.array_join(part, " ").cast("binary"), 256))


def _quoted_chains(marks: Column, start: Column) -> Column:
    """Chains of 1, 2, 4, ... and all marks from ``start`` to the deepest quote."""
    left = F.size(marks) - start + 1
    doubled = F.transform(F.sequence(F.lit(0), F.floor(F.log2(left)).cast("int")), lambda n: F.pow(F.lit(2), n).cast("int"))
    lengths = F.array_union(doubled, F.array(left))
    return F.transform(lengths, lambda n: F.struct(_chain(marks, start, n).alias("chain"), (start - 1).alias("level"), (-n).alias("length")))


def link_quotes(messages: DataFrame, scope: str | None = None) -> DataFrame:
    """The message that each one answers.

    ``messages`` has ``message_id``, unique, ``text`` and ``sent``, an order in time, in which null
    comes first. Messages are linked whatever their conversation, or with ``scope``, a column such
    as the mailbox, only if they share its value, which may be null. Returns ``message_id, sent,
    scope, own_text, parent_id``.

    Of several earlier messages with the quoted text, the parent is the one that itself quotes
    what stands below it in the answer, as deep as that goes, and of these the last. Messages
    that quote nothing known, or have no text, have no parent.
    """
    lines = F.transform(
        F.split(F.coalesce("text", F.lit("")), "\n"),
        lambda line: F.struct(_level(line).alias("level"), F.regexp_replace(line, _MARKS, "").alias("words")),
    )
    group = F.col(scope) if scope else F.lit(None).cast("string")
    parsed = messages.select("message_id", "sent", group.alias("scope"), lines.alias("lines"))
    levels = F.sequence(F.lit(0), F.array_max("lines.level"))
    parsed = parsed.select(
        "message_id", "sent", "scope", F.transform(levels, lambda k: passage(F.col("lines"), k)).alias("passages")
    )
    parsed = parsed.select(
        "message_id", "sent", "scope", F.element_at("passages", 1).alias("own_text"), F.transform("passages", _mark).alias("marks")
    ).checkpoint()
    marks, one = F.col("marks"), F.lit(1)
    own = parsed.select(
        "scope", "sent", F.explode(F.transform(F.sequence(one, F.size(marks)), lambda n: _chain(marks, one, n))).alias("chain"),
        F.lit(1).alias("is_original"), F.struct("sent", "message_id").alias("original"),
    )
    starts = F.sequence(F.lit(2), F.size(marks))
    quoted = parsed.where(F.size(marks) > 1).select(
        "scope", "sent", "message_id", F.inline(F.flatten(F.transform(starts, lambda k: _quoted_chains(marks, k))))
    ).withColumn("is_original", F.lit(0))
    # In the order of time, the last original so far is the one that a quote refers to. A quote
    # comes before originals of the same time. Texts that many messages quote are split.
    both = own.unionByName(quoted, allowMissingColumns=True).where("chain IS NOT NULL")
    found = ordered_scan(
        both, ["scope", "chain"], [("sent", False), ("is_original", False)], running_maxima={"last": "original"}
    ).where("is_original = 0 AND last IS NOT NULL")
    parents = found.groupBy("message_id").agg(F.min_by("last.message_id", F.struct("level", "length")).alias("parent_id"))
    return parsed.drop("marks").join(parents, "message_id", "left")


def build_conversations(messages: DataFrame, scope: str | None = None) -> DataFrame:
    """Conversations in the order of replies, without quotes.

    Returns ``conversation_id, depth, sent, message_id, parent_id, own_text`` and the scope, if any, for
    every message, where the conversation is named by its first message and ``depth`` counts the
    answers from there. Null texts are empty. Answers are later than what they answer, so
    they never run in a circle. An empty table stays empty.
    """
    checkpoint_root(messages.sparkSession)
    linked = link_quotes(messages, scope).checkpoint()
    # Each round doubles the number of answers followed. Messages leave it once they know their
    # conversation's first message, so only long conversations take many rounds.
    first = F.col("parent_id").isNull()
    up = linked.select(
        "message_id", F.coalesce("parent_id", "message_id").alias("top"), (~first).cast("int").alias("depth"), first.alias("settled")
    ).checkpoint()
    rest = up.where("NOT settled")
    done = up.where("settled")
    while not rest.isEmpty():
        above = done.union(rest).toDF("top", "next", "more", "settled")
        further = rest.drop("settled").join(above, "top").select(
            "message_id", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"), "settled"
        ).checkpoint()
        rest = further.where("NOT settled")
        done = done.union(further.where("settled"))
    return linked.join(done, "message_id").select(
        F.col("top").alias("conversation_id"), "depth", "sent", "message_id", "parent_id", "own_text",
        *([F.col("scope").alias(scope)] if scope else []),
    )
