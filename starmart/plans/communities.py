"""Communities of artists that people hear in the same listening sessions.

Counting common sessions for every pair of artists would grow with the square of a session's
size. Three ideas keep it small:

* Each artist is first compared with the most popular artist of each of their sessions only. That
  already joins most artists to communities.
* Artists of one community need no further links, so only pairs across communities are counted.
* Two artists with ``common`` sessions in common still share one after each artist's
  ``common - 1`` largest sessions are set aside. Those are only looked up for pairs that
  the others found. So a session with a large part of all plays never meets itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..operators.sequence import number_within
from ..session import checkpoint_root


def _links_to_popular(rows: DataFrame, common: int) -> DataFrame:
    """``artist, other``: links that show among sessions whose most popular artist is ``other``."""
    popular = rows.groupBy("session_id").agg(F.max(F.struct("n", "artist")).getField("artist").alias("other"))
    pairs = rows.join(popular, "session_id").where("artist != other").groupBy("artist", "other").agg(F.count("*").alias("met"))
    return pairs.where(F.col("met") >= common).select("artist", "other")


def _links_across(rows: DataFrame, groups: DataFrame, common: int) -> DataFrame:
    """``artist, other``: all links between artists of different ``groups``."""
    sizes = rows.groupBy("session_id").agg(F.count("*").alias("size"))
    largest = Window.partitionBy("artist").orderBy(F.desc("size"), "session_id")
    placed = rows.join(sizes, "session_id").withColumn("place", F.row_number().over(largest))
    placed = placed.join(groups.withColumnRenamed("node", "artist"), "artist", "left").select(
        "session_id", "artist", "place", F.coalesce("component", "artist").alias("component")
    ).checkpoint()
    aside = placed.where(F.col("place") < common).select("artist", "session_id")
    rest = placed.where(F.col("place") >= common).select("session_id", "artist", "component")

    # Of two artists from different communities, one at least is outside the session's main community.
    main = rest.groupBy("session_id", "component").agg(F.count("*").alias("size"))
    main = main.groupBy("session_id").agg(F.max(F.struct("size", "component")).getField("component").alias("main"))
    rest = rest.join(main, "session_id").select("session_id", "artist", "component", (F.col("component") != F.col("main")).alias("outside"))
    outside = rest.where("outside").select("session_id", F.col("artist").alias("a"), F.col("component").alias("c"))
    met = outside.join(rest, "session_id").where("component != c AND (NOT outside OR a < artist)")
    met = met.groupBy(F.least("a", "artist").alias("artist"), F.greatest("a", "artist").alias("other")).agg(F.count("*").alias("met")).checkpoint()

    unsure = met.where(F.col("met") < common).select("artist", "other")
    unsure = unsure.union(unsure.select("other", "artist"))
    found = unsure.join(aside, "artist").join(rows.select("session_id", F.col("artist").alias("other")), ["session_id", "other"])
    found = found.select(F.least("artist", "other").alias("artist"), F.greatest("artist", "other").alias("other"), "session_id").distinct()
    more = found.groupBy("artist", "other").agg(F.count("*").alias("more"))
    total = F.col("met") + F.coalesce("more", F.lit(0))
    return met.join(more, ["artist", "other"], "left").where(total >= common).select("artist", "other")


def linked_artists(plays: DataFrame, common: int = 3) -> tuple[DataFrame, DataFrame]:
    """Links between artists that have ``common`` sessions in common.

    Returns the links, ``artist, other``, as numbers, and the ``artist_id`` of each number.
    The links connect the same artists as all links would, but leave out most of those that
    others imply.
    """
    heard = plays.where("session_id IS NOT NULL AND artist_id IS NOT NULL").select("session_id", "artist_id").distinct()
    able = heard.groupBy("artist_id").agg(F.count("*").alias("n")).where(F.col("n") >= common)
    names = number_within(able, [], [("artist_id", False)], "artist").checkpoint()
    rows = heard.join(names, "artist_id").select("session_id", "artist", "n").checkpoint()
    groups = connected_components(_links_to_popular(rows, common)).checkpoint()
    across = _links_across(rows.select("session_id", "artist"), groups, common)
    return groups.toDF("artist", "other").where("artist != other").union(across), names


def artist_coplay_components(plays: DataFrame, common: int = 3) -> DataFrame:
    """``artist_id, component, size``: the community of each artist with a link to another one.

    Artists are linked by ``common`` sessions that have plays of both. A community goes by its
    smallest ``artist_id``. Plays without a session link nothing.
    """
    checkpoint_root(plays.sparkSession)
    links, names = linked_artists(plays, common)
    groups = connected_components(links).checkpoint()
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    first = names.select(F.col("artist").alias("component"), F.col("artist_id").alias("first_id"))
    members = groups.join(names, groups["node"] == names["artist"]).join(sizes.join(first, "component"), "component")
    return members.select("artist_id", F.col("first_id").alias("component"), "size")
