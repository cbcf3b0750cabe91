"""Plays whose song or artist was mistyped, with the catalogue songs that they may mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.misspelt import misspelt_pairs
from ..session import checkpoint_root

PLAY_PAGE = "NextSong"


def _plain(column: str) -> Column:
    return F.lower(F.trim(column))


def match_misspelt_plays(log: DataFrame, catalogue: DataFrame, errors: int = 2) -> DataFrame:
    """``song, artist, title, artist_name, distance, plays`` for plays that miss the catalogue by a few errors.

    Texts are compared without outer spaces and case. Each different song and artist of the plays
    is looked up once, and all catalogue songs within ``errors`` typing errors are listed.
    """
    checkpoint_root(log.sparkSession)
    plays = log.where((F.col("page") == PLAY_PAGE) & F.col("song").isNotNull() & F.col("artist").isNotNull())
    asked = plays.groupBy(_plain("song").alias("song"), _plain("artist").alias("artist")).agg(F.count("*").alias("plays"))
    known = catalogue.select(_plain("title").alias("title"), _plain("artist_name").alias("artist_name")).distinct().checkpoint()
    exact = (F.col("song") == F.col("title")) & (F.col("artist") == F.col("artist_name"))
    missed = asked.join(known, exact, "left_anti").checkpoint()
    found = misspelt_pairs(missed, known, {"song": "title", "artist": "artist_name"}, errors)
    return found.select("song", "artist", "title", "artist_name", "distance", "plays")
