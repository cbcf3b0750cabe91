"""Sets of songs and song scores against plain computations. All rows are made up for the tests."""

import random
from collections import Counter
from itertools import combinations

import numpy as np

from starmart.plans import playlists
from starmart.plans.playlists import rank_songs_by_flow, song_steps, songs_played_together


def test_song_sets(spark):
    dice = random.Random(7)
    rows = [(f"s{dice.randrange(60)}", f"SO{min(dice.randrange(12), dice.randrange(12))}") for _ in range(400)] + [(None, "SO0")] * 99
    rows += [("s1", f"SO{i}") for i in range(12)]
    baskets = {}
    for session, song in rows:
        if session:
            baskets.setdefault(session, set()).add(song)
    counts = Counter(c for b in baskets.values() for size in range(2, 13) for c in combinations(sorted(b), size))
    plays = spark.createDataFrame(rows, "session_id string, song_id string")
    for share, sessions in ((0.01, 7), (0.25, 2)):
        least = max(share * len(baskets), sessions)
        expected = {songs: n for songs, n in counts.items() if n >= least}
        found = songs_played_together(plays, share, sessions).collect()
        assert len(found) == len(expected) > 5
        assert {tuple(r.songs): r.sessions for r in found} == expected
        assert all(abs(r.share - r.sessions / len(baskets)) < 1e-12 for r in found)
    assert songs_played_together(plays, sessions=100).count() == 0


def test_scores_solve_the_equations(spark):
    dice = random.Random(8)
    rows = [
        (dice.randrange(30), i, i * 1000, dice.choice("abcdefgh"), dice.choice("xy"), "NextSong")
        for i in range(120)
    ] + [(99, 1, 5, "last", "x", "NextSong"), (99, 0, 9, "a", "x", "NextSong"), (98, 0, 0, None, "x", "NextSong"), (97, 0, 0, "q", "x", "Home")]
    log = spark.createDataFrame(rows + rows[:40], "sessionId long, itemInSession long, ts long, song string, artist string, page string")
    plays = sorted({r for r in rows if r[5] == "NextSong" and r[3]}, key=lambda r: r[:5])
    songs = sorted({r[3:5] for r in plays})
    steps = np.zeros((len(songs), len(songs)))
    for one, two in zip(plays, plays[1:]):
        if one[0] == two[0]:
            steps[songs.index(one[3:5]), songs.index(two[3:5])] += 1
    out = steps.sum(axis=1)
    assert (out == 0).any()
    moves = np.where(out[:, None] > 0, steps / np.maximum(out, 1)[:, None], 1 / len(songs))
    expected = np.linalg.solve(np.eye(len(songs)) - 0.85 * moves.T, np.full(len(songs), 0.15 / len(songs)))
    found = {(r.song, r.artist): (r.plays, r.score) for r in rank_songs_by_flow(log).collect()}
    assert sorted(found) == songs
    for song, score in zip(songs, expected):
        assert found[song][0] == sum(r[3:5] == song for r in plays)
        assert abs(found[song][1] / score - 1) < 0.001
    assert rank_songs_by_flow(log.where("song = 'none'")).count() == 0


def test_plays_are_ordered_without_texts(spark, monkeypatch):
    """The first two plays differ only in which of two columns is null; the last one comes twice."""
    rows = [(1, 1, 5, "a", "x", "NextSong", None, "n"), (1, 1, 5, "a", "x", "NextSong", "n", None)] + [(1, 2, 6, "b", "x", "NextSong", "n", "n")] * 2
    log = spark.createDataFrame(rows, "sessionId long, itemInSession long, ts long, song string, artist string, page string, firstName string, lastName string")
    kinds, scan = {}, playlists.ordered_scan
    monkeypatch.setattr(playlists, "ordered_scan", lambda df, keys, *a, **k: kinds.update({tuple(keys): dict(df.dtypes)}) or scan(df, keys, *a, **k))
    songs, steps = song_steps(log)
    assert set(kinds["sessionId",].values()) == {"bigint"}
    assert {(r.song, r.plays) for r in songs.collect()} == {("a", 2), ("b", 1)}
    assert {tuple(r) for r in steps.collect()} == {(1, 1, 0.5), (1, 2, 0.5)}
