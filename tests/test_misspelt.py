"""Typing errors against a comparison of all pairs. All texts are made up for the test."""

import random

from starmart.operators.misspelt import misspelt_pairs
from starmart.plans.misspellings import match_misspelt_plays


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def mistype(dice, text):
    for _ in range(dice.choice([0, 1, 1, 2, 3])):
        at = dice.randrange(len(text) + 1)
        text = text[:at] + dice.choice(["", "é", "b", "🙂"]) + text[at + dice.choice([0, 1]) :]
    return text


def test_equals_all_pairs(spark):
    dice = random.Random(6)
    words = ["", "a", "ab", "abc", "Über", "song of songs", "b" * 40, "the long and winding title " * 5, "ba", "🙂🙂"]
    catalogue = [(dice.choice(words) + dice.choice(["", "x", "yz"]), dice.choice(words)) for _ in range(60)] + [(None, "a")]
    plays = [("NextSong", mistype(dice, t), mistype(dice, n)) for t, n in catalogue * 4 if t is not None]
    plays += [("NextSong", " AB ", "ABC"), ("NextSong", None, "a"), ("Home", "ab", "ab")]
    found = match_misspelt_plays(
        spark.createDataFrame(plays, "page string, song string, artist string"),
        spark.createDataFrame(catalogue, "title string, artist_name string"),
    ).collect()

    def plain(text):
        return text.strip(" ").lower()

    known = {(plain(t), plain(n)) for t, n in catalogue if t is not None}
    asked = [(plain(s), plain(a)) for page, s, a in plays if page == "NextSong" and s is not None]
    expected = set()
    for pair in set(asked) - known:
        for other in known:
            distance = edit_distance(pair[0], other[0]) + edit_distance(pair[1], other[1])
            if distance <= 2:
                expected.add((*pair, *other, distance, asked.count(pair)))
    assert len(expected) > 50
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_only_look_ups_with_hits_fetch_texts(spark, capsys):
    asked = spark.createDataFrame([("a long sog", "artist")], "song string, artist string")
    known = spark.createDataFrame([("a long song", "artist"), ("other", "artist")], "title string, name string")
    found = misspelt_pairs(asked, known, {"song": "title", "artist": "name"})
    assert [tuple(row) for row in found.collect()] == [("a long sog", "artist", "a long song", "artist", 1)]
    found.explain("extended")
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert "Join LeftSemi" in plan
