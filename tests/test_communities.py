"""Artist communities against a plain comparison of all pairs. All rows are made up for the test."""

import random
from itertools import combinations

import pytest

from starmart.plans.communities import artist_coplay_components, linked_artists


def plain_components(rows, common):
    sessions = {}
    for session, artist in rows:
        if session is not None:
            sessions.setdefault(artist, set()).add(session)
    root = {a: a for a in sessions}

    def find(a):
        while root[a] != a:
            a = root[a]
        return a

    linked = set()
    for a, b in combinations(sessions, 2):
        if len(sessions[a] & sessions[b]) >= common:
            linked |= {a, b}
            low, high = sorted([find(a), find(b)])
            root[high] = low
    members = {}
    for a in linked:
        members.setdefault(find(a), []).append(a)
    return {(a, low, len(group)) for low, group in members.items() for a in group}


@pytest.mark.parametrize("common", [1, 3])
def test_equals_all_pairs_with_a_huge_session(spark, common):
    dice = random.Random(5)
    artists = [f"AR{i:03}" for i in range(200)]
    rows = [("huge", a) for a in artists] if common > 1 else []
    rows += [(None, a) for a in artists[:9]] * 4
    for i in range(500):
        # Sessions stay near one place of the list, so there are several communities.
        at = dice.randrange(25) * 8
        rows += [(f"s{i}", dice.choice(artists[at : at + 5])) for _ in range(dice.randrange(1, 5))]
    plays = spark.createDataFrame(rows, "session_id string, artist_id string")
    found = artist_coplay_components(plays, common).collect()
    expected = plain_components(rows, common)
    assert len({low for _, low, _ in expected}) > 5
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_no_plays(spark):
    assert artist_coplay_components(spark.createDataFrame([], "session_id string, artist_id string")).count() == 0


def test_a_community_needs_few_links(spark):
    """Hundred artists share all of ten sessions; one more meets the last of them only, in sessions with a more popular one."""
    rows = [(f"s{i}", f"AR{a:03}") for i in range(10) for a in range(100)] + [(f"t{i}", a) for i in range(3) for a in ("AR099", "late")]
    rows += [(f"t{i}", "ARhit") for i in range(2)] + [(f"u{i}", "ARhit") for i in range(20)]
    plays = spark.createDataFrame(rows, "session_id string, artist_id string")
    assert linked_artists(plays)[0].count() == 100
    assert {tuple(r) for r in artist_coplay_components(plays).collect()} == plain_components(rows, 3)
