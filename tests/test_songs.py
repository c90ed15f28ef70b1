"""Song identity against a plain grouping; odd titles and names are made up for the tests."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict

import pytest

from trackscope.operators.songs import song_identity
from trackscope.plans import catalog


def plain_songs(tracks: list[tuple]) -> dict[str, tuple[str, int]]:
    """Song and number of versions of each (track_id, track_name, artists, popularity)."""

    def same(text: str) -> str:
        return re.sub(r"\s+", " ", unicodedata.normalize("NFC", text).lower()).strip()

    songs = defaultdict(list)
    for track_id, title, artists, popularity in tracks:
        names = frozenset(same(x) for x in (artists or "").split(";")) - {""}
        key = (same(title or ""), names) if same(title or "") and names else track_id
        songs[key].append((popularity is None, -(popularity or 0), track_id))
    return {x[2]: (min(own)[2], len(own)) for own in songs.values() for x in own}


def test_titles_and_names_are_compared_in_any_writing(spark):
    tracks = [
        ("a", "Tide", "Ann;Bo", 5), ("b", " tide ", "bo; ANN ;Ann", 9), ("c", "Tide - Live", "Ann;Bo", 99),
        ("d", "Café Noir", "Éva", None), ("e", "Café noir", "éva;;", None), ("f", "Tide", "Ann, Bo", 9),
        ("g", None, "Ann", 1), ("h", None, "Ann", 1), ("i", " ", "Ann", 1), ("j", "Tide", " ;", 1), ("k", "Tide", None, 1),
        ("Z", "tie", "x", 3), ("z", "TIE", "x", 3), ("y", "Tie", "X;x", None),
    ]
    frame = spark.createDataFrame(tracks, "track_id string, track_name string, artists string, popularity long")
    found = {r.track_id: (r.song_id, r.versions) for r in song_identity(frame).collect()}
    assert found == plain_songs(tracks)
    assert found["a"] == ("b", 2) and found["e"] == ("d", 2) and found["y"] == ("Z", 3) and found["g"] == ("g", 1)
    assert song_identity(frame.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
def test_catalog_songs(spark, request, scale):
    folder = request.getfixturevalue(scale)
    tracks = catalog.load_bronze(spark, folder).select("track_id", "track_name", "artists", "popularity").collect()
    found = {r.track_id: (r.song_id, r.versions) for r in catalog.song_identity(spark, folder).collect()}
    assert found == plain_songs([tuple(r) for r in tracks])
    assert all(found[song][0] == song for song, _ in found.values())
