"""Songs that are listed under several track ids, found by title and credited names."""

from __future__ import annotations

import hashlib
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackscope.functions.columns import split_credits
from trackscope.operators._shipping import ship_by_value
from trackscope.sources.materialize import materialize


def plain_text(text: str) -> str:
    """Text for comparison: composed (NFC), lower-cased, single spaces and none at the ends."""
    return " ".join(unicodedata.normalize("NFC", text).lower().split())


def digest_song(title: str | None, names) -> bytes | None:
    """Digest of a title and its set of names; None without a title or without any name."""
    title = plain_text(title or "")
    credited = sorted({plain_text(name) for name in (names if names is not None else ()) if name} - {""})
    if not (title and credited):
        return None
    digest = hashlib.sha256()
    for part in (title, *credited):
        digest.update(b"%d:" % len(part.encode()) + part.encode())
    return digest.digest()


def song_key(title: str | Column = "track_name", artists: str | Column = "artists", artist_sep: str = ";") -> Column:
    """The same bytes for rows of one song, NULL for rows without a title or names.

    Titles and names are compared as :func:`plain_text`; the order of names,
    repeats and empty names don't matter.  Spark has no Unicode normalization,
    hence the pandas function.
    """

    @F.pandas_udf("binary")
    def digests(titles: pd.Series, names: pd.Series) -> pd.Series:
        return pd.Series(map(digest_song, titles, names), dtype=object)

    return digests(title, split_credits(artists, artist_sep))


def song_identity(tracks: DataFrame, artist_sep: str = ";") -> DataFrame:
    """``track_id, song_id, versions`` from tracks with ``track_id, track_name, artists, popularity``.

    ``song_id`` is the song's most popular track (missing popularity last, then
    the smallest id) and ``versions`` its number of tracks.  A track without a
    title or names is a song of its own.
    """
    keyed = tracks.select("track_id", "popularity", song_key(artist_sep=artist_sep).alias("song"))
    keyed = materialize(keyed, "song-keys")
    # The smallest pair is the most popular track; without popularity it comes last.
    rank = F.struct(-F.coalesce(F.col("popularity").cast("double"), F.lit(float("-inf"))), "track_id")
    songs = keyed.where("song is not null").groupBy("song").agg(F.min(rank)["track_id"].alias("song_id"), F.count("*").alias("versions"))
    songs = materialize(songs, "songs")
    listed = keyed.join(songs, "song", "left")
    return listed.select(
        "track_id", F.coalesce("song_id", "track_id").alias("song_id"), F.coalesce("versions", F.lit(1)).cast("long").alias("versions")
    )


ship_by_value(__name__)
