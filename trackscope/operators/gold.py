"""Gold summaries: per artist, release year, genre and popularity segment.

All are single-key group-bys with partial (map-side) aggregation, so a hot
artist or genre is combined inside each task before the shuffle.  Means skip
NULLs; counts count rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackscope.functions.segments import SEGMENTS, popularity_ordinal, popularity_segment
from trackscope.operators.layers import BRONZE_SQL, SILVER_SQL, filter_present


def _avg(c: str, alias: str | None = None):
    return F.avg(F.col(c).cast("double")).alias(alias or f"avg_{c}")


def artist_popularity(silver: DataFrame, artist_col: str = "artists") -> DataFrame:
    """Per credited artist: track count, mean popularity, duration and features, explicit share, release range.

    The artist list is exploded (a list naming an artist twice counts twice);
    NULL and empty names are dropped; names are exact strings.  Ordered by
    ``track_count`` descending, then ``artists``.
    """
    exploded = silver.select(
        F.explode(F.col(artist_col)).alias("artists"),
        "popularity",
        "duration_min",
        "danceability",
        "energy",
        "acousticness",
        "explicit",
        "release_date",
    )
    present = filter_present(exploded, "artists")
    agg = present.groupBy("artists").agg(
        F.count(F.lit(1)).alias("track_count"),
        _avg("popularity"),
        _avg("duration_min", "avg_duration"),
        _avg("danceability"),
        _avg("energy"),
        _avg("acousticness"),
        _avg("explicit", "explicit_track_ratio"),
        F.min("release_date").alias("earliest_release"),
        F.max("release_date").alias("latest_release"),
    )
    return agg.orderBy(F.desc("track_count"), F.asc("artists"))


def year_trends(silver: DataFrame) -> DataFrame:
    """Per release year (NULL years dropped): count, mean popularity, duration, features, explicit share."""
    agg = (
        silver.where(F.col("release_year").isNotNull())
        .groupBy(F.col("release_year").cast("int").alias("release_year"))
        .agg(
            F.count(F.lit(1)).alias("track_count"),
            _avg("popularity"),
            _avg("duration_min", "avg_duration"),
            _avg("danceability"),
            _avg("energy"),
            _avg("acousticness"),
            _avg("valence"),
            _avg("explicit", "explicit_ratio"),
        )
    )
    return agg.orderBy("release_year")


def genre_analysis(silver: DataFrame) -> DataFrame:
    """Per genre: count, mean popularity and features, ordered by count descending, then genre.

    Uses a ``genres`` list column when the table has one, else ``track_genre``.
    """
    if "genres" in silver.columns and isinstance(silver.schema["genres"].dataType, T.ArrayType):
        base = silver.select(F.explode("genres").alias("genres"), *_GENRE_VALUES)
    elif "genres" in silver.columns:
        base = silver.select(F.col("genres"), *_GENRE_VALUES)
    else:
        base = silver.select(F.col("track_genre").alias("genres"), *_GENRE_VALUES)
    agg = filter_present(base, "genres").groupBy("genres").agg(
        F.count(F.lit(1)).alias("track_count"),
        *[_avg(c) for c in _GENRE_VALUES],
    )
    return agg.orderBy(F.desc("track_count"), F.asc("genres"))


_GENRE_VALUES = ["popularity", "danceability", "energy", "acousticness", "valence", "tempo"]
_SEGMENT_VALUES = ["danceability", "energy", "acousticness", "valence", "tempo"]


def segment_table(spark: SparkSession) -> DataFrame:
    """The five segment labels with their ordinals: a fixed five-row table."""
    return spark.createDataFrame(
        [(label, i + 1) for i, (label, _, _) in enumerate(SEGMENTS)],
        "popularity_segment string, ordinal int",
    )


def popularity_labels(silver: DataFrame, include_lowest: bool = False) -> DataFrame:
    """Every track with its popularity segment and the segment's ordinal (NULL when outside the bins)."""
    return silver.select(
        "track_id",
        "popularity",
        popularity_segment("popularity", include_lowest).alias("popularity_segment"),
        popularity_ordinal("popularity", include_lowest).alias("segment_ordinal"),
    )


def popularity_segments(silver: DataFrame, include_lowest: bool = False) -> DataFrame:
    """Audio-feature profile per popularity segment: always five rows in bin order.

    An empty segment has count 0 and NULL means.  The five-row label table is
    broadcast; its size is fixed.
    """
    spark = silver.sparkSession
    labelled = silver.select(
        popularity_segment("popularity", include_lowest).alias("popularity_segment"),
        *_SEGMENT_VALUES,
        "explicit",
    ).where(F.col("popularity_segment").isNotNull())
    agg = labelled.groupBy("popularity_segment").agg(
        F.count(F.lit(1)).alias("track_count"),
        *[_avg(c) for c in _SEGMENT_VALUES],
        _avg("explicit", "explicit_ratio"),
    )
    joined = F.broadcast(segment_table(spark)).join(agg, "popularity_segment", "left")
    return joined.select(
        "popularity_segment",
        F.coalesce("track_count", F.lit(0).cast("long")).alias("track_count"),
        *[f"avg_{c}" for c in _SEGMENT_VALUES],
        "explicit_ratio",
        "ordinal",
    ).orderBy("ordinal").drop("ordinal")


# DuckDB reference SQL for the gold summaries, over the raw ``track_rows`` view.
ARTIST_POPULARITY_SQL = "WITH " + SILVER_SQL + """,
exploded AS (SELECT unnest(artists) AS artists, * EXCLUDE (artists) FROM silver)
SELECT artists, count(*) AS track_count, avg(popularity) AS avg_popularity, avg(duration_min) AS avg_duration,
       avg(danceability) AS avg_danceability, avg(energy) AS avg_energy, avg(acousticness) AS avg_acousticness,
       avg(CAST(explicit AS DOUBLE)) AS explicit_track_ratio,
       min(release_date) AS earliest_release, max(release_date) AS latest_release
FROM exploded WHERE artists IS NOT NULL AND artists <> ''
GROUP BY artists ORDER BY track_count DESC, artists"""

# Same summary with credits split on ";".
ARTIST_POPULARITY_SPLIT_CREDITS_SQL = ARTIST_POPULARITY_SQL.replace(
    "string_split(artists, ', ')", "string_split(artists, ';')"
)

# Per release year of the stamped catalog (a single year).
YEAR_TRENDS_SQL = "WITH " + SILVER_SQL + """
SELECT release_year, count(*) AS track_count, avg(popularity) AS avg_popularity, avg(duration_min) AS avg_duration,
       avg(danceability) AS avg_danceability, avg(energy) AS avg_energy, avg(acousticness) AS avg_acousticness,
       avg(valence) AS avg_valence, avg(CAST(explicit AS DOUBLE)) AS explicit_ratio
FROM silver WHERE release_year IS NOT NULL GROUP BY release_year ORDER BY release_year"""

# Per genre label.
GENRE_ANALYSIS_SQL = "WITH " + BRONZE_SQL + """
SELECT track_genre AS genres, count(*) AS track_count, avg(popularity) AS avg_popularity,
       avg(danceability) AS avg_danceability, avg(energy) AS avg_energy, avg(acousticness) AS avg_acousticness,
       avg(valence) AS avg_valence, avg(tempo) AS avg_tempo
FROM bronze WHERE track_genre IS NOT NULL AND track_genre <> ''
GROUP BY track_genre ORDER BY track_count DESC, genres"""

_SEGMENT_CASE = """CASE WHEN popularity > 0 AND popularity <= 20 THEN 'Very Low'
            WHEN popularity > 20 AND popularity <= 40 THEN 'Low'
            WHEN popularity > 40 AND popularity <= 60 THEN 'Medium'
            WHEN popularity > 60 AND popularity <= 80 THEN 'High'
            WHEN popularity > 80 AND popularity <= 100 THEN 'Very High' END"""

_SEGMENT_LABELS_SQL = """labels AS (
  SELECT * FROM (VALUES ('Very Low', 1), ('Low', 2), ('Medium', 3), ('High', 4), ('Very High', 5))
  AS t(popularity_segment, ordinal)
)"""

# Audio-feature profile per popularity segment, five rows.
POPULARITY_SEGMENTS_SQL = "WITH " + BRONZE_SQL + ",\n" + _SEGMENT_LABELS_SQL + """,
seg AS (SELECT """ + _SEGMENT_CASE + """ AS popularity_segment, * FROM bronze),
agg AS (
  SELECT popularity_segment, count(*) AS track_count, avg(danceability) AS avg_danceability,
         avg(energy) AS avg_energy, avg(acousticness) AS avg_acousticness, avg(valence) AS avg_valence,
         avg(tempo) AS avg_tempo, avg(CAST(explicit AS DOUBLE)) AS explicit_ratio
  FROM seg WHERE popularity_segment IS NOT NULL GROUP BY popularity_segment
)
SELECT l.popularity_segment, coalesce(a.track_count, 0) AS track_count, a.avg_danceability, a.avg_energy,
       a.avg_acousticness, a.avg_valence, a.avg_tempo, a.explicit_ratio
FROM labels l LEFT JOIN agg a USING (popularity_segment) ORDER BY l.ordinal"""

# Same profile with popularity 0 in the lowest segment.
POPULARITY_SEGMENTS_INCLUDE_ZERO_SQL = POPULARITY_SEGMENTS_SQL.replace(
    "WHEN popularity > 0 AND popularity <= 20", "WHEN popularity >= 0 AND popularity <= 20"
)

# Segment label and ordinal per track.
POPULARITY_LABELS_SQL = "WITH " + BRONZE_SQL + ",\n" + _SEGMENT_LABELS_SQL + """,
seg AS (SELECT track_id, popularity, """ + _SEGMENT_CASE + """ AS popularity_segment FROM bronze)
SELECT s.track_id, s.popularity, s.popularity_segment, CAST(l.ordinal AS INTEGER) AS segment_ordinal
FROM seg s LEFT JOIN labels l USING (popularity_segment)"""
