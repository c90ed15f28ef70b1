"""Jobs over the raw catalog rows: layers, gold summaries, reports and profiles.

Each job reads ``track_rows`` from ``folder`` and returns a DataFrame.  Jobs
that maintain a layer table write it under their job folder and return the
table read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackscope.functions.dates import release_year
from trackscope.operators import gold, layers, network, profile, reports, songs
from trackscope.operators import quality_gate as gate
from trackscope.session import job_root
from trackscope.sources.materialize import materialize
from trackscope.sources.tables import read_track_rows
from trackscope.sources.versions import replace_table


def load_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze computed from the raw rows (not stored)."""
    return layers.bronze_tracks(read_track_rows(spark, folder))


def load_silver(spark: SparkSession, folder: str, artist_sep: str = ", ", **kwargs) -> DataFrame:
    """Silver computed from the raw rows (not stored)."""
    return layers.clean_tracks(load_bronze(spark, folder), artist_sep=artist_sep, **kwargs)


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the bronze table with one row per track id (highest ``src_pos`` wins) and return it."""
    path = job_root(spark, "bronze_ingest") + "/bronze"
    table, _ = replace_table(load_bronze(spark, folder), path)
    return table


def ingest_dedup_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows, distinct tracks, rows lost to repeated ids and the largest id group."""
    return layers.ingest_dedup_stats(read_track_rows(spark, folder))


def silver_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the silver table (artists split on ", ") and return it."""
    path = job_root(spark, "silver_clean") + "/silver"
    table, _ = replace_table(load_silver(spark, folder), path)
    return table


def silver_clean_semicolon(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the silver table with artists split on ";", the separator the data uses, and return it."""
    path = job_root(spark, "silver_clean_semicolon") + "/silver"
    table, _ = replace_table(load_silver(spark, folder, artist_sep=";"), path)
    return table


def artist_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Per credited artist summary (credits split on ", ")."""
    return gold.artist_popularity(load_silver(spark, folder))


def artist_popularity_split_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Per credited artist summary with credits split on ";" so collaborators count apart."""
    return gold.artist_popularity(load_silver(spark, folder, artist_sep=";"))


def year_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Per release year summary of the stamped catalog."""
    return gold.year_trends(load_silver(spark, folder))


def year_trends_by_release_date(spark: SparkSession, folder: str) -> DataFrame:
    """Per release year summary with years parsed from the raw release-date text."""
    return gold.year_trends(load_silver(spark, folder, release_from_text=True))


def release_years(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row's release year parsed from its free-text release date."""
    raw = read_track_rows(spark, folder)
    return raw.select("src_pos", "release_date_raw", release_year("release_date_raw").alias("release_year"))


def track_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Every genre that each track is listed under.

    Stores the silver tracks with these lists as a further column, and the
    genre summary that counts a track in each genre of its list.
    """
    root = job_root(spark, "track_genres")
    lists, _ = replace_table(layers.listed_genres(read_track_rows(spark, folder)), root + "/genres")
    silver, _ = replace_table(load_silver(spark, folder).join(lists, "id", "left"), root + "/silver")
    replace_table(gold.genre_analysis(silver), root + "/genre_analysis")
    return lists


def genre_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre summary."""
    return gold.genre_analysis(load_silver(spark, folder))


def popularity_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Audio-feature profile per popularity segment; popularity 0 in none."""
    return gold.popularity_segments(load_silver(spark, folder))


def popularity_segments_include_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Audio-feature profile per popularity segment with popularity 0 in the lowest band."""
    return gold.popularity_segments(load_silver(spark, folder), include_lowest=True)


def popularity_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every track with its popularity segment and ordinal."""
    return gold.popularity_labels(load_silver(spark, folder))


def record_sample(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` bronze rows by track id."""
    return layers.record_sample(load_bronze(spark, folder), n)


def most_listed_track(raw: DataFrame) -> DataFrame:
    """One row: the track id with the most raw rows (ties by id), the catalog's most re-listed track."""
    counts = raw.groupBy("track_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("track_id")).limit(1).select(F.col("track_id").alias("id"))


#: Stands for the id of the most re-listed track.
MOST_LISTED = "(most listed)"


def track_lookup(spark: SparkSession, folder: str, track_id: str | None = MOST_LISTED) -> DataFrame:
    """The silver row of one track, by default the most re-listed one; no row for an unknown or null id."""
    silver = load_silver(spark, folder)
    if track_id != MOST_LISTED:
        return layers.lookup_track(silver, track_id)
    wanted = most_listed_track(read_track_rows(spark, folder))
    return silver.join(F.broadcast(wanted), "id", "left_semi").select(*silver.columns)


def top_artists(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 artists with the most tracks."""
    return reports.top_artists(gold.artist_popularity(load_silver(spark, folder)))


def top_artist_credits(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most credited individual names (credits split again on ";")."""
    return reports.top_artist_credits(load_silver(spark, folder))


def releases_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks per release year."""
    return reports.releases_by_year(gold.year_trends(load_silver(spark, folder)))


def segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks per popularity segment, in bin order."""
    return reports.segment_counts(gold.popularity_segments(load_silver(spark, folder)))


def segment_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each popularity segment's share of the segmented tracks."""
    return reports.segment_share(gold.popularity_segments(load_silver(spark, folder)))


def explicit_share(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks with and without explicit lyrics."""
    return reports.explicit_share(load_silver(spark, folder))


def genre_word_freq(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of genre labels, the numbers behind the genre word cloud."""
    return reports.genre_word_freq(load_silver(spark, folder))


def top_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """The 1,000 most popular complete tracks."""
    return reports.top_tracks(load_silver(spark, folder))


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Column profile of silver."""
    return profile.table_profile(load_silver(spark, folder))


def missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Silver columns with missing values."""
    return profile.missing_counts(load_silver(spark, folder))


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Describe every numeric silver column with exact interpolated quartiles."""
    return profile.describe_numeric(load_silver(spark, folder))


def describe_numeric_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Describe every numeric silver column with approximate quartiles."""
    return profile.describe_numeric(load_silver(spark, folder), approx=True)


def popularity_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """30-bin histogram of popularity."""
    return profile.histogram(load_bronze(spark, folder), "popularity", 30)


def duration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """50-bin histogram of track length in minutes."""
    return profile.histogram(load_silver(spark, folder), "duration_min", 50)


def popularity_density(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel density of popularity on 200 points, scaled to the 30-bin histogram."""
    return profile.density_curve(load_bronze(spark, folder), "popularity", 200, 30)


def feature_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation matrix of the nine audio features, long form."""
    return profile.feature_correlation(load_bronze(spark, folder))


def popularity_box_by_explicit(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of popularity for explicit and non-explicit tracks."""
    return profile.box_stats(load_bronze(spark, folder), "explicit", "popularity")


def song_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Each track's song: its main track id and how many track ids list it."""
    columns = ["track_id", "src_pos", "track_name", "artists", "popularity"]
    return songs.song_identity(layers.latest_per_key(read_track_rows(spark, folder).select(columns), "track_id", "src_pos"))


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with missing or impossible values, and why.

    Writes the sound rows unchanged as the table to ingest, the others with
    their problems to a quarantine table, and the rows per rule as a report.
    """
    root = job_root(spark, "quality_gate")
    judged = materialize(gate.judge_rows(read_track_rows(spark, folder)), "judged-rows")
    replace_table(judged.where(F.size("problems") == 0).drop("problems"), root + "/sound")
    bad, _ = replace_table(judged.where(F.size("problems") > 0), root + "/quarantine")
    replace_table(gate.rule_counts(bad), root + "/report")
    return bad.select("src_pos", "track_id", "problems")


def artist_network(spark: SparkSession, folder: str) -> DataFrame:
    """Each linked artist's collaborators, shared tracks and weighted PageRank; also writes the links as a table."""
    tracks = layers.latest_per_key(read_track_rows(spark, folder).select("track_id", "src_pos", "artists"), "track_id", "src_pos")
    credits = materialize(network.joint_credits(tracks), "joint-credits")
    links, _ = replace_table(network.artist_links(credits), job_root(spark, "artist_network") + "/links")
    return network.artist_standing(credits, links)


# DuckDB reference SQL over the raw ``track_rows`` view.
_RELEASE_YEAR_CASE = """CASE
    WHEN regexp_full_match(r, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND TRY_CAST(substr(r, 1, 4) AS INTEGER) >= 1
         AND try_strptime(r, '%Y-%m-%d') IS NOT NULL THEN TRY_CAST(substr(r, 1, 4) AS INTEGER)
    WHEN regexp_full_match(r, '[0-9]{4}-[0-9]{1,2}') AND TRY_CAST(substr(r, 1, 4) AS INTEGER) >= 1
         AND TRY_CAST(split_part(r, '-', 2) AS INTEGER) BETWEEN 1 AND 12 THEN TRY_CAST(substr(r, 1, 4) AS INTEGER)
    WHEN regexp_full_match(r, '[0-9]{4}') AND TRY_CAST(r AS INTEGER) >= 1 THEN TRY_CAST(r AS INTEGER)
    WHEN regexp_full_match(r, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') AND TRY_CAST(split_part(r, '-', 3) AS INTEGER) >= 1
         AND try_strptime(r, '%d-%m-%Y') IS NOT NULL THEN TRY_CAST(split_part(r, '-', 3) AS INTEGER)
    WHEN regexp_full_match(r, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND TRY_CAST(split_part(r, '/', 3) AS INTEGER) >= 1
         AND try_strptime(r, '%m/%d/%Y') IS NOT NULL THEN TRY_CAST(split_part(r, '/', 3) AS INTEGER)
    WHEN regexp_matches(r, '^[0-9]{4}') AND TRY_CAST(substr(r, 1, 4) AS INTEGER) BETWEEN 1900 AND 2026
         THEN TRY_CAST(substr(r, 1, 4) AS INTEGER)
  END"""

# Release year of every raw row.
RELEASE_YEARS_SQL = (
    "SELECT src_pos, release_date_raw, CAST(" + _RELEASE_YEAR_CASE.replace("r,", "release_date_raw,").replace("(r ", "(release_date_raw ")
    + " AS INTEGER) AS release_year FROM track_rows"
)

# Year summary with years parsed from the raw text.
YEAR_TRENDS_BY_RELEASE_DATE_SQL = "WITH " + layers.SILVER_SQL + """,
y AS (SELECT *, CAST(""" + _RELEASE_YEAR_CASE.replace("r,", "release_date_raw,").replace("(r ", "(release_date_raw ") + """ AS INTEGER) AS yr FROM silver)
SELECT yr AS release_year, count(*) AS track_count, avg(popularity) AS avg_popularity, avg(duration_min) AS avg_duration,
       avg(danceability) AS avg_danceability, avg(energy) AS avg_energy, avg(acousticness) AS avg_acousticness,
       avg(valence) AS avg_valence, avg(CAST(explicit AS DOUBLE)) AS explicit_ratio
FROM y WHERE yr IS NOT NULL GROUP BY yr ORDER BY yr"""

# Silver row of the most re-listed track.
TRACK_LOOKUP_SQL = "WITH " + layers.SILVER_SQL + """,
hot AS (SELECT track_id FROM track_rows GROUP BY track_id ORDER BY count(*) DESC, track_id LIMIT 1)
SELECT * FROM silver WHERE id IN (SELECT track_id FROM hot)"""


def duplicate_track_report(spark: SparkSession, folder: str) -> DataFrame:
    """Track ids with more than one raw row: how many, how their genre and popularity vary, which row wins.

    An audit of the last-row-wins rule.  Distinct counts are planned as a
    two-level aggregate (per id and value, then per id), so a hot id is
    combined on the map side.
    """
    raw = read_track_rows(spark, folder)
    report = raw.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.countDistinct("track_genre").alias("distinct_genres"),
        F.countDistinct("popularity").alias("distinct_popularity"),
        F.min("popularity").alias("min_popularity"),
        F.max("popularity").alias("max_popularity"),
        F.max("src_pos").alias("last_src_pos"),
    )
    return report.where(F.col("raw_rows") > 1).orderBy(F.desc("raw_rows"), F.asc("track_id"))


# Repeated track ids with the spread of their genres and popularity.
DUPLICATE_TRACK_REPORT_SQL = """
SELECT track_id, count(*) AS raw_rows, count(DISTINCT track_genre) AS distinct_genres,
       count(DISTINCT popularity) AS distinct_popularity, min(popularity) AS min_popularity,
       max(popularity) AS max_popularity, max(src_pos) AS last_src_pos
FROM track_rows GROUP BY track_id HAVING count(*) > 1 ORDER BY raw_rows DESC, track_id"""


def artist_track_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Per credited artist (credits split on ";") and release year parsed from the raw text: tracks and mean popularity.

    Follows an artist's output over time.  Tracks without a parsable year,
    and NULL or empty names, are left out.  A single grouped aggregate with
    partial aggregation, so prolific artists are combined on the map side.
    """
    silver = load_silver(spark, folder, artist_sep=";", release_from_text=True)
    pairs = silver.select(F.explode("artists").alias("artist"), "release_year", "popularity").where(
        (F.col("artist") != "") & F.col("release_year").isNotNull()
    )
    return (
        pairs.groupBy("artist", "release_year")
        .agg(F.count(F.lit(1)).alias("track_count"), F.avg(F.col("popularity").cast("double")).alias("avg_popularity"))
        .orderBy("artist", "release_year")
    )


# Per artist and parsed release year.
ARTIST_TRACK_TRENDS_SQL = "WITH " + layers.SILVER_SQL.replace("string_split(artists, ', ')", "string_split(artists, ';')") + """,
y AS (SELECT *, CAST(""" + _RELEASE_YEAR_CASE.replace("r,", "release_date_raw,").replace("(r ", "(release_date_raw ") + """ AS INTEGER) AS yr FROM silver),
pairs AS (SELECT unnest(artists) AS artist, yr, popularity FROM y)
SELECT artist, yr AS release_year, count(*) AS track_count, avg(popularity) AS avg_popularity
FROM pairs WHERE artist IS NOT NULL AND artist <> '' AND yr IS NOT NULL
GROUP BY artist, yr ORDER BY artist, release_year"""

TRACK_GENRES_SQL = """SELECT track_id AS id,
       coalesce(list_sort(list(DISTINCT track_genre) FILTER (track_genre <> '')), []) AS genres
FROM track_rows GROUP BY track_id"""
