"""Bronze and silver layers, and the row-level cleaning operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackscope.functions.columns import duration_minutes, nan_to_null, split_credits
from trackscope.functions.dates import release_year
from trackscope.schema import FEATURES, RAW_COLUMNS, SILVER_EXTRA_FIELDS

# Release stamp the refined catalog puts on every track.
STAMPED_RELEASE_DATE = "2020-01-01 00:00:00"
STAMPED_RELEASE_YEAR = 2020


def _extreme_per_key(df: DataFrame, key: str, order_col: str, pick) -> DataFrame:
    others = [c for c in df.columns if c not in (key, order_col)]
    packed = F.struct(F.col(order_col).alias("__order"), *[F.col(f"`{c}`") for c in others])
    picked = df.groupBy(key).agg(pick(packed).alias("__row"))
    out = []
    for c in df.columns:
        if c == key:
            out.append(F.col(f"`{key}`"))
        elif c == order_col:
            out.append(F.col("__row")["__order"].alias(order_col))
        else:
            out.append(F.col("__row")[c].alias(c))
    return picked.select(*out)


def latest_per_key(df: DataFrame, key: str, order_col: str, repeats: bool = False) -> DataFrame:
    """One row per ``key``: the row with the highest ``order_col`` (last write wins).

    The winning order value per key comes from a hash aggregate, which
    combines partially before its shuffle, so a key holding a large share of
    all rows is reduced on the map side.  The rows are then kept by a
    left-semi join on ``(key, order value)``: when the winners are small the
    planner broadcasts them and the rows are not shuffled at all; otherwise
    both sides are shuffled on the pair, which spreads a hot key's rows over
    all tasks.  Every output row is one input row unchanged.  ``order_col``
    must be unique within a key, unless ``repeats`` says that identical rows
    may repeat an order value (a resent line, a replayed batch); those are
    then kept once.
    """
    winners = df.groupBy(key).agg(F.max(order_col).alias(order_col))
    kept = df.join(winners, [key, order_col], "left_semi")
    if repeats:
        # Written as an aggregate: exceptAll fails on results of dropDuplicates.
        others = [c for c in df.columns if c not in (key, order_col)]
        kept = kept.groupBy(key, order_col).agg(F.count(F.lit(1)).alias("__n"), *[F.first(f"`{c}`").alias(c) for c in others])
    return kept.select(*[F.col(f"`{c}`") for c in df.columns])


def first_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per ``key``: the row with the lowest ``order_col`` (first row wins)."""
    return _extreme_per_key(df, key, order_col, F.min)


def nan_to_null_columns(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every double column."""
    doubles = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    if not doubles:
        return df
    return df.select(
        *[nan_to_null(F.col(f"`{c}`")).alias(c) if c in doubles else F.col(f"`{c}`") for c in df.columns]
    )


def listed_genres(raw: DataFrame) -> DataFrame:
    """``id, genres``: every different genre over all raw rows of a track, in code-point order.

    Missing and empty genres are dropped, so a track without any has an empty list.
    """
    genre = F.when(F.col("track_genre") != "", F.col("track_genre"))
    return raw.groupBy(F.col("track_id").alias("id")).agg(F.array_sort(F.collect_set(genre)).alias("genres"))


def bronze_tracks(raw: DataFrame, key: str = "track_id", order_col: str = "src_pos") -> DataFrame:
    """Bronze: one row per track id, the last raw row by ``order_col`` winning, NaN as NULL."""
    return nan_to_null_columns(latest_per_key(raw, key, order_col))


def clean_tracks(
    bronze: DataFrame,
    artist_sep: str = ", ",
    release_from_text: bool = False,
    release_text_col: str = "release_date_raw",
    max_year: int | None = None,
) -> DataFrame:
    """Silver: refine bronze rows.

    Adds ``id`` and ``name`` aliases of ``track_id`` and ``track_name`` (only
    where absent), splits the artist credit on the literal ``artist_sep``,
    adds ``duration_min`` and the release columns.  By default every track is
    stamped 2020-01-01 / 2020, the catalog's refined convention; with
    ``release_from_text`` the year is parsed from ``release_text_col``
    instead and ``release_date`` is the first day of that year.  No range
    checks and no null removal: bronze already holds one row per id.
    """
    cols = bronze.columns
    exprs: dict[str, Column] = {}
    artists_type = bronze.schema["artists"].dataType if "artists" in cols else None
    if isinstance(artists_type, T.StringType):
        exprs["artists"] = split_credits("artists", artist_sep)
    if "id" not in cols and "track_id" in cols:
        exprs["id"] = F.col("track_id")
    if "duration_ms" in cols:
        exprs["duration_min"] = duration_minutes("duration_ms")
    if release_from_text and release_text_col in cols:
        kwargs = {} if max_year is None else {"max_year": max_year}
        year = release_year(release_text_col, **kwargs)
        exprs["release_date"] = F.make_timestamp_ntz(year, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
        exprs["release_year"] = year
    elif "album_name" in cols:
        exprs["release_date"] = F.lit(STAMPED_RELEASE_DATE).cast("timestamp_ntz")
        exprs["release_year"] = F.lit(STAMPED_RELEASE_YEAR).cast("int")
    if "name" not in cols and "track_name" in cols:
        exprs["name"] = F.col("track_name")

    out = []
    for c in cols:
        out.append(exprs.pop(c).alias(c) if c in exprs else F.col(f"`{c}`"))
    for name, _ in SILVER_EXTRA_FIELDS:
        if name in exprs:
            out.append(exprs.pop(name).alias(name))
    return bronze.select(*out)


def silver_tracks(raw: DataFrame, artist_sep: str = ", ", **kwargs) -> DataFrame:
    """Raw rows to silver in one plan: bronze, then :func:`clean_tracks`."""
    return clean_tracks(bronze_tracks(raw), artist_sep=artist_sep, **kwargs)


def complete_cases(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """Rows with every listed column present."""
    return df.dropna(subset=list(cols))


def filter_present(df: DataFrame, col: str, allow_empty: bool = False) -> DataFrame:
    """Rows whose ``col`` is not NULL and, for text, not empty (no trimming)."""
    cond = F.col(col).isNotNull()
    if not allow_empty and isinstance(df.schema[col].dataType, T.StringType):
        cond = cond & (F.col(col) != "")
    return df.where(cond)


def fill_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Listed columns as doubles with missing values as 0 (booleans become 1/0)."""
    wanted = set(cols)
    return df.select(
        *[
            F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) if c in wanted else F.col(f"`{c}`")
            for c in df.columns
        ]
    )


def select_available(df: DataFrame, wanted: Sequence[str]) -> list[str]:
    """The wanted columns that exist in ``df``, in the wanted order."""
    have = set(df.columns)
    return [c for c in wanted if c in have]


def lookup_track(silver: DataFrame, track_id: str | None) -> DataFrame:
    """The silver row whose id equals ``track_id`` exactly; none for NULL."""
    if track_id is None:
        return silver.where(F.lit(False))
    return silver.where(F.col("id") == F.lit(track_id))


def record_sample(bronze: DataFrame, n: int = 5, key: str = "track_id") -> DataFrame:
    """The ``n`` rows of smallest key in binary order (a top-k, not a random sample)."""
    return bronze.orderBy(F.col(key).asc()).limit(int(n))


# DuckDB reference SQL over the raw table ``track_rows``: bronze as a CTE
# (last row by src_pos per track_id, NaN as NULL) and silver on top of it.
BRONZE_SQL = """
bronze AS (
  SELECT src_pos, track_id, artists, album_name, track_name, popularity, duration_ms, explicit,
         CASE WHEN isnan(danceability) THEN NULL ELSE danceability END AS danceability,
         CASE WHEN isnan(energy) THEN NULL ELSE energy END AS energy,
         key,
         CASE WHEN isnan(loudness) THEN NULL ELSE loudness END AS loudness,
         mode,
         CASE WHEN isnan(speechiness) THEN NULL ELSE speechiness END AS speechiness,
         CASE WHEN isnan(acousticness) THEN NULL ELSE acousticness END AS acousticness,
         CASE WHEN isnan(instrumentalness) THEN NULL ELSE instrumentalness END AS instrumentalness,
         CASE WHEN isnan(liveness) THEN NULL ELSE liveness END AS liveness,
         CASE WHEN isnan(valence) THEN NULL ELSE valence END AS valence,
         CASE WHEN isnan(tempo) THEN NULL ELSE tempo END AS tempo,
         time_signature, track_genre, release_date_raw
  FROM (SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY src_pos DESC) AS rn FROM track_rows)
  WHERE rn = 1
)"""

SILVER_SQL = BRONZE_SQL + """,
silver AS (
  SELECT src_pos, track_id, string_split(artists, ', ') AS artists, album_name, track_name, popularity,
         duration_ms, explicit, danceability, energy, key, loudness, mode, speechiness, acousticness,
         instrumentalness, liveness, valence, tempo, time_signature, track_genre, release_date_raw,
         track_id AS id, duration_ms / 60000.0 AS duration_min,
         TIMESTAMP '2020-01-01 00:00:00' AS release_date, CAST(2020 AS INTEGER) AS release_year,
         track_name AS name
  FROM bronze
)"""

# Bronze: every column of the winning raw row.
BRONZE_INGEST_SQL = "WITH " + BRONZE_SQL + "\nSELECT * FROM bronze"

# Silver with artists split on ", ".
SILVER_CLEAN_SQL = "WITH " + SILVER_SQL + "\nSELECT * FROM silver"

# Silver with artists split on ";".
SILVER_CLEAN_SEMICOLON_SQL = "WITH " + SILVER_SQL.replace("string_split(artists, ', ')", "string_split(artists, ';')") + (
    "\nSELECT * FROM silver"
)

# Raw-load statistics: rows, distinct ids, rows lost to repeats, largest group.
INGEST_DEDUP_STATS_SQL = """
SELECT count(*) AS raw_rows, count(DISTINCT track_id) AS tracks,
       count(*) - count(DISTINCT track_id) AS lost_rows,
       (count(*) - count(DISTINCT track_id)) / count(*) AS lost_ratio,
       (SELECT max(c) FROM (SELECT count(*) AS c FROM track_rows GROUP BY track_id)) AS max_rows_per_track
FROM track_rows"""

# First five bronze rows by track id.
RECORD_SAMPLE_SQL = "WITH " + BRONZE_SQL + "\nSELECT * FROM bronze ORDER BY track_id LIMIT 5"


def ingest_dedup_stats(raw: DataFrame, key: str = "track_id") -> DataFrame:
    """One row validating a keyed load: raw rows, distinct keys, rows lost, largest key group.

    Counts per key are aggregated partially before the shuffle, then one
    global aggregate reads the per-key counts.
    """
    per_key = raw.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    stats = per_key.agg(
        F.sum("n").cast("long").alias("raw_rows"),
        F.count(F.lit(1)).cast("long").alias("tracks"),
        F.max("n").cast("long").alias("max_rows_per_track"),
    )
    return stats.select(
        F.coalesce("raw_rows", F.lit(0).cast("long")).alias("raw_rows"),
        "tracks",
        (F.coalesce("raw_rows", F.lit(0).cast("long")) - F.col("tracks")).alias("lost_rows"),
        F.try_divide(F.col("raw_rows") - F.col("tracks"), F.col("raw_rows").cast("double")).alias("lost_ratio"),
        "max_rows_per_track",
    )


__all__ = [
    "BRONZE_SQL",
    "RAW_COLUMNS",
    "SILVER_SQL",
    "bronze_tracks",
    "clean_tracks",
    "complete_cases",
    "fill_missing",
    "filter_present",
    "first_per_key",
    "ingest_dedup_stats",
    "latest_per_key",
    "lookup_track",
    "nan_to_null_columns",
    "record_sample",
    "select_available",
    "silver_tracks",
]
