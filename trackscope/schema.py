"""Schemas and fixed column lists of the track catalog."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine audio features used for clustering, similarity and correlation,
# in their canonical order.
FEATURES = [
    "danceability",
    "energy",
    "loudness",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
]

# Predictors of the popularity model: the audio features, then the explicit
# flag and the length in milliseconds.
POPULARITY_PREDICTORS = FEATURES + ["explicit", "duration_ms"]

# Raw catalog columns in export order, with their Spark types.
RAW_FIELDS = [
    ("src_pos", T.LongType()),
    ("track_id", T.StringType()),
    ("artists", T.StringType()),
    ("album_name", T.StringType()),
    ("track_name", T.StringType()),
    ("popularity", T.LongType()),
    ("duration_ms", T.LongType()),
    ("explicit", T.BooleanType()),
    ("danceability", T.DoubleType()),
    ("energy", T.DoubleType()),
    ("key", T.LongType()),
    ("loudness", T.DoubleType()),
    ("mode", T.LongType()),
    ("speechiness", T.DoubleType()),
    ("acousticness", T.DoubleType()),
    ("instrumentalness", T.DoubleType()),
    ("liveness", T.DoubleType()),
    ("valence", T.DoubleType()),
    ("tempo", T.DoubleType()),
    ("time_signature", T.LongType()),
    ("track_genre", T.StringType()),
    ("release_date_raw", T.StringType()),
]

RAW_COLUMNS = [name for name, _ in RAW_FIELDS]
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])

LONG_COLUMNS = [n for n, t in RAW_FIELDS if isinstance(t, T.LongType)]
DOUBLE_COLUMNS = [n for n, t in RAW_FIELDS if isinstance(t, T.DoubleType)]
STRING_COLUMNS = [n for n, t in RAW_FIELDS if isinstance(t, T.StringType)]

# Columns that silver adds after the raw ones, in order.
SILVER_EXTRA_FIELDS = [
    ("id", T.StringType()),
    ("duration_min", T.DoubleType()),
    ("release_date", T.TimestampNTZType()),
    ("release_year", T.IntegerType()),
    ("name", T.StringType()),
]


def silver_schema(include_release_raw: bool = True) -> T.StructType:
    """Schema of the silver table: raw columns with artists as a list, then the derived ones."""
    fields = []
    for name, dtype in RAW_FIELDS:
        if name == "release_date_raw" and not include_release_raw:
            continue
        if name == "artists":
            dtype = T.ArrayType(T.StringType())
        fields.append(T.StructField(name, dtype, True))
    fields += [T.StructField(n, t, True) for n, t in SILVER_EXTRA_FIELDS]
    return T.StructType(fields)


SILVER_SCHEMA = silver_schema()
SILVER_COLUMNS = SILVER_SCHEMA.fieldNames()

# Record schema of the key-value store's write log.
STORE_WRITES_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("key", T.StringType(), False),
        T.StructField("value", T.StringType(), True),
        T.StructField("written_at", T.TimestampType(), False),
    ]
)

# Requests for similar tracks.
REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("n_recommendations", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

# The catalog export as text lines.
CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Key prefixes of the store's layers.
STORE_PREFIX = "tracks:"
SILVER_PREFIX = "tracks:clean:"
GOLD_PREFIX = "tracks:gold:"
