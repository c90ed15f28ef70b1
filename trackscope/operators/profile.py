"""Profiles and statistics of a table: column profile, describe, histograms, density, correlation, box stats.

Each is a few global aggregates.  Scalars that later stages need (minimum,
maximum, count) are fetched as one small row, never the data itself.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackscope.functions.columns import nan_to_null
from trackscope.operators.layers import BRONZE_SQL, complete_cases
from trackscope.schema import FEATURES
from trackscope.sources.materialize import materialize

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _present(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    c = F.col(f"`{name}`")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        c = nan_to_null(c)
    return F.count(c)


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, type, rows, non-null (neither NULL nor NaN), missing, missing %.

    All counts come from a single aggregate over the table.
    """
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("__rows"), *[_present(df, c).alias(f"__n{i}") for i, c in enumerate(cols)])
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).cast("int").alias("position"),
                F.lit(c).alias("column_name"),
                F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                F.col(f"__n{i}").alias("non_null"),
            )
            for i, c in enumerate(cols)
        ]
    )
    rows = agg.select(F.col("__rows").alias("rows"), F.explode(entries).alias("e"))
    return rows.select(
        "e.position",
        "e.column_name",
        "e.data_type",
        "rows",
        "e.non_null",
        (F.col("rows") - F.col("e.non_null")).alias("missing"),
        F.coalesce(
            F.try_divide((F.col("rows") - F.col("e.non_null")) * F.lit(100.0), F.col("rows").cast("double")),
            F.lit(0.0),
        ).alias("missing_pct"),
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """Columns with at least one missing value, most missing first, then by position."""
    prof = table_profile(df)
    return prof.where(F.col("missing") > 0).orderBy(F.desc("missing"), F.asc("position")).select("column_name", "missing")


def numeric_columns(df: DataFrame) -> list[str]:
    """Numeric columns in table order; booleans are not numeric."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> dict:
    """Exact quantiles with linear interpolation at position (n - 1) p, for every column and p.

    Equal values are counted before they are shuffled; the counted values are
    then stored in order over range partitions, and the totals of each
    partition tell in which of them a wanted rank lies.  No task holds a whole
    column, and only totals and the wanted values reach the driver.  Returns
    ``{(col, p): value}``.
    """
    entries = [F.struct(F.lit(i).alias("c"), nan_to_null(F.col(f"`{c}`").cast("double")).alias("v")) for i, c in enumerate(cols)]
    values = df.select(F.inline(F.array(*entries))).where(F.col("v").isNotNull()).groupBy("c", "v").agg(F.count(F.lit(1)).alias("n"))
    ordered = materialize(values.repartitionByRange("c", "v").withColumn("part", F.spark_partition_id()), "counted_values")
    totals = ordered.groupBy("c", "part").agg(F.sum("n").alias("n")).orderBy("c", "part").collect()
    size, spans = dict.fromkeys(range(len(cols)), 0), []
    for r in totals:
        spans.append((r["c"], r["part"], size[r["c"]], size[r["c"]] + r["n"]))
        size[r["c"]] += r["n"]
    place = {(i, p): (size[i] - 1) * p for i in size for p in probs if size[i]}
    ranks = sorted({(i, min(int(at) + step, size[i] - 1)) for (i, _), at in place.items() for step in (0, 1)})
    wanted = [(i, part, rank - lo, rank) for i, rank in ranks for c, part, lo, hi in spans if c == i and lo <= rank < hi]
    if not wanted:
        return {(c, p): None for c in cols for p in probs}
    targets = F.broadcast(df.sparkSession.createDataFrame(wanted, "c int, part int, offset bigint, rank bigint"))
    running = ordered.join(targets.select("c", "part").distinct(), ["c", "part"], "left_semi").withColumn(
        "upto", F.sum("n").over(Window.partitionBy("c", "part").orderBy("v"))
    )
    hits = running.join(targets, ["c", "part"]).where((F.col("offset") < F.col("upto")) & (F.col("offset") >= F.col("upto") - F.col("n")))
    found = {(r["c"], r["rank"]): r["v"] for r in hits.select("c", "rank", "v").collect()}
    out = {}
    for i, c in enumerate(cols):
        for p in probs:
            at = place.get((i, p))
            low, high = (None, None) if at is None else (found[i, int(at)], found[i, min(int(at) + 1, size[i] - 1)])
            out[c, p] = None if at is None else low + (high - low) * (at - int(at))
    return out


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None, approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Per numeric column: count, mean, sample std, min, quartiles, max, all as doubles.

    Quartiles are exact with linear interpolation at position (n - 1) p, or
    with ``approx`` from ``percentile_approx`` at the given accuracy (rank
    error at most count / accuracy).  The statistics are a few scalars per
    column, so they are gathered first and the table is built from them.
    """
    spark = df.sparkSession
    cols = list(cols) if cols is not None else numeric_columns(df)
    probs = [0.25, 0.5, 0.75]
    vals = {c: nan_to_null(F.col(f"`{c}`").cast("double")) for c in cols}
    aggs = []
    for i, c in enumerate(cols):
        v = vals[c]
        aggs += [F.count(v).alias(f"c{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
        if approx:
            aggs.append(F.percentile_approx(v, probs, accuracy).alias(f"q{i}"))
    row = df.agg(*aggs).first()
    quart: dict = {}
    if approx:
        for i, c in enumerate(cols):
            q = row[f"q{i}"]
            for j, p in enumerate(probs):
                quart[(c, p)] = None if q is None else float(q[j])
    else:
        quart = exact_quantiles(df, cols, probs)
    out = []
    for i, c in enumerate(cols):
        def num(x):
            return None if x is None else float(x)

        out.append((c, int(row[f"c{i}"]), num(row[f"m{i}"]), num(row[f"s{i}"]), num(row[f"lo{i}"]),
                    *[num(quart.get((c, p))) for p in probs], num(row[f"hi{i}"])))
    schema = (
        "column_name string, count bigint, mean double, std double, min double, "
        "q1 double, median double, q3 double, max double"
    )
    return spark.createDataFrame(out, schema)


def _scalar_row(df: DataFrame, *aggs):
    return df.agg(*aggs).first()


def histogram(df: DataFrame, col: str, bins: int, value=None) -> DataFrame:
    """Equal-width histogram over [min, max] of the non-null values; the last bin also holds the maximum.

    When min = max the range is [min - 0.5, max + 0.5].  Every bin is present,
    empty ones with count 0; no values gives no rows.  Bin edges are
    ``lo + i * w``; a value's bin is computed from the edges so that values on
    an edge fall in the bin it opens.
    """
    v = (value if value is not None else F.col(col)).cast("double")
    values = df.select(nan_to_null(v).alias("v")).where(F.col("v").isNotNull())
    stats = _scalar_row(values, F.min("v").alias("lo"), F.max("v").alias("hi"))
    spark = df.sparkSession
    schema = "bin int, bin_start double, bin_end double, track_count bigint"
    if stats is None or stats["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(stats["lo"]), float(stats["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    n = int(bins)
    w = (hi - lo) / n
    guess = F.floor((F.col("v") - F.lit(lo)) / F.lit(w)).cast("int")
    start = F.lit(lo) + guess.cast("double") * F.lit(w)
    end = F.lit(lo) + (guess + 1).cast("double") * F.lit(w)
    adjusted = F.when(F.col("v") < start, guess - 1).when(F.col("v") >= end, guess + 1).otherwise(guess)
    binned = values.select(F.least(F.greatest(adjusted, F.lit(0)), F.lit(n - 1)).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("track_count"))
    grid = spark.range(n).select(F.col("id").cast("int").alias("bin"))
    return (
        F.broadcast(grid)
        .join(counts, "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + F.col("bin").cast("double") * F.lit(w)).alias("bin_start"),
            (F.lit(lo) + (F.col("bin") + 1).cast("double") * F.lit(w)).alias("bin_end"),
            F.coalesce("track_count", F.lit(0).cast("long")).alias("track_count"),
        )
        .orderBy("bin")
    )


def density_curve(df: DataFrame, col: str, points: int = 200, hist_bins: int = 30) -> DataFrame:
    """Gaussian kernel density of a column on an even grid from min to max, scaled to histogram counts.

    Bandwidth ``h = s * n^(-1/5)`` with ``s`` the sample std.  Values are
    first counted per distinct value, then each distinct value adds its
    weighted kernel to every grid point; the grid has a fixed size.  Fewer
    than two values, or ``s = 0``, gives no rows.
    """
    spark = df.sparkSession
    values = df.select(nan_to_null(F.col(col).cast("double")).alias("v")).where(F.col("v").isNotNull())
    st = _scalar_row(values, F.count("v").alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("lo"), F.max("v").alias("hi"))
    schema = "point int, x double, density double, scaled_count double"
    if st is None or st["n"] is None or st["n"] < 2 or not st["s"]:
        return spark.createDataFrame([], schema)
    n, s, lo, hi = int(st["n"]), float(st["s"]), float(st["lo"]), float(st["hi"])
    h = s * n ** (-0.2)
    step = (hi - lo) / (points - 1)
    grid = F.array(*[F.lit(lo + i * step) for i in range(points)])
    counts = values.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    spread = counts.select("v", "c", F.posexplode(grid).alias("point", "x"))
    kernel = F.exp(-F.pow((F.col("x") - F.col("v")) / F.lit(h), 2) / F.lit(2.0)) / F.lit(math.sqrt(2 * math.pi))
    sums = spread.groupBy("point", "x").agg(F.sum(F.col("c") * kernel).alias("k"))
    density = F.col("k") / F.lit(n * h)
    return sums.select(
        F.col("point").cast("int").alias("point"),
        "x",
        density.alias("density"),
        (density * F.lit(n * (hi - lo) / hist_bins)).alias("scaled_count"),
    ).orderBy("point")


def feature_correlation(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """Pearson correlation of every ordered pair of columns over rows with all of them present.

    Two small aggregates: the means, then sums of centred cross products
    (numerically stable, and each a single running sum).  A constant column,
    or fewer than two rows, gives NULL.
    """
    cols = list(cols)
    kept = complete_cases(df, cols).select(*[F.col(c).cast("double").alias(c) for c in cols])
    means_row = kept.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias(c) for c in cols],
        *[(F.min(c) < F.max(c)).alias(f"{c}_varies") for c in cols],
    ).first()
    n = int(means_row["n"])
    spark = df.sparkSession
    schema = "feature_a string, feature_b string, correlation double"
    if n < 2:
        return spark.createDataFrame([(a, b, None) for a in cols for b in cols], schema)
    means = {c: float(means_row[c]) for c in cols}
    centred = {c: F.col(c) - F.lit(means[c]) for c in cols}
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    sums = kept.agg(*[F.sum(centred[cols[i]] * centred[cols[j]]).alias(f"s{i}_{j}") for i, j in pairs])
    entries = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            sii, sjj, sij = F.col(f"s{i}_{i}"), F.col(f"s{j}_{j}"), F.col(f"s{lo}_{hi}")
            value = F.lit(1.0) if i == j else sij / F.sqrt(sii * sjj)
            entries.append(
                F.struct(
                    F.lit(a).alias("feature_a"),
                    F.lit(b).alias("feature_b"),
                    F.when(F.lit(means_row[f"{a}_varies"] and means_row[f"{b}_varies"]), value).cast("double").alias("correlation"),
                )
            )
    # One aggregate row exploded: rows come out in pair order without a sort.
    return sums.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def box_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Box-plot statistics per group: n, quartiles (linear interpolation), whiskers and outlier count.

    Whiskers are the furthest values within 1.5 IQR of the quartiles.  The
    per-group quartiles are joined back to the values to find them; that
    table has one row per group and is broadcast when small.
    """
    vals = df.select(F.col(group).alias("g"), nan_to_null(F.col(value).cast("double")).alias("v")).where(
        F.col("g").isNotNull() & F.col("v").isNotNull()
    )
    quart = vals.groupBy("g").agg(
        F.count(F.lit(1)).alias("n"), F.percentile("v", [0.25, 0.5, 0.75]).alias("q")
    ).select(
        "g",
        "n",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
    )
    fences = quart.select(
        "*",
        (F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("lo_fence"),
        (F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("hi_fence"),
    )
    joined = vals.join(fences, "g")
    # The low whisker is the smallest value at or above the low fence, so the
    # values below it are exactly those below the fence (and likewise above).
    both = joined.groupBy("g").agg(
        F.first("n").alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(F.col("v") >= F.col("lo_fence"), F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= F.col("hi_fence"), F.col("v"))).alias("whisker_high"),
        F.count(F.when((F.col("v") < F.col("lo_fence")) | (F.col("v") > F.col("hi_fence")), 1)).alias("outliers"),
    )
    return (
        both.select(
            F.col("g").alias(group), "n", "q1", "median", "q3", "whisker_low", "whisker_high",
            F.col("outliers").cast("long").alias("outliers"),
        )
        .orderBy(group)
    )


# DuckDB reference SQL for the profiles, over the raw ``track_rows`` view.
def _silver_profile_sql() -> str:
    from trackscope.operators.layers import SILVER_SQL
    from trackscope.schema import SILVER_SCHEMA

    parts = [
        f"SELECT {i + 1} AS position, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
        f'count(*) AS rows, count("{f.name}") AS non_null FROM silver'
        for i, f in enumerate(SILVER_SCHEMA.fields)
    ]
    return "WITH " + SILVER_SQL + ",\nprof AS (\n" + "\nUNION ALL ".join(parts) + "\n)"


TABLE_PROFILE_SQL = _silver_profile_sql() + """
SELECT CAST(position AS INTEGER) AS position, column_name, data_type, rows, non_null, rows - non_null AS missing,
       CASE WHEN rows = 0 THEN 0.0 ELSE 100.0 * (rows - non_null) / rows END AS missing_pct
FROM prof ORDER BY position"""

MISSING_COUNTS_SQL = _silver_profile_sql() + """
SELECT column_name, rows - non_null AS missing FROM prof WHERE rows - non_null > 0
ORDER BY missing DESC, position"""


def _describe_sql() -> str:
    from trackscope.operators.layers import SILVER_SQL
    from trackscope.schema import SILVER_SCHEMA

    numeric = [f.name for f in SILVER_SCHEMA.fields if isinstance(f.dataType, NUMERIC_TYPES)]
    parts = []
    for i, c in enumerate(numeric):
        v = f'CAST("{c}" AS DOUBLE)'
        parts.append(
            f"SELECT {i} AS pos, '{c}' AS column_name, count({v}) AS count, avg({v}) AS mean, "
            f"stddev_samp({v}) AS std, min({v}) AS min, quantile_cont({v}, 0.25) AS q1, "
            f"quantile_cont({v}, 0.5) AS median, quantile_cont({v}, 0.75) AS q3, max({v}) AS max FROM silver"
        )
    return (
        "WITH " + SILVER_SQL + ",\nd AS (\n" + "\nUNION ALL ".join(parts) + "\n)\n"
        "SELECT column_name, count, mean, std, min, q1, median, q3, max FROM d ORDER BY pos"
    )


DESCRIBE_NUMERIC_SQL = _describe_sql()


def _histogram_sql(value_expr: str, bins: int) -> str:
    from trackscope.operators.layers import SILVER_SQL

    return "WITH " + SILVER_SQL + f""",
v AS (SELECT CAST({value_expr} AS DOUBLE) AS v FROM silver WHERE {value_expr} IS NOT NULL),
st AS (SELECT min(v) AS mn, max(v) AS mx FROM v),
p AS (SELECT CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo, CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi
      FROM st WHERE mn IS NOT NULL),
bins AS (SELECT CAST(range AS INTEGER) AS bin, lo, hi, (hi - lo) / {bins} AS w FROM p, range({bins}))
SELECT b.bin, b.lo + b.bin * b.w AS bin_start, b.lo + (b.bin + 1) * b.w AS bin_end, count(v.v) AS track_count
FROM bins b LEFT JOIN v ON v.v >= b.lo + b.bin * b.w AND (v.v < b.lo + (b.bin + 1) * b.w OR b.bin = {bins - 1})
GROUP BY b.bin, b.lo, b.w ORDER BY b.bin"""


POPULARITY_HISTOGRAM_SQL = _histogram_sql("popularity", 30)
DURATION_HISTOGRAM_SQL = _histogram_sql("duration_min", 50)

POPULARITY_DENSITY_SQL = "WITH " + BRONZE_SQL + """,
v AS (SELECT CAST(popularity AS DOUBLE) AS v FROM bronze WHERE popularity IS NOT NULL),
st AS (SELECT count(*) AS n, stddev_samp(v) AS s, min(v) AS lo, max(v) AS hi FROM v),
p AS (SELECT n, s, lo, hi, s * pow(n, -0.2) AS h FROM st WHERE n >= 2 AND s > 0),
g AS (SELECT range AS point, lo + range * ((hi - lo) / 199) AS x FROM p, range(200))
SELECT CAST(g.point AS INTEGER) AS point, g.x,
       sum(exp(-pow((g.x - v.v) / p.h, 2) / 2) / sqrt(2 * pi())) / (p.n * p.h) AS density,
       sum(exp(-pow((g.x - v.v) / p.h, 2) / 2) / sqrt(2 * pi())) / (p.n * p.h) * p.n * (p.hi - p.lo) / 30
         AS scaled_count
FROM g, v, p GROUP BY g.point, g.x, p.n, p.h, p.hi, p.lo ORDER BY g.point"""


def _correlation_sql() -> str:
    from trackscope.operators.layers import BRONZE_SQL

    complete = " AND ".join(f"{c} IS NOT NULL" for c in FEATURES)
    parts = []
    for i, a in enumerate(FEATURES):
        for j, b in enumerate(FEATURES):
            value = "1.0" if i == j else f"covar_pop({a}, {b}) / (stddev_pop({a}) * stddev_pop({b}))"
            parts.append(
                f"SELECT {i * len(FEATURES) + j} AS pos, '{a}' AS feature_a, '{b}' AS feature_b, "
                f"CASE WHEN count(*) >= 2 AND stddev_pop({a}) > 0 AND stddev_pop({b}) > 0 THEN {value} END "
                f"AS correlation FROM kept"
            )
    return (
        "WITH " + BRONZE_SQL + f",\nkept AS (SELECT * FROM bronze WHERE {complete}),\nc AS (\n"
        + "\nUNION ALL ".join(parts)
        + "\n)\nSELECT feature_a, feature_b, correlation FROM c ORDER BY pos"
    )


FEATURE_CORRELATION_SQL = _correlation_sql()

POPULARITY_BOX_BY_EXPLICIT_SQL = "WITH " + BRONZE_SQL + """,
v AS (SELECT explicit AS g, CAST(popularity AS DOUBLE) AS v FROM bronze WHERE explicit IS NOT NULL AND popularity IS NOT NULL),
q AS (SELECT g, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY g),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lof, q3 + 1.5 * (q3 - q1) AS hif FROM q),
w AS (SELECT f.g, min(CASE WHEN v.v >= f.lof THEN v.v END) AS whisker_low,
             max(CASE WHEN v.v <= f.hif THEN v.v END) AS whisker_high FROM f JOIN v USING (g) GROUP BY f.g)
SELECT f.g AS explicit, f.n, f.q1, f.median, f.q3, w.whisker_low, w.whisker_high,
       (SELECT count(*) FROM v WHERE v.g = f.g AND (v.v < w.whisker_low OR v.v > w.whisker_high)) AS outliers
FROM f JOIN w USING (g) ORDER BY explicit"""
