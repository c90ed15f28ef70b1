"""Column functions and small operators on rows built by the tests."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from trackscope.functions.columns import split_credits
from trackscope.functions.dates import release_year
from trackscope.operators.layers import first_per_key, latest_per_key
from trackscope.operators.profile import describe_numeric, histogram
from trackscope.operators.standardize import standardize


def test_release_year_formats(spark):
    cases = {
        "2020-1-5": 2020, "1999-07": 1999, "5-3-2001": 2001, "12/31/1999": 1999, "1850": 1850, "2999": 2999,
        "2020-02-30": 2020, "2020-01-01T00:00:00": 2020, "1850-02-30": None, "2999x": None, "31-02-2001": None,
        "0000": None, "99": None, "": None, "unknown": None, " 2020": None, "2020 remaster": 2020,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r["s"]: r["y"] for r in df.select("s", release_year("s").alias("y")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_split_credits(spark):
    df = spark.createDataFrame([("A;B",), ("A, B",), (None,), ("",)], "a string")
    comma = [r[0] for r in df.select(split_credits("a", ", ")).collect()]
    semi = [r[0] for r in df.select(split_credits("a", ";")).collect()]
    assert comma == [["A;B"], ["A", "B"], None, [""]]
    assert semi == [["A", "B"], ["A, B"], None, [""]]


def test_last_and_first_per_key(spark):
    df = spark.createDataFrame([("x", 0, "old"), ("x", 7, "new"), ("y", 3, "only")], "k string, pos long, v string")
    assert sorted(tuple(r) for r in latest_per_key(df, "k", "pos").collect()) == [("x", 7, "new"), ("y", 3, "only")]
    assert sorted(tuple(r) for r in first_per_key(df, "k", "pos").collect()) == [("x", 0, "old"), ("y", 3, "only")]
    # The same row twice (a resent line) is kept once when repeats are declared.
    dup = df.unionByName(df.where("pos = 7"))
    assert latest_per_key(dup, "k", "pos", repeats=True).count() == 2


def test_standardize_population(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, c double")
    z, _ = standardize(df, ["a", "c"])
    rows = z.collect()
    assert [round(r["a"], 6) for r in rows] == [-1.224745, 0.0, 1.224745]
    assert [r["c"] for r in rows] == [0.0, 0.0, 0.0]


def test_interpolated_quartiles(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "v long")
    r = describe_numeric(df).collect()[0]
    assert (r["q1"], r["median"], r["q3"]) == (1.75, 2.5, 4.75)
    assert math.isclose(r["std"], 4.0824829046386, rel_tol=1e-9)


def test_histogram_maximum_in_last_bin(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 10]], "v double")
    h = histogram(df, "v", 5).collect()
    assert [r["track_count"] for r in h] == [2, 2, 0, 0, 1]
    const = histogram(spark.createDataFrame([(4.0,), (4.0,)], "v double"), "v", 3).collect()
    assert const[0]["bin_start"] == 3.5 and sum(r["track_count"] for r in const) == 2
    assert histogram(df.where(F.lit(False)), "v", 3).count() == 0


def test_bounded_memory_quartiles_match_exact(spark):
    from trackscope.operators.profile import exact_quantiles

    # Made-up column with heavy ties and a long tail.
    rows = [(None if v is None else float(v),) for v in [1] * 500 + list(range(2000)) + [7] * 300 + [None] * 10]
    df = spark.createDataFrame(rows, "v double")
    got = exact_quantiles(df, ["v"], [0.0, 0.25, 0.5, 0.75, 0.9, 1.0])
    exact = df.agg(F.percentile("v", [0.0, 0.25, 0.5, 0.75, 0.9, 1.0])).first()[0]
    assert [got[("v", p)] for p in [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]] == exact
