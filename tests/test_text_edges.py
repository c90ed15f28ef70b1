"""Texts at the edges: very long fields, outer spaces, line ends and word joiners; and gold of several inputs."""

from __future__ import annotations

from trackscope.functions.columns import word_tokens
from trackscope.functions.dates import release_year
from trackscope.operators.layers import select_available
from trackscope.operators.profile import feature_correlation
from trackscope.plans import refresh
from trackscope.sources.csv_lines import HEADER, parse_csv_lines
from trackscope.sources.sinks import read_csv, write_csv


def test_long_csv_fields_do_not_exhaust_the_parser(spark):
    # Made-up lines: a quoted title of 200,000 characters, and one whose quote never closes.
    title = "x" * 100_000 + '""' + "," * 100_000
    names = HEADER.split(",")[1:]
    fields = ["t1" if n == "track_id" else f'"{title}"' if n == "track_name" else "" for n in names]
    lines = [HEADER, "1," + ",".join(fields), '2,"' + "y" * 200_000]
    rows = [(i, "a.csv", i, x) for i, x in enumerate(lines)]
    scan = parse_csv_lines(spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string"))
    assert [r.track_name for r in scan.rows.collect()] == [title.replace('""', '"')]
    assert scan.quarantine.count() == 1


def test_csv_export_keeps_outer_spaces(spark, tmp_path):
    write_csv(spark.createDataFrame([(" lead", "trail ")], "a string, b string"), str(tmp_path / "out"))
    back = spark.read.option("header", "true").csv(str(tmp_path / "out"))
    assert [tuple(r) for r in back.collect()] == [(" lead", "trail ")]


def test_constant_feature_has_no_correlation(spark):
    df = spark.createDataFrame([(0.1, float(i)) for i in range(50)], "a double, b double")
    got = {(r.feature_a, r.feature_b): r.correlation for r in feature_correlation(df, ["a", "b"]).collect()}
    assert got[("a", "a")] is None and got[("a", "b")] is None and got[("b", "b")] == 1.0


def test_release_year_takes_the_whole_text_and_words_end_at_joiners(spark):
    df = spark.createDataFrame([("1850\n", "a‿b c_d'e")], "d string, w string")
    row = df.select(release_year("d").alias("y"), word_tokens("w").alias("t")).first()
    assert row.y is None and row.t == ["a", "b", "c_d'e"]


def test_gold_jobs_follow_their_own_input(spark, small_dir, odd_dir):
    counts = {}
    for folder in (small_dir, odd_dir, small_dir):
        rows = {r.table_name: r.rows for r in refresh.gold_rebuild(spark, folder).collect()}
        assert counts.setdefault(folder, rows) == rows
        assert refresh.report_bundle(spark, folder).count() == len(refresh.REPORTS)
    tracks = {f: spark.read.parquet(f + "/track_rows.parquet").select("artists").distinct().count() for f in counts}
    assert (counts[small_dir] != counts[odd_dir]) == (tracks[small_dir] != tracks[odd_dir])


def test_csv_fields_with_line_breaks_read_back(spark, tmp_path):
    """Texts made up for the test."""
    rows = [(1, 'two\nlines, "quoted"'), (2, "\r\nstarts with a break"), (3, " edge "), (4, None)]
    frame = spark.createDataFrame(rows, "id long, text string")
    assert write_csv(frame, str(tmp_path / "csv")) == 4
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "csv"), frame.schema).collect())) == rows


def test_available_columns_keep_the_wanted_order(spark):
    frame = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert select_available(frame, ["c", "x", "a"]) == ["c", "a"]
    assert select_available(frame, ["x"]) == []
