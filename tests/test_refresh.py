"""End-to-end jobs on two inputs in one session: each result belongs to its own input."""

from __future__ import annotations

from trackscope.plans import catalog, refresh


def _expected(spark, folder):
    names = ("artist_popularity", "year_trends", "genre_analysis", "popularity_segments")
    return {name: getattr(catalog, name)(spark, folder).count() for name in names}


def test_gold_and_reports_follow_their_input(spark, small_dir, odd_dir):
    expected = {folder: _expected(spark, folder) for folder in (small_dir, odd_dir)}
    assert expected[small_dir] != expected[odd_dir]
    for folder in (small_dir, odd_dir, small_dir):
        rebuilt = dict(map(tuple, refresh.gold_rebuild(spark, folder).collect()))
        assert expected[folder].items() <= rebuilt.items()
        reports = {r["report"]: r for r in refresh.report_bundle(spark, folder).collect()}
        assert list(reports) == refresh.REPORTS
        assert reports["releases_by_year"]["rows"] == expected[folder]["year_trends"]
        assert reports["artist_tiers"]["rows"] == expected[folder]["artist_popularity"]


def test_full_refresh_counts_each_layer(spark, small_dir):
    layers = dict(map(tuple, refresh.full_refresh(spark, small_dir).collect()))
    assert layers["bronze"] == layers["silver"] == catalog.bronze_ingest(spark, small_dir).count()
    assert layers["gold"] >= _expected(spark, small_dir)["artist_popularity"]


def test_gold_stays_readable_while_it_is_rebuilt(spark, small_dir):
    earlier = refresh.built_gold(spark, small_dir)["artist_popularity"]
    refresh.built_gold(spark, small_dir)
    assert len(earlier.collect()) == catalog.artist_popularity(spark, small_dir).count()
