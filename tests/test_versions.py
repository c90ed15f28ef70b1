"""A job's result stays readable after the job has run on another folder."""

from __future__ import annotations

import pytest

from trackscope.plans import catalog, exports, store

JOBS = [
    catalog.bronze_ingest, catalog.silver_clean, catalog.silver_clean_semicolon,
    store.csv_scan, store.store_silver_refresh, exports.silver_encode_records,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_earlier_results_stay(spark, small_dir, odd_dir, job):
    first = job(spark, small_dir)
    rows = first.count()
    second = job(spark, odd_dir)
    assert second.count() != rows
    assert len(first.collect()) == rows
