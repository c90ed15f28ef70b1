"""Checking raw catalog rows for missing and impossible values before they are ingested."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackscope.functions.columns import nan_to_null
from trackscope.schema import FEATURES

#: Features that lie between 0 and 1.
SHARES = [name for name in FEATURES if name not in ("loudness", "tempo")]

RULES = ["missing", "popularity", "duration", "tempo", "feature"]

# White space in any script, so that a name of no-break spaces is empty too.
_BLANK = r"(?U)^\s*$"


def broken_rules() -> Column:
    """Names of the rules that a raw row breaks, in the order of ``RULES``.

    ``missing``: no title or artists (or blank ones), or a missing number;
    ``popularity`` outside 0 to 100; ``duration`` or ``tempo`` not above 0;
    ``feature`` outside 0 to 1.  A missing number breaks only ``missing``.
    """
    numbers = {name: nan_to_null(F.col(name).cast("double")) for name in ("popularity", "duration_ms", *FEATURES)}
    blank = [F.col(name).isNull() | F.col(name).rlike(_BLANK) for name in ("track_name", "artists")]
    broken = [
        reduce(or_, [*blank, *(x.isNull() for x in numbers.values())]),
        ~numbers["popularity"].between(0, 100),
        numbers["duration_ms"] <= 0,
        numbers["tempo"] <= 0,
        reduce(or_, [F.coalesce(~numbers[name].between(0, 1), F.lit(False)) for name in SHARES]),
    ]
    return F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in zip(RULES, broken)]))


def judge_rows(raw: DataFrame) -> DataFrame:
    """``raw`` with ``problems``, the rules that each row breaks (none: an empty list)."""
    return raw.withColumn("problems", broken_rules())


def rule_counts(judged: DataFrame) -> DataFrame:
    """``rule, rows`` for every rule, also those that no row breaks."""
    counts = judged.agg(*[F.count_if(F.array_contains("problems", name)).alias(name) for name in RULES])
    return counts.unpivot([], RULES, "rule", "rows")


# DuckDB reference SQL over the ``track_rows`` view.
QUALITY_GATE_SQL = f"""WITH n AS (
  SELECT src_pos, track_id, track_name, artists, popularity, duration_ms,
         {", ".join(f"CASE WHEN isnan({x}) THEN NULL ELSE {x} END AS {x}" for x in FEATURES)} FROM track_rows),
judged AS (SELECT src_pos, track_id, list_filter([
  CASE WHEN track_name IS NULL OR artists IS NULL OR regexp_full_match(track_name, '\\s*') OR regexp_full_match(artists, '\\s*')
       OR {" OR ".join(f"{x} IS NULL" for x in ("popularity", "duration_ms", *FEATURES))} THEN 'missing' END,
  CASE WHEN popularity < 0 OR popularity > 100 THEN 'popularity' END,
  CASE WHEN duration_ms <= 0 THEN 'duration' END,
  CASE WHEN tempo <= 0 THEN 'tempo' END,
  CASE WHEN {" OR ".join(f"{x} < 0 OR {x} > 1" for x in SHARES)} THEN 'feature' END], lambda x: x IS NOT NULL) AS problems FROM n)
SELECT * FROM judged WHERE len(problems) > 0"""
