"""trackscope: music-track catalog analytics on Spark.

Raw catalog rows are refined into bronze (one row per track id, last row
wins), silver (cleaned and derived columns) and gold (summaries, clusters,
recommendations) tables.  Every operator is a DataFrame-in, DataFrame-out
function; jobs in :mod:`trackscope.plans` wire them to tables on disk.
"""

from trackscope.schema import FEATURES, RAW_COLUMNS

__all__ = ["FEATURES", "RAW_COLUMNS"]
