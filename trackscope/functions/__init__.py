"""Column-level functions: built-in Spark expressions, no Python UDFs."""

from trackscope.functions.columns import (
    nan_to_null,
    split_credits,
    duration_minutes,
    seeded_hash,
    seeded_unit,
    word_tokens,
)
from trackscope.functions.dates import release_year

__all__ = [
    "duration_minutes",
    "nan_to_null",
    "release_year",
    "seeded_hash",
    "seeded_unit",
    "split_credits",
    "word_tokens",
]
