"""Small column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so that aggregates skip it the way missing values are skipped."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def split_credits(c: str | Column, sep: str = ", ") -> Column:
    """Split an artist credit on a literal separator.

    NULL stays NULL, empty text gives ``[""]``, nothing is trimmed and repeats
    are kept.  The separator is quoted so it is matched literally.
    """
    return F.split(_col(c), "\\Q" + sep + "\\E", -1)


def duration_minutes(c: str | Column = "duration_ms") -> Column:
    """Milliseconds to minutes, unrounded."""
    return _col(c).cast("double") / F.lit(60000.0)


def seeded_hash(seed: int, c: str | Column) -> Column:
    """A 64-bit hash of a value mixed with a seed; the same on every run and partitioning."""
    return F.xxhash64(F.lit(int(seed)), _col(c))


def seeded_unit(seed: int, c: str | Column, resolution: int = 1_000_000) -> Column:
    """A pseudo-uniform number in [0, 1) derived from a seed and a value."""
    return F.pmod(seeded_hash(seed, c), F.lit(resolution)).cast("double") / F.lit(float(resolution))


# Word pattern: a word character followed by word characters or apostrophes;
# word characters are Unicode letters and digits and the underscore.
WORD_PATTERN = r"([\p{L}\p{N}_][\p{L}\p{N}_']*)"


def word_tokens(c: str | Column) -> Column:
    """Lower-cased words of a text column as an array (hyphens split words)."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(WORD_PATTERN), 1)
