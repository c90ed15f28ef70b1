"""Z-scores with population statistics (a constant column becomes 0)."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ScaleStats(NamedTuple):
    """Mean and population standard deviation per column, and the row count they came from."""

    columns: list[str]
    means: list[float]
    stds: list[float]
    count: int

    def z(self, name: str, source: Column | None = None) -> Column:
        i = self.columns.index(name)
        c = (source if source is not None else F.col(name)).cast("double")
        std = self.stds[i]
        if not std:
            return F.when(c.isNotNull(), F.lit(0.0))
        return (c - F.lit(self.means[i])) / F.lit(std)


def scale_stats(df: DataFrame, cols: Sequence[str]) -> ScaleStats:
    """Means and population stds of ``cols`` in one aggregate; only these scalars reach the driver."""
    cols = list(cols)
    row = df.agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)],
    ).first()
    means = [float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0 for i in range(len(cols))]
    stds = [float(row[f"s{i}"]) if row[f"s{i}"] is not None else 0.0 for i in range(len(cols))]
    return ScaleStats(cols, means, stds, int(row["__n"]))


def standardize(df: DataFrame, cols: Sequence[str], stats: ScaleStats | None = None) -> tuple[DataFrame, ScaleStats]:
    """Replace ``cols`` by their z-scores; statistics are computed unless given (reuse them for query rows)."""
    stats = stats or scale_stats(df, cols)
    wanted = set(stats.columns)
    out = df.select(*[stats.z(c).alias(c) if c in wanted else F.col(f"`{c}`") for c in df.columns])
    return out, stats


def usable_vectors(df: DataFrame, col: str = "embedding", dim: int = 64) -> DataFrame:
    """Rows whose vector is present with exactly ``dim`` elements, none NULL or NaN."""
    v = F.col(col)
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x))
    return df.where(v.isNotNull() & (F.size(v) == dim) & ~bad)


def standardize_vectors(df: DataFrame, col: str = "embedding", dim: int = 64, out: str = "z") -> tuple[DataFrame, ScaleStats]:
    """Z-score every position of an array column over the rows; returns ``array<double>`` column ``out``."""
    positions = [f"p{i}" for i in range(dim)]
    flat = df.select(*[F.col(col)[i].cast("double").alias(p) for i, p in enumerate(positions)])
    stats = scale_stats(flat, positions)
    means = F.array(*[F.lit(m) for m in stats.means])
    stds = F.array(*[F.lit(s) for s in stats.stds])
    z = F.transform(
        F.col(col),
        lambda x, i: F.when(stds[i] > 0, (x.cast("double") - means[i]) / stds[i]).otherwise(F.lit(0.0)),
    )
    return df.withColumn(out, z), stats
