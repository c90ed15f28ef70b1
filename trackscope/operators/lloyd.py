"""K-means over large tables: starts from a bounded sample, then Lloyd rounds over all rows.

Each start picks spread-out centres and settles on the sample, in a task of
its own.  Several sets of centres then go through the whole table together:
a round is one pass, in which every task adds up its rows for each set, and
only centres and sums travel.

Late rounds move few rows.  A row whose second nearest centre is further than
the nearest by more than twice the way that any centre goes keeps its label,
so the last rounds read only the other rows and stay exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackscope.operators._shipping import ship_by_value

#: Rows that the starts settle on, about, before they go through the whole table.
START_ROWS = 50_000
#: Starts settle on the sample until no coordinate of a centre moves further than this.
START_TOLERANCE = 1e-3
#: The last rounds leave out rows that keep their label while centres go up to so many times their last step.
STEPS_AHEAD = 20
#: Several sets leave such rows out once that way is less than this share of the smallest gap between two centres.
SLOW = 0.05
#: Sets that move together: each has a bit of a long number.
MOST_SETS = 62
#: Centres that move less than this moved by rounding alone: a single row moves the mean of a billion further.
ROUNDING = 1e-11


def one_start(points: np.ndarray, k: int, seed: int, rounds: int = 300) -> tuple[float, np.ndarray]:
    """Cost and centres of one K-means start: spread-out first centres, then Lloyd rounds.

    There are fewer than ``k`` centres only where ``points`` has fewer different rows.
    """
    draw = np.random.default_rng([seed, k])
    centers = points[draw.integers(len(points), size=1)]
    nearest = ((points - centers) ** 2).sum(axis=1)
    while len(centers) < k and nearest.any():
        # A further centre is drawn in proportion to the squared distance to the nearest one so far.
        centers = np.vstack([centers, points[draw.choice(len(points), p=nearest / nearest.sum())]])
        nearest = np.minimum(nearest, ((points - centers[-1]) ** 2).sum(axis=1))
    for _ in range(rounds):
        sums, members, cost = _add_up(points, centers)
        moved = _means(sums, members, centers)
        if np.abs(moved - centers).max() < START_TOLERANCE:
            break
        centers = moved
    return cost, centers


def _away(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distance of each row to each centre, less the row's own square."""
    away = points @ (-2.0 * centers.T)
    away += (centers**2).sum(axis=1)
    return away


def _add_up(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Per centre the sum and the number of the rows nearest to it, and all rows' squared distances."""
    away = _away(points, centers)
    members = (away.argmin(axis=1) == np.arange(len(centers))[:, None]).astype(np.float64)
    return members @ points, members.sum(axis=1), float(away.min(axis=1).sum() + np.einsum("ij,ij->", points, points))


def _means(sums: np.ndarray, members: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Means of the clusters; one without rows keeps its centre."""
    return np.where(members[:, None] > 0, sums / np.maximum(members, 1)[:, None], centers)


def _matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    return np.column_stack([column.to_numpy(zero_copy_only=False) for column in columns])


def settled_starts(points: DataFrame, rows: int, counts: Sequence[int], n_init: int, seed: int, start_rows: int = START_ROWS) -> dict[int, list]:
    """For each count of clusters its ``n_init`` starts as (cost, centres), settled on a sample of the ``rows`` points."""
    spark, cols = points.sparkSession, points.columns
    chosen = points if rows <= start_rows else points.sample(start_rows / rows, seed)
    sample = chosen.toPandas().to_numpy(dtype=np.float64)
    if len(np.unique(sample, axis=0)) < max(counts):
        sample = np.vstack([sample, points.distinct().limit(max(counts)).toPandas().to_numpy(dtype=np.float64)])
    shared = spark.sparkContext.broadcast(sample)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for k, start in zip(pdf["k"], pdf["start"]):
                cost, centers = one_start(shared.value, int(k), int(start))
                yield pd.DataFrame({"k": [k], "start": [start], "cost": [cost], "centers": [centers.ravel().tolist()]})

    wanted = [(int(k), seed + i) for k in counts for i in range(n_init)]
    tasks = spark.createDataFrame(wanted, "k int, start int").repartition(min(len(wanted), spark.sparkContext.defaultParallelism))
    found = tasks.mapInPandas(run, "k int, start int, cost double, centers array<double>").collect()
    starts: dict[int, list] = {int(k): [] for k in counts}
    for r in sorted(found, key=lambda r: (r["k"], r["start"])):
        starts[r["k"]].append((r["cost"], np.array(r["centers"]).reshape(-1, len(cols))))
    return starts


def add_up(points: DataFrame, sets: Sequence[np.ndarray], bits: Sequence[int] | None = None) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """One pass over the points for several sets of centres: sums, members and cost of each.

    With ``bits``, a set counts only the rows that have its bit in their last column.
    """

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros(c.size + len(c) + 1) for c in sets]
        for batch in batches:
            marks = None if bits is None else batch.columns[-1].to_numpy()
            every = _matrix(batch.columns if bits is None else batch.columns[:-1])
            for i, (total, centers) in enumerate(zip(totals, sets)):
                rows = every if marks is None else every[np.flatnonzero(marks & (1 << bits[i]))]
                if len(rows):
                    sums, members, cost = _add_up(rows, centers)
                    total += np.concatenate([sums.ravel(), members, [cost]])
        yield pa.RecordBatch.from_arrays([pa.array([np.concatenate(totals)], pa.list_(pa.float64()))], ["totals"])

    parts = points.mapInArrow(per_task, "totals array<double>").collect()
    totals = np.sum([r["totals"] for r in parts], axis=0) if parts else np.zeros(sum(c.size + len(c) + 1 for c in sets))
    out = []
    for c, own in zip(sets, np.split(totals, np.cumsum([c.size + len(c) + 1 for c in sets])[:-1])):
        out.append((own[: c.size].reshape(c.shape), own[c.size : -1], float(own[-1])))
    return out


def lloyd_rounds(points: DataFrame, sets: Sequence[np.ndarray], tol: float, max_rounds: int = 300) -> list[tuple[float, np.ndarray]]:
    """Move all sets of centres until no coordinate of a set moves by ``tol``; returns (cost, centres) of each.

    Once all sets move slowly, a round reads only the rows that may change their label.
    """
    if len(sets) > MOST_SETS:
        return lloyd_rounds(points, sets[:MOST_SETS], tol, max_rounds) + lloyd_rounds(points, sets[MOST_SETS:], tol, max_rounds)
    done: dict[int, tuple[float, np.ndarray]] = {}
    moving = dict(enumerate(sets))
    squares: dict[int, float] = {}

    def move(i: int, sums: np.ndarray, members: np.ndarray) -> None:
        before, moving[i] = moving[i], _means(sums, members, moving[i])
        done[i] = squares[i] + _cost_beside_squares(before, sums, members), before
        if np.abs(moving[i] - before).max() < tol:
            del moving[i]

    slots = points.sparkSession.sparkContext.defaultParallelism
    rounds = 0
    while moving and rounds < max_rounds:
        anchors = dict(moving)
        whole = dict(zip(anchors, add_up(points, list(anchors.values()))))
        rounds += 1
        for i, (sums, members, cost) in whole.items():
            squares[i] = cost - _cost_beside_squares(anchors[i], sums, members)
            move(i, sums, members)
        reach = {i: STEPS_AHEAD * _furthest(centers, anchors[i]) for i, centers in moving.items()}
        if any(reach[i] > SLOW * _least_gap(anchors[i]) for i in moving):
            continue
        near = _undecided_of_sets(points, {i: (anchors[i], 2 * reach[i]) for i in moving}).coalesce(slots).persist(StorageLevel.MEMORY_AND_DISK)
        settled: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        try:
            while moving and rounds < max_rounds and all(_furthest(centers, anchors[i]) <= reach[i] for i, centers in moving.items()):
                asked = list(moving)
                # The first of these passes also tells what the other rows add up to.
                first = [] if settled else asked
                rows = near.where(F.col("__sets").bitwiseAND(sum(1 << i for i in asked)) != 0)
                found = add_up(rows, [moving[i] for i in asked] + [anchors[i] for i in first], asked + first)
                rounds += 1
                for i, (sums, members, _) in zip(first, found[len(asked) :]):
                    settled[i] = whole[i][0] - sums, whole[i][1] - members
                for i, (sums, members, _) in zip(asked, found):
                    move(i, settled[i][0] + sums, settled[i][1] + members)
        finally:
            near.unpersist()
    return [done[i] for i in range(len(sets))]


def _cost_beside_squares(centers: np.ndarray, sums: np.ndarray, members: np.ndarray) -> float:
    """The squared distances of all rows to their centres, less the rows' own squares."""
    return float(members @ (centers**2).sum(axis=1) - 2 * (centers * sums).sum())


def _least_gap(centers: np.ndarray) -> float:
    """Distance of the two centres that are nearest to each other."""
    gaps = np.sqrt(((centers[:, None] - centers) ** 2).sum(axis=2))
    return float(gaps[~np.eye(len(centers), dtype=bool)].min(initial=np.inf))


def fixed_point(points: DataFrame, centers: np.ndarray, max_rounds: int = 1000) -> tuple[float, np.ndarray]:
    """Lloyd rounds until no row changes its label; returns the cost and the centres, each the mean of its rows.

    Raises when ``max_rounds`` do not suffice.
    """
    slots = points.sparkSession.sparkContext.defaultParallelism
    rounds = 0
    while rounds < max_rounds:
        anchor = centers
        sums, members, cost = add_up(points, [anchor])[0]
        centers = _means(sums, members, anchor)
        step = _furthest(centers, anchor)
        rounds += 1
        if step < ROUNDING:
            return cost, anchor
        reach = STEPS_AHEAD * step
        near = _undecided(points, anchor, 2 * reach).coalesce(slots).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            near_sums, near_members, _ = add_up(near, [anchor])[0]
            other_sums, other_members = sums - near_sums, members - near_members
            while rounds < max_rounds and _furthest(centers, anchor) <= reach:
                near_sums, near_members, _ = add_up(near, [centers])[0]
                rounds += 1
                before, centers = centers, _means(other_sums + near_sums, other_members + near_members, centers)
                if _furthest(centers, before) < ROUNDING:
                    return add_up(points, [centers])[0][2], centers
        finally:
            near.unpersist()
    raise RuntimeError(f"clusters still changing after {max_rounds} rounds")


def nearest_labels(points: DataFrame, cols: Sequence[str], sets: dict[str, np.ndarray]) -> DataFrame:
    """Add for each set of centres, under its name, the number of each row's nearest centre."""

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = pdf[list(cols)].to_numpy(dtype=np.float64)
            yield pdf.assign(**{name: _away(rows, centers).argmin(axis=1).astype(np.int32) for name, centers in sets.items()})

    return points.mapInPandas(label, T.StructType([*points.schema.fields, *(T.StructField(name, T.IntegerType()) for name in sets)]))


def _furthest(centers: np.ndarray, others: np.ndarray) -> float:
    return float(np.sqrt(((centers - others) ** 2).sum(axis=1)).max())


def _wavers(rows: np.ndarray, centers: np.ndarray, margin: float) -> np.ndarray:
    """Whether the two nearest centres of a row are about equally far, up to ``margin``."""
    if len(centers) < 2:
        return np.zeros(len(rows), dtype=bool)
    squares = _away(rows, centers) + np.einsum("ij,ij->i", rows, rows)[:, None]
    nearest = np.sqrt(np.maximum(np.partition(squares, 1, axis=1)[:, :2], 0))
    # Rounding must not settle a row at the very margin.
    return nearest[:, 1] - nearest[:, 0] <= margin * (1 + 1e-9) + 1e-6


def _undecided(points: DataFrame, centers: np.ndarray, margin: float) -> DataFrame:
    """The rows that may go to another centre."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_wavers(_matrix(batch.columns), centers, margin)))

    return points.mapInArrow(keep, points.schema) if len(centers) > 1 else points.limit(0)


def _undecided_of_sets(points: DataFrame, sets: dict[int, tuple[np.ndarray, float]]) -> DataFrame:
    """The rows that may go to another centre of some set, with the bits of these sets in a last column."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.columns)
            marks = np.zeros(len(rows), dtype=np.int64)
            for bit, (centers, margin) in sets.items():
                marks |= _wavers(rows, centers, margin).astype(np.int64) << bit
            marked = pa.RecordBatch.from_arrays([*batch.columns, pa.array(marks)], [*batch.schema.names, "__sets"])
            yield marked.filter(pa.array(marks != 0))

    return points.mapInArrow(keep, T.StructType([*points.schema.fields, T.StructField("__sets", T.LongType())]))


ship_by_value(__name__)
