"""Logistic models fitted side by side in shared passes over the encoded rows.

The rows are packed once into blocks of slot numbers, which stay in the
executors' memory. A pass computes the loss and the gradient of every model
that hasn't converged yet, so many models (folds, grid points, days) cost as
many passes as the slowest of them, not as their sum. Only weights and
gradients reach the driver.

Steps are taken on standardized, centred slots: by L-BFGS, or by accelerated
proximal gradient steps if the penalty has an L1 part.
"""

from __future__ import annotations

import sys
import warnings
from collections.abc import Callable, Generator, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.operators.encoder import active_slots
from clickcast.schema import ModelSettings
from clickcast.session import stored

# The functions below travel with the tasks that call them, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Fits run until they converge; this only ends one that never would, with a warning.
MAX_PASSES = 5000

# Steps that L-BFGS remembers.
MEMORY = 40

# Rows for each task of a pass at least: below that, starting a task costs more than it does.
TASK_ROWS = 20_000

# Partial gradients above this size are added up on the executors before they are sent to the driver.
DIRECT_BYTES = 64_000_000


class SingleClassError(ValueError):
    """Training rows hold only one outcome, so no model can be fitted."""


@dataclass
class Problem:
    """One model to fit: its penalty, the parts of the rows it learns from (all if None) and slots kept at weight 0."""

    settings: ModelSettings
    parts: set[int] | None = None
    unused: np.ndarray = field(default_factory=lambda: np.array([], int))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of rows of one part: labels, the slots that occur, and for each row its places among them."""
    for batch in batches:
        parts, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("part", "label"))
        sizes = np.diff(batch.column("slots").offsets.to_numpy())
        slots = batch.column("slots").flatten().to_numpy()
        for part in np.unique(parts):
            mine = parts == part
            counts = sizes[mine]
            used, place = np.unique(slots[np.repeat(mine, sizes)], return_inverse=True)
            # The place after the last slot stands for "no slot" in rows with fewer slots than others.
            places = np.full((counts.max(), mine.sum()), len(used), np.min_scalar_type(len(used)))
            nth = np.arange(len(place)) - np.repeat(np.cumsum(counts) - counts, counts)
            places[nth, np.repeat(np.arange(len(counts)), counts)] = place
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "label": [labels[mine].astype(np.int8).tobytes()],
                "used": [used.astype(np.int32).tobytes()], "places": [places.tobytes()]})


def _block(row) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    used = np.frombuffer(row.used, np.int32)
    places = np.frombuffer(row.places, np.min_scalar_type(len(used)))
    label = np.frombuffer(row.label, np.int8)
    return row.part, label, used, places.reshape(-1, len(label))


def _summed(places: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sum of the rows' values for each of ``n`` slots."""
    total = np.zeros(n + 1)
    for place in places:
        total += np.bincount(place, values, n + 1)
    return total[:n]


def part_totals(blocks: RDD, width: int) -> dict[int, np.ndarray]:
    """For each part: the rows with each active slot, then the positives, then all rows."""
    def of_partition(rows):
        found = {}
        for part, label, used, places in rows:
            total = found.setdefault(part, np.zeros(width + 2))
            total[used] += _summed(places, np.ones(len(label)), len(used))
            total[-2:] += label.sum(), len(label)
        yield found

    def merged(a, b):
        return {part: a.get(part, 0) + b.get(part, 0) for part in {*a, *b}}

    return blocks.mapPartitions(of_partition).treeReduce(merged)


def _pass(blocks: RDD, models: list[tuple[np.ndarray, set[int]]]) -> np.ndarray:
    """For each model (weights and then the intercept; parts): summed gradient of the log-loss, then the summed loss."""
    shared = blocks.context.broadcast(models)

    def of_partition(rows):
        models = shared.value
        total = np.zeros((len(models), len(models[0][0]) + 1))
        for part, label, used, places in rows:
            for (weights, parts), found in zip(models, total):
                if part not in parts:
                    continue
                own = np.append(weights[used], 0.0)
                margin = np.full(len(label), weights[-1])
                for place in places:
                    margin += own.take(place)
                small = np.exp(-np.abs(margin))
                found[-1] += (np.maximum(margin, 0) + np.log1p(small) - label * margin).sum()
                error = np.where(margin >= 0, 1, small) / (1 + small) - label
                found[used] += _summed(places, error, len(used))
                found[-2] += error.sum()
        yield total

    size = len(models) * len(models[0][0]) * 8 * blocks.getNumPartitions()
    try:
        return blocks.mapPartitions(of_partition).treeReduce(np.add, depth=1 if size < DIRECT_BYTES else 2)
    finally:
        shared.destroy()


def dot(a: np.ndarray, b: np.ndarray) -> float:
    """Product of two vectors, on one thread: the threads of ``@`` take longer to start than vectors of this size need."""
    return float(np.einsum("i,i", a, b))


Search = Generator[np.ndarray, tuple[float, np.ndarray], np.ndarray]


def smooth_minimum(x: np.ndarray, tol: float) -> Search:
    """L-BFGS: yields points, is sent their value and gradient, and returns the minimum."""
    steps: list[tuple[np.ndarray, np.ndarray, float]] = []
    value, slope = yield x
    while abs(slope).max() > tol:
        way, shares = -slope, []
        for step, change, product in reversed(steps):
            shares.append(dot(step, way) / product)
            way = way - shares[-1] * change
        way = way * (steps[-1][2] / dot(steps[-1][1], steps[-1][1]) if steps else 1 / np.sqrt(dot(slope, slope)))
        for (step, change, product), share in zip(steps, reversed(shares)):
            way = way + (share - dot(change, way) / product) * step
        length, fall = 1.0, dot(slope, way)
        while True:
            there = x + length * way
            new_value, new_slope = yield there
            # Close to the minimum values differ by rounding only, and the slopes decide.
            if (new_value <= value + 1e-4 * length * fall
                    or abs(new_value - value) < 1e-12 * abs(value) and abs(dot(new_slope, way)) <= abs(fall)):
                break
            length /= 2
            if length < 1e-10:
                return x
        step, change = there - x, new_slope - slope
        if (product := dot(step, change)) > 0:
            steps = [*steps, (step, change, product)][-MEMORY:]
        x, value, slope = there, new_value, new_slope
    return x


def sparse_minimum(x: np.ndarray, l1: np.ndarray, tol: float) -> Search:
    """Accelerated proximal gradient steps towards the minimum of a smooth function plus ``sum(l1 * abs(x))``."""
    ahead, momentum, bend = x, 1.0, 0.5
    value, slope = yield ahead
    while True:
        goal = ahead - slope / bend
        there = np.sign(goal) * np.maximum(abs(goal) - l1 / bend, 0)
        step = there - ahead
        if abs(step).max() * bend <= tol:
            return there
        if dot(step, there - x) < 0:  # the momentum led astray
            momentum = 1.0
        following = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        beyond = there + (momentum - 1) / following * (there - x)
        new_value, new_slope = yield beyond
        # The slope may change by at most ``bend`` times the distance, else steps were too long.
        moved = beyond - ahead
        curve = dot(new_slope - slope, moved) / max(dot(moved, moved), 1e-300)
        if curve > bend:
            bend, momentum = 1.2 * curve, 1.0
            continue
        x, ahead, momentum, value, slope = there, beyond, following, new_value, new_slope


class _Fit:
    """The search for one model's weights, on standardized and centred slots."""

    def __init__(self, problem: Problem, totals: dict[int, np.ndarray], width: int, tol: float):
        self.parts = set(totals) if problem.parts is None else problem.parts & set(totals)
        *slots, positives, n = sum((totals[p] for p in self.parts), np.zeros(width + 2))
        if not 0 < positives < n:
            raise SingleClassError(f"training rows need both outcomes (rows={int(n)}, positives={int(positives)})")
        slots = np.array(slots)
        self.n, self.mean = n, slots / n
        deviation = np.sqrt(slots * (n - slots) / (n * (n - 1)))
        deviation[problem.unused] = 0
        self.scale = np.divide(1, deviation, out=np.zeros(width), where=deviation > 0)
        reg, share = problem.settings.reg_param, problem.settings.elastic_net
        self.l2 = reg * (1 - share)
        start = np.append(np.zeros(width), np.log(positives / (n - positives)))
        self.search = (sparse_minimum(start, np.append(np.full(width, reg * share), 0.0), tol) if reg * share > 0
                       else smooth_minimum(start, tol))
        self.at, self.done = next(self.search), False

    def weights(self) -> np.ndarray:
        """Weights of the 0/1 slots, then the intercept."""
        weights = self.at[:-1] * self.scale
        return np.append(weights, self.at[-1] - dot(weights, self.mean))

    def proceed(self, sums: np.ndarray) -> None:
        slope, level, loss = sums[:-2] / self.n, sums[-2] / self.n, sums[-1] / self.n
        inner = self.at[:-1]
        slope = (slope - self.mean * level) * self.scale + self.l2 * inner
        try:
            self.at = self.search.send((loss + self.l2 / 2 * dot(inner, inner), np.append(slope, level)))
        except StopIteration as end:
            self.at, self.done = end.value, True


def packed_rows(encoded: DataFrame) -> RDD:
    """Blocks of the rows ``part, label, features`` (one-hot vectors), written once and kept in memory."""
    rows = encoded.select(F.col("part").cast("int"), F.col("label").cast("double"), active_slots().alias("slots")) \
        .where("part IS NOT NULL")
    blocks = stored(rows.mapInArrow(_packed, "part int, label binary, used binary, places binary"), "training-rows")
    n = blocks.agg(F.sum(F.length("label"))).first()[0] or 0  # a label takes one byte
    found = blocks.rdd.map(_block)
    return found.coalesce(max(1, min(found.getNumPartitions(), n // TASK_ROWS))).persist(StorageLevel.MEMORY_AND_DISK)


def fit_together(encoded: DataFrame, problems: list[Problem] | Callable[[dict[int, np.ndarray]], list[Problem]],
                 tol: float) -> list[np.ndarray]:
    """Weights (then the intercept) of each problem's model, from the rows ``part, label, features``.

    ``problems`` may be a function that makes them from the parts' totals (see :func:`part_totals`).

    A fit ends when no component of its gradient exceeds ``tol``.
    """
    width = encoded.schema["features"].metadata.get("ml_attr", {}).get("num_attrs", 0)
    blocks = packed_rows(encoded)
    try:
        totals = part_totals(blocks, width) if blocks.getNumPartitions() else {}
        fits = [_Fit(p, totals, width, tol) for p in (problems(totals) if callable(problems) else problems)]
        for _ in range(MAX_PASSES):
            going = [f for f in fits if not f.done]
            if not going:
                break
            for fit, sums in zip(going, _pass(blocks, [(f.weights(), f.parts) for f in going])):
                fit.proceed(sums)
        else:
            warnings.warn(f"a fit stopped after {MAX_PASSES} passes, before it converged")
        return [f.weights() for f in fits]
    finally:
        blocks.unpersist()


def gradient_steps(encoded: DataFrame, weights: np.ndarray, steps: int, rate: float,
                   l2: float) -> tuple[np.ndarray, np.ndarray]:
    """``weights`` (then the intercept) after plain steps down the L2-penalized mean log-loss of ``part, label, features``.

    Also returns the number of rows with each active slot, and then of all rows.
    """
    blocks = packed_rows(encoded)
    try:
        totals = part_totals(blocks, len(weights) - 1)
        rows_with = np.delete(sum(totals.values()), -2)
        for _ in range(steps):
            slope = _pass(blocks, [(weights, set(totals))])[0][:-1] / rows_with[-1]
            weights = weights - rate * (slope + l2 * np.append(weights[:-1], 0))
        return weights, rows_with
    finally:
        blocks.unpersist()
