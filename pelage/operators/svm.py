"""Linear SVM without intercept, trained by full-batch subgradient descent.

The rule (``z = 2 * label - 1``, ``w_0 = 0``, ``eta_t = step / sqrt(t)``)::

    w_t = (1 - reg * eta_t) * w_(t-1) + eta_t * (sum of z * x over rows with z * dot(w_(t-1), x) < 1) / n

stopping after step ``t > 1`` when ``|w_t - w_(t-1)| < tol * max(|w_t|, 1)``.

Many tasks train together. The rows they need are packed once into dense
blocks, ordered by class, and written to the shared folder. Every partition adds
up the subgradients of all running tasks over its blocks with NumPy. Later
iterations only look again at rows that could have changed sides of the margin
since, whatever the size of the data, and at none for tasks whose rows are known
to keep their sides for some steps (:class:`Subgradients`). The partial
vectors are cut into as many slices as the square root of the number of
partitions, and each slice is summed apart, so even the vectors of a single
task never meet in one reducer; the driver gets one vector a task.
A block is worked through in runs of classes that the same tasks select: class
by class for pairs of classes, and at once for tasks against all other rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pelage.config import ITERATIONS, REG_PARAM, SPLIT_SEED, STEP_SIZE, TOLERANCE, TRAIN_SHARE
from pelage.functions.split import split_fraction
from pelage.runtime import SharedTable, attach_package

#: Rows packed into one block (about 8 MB of 4096-long vectors).
ROWS_PER_BLOCK = 256

#: Largest weight matrix broadcast per iteration; more tasks train in successive groups.
MAX_WEIGHT_BYTES = 64 * 1024 * 1024


class TrainingError(ValueError):
    """A task cannot be trained: no rows, one label, or ragged vectors."""


@dataclass(frozen=True)
class Task:
    """One binary problem: ``positive`` against ``negative`` (or all other rows when None).

    With ``fold = (k, n)`` the task is one part of an n-fold cross-validation
    on the training side: fold ``k`` is its test side, the others train.
    """

    positive: str
    negative: str | None = None
    train_share: float = TRAIN_SHARE
    seed: int = SPLIT_SEED
    iterations: int = ITERATIONS
    penalty: float = REG_PARAM
    fold: tuple[int, int] | None = None

    @property
    def mode(self) -> str:
        return "one_vs_rest" if self.negative is None else "one_vs_one"


@dataclass
class Fit:
    """Outcome of training one task."""

    task: Task
    n_train: int = 0
    n_train_positive: int = 0
    iterations_run: int | None = None
    weights: np.ndarray | None = None
    error: str | None = None
    trace: list = field(default_factory=list)

    @property
    def ok(self) -> bool:
        return self.error is None


@dataclass
class Counts:
    """Held-out counts of one task; prediction counts are None without weights."""

    n_train: int = 0
    n_train_positive: int = 0
    n_test: int = 0
    n_test_positive: int = 0
    tp: int | None = None
    fp: int | None = None
    fn: int | None = None
    tn: int | None = None

    @property
    def n_correct(self) -> int | None:
        return None if self.tp is None else self.tp + self.tn

    @property
    def accuracy(self) -> float | None:
        return None if self.tp is None or self.n_test == 0 else (self.tp + self.tn) / self.n_test


# ---------------------------------------------------------------------------
# Executor-side kernels (NumPy over Arrow batches)
# ---------------------------------------------------------------------------

def _matrix(features: pa.Array) -> np.ndarray:
    """Stack a list<double> column into an ``(n, D)`` matrix; raise on ragged rows."""
    n = len(features)
    if n == 0:
        return np.zeros((0, 0))
    lengths = pc.list_value_length(features).to_numpy(zero_copy_only=False)
    if lengths.min() != lengths.max():
        raise TrainingError("feature vectors differ in length")
    flat = pc.list_flatten(features).to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(flat, dtype=np.float64).reshape(n, int(lengths[0]))


_BLOCK_SCHEMA = "dim int, names array<string>, classes array<string>, ends array<int>, u binary, x binary"


def _pack_blocks(batches, rows_per_block: int):
    """Pack example rows into dense blocks of at most ``rows_per_block`` rows, ordered by class.

    ``classes`` has a block's lower-cased class names and ``ends`` the row after
    the last one of each; ``names`` has the class names as they are written.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        order = pc.sort_indices(batch.column("class_lower"))
        for start in range(0, batch.num_rows, rows_per_block):
            part = batch.take(order.slice(start, rows_per_block))
            X, U = _matrix(part.column("features")), _matrix(part.column("u"))
            classes = pc.run_end_encode(part.column("class_lower"))
            yield pa.RecordBatch.from_pydict({
                "dim": pa.array([X.shape[1]], pa.int32()),
                "names": pa.array([part.column("class_name").unique().to_pylist()], pa.list_(pa.string())),
                "classes": pa.array([classes.values.to_pylist()], pa.list_(pa.string())),
                "ends": pa.array([classes.run_ends.to_pylist()], pa.list_(pa.int32())),
                "u": pa.array([U.tobytes()], pa.binary()),
                "x": pa.array([X.tobytes()], pa.binary()),
            })


@dataclass
class Setup:
    """What executors need to know of a group of tasks; the weights travel apart."""

    needles: list[str]
    positive: np.ndarray
    negative: np.ndarray
    seed: np.ndarray
    n_seeds: int
    share: np.ndarray
    fold: np.ndarray
    folds: np.ndarray

    @classmethod
    def of(cls, tasks: list[Task], lower: dict[str, str], seeds: list[int]) -> Setup:
        needles = sorted(set(lower.values()))
        place = {n: i for i, n in enumerate(needles)}
        return cls(
            needles,
            np.array([place[lower[t.positive]] for t in tasks]),
            np.array([-1 if t.negative is None else place[lower[t.negative]] for t in tasks]),
            np.array([seeds.index(t.seed) for t in tasks]),
            len(seeds),
            np.array([float(t.train_share) for t in tasks]),
            np.array([t.fold[0] if t.fold else -1 for t in tasks]),
            np.array([t.fold[1] if t.fold else 1 for t in tasks]),
        )

    def parts(self, block: Row, running: np.ndarray) -> Iterator[tuple]:
        """``(X, tasks, positive, train, test)`` of each run of classes in a block that the same running tasks select.

        ``tasks`` are places in ``running``; the last three are ``(tasks, rows)``.
        """
        X = np.frombuffer(block.x, np.float64).reshape(-1, block.dim)
        U = np.frombuffer(block.u, np.float64).reshape(-1, self.n_seeds)
        classes = block.classes
        # The last row answers for tasks against all other rows.
        found = np.array([[n in c for c in classes] for n in self.needles] + [[True] * len(classes)])
        positive = found[self.positive[running]]
        chosen = positive | found[self.negative[running]]
        bounds = np.array([0, *block.ends])
        first = np.flatnonzero(np.append(True, (chosen[:, 1:] != chosen[:, :-1]).any(axis=0)))
        for c, after in zip(first, [*first[1:], len(classes)]):
            start, end = bounds[c], bounds[after]
            tasks = np.flatnonzero(chosen[:, c])
            if len(tasks):
                of = running[tasks]
                u = U[start:end, self.seed[of]].T
                train = u < self.share[of, None]
                test = ~train
                if (self.fold[of] >= 0).any():
                    # The fraction is a 32-bit number over 2^32, so the number comes back exactly.
                    held = (u * 2.0**32).astype(np.int64) % self.folds[of, None] == self.fold[of, None]
                    test = np.where(self.fold[of, None] >= 0, train & held, test)
                    train = train & ~held
                yield X[start:end], tasks, np.repeat(positive[tasks, c:after], np.diff(bounds[c:after + 1]), axis=1), train, test


#: How many steps ahead rows may be screened for.
AHEAD = (4, 16, 64)
#: Least share of a look that any Spark job takes; it steers speed only.
JOB = 0.25


def _sliced(G: np.ndarray, counts: np.ndarray, slices: int) -> Iterator[tuple]:
    """``((task, slice), vector)`` of one partition's sums; the counts of a task follow its last slice.

    Tasks whose sums are zero here are left out.
    """
    for j in np.flatnonzero(G.any(axis=1)).tolist():
        for k, part in enumerate(np.array_split(G[j], slices)):
            yield (j, k), part
    for j in np.flatnonzero(counts.any(axis=1)).tolist():
        yield (j, slices), counts[j]


def _gradient_partials(blocks: Iterable[Row], setup: Setup, slices: int, running: np.ndarray, W: np.ndarray, step: np.ndarray) -> Iterator[tuple]:
    """Subgradient sums of one partition's training rows, with counts of violators and rows.

    Also counts the rows whose side of the margin may change while the weights
    move by at most ``AHEAD`` times ``step``: a product moves by no more than
    the weights do times the row's length.
    """
    G, counts = np.zeros_like(W), np.zeros((len(W), 2 + len(AHEAD)), np.int64)
    for block in blocks:
        for X, tasks, positive, train, _test in setup.parts(block, running):
            z = np.where(positive, 1.0, -1.0)
            margin = z * (W[tasks] @ X.T)
            wrong = train & (margin < 1.0)
            G[tasks] += (z * wrong) @ X
            apart, reach = np.abs(margin - 1.0), step[tasks, None] * np.linalg.norm(X, axis=1)
            near = [(train & (apart <= k * reach)).sum(axis=1) for k in AHEAD]
            counts[tasks] += np.stack([wrong.sum(axis=1), train.sum(axis=1), *near], axis=1)
    return _sliced(G, counts, slices)


def _near_rows(blocks: Iterable[Row], setup: Setup, running: np.ndarray, W: np.ndarray, reach: np.ndarray) -> Iterator[tuple]:
    """``(X, tasks, sides)`` of the training rows that may change sides while the weights move by at most ``reach``.

    A side is 1 or -1 by label for a row that keeps the margin, 2 or -2 for a
    violator, and 0 where the row is certain for the task.
    """
    for block in blocks:
        for X, tasks, positive, train, _test in setup.parts(block, running):
            z = np.where(positive, 1, -1)
            margin = z * (W[tasks] @ X.T)
            near = train & (np.abs(margin - 1.0) <= reach[tasks, None] * np.linalg.norm(X, axis=1))
            rows = near.any(axis=0)
            if rows.any():
                yield X[rows], running[tasks], (near * z * np.where(margin < 1.0, 2, 1))[:, rows].astype(np.int8)


def _change_partials(near: Iterable[tuple], slices: int, running: np.ndarray, W: np.ndarray) -> Iterator[tuple]:
    """What the rows of :func:`_near_rows` that changed sides add to the sums and violators."""
    G, counts = np.zeros_like(W), np.zeros((len(W), 1), np.int64)
    for X, tasks, sides in near:
        here = np.isin(tasks, running)
        at, sides = np.searchsorted(running, tasks[here]), sides[here]
        z = np.sign(sides)
        change = ((z != 0) & (z * (W[at] @ X.T) < 1.0)).astype(np.int64) - (np.abs(sides) == 2)
        G[at] += (z * change).astype(np.float64) @ X
        counts[at, 0] += change.sum(axis=1)
    return _sliced(G, counts, slices)


#: Rounding that products may differ by; rows so close to the margin count as changing sides.
ROUNDING = 1e-9


def _kept_steps(blocks: Iterable[Row], setup: Setup, running: np.ndarray, W: np.ndarray, G: np.ndarray, a: np.ndarray, b: np.ndarray) -> Iterator[np.ndarray]:
    """For each task, the number of coming steps in which no training row of this partition changes sides.

    With the violators of ``W`` the weights of step ``k`` from now are ``a[:, k] * W + b[:, k] * G``.
    """
    kept = np.full(len(W), a.shape[1])
    low, high, far = a.min(axis=1), a.max(axis=1), np.abs(b).max(axis=1)
    for block in blocks:
        for X, tasks, positive, train, _test in setup.parts(block, running):
            z = np.where(positive, 1.0, -1.0)
            p, q = z * (W[tasks] @ X.T), z * (G[tasks] @ X.T)
            # Most rows stay on their side however far the weights go.
            ends, reach = (low[tasks, None] * p, high[tasks, None] * p), far[tasks, None] * np.abs(q)
            slack = ROUNDING * (1.0 + np.abs(p) + reach)
            wrong = p < 1.0
            unsure = train & np.where(wrong, np.maximum(*ends) + reach + slack >= 1.0, np.minimum(*ends) - reach - slack < 1.0)
            at, rows = np.nonzero(unsure)
            p, q, slack, side, at = p[at, rows], q[at, rows], slack[at, rows], np.where(wrong[at, rows], -1.0, 1.0), tasks[at]
            for k in range(a.shape[1]):
                if not len(at):
                    break
                changed = side * (a[at, k] * p + b[at, k] * q - 1.0) <= slack
                kept[at[changed]] = np.minimum(kept[at[changed]], k)
                if changed.any():
                    still = kept[at] > k
                    p, q, slack, side, at = p[still], q[still], slack[still], side[still], at[still]
    yield kept


def _count_partials(blocks: Iterable[Row], setup: Setup, W: np.ndarray | None) -> Iterator[tuple]:
    """``(task, counts)`` of one partition: split sizes, positives and, with weights, the confusion counts."""
    n = len(setup.positive)
    counts = np.zeros((n, 4 if W is None else 8), np.int64)
    for block in blocks:
        for X, tasks, positive, train, test in setup.parts(block, np.arange(n)):
            found = [train, train & positive, test, test & positive]
            if W is not None:
                yes = W[tasks] @ X.T > 0.0
                found += [test & yes & positive, test & yes & ~positive, test & ~yes & positive, test & ~yes & ~positive]
            counts[tasks] += np.stack([rows.sum(axis=1) for rows in found], axis=1)
    return enumerate(counts)


# ---------------------------------------------------------------------------
# Driver side
# ---------------------------------------------------------------------------

def _lower_names(spark: SparkSession, names: set[str]) -> dict[str, str]:
    """Lower-case names exactly as Spark's ``lower`` does, so matching agrees with SQL."""
    rows = spark.createDataFrame([(n,) for n in sorted(names)], "name string")
    return {r["name"]: r["low"] for r in rows.select("name", F.lower("name").alias("low")).collect()}


#: Problems whose weights are updated at a time, few enough for the processor's cache.
AT_ONCE = 32


def descend(gradient, n_train, penalties, limits, dim: int, step: float = STEP_SIZE, tol: float = TOLERANCE):
    """Run the update rule for several problems at once.

    ``gradient(running, W)`` returns the subgradient sums ``G`` (one row per
    running problem) and the violator counts for weights ``W``. ``limits[p]``
    are the iteration limits asked of problem ``p``. Returns, per problem, a
    dict ``limit -> (iterations_run, weights)`` and the step trace
    ``(t, n_violators, update_norm, weight_norm, stopped)``.
    """
    W = np.zeros((len(n_train), dim))
    counts, penalties = np.asarray(n_train, np.float64), np.asarray(penalties, np.float64)
    done = np.zeros(len(W), dtype=bool)
    last = np.array([max(lims) for lims in limits], dtype=np.int64)
    snaps: list[dict] = [{lim: (0, W[p].copy()) for lim in limits[p] if lim <= 0} for p in range(len(W))]
    traces: list[list] = [[] for _ in limits]
    t = 0
    while len(running := np.flatnonzero(~done & (t < last))):
        t += 1
        G, violators = gradient(running, W[running])
        eta = step / math.sqrt(t)
        diff, norm = np.zeros(len(running)), np.zeros(len(running))
        for j in range(0, len(running), AT_ONCE):
            part, few = running[j:j + AT_ONCE], slice(j, j + AT_ONCE)
            old = W[part]
            W[part] = new = old * (1.0 - eta * penalties[part])[:, None] + eta * (G[few] / counts[part][:, None])
            diff[few], norm[few] = np.linalg.norm(new - old, axis=1), np.linalg.norm(new, axis=1)
        stop = (diff < tol * np.maximum(norm, 1.0)) & (t > 1)
        for j, p in enumerate(running.tolist()):
            traces[p].append((t, int(violators[j]), float(diff[j]), float(norm[j]), bool(stop[j])))
            for lim in limits[p]:
                if lim not in snaps[p] and (stop[j] or lim == t):
                    snaps[p][lim] = (t, W[p].copy())
        done[running] |= stop
    return snaps, traces


#: Most steps that are looked ahead.
FORESIGHT = 128


@dataclass
class Course:
    """How the weights of some tasks move on while their violators stay the same."""

    n_train: np.ndarray
    penalties: np.ndarray
    last: np.ndarray
    step: float

    def ahead(self, running: np.ndarray, t: int) -> tuple[np.ndarray, np.ndarray]:
        """The shares ``(a, b)`` of the weights and sums of step ``t`` in the weights of the steps after it."""
        steps = min(FORESIGHT, int(self.last[running].max()) - t)
        a, b = np.ones((len(running), steps + 1)), np.zeros((len(running), steps + 1))
        for k in range(steps):
            eta = self.step / math.sqrt(t + k)
            shrink = 1.0 - eta * self.penalties[running]
            a[:, k + 1], b[:, k + 1] = shrink * a[:, k], shrink * b[:, k] + eta / self.n_train[running]
        return a[:, 1:], b[:, 1:]


class Subgradients:
    """Subgradient sums of some tasks for weights that move a little at a time, from few looks at the rows.

    A look at all rows says which of them could change sides of the margin
    while the weights stay within reach. Until they leave it only those rows
    are multiplied again, and when there are none no Spark job runs at all.
    The sums are those of all rows, up to rounding.

    While no row changes sides, the weights follow a known course. With
    ``course`` a task is also asked in which step the first row will leave its
    side on it; until then its sums stay and it takes no part in any look.

    ``products`` counts the rows multiplied with a task's weights so far.
    """

    def __init__(self, blocks: RDD, setup: Setup, dim: int, course: Course | None = None):
        self._blocks, self._context = blocks, blocks.context
        self._setup = self._context.broadcast(setup)
        self._slices = min(dim, math.isqrt(max(0, blocks.getNumPartitions() - 1)) + 1)
        self._ends = np.cumsum([0] + [len(part) for part in np.array_split(np.arange(dim), self._slices)])
        n = len(setup.positive)
        self._seen, self._G, self._violators = np.zeros((n, dim)), np.zeros((n, dim)), np.zeros(n, np.int64)
        self._reach, self._calls = np.full(n, -1.0), 1
        self._near: RDD | None = None
        self._n_near = np.zeros(n, np.int64)
        self._held: list = []
        self._rows = self.products = 0
        self._course, self._t = course, 0
        # The last step that a task's sums are known to hold for, and the step from which to look ahead again.
        self._until, self._next = np.zeros(n, np.int64), 2

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        self._forget()
        self._setup.destroy()

    def _forget(self) -> None:
        if self._near is not None:
            self._near.unpersist()
        for shared in self._held:
            shared.destroy()
        self._near, self._held = None, []

    def _sum(self, partials: RDD, W: np.ndarray, n_counts: int) -> tuple[np.ndarray, np.ndarray]:
        G, counts = np.zeros_like(W), np.zeros((len(W), n_counts), np.int64)
        for (task, k), found in partials.reduceByKey(add, min(partials.getNumPartitions(), len(W) * self._slices)).collect():
            if k == self._slices:
                counts[task] = found
            else:
                G[task, self._ends[k]:self._ends[k + 1]] = found
        return G, counts

    def _look(self, running: np.ndarray, W: np.ndarray, step: np.ndarray) -> None:
        """Add up all rows and choose how far the weights may move before the next look."""
        self._forget()
        setup, slices, shared = self._setup, self._slices, self._context.broadcast((running, W, step))
        G, counts = self._sum(self._blocks.mapPartitions(lambda rows: _gradient_partials(rows, setup.value, slices, *shared.value)), W, 2 + len(AHEAD))
        shared.destroy()
        self._seen[running], self._G[running], self._violators[running] = W, G, counts[:, 0]
        rows = self._rows = int(counts[:, 1].sum())
        self.products += rows
        # What an iteration costs, in looks: a job with the rows near the margin, and its part of the next look and of picking those rows.
        costs = [(JOB + near / max(1, rows) + 2 / k if near else 1 / k) for k, near in zip(AHEAD, counts[:, 2:].sum(axis=0).tolist())]
        best = int(np.argmin(costs))
        self._reach[:] = -1.0
        if costs[best] < 1.0:
            self._reach[running], self._n_near[running] = AHEAD[best] * step, counts[:, 2 + best]

    def _pick(self, running: np.ndarray) -> None:
        """Keep the rows near the margin for the following iterations; lost ones are picked anew from the blocks."""
        setup, shared = self._setup, self._context.broadcast((running, self._seen[running], self._reach[running]))
        self._held.append(shared)
        self._near = self._blocks.mapPartitions(lambda rows: _near_rows(rows, setup.value, *shared.value)).persist(StorageLevel.MEMORY_AND_DISK)
        self.products += self._rows

    def _look_ahead(self, running: np.ndarray) -> None:
        """Find out how long the sums of the tasks just looked at will hold.

        Tasks that change often need all rows in most steps anyway, so the
        waits between two such passes double.
        """
        running = running[self._course.last[running] > self._t]
        if self._t < self._next or not len(running):
            return
        self._next, setup = 2 * self._t, self._setup
        shared = self._context.broadcast((running, self._seen[running], self._G[running], *self._course.ahead(running, self._t)))
        kept = self._blocks.mapPartitions(lambda rows: _kept_steps(rows, setup.value, *shared.value)).reduce(np.minimum)
        shared.destroy()
        self.products += self._rows
        self._until[running] = self._t + kept
        self._reach[running[kept > 0]] = -1.0

    def __call__(self, running: np.ndarray, W: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Subgradient sums and violators of the tasks ``running`` for their weights ``W`` in the next step."""
        self._t += 1
        open_ = self._until[running] < self._t
        if open_.all():
            return self._sums(running, W)
        G, violators = self._G[running], self._violators[running]
        if open_.any():
            G[open_], violators[open_] = self._sums(running[open_], W[open_])
        return G, violators

    def _sums(self, running: np.ndarray, W: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        moved = np.linalg.norm(W - self._seen[running], axis=1)
        if not (moved <= self._reach[running] * (1.0 - 1e-6)).all():
            self._look(running, W, moved / self._calls)
            self._calls = 1
            if self._course:
                self._look_ahead(running)
            return self._G[running], self._violators[running]
        self._calls += 1
        G, violators = self._G[running], self._violators[running]
        if self._n_near[running].any():
            if self._near is None:
                self._pick(running)
            slices, shared = self._slices, self._context.broadcast((running, W))
            change, counts = self._sum(self._near.mapPartitions(lambda rows: _change_partials(rows, slices, *shared.value)), W, 1)
            shared.destroy()
            self.products += int(self._n_near[running].sum())
            G, violators = G + change, violators + counts[:, 0]
        return G, violators


class TaskBlocks:
    """The example rows some tasks need, packed into dense blocks in the shared folder.

    ``examples`` needs ``id``, ``class_name`` and ``features``. With ``tasks``
    only rows some task selects are kept; without, all rows are. Use as a
    context manager, or call :meth:`release` when done: it deletes the blocks.
    """

    def __init__(self, examples: DataFrame, tasks: list[Task] | None = None,
                 seeds: list[int] | None = None, rows_per_block: int = ROWS_PER_BLOCK):
        self.spark = examples.sparkSession
        attach_package(self.spark)
        tasks = list(tasks or [])
        self.seeds = sorted({t.seed for t in tasks} | set(seeds or [])) or [SPLIT_SEED]
        rows = examples
        if tasks and all(t.negative is not None for t in tasks):
            needles = F.array(*[F.lit(n) for n in sorted(set(self._lowered(tasks).values()))])
            rows = rows.where(F.exists(needles, lambda n: F.contains(F.lower(F.col("class_name")), n)))
        prepared = rows.select(
            "class_name",
            F.lower("class_name").alias("class_lower"),
            F.array(*[split_fraction(F.col("id"), s) for s in self.seeds]).alias("u"),
            "features",
        )
        self._table = SharedTable(prepared.mapInArrow(lambda it: _pack_blocks(it, rows_per_block), _BLOCK_SCHEMA), "blocks")
        # Every iteration runs Python over whole blocks and starts many small stages: an RDD needs no planning for them.
        self.blocks = self._table.rows.rdd.persist(StorageLevel.MEMORY_AND_DISK)
        low, self.dim = self._table.rows.agg(F.min("dim"), F.coalesce(F.max("dim"), F.lit(0))).first()
        if self.dim and low != self.dim:
            self.release()
            raise TrainingError("feature vectors differ in length")

    def _lowered(self, tasks: Iterable[Task]) -> dict[str, str]:
        return _lower_names(self.spark, {n for t in tasks for n in (t.positive, t.negative) if n is not None})

    def class_names(self) -> list[str]:
        """Distinct class names of the packed rows, case-sensitive, in code-point order."""
        rows = self._table.rows.select(F.explode("names").alias("name")).distinct().collect()
        return sorted(r["name"] for r in rows)

    def class_sizes(self) -> dict[str, int]:
        """Number of packed rows of each lower-cased class name."""
        sizes = F.expr("transform(classes, (c, i) -> struct(c as name, ends[i] - coalesce(get(ends, i - 1), 0) as n))")
        return dict(self._table.rows.select(F.inline(sizes)).groupBy("name").agg(F.sum("n")).collect())

    def release(self) -> None:
        self.blocks.unpersist()
        self._table.release()

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        self.release()

    def groups(self, items: Iterable) -> Iterator[list]:
        """``items`` in groups whose weights fit a broadcast."""
        return map(list, batched(items, max(1, MAX_WEIGHT_BYTES // (8 * max(1, self.dim)))))

    def _count(self, tasks: list[Task], lower: dict[str, str], W: np.ndarray | None = None) -> list[Counts]:
        shared = self.spark.sparkContext.broadcast((Setup.of(tasks, lower, self.seeds), W))
        partials = self.blocks.mapPartitions(lambda blocks: _count_partials(blocks, *shared.value))
        totals = dict(partials.reduceByKey(lambda a, b: a + b, min(partials.getNumPartitions(), len(tasks))).collect())
        shared.destroy()
        return [Counts(*map(int, totals.get(i, [0] * (4 if W is None else 8)))) for i in range(len(tasks))]

    def fit(self, tasks: Iterable[Task], *, step: float = STEP_SIZE, tol: float = TOLERANCE,
            trace: bool = False, strict: bool = False) -> list[Fit]:
        """Train every task; tasks sharing rows and labels train once, up to their largest limit.

        A task with no training rows or a single label gets ``error`` set (or
        raises with ``strict``). Weights equal single-task training up to
        float rounding of the sums. The caller holds all weights; to go through
        any number of tasks use :meth:`results`.
        """
        return [fit for group in self.groups(tasks) for fit in self._fit(group, step, tol, trace, strict)]

    def _fit(self, tasks: list[Task], step: float, tol: float, trace: bool, strict: bool) -> list[Fit]:
        unknown = {t.seed for t in tasks} - set(self.seeds)
        if unknown:
            raise ValueError(f"seeds {sorted(unknown)} were not packed; pass them when building")
        lower = self._lowered(tasks)
        problems: dict[tuple, list[Fit]] = {}
        fits = [Fit(t) for t in tasks]
        for f in fits:
            t = f.task
            rule = (lower[t.positive], t.negative and lower[t.negative], t.negative is None, t.train_share, t.seed, t.penalty, t.fold)
            problems.setdefault(rule, []).append(f)
        active = []
        for same, counts in zip(problems.values(), self._count([same[0].task for same in problems.values()], lower)):
            error = None
            if counts.n_train == 0:
                error = "no training rows"
            elif counts.n_train_positive in (0, counts.n_train):
                error = "training rows hold one label"
            for f in same:
                f.n_train, f.n_train_positive, f.error = counts.n_train, counts.n_train_positive, error
            if error and strict:
                raise TrainingError(f"{same[0].task.positive!r} vs {same[0].task.negative!r}: {error}")
            if not error:
                active.append(same)
        if active:
            first = [same[0] for same in active]
            course = Course(np.array([f.n_train for f in first]), np.array([f.task.penalty for f in first]),
                            np.array([max(f.task.iterations for f in same) for same in active]), step)
            with Subgradients(self.blocks, Setup.of([f.task for f in first], lower, self.seeds), self.dim, course) as gradient:
                snaps, traces = descend(gradient, [f.n_train for f in first], [f.task.penalty for f in first],
                                        [{f.task.iterations for f in same} for same in active], self.dim, step, tol)
            for same, snap, steps in zip(active, snaps, traces):
                for f in same:
                    f.iterations_run, f.weights = snap[f.task.iterations]
                    f.trace = [row for row in steps if row[0] <= f.iterations_run] if trace else []
        return fits

    def evaluate(self, fits: list[Fit]) -> list[Counts]:
        """Held-out counts of trained tasks; untrained tasks get split sizes only."""
        out = []
        for group in self.groups(fits):
            tasks = [f.task for f in group]
            W = np.stack([f.weights if f.ok else np.zeros(self.dim) for f in group])
            for f, c in zip(group, self._count(tasks, self._lowered(tasks), W)):
                if not f.ok:
                    c.tp = c.fp = c.fn = c.tn = None
                out.append(c)
        return out

    def results(self, tasks: Iterable[Task]) -> Iterator[tuple[Fit, Counts]]:
        """Each task trained and scored; only one group's weights are held at a time."""
        for group in self.groups(tasks):
            fits = self.fit(group)
            yield from zip(fits, self.evaluate(fits))


def train(examples: DataFrame, tasks: list[Task], **kwargs) -> tuple[list[Fit], list[Counts]]:
    """Train and evaluate ``tasks`` over ``examples`` in shared passes."""
    with TaskBlocks(examples, tasks) as blocks:
        fits = blocks.fit(tasks, **kwargs)
        return fits, blocks.evaluate(fits)


# ---------------------------------------------------------------------------
# Row-level scoring
# ---------------------------------------------------------------------------

def _score_batches(batches, weights_bc, keep: list[str]):
    w = weights_bc.value
    for batch in batches:
        if batch.num_rows == 0:
            continue
        X = _matrix(batch.column("features"))
        if X.shape[1] != w.shape[0]:
            raise TrainingError("feature vectors and weights differ in length")
        margin = X @ w
        cols = {name: batch.column(name) for name in keep}
        cols["margin"] = pa.array(margin, pa.float64())
        cols["prediction"] = pa.array((margin > 0.0).astype(np.int32), pa.int32())
        yield pa.RecordBatch.from_pydict(cols)


def score(df: DataFrame, weights: np.ndarray) -> DataFrame:
    """Append ``margin = dot(w, features)`` and ``prediction = margin > 0`` (zero gives 0).

    Runs as one narrow Arrow pass; the features column is dropped from the output.
    """
    keep = [f.name for f in df.schema.fields if f.name != "features"]
    schema = T.StructType(
        [f for f in df.schema.fields if f.name != "features"]
        + [T.StructField("margin", T.DoubleType()), T.StructField("prediction", T.IntegerType())]
    )
    attach_package(df.sparkSession)
    bc = df.sparkSession.sparkContext.broadcast(np.asarray(weights, dtype=np.float64))
    return df.mapInArrow(lambda it: _score_batches(it, bc, keep), schema)
