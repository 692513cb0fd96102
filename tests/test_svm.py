"""The shared-pass trainer against a brute-force statement of the rule and MLlib."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from pelage.operators.examples import load_examples
from pelage.operators.svm import Task, TaskBlocks, TrainingError, score, train


def brute_force_fit(X, y, iterations=100, step=1.0, reg=0.01, tol=0.001):
    """The training rule written out directly, one row at a time."""
    w = np.zeros(X.shape[1])
    z = 2.0 * y - 1.0
    t_run = 0
    for t in range(1, iterations + 1):
        eta = step / np.sqrt(t)
        g = np.zeros_like(w)
        for xi, zi in zip(X, z):
            if zi * float(np.dot(w, xi)) < 1.0:
                g += zi * xi
        new = (1.0 - reg * eta) * w + eta * (g / len(X))
        t_run = t
        diff = np.linalg.norm(new - w)
        w = new
        if t > 1 and diff < tol * max(np.linalg.norm(w), 1.0):
            break
    return w, t_run


def two_rows(spark, k):
    rows = [("a", "pos_1", [float(k), 0.0]), ("b", "neg_1", [0.0, float(k)])]
    return spark.createDataFrame(rows, "id string, path string, features array<double>").select(
        "id", F.regexp_extract("path", "^(.*)_", 1).alias("class_name"), "features"
    )


@pytest.mark.parametrize(
    "k,limit,stops_at,w",
    [
        (2, 1, 1, 1.0),
        (2, 2, 2, 0.9929289321881345),
        (2, 100, 100, 0.8385291954371556),
        (0.01, 100, 41, 0.05407358082787053),
        (0.0001, 100, 2, 8.500178566873411e-05),
    ],
)
def test_two_row_cases(spark, k, limit, stops_at, w):
    task = Task("pos", "neg", train_share=1.0, iterations=limit)
    with TaskBlocks(two_rows(spark, k), [task]) as blocks:
        fit = blocks.fit([task], strict=True)[0]
    assert fit.iterations_run == stops_at
    assert fit.weights == pytest.approx([w, -w], rel=1e-12, abs=1e-18)


def test_zero_margin_predicts_zero(spark):
    df = spark.createDataFrame([("p", [1.0, 1.0])], "id string, features array<double>")
    row = score(df, np.array([1.0, -1.0])).first()
    assert row["margin"] == 0.0 and row["prediction"] == 0


def test_untrainable_tasks_raise_or_report(spark):
    df = two_rows(spark, 2)
    for task in (Task("nothing", "matches", train_share=1.0), Task("pos", "pos", train_share=1.0)):
        with pytest.raises(TrainingError):
            train(df, [task], strict=True)
        fits, counts = train(df, [task], strict=False)
        assert fits[0].error is not None and counts[0].n_correct is None
    ragged = spark.createDataFrame(
        [("a", "pos", [1.0, 0.0]), ("b", "neg", [0.0, 1.0, 2.0])],
        "id string, class_name string, features array<double>",
    )
    with pytest.raises(Exception, match="differ in length"):
        train(ragged, [Task("pos", "neg", train_share=1.0)], strict=True)


def _split(ids, seed=20, share=0.7):
    out = []
    for i in ids:
        u = int(hashlib.md5(f"{seed}:{i}".encode()).hexdigest()[:8], 16) / 4294967296
        out.append(u < share)
    return np.array(out)


PAIR, REST = Task("heath_terrier", "pebble_terrier"), Task("heath_terrier")


@pytest.fixture(scope="module")
def trained(store):
    """Fits and counts of tasks that several tests look at, trained together."""
    tasks = [PAIR, REST, Task("pug", iterations=30)]
    with TaskBlocks(store[0].coalesce(1), tasks) as blocks:
        fits = blocks.fit(tasks, trace=True)
        return dict(zip(tasks, zip(fits, blocks.evaluate(fits))))


@pytest.fixture(scope="module")
def store(spark, sf01):
    examples = load_examples(spark.read.parquet(f"{sf01}/feature_files.parquet"))
    rows = examples.select("id", "class_name", "features").collect()
    return examples, rows


def _task_arrays(rows, pos, neg):
    keep = [r for r in rows if pos in r["class_name"].lower()
            or (neg is None or neg in r["class_name"].lower())]
    ids = [r["id"] for r in keep]
    X = np.array([r["features"] for r in keep])
    y = np.array([1.0 if pos in r["class_name"].lower() else 0.0 for r in keep])
    return ids, X, y


@pytest.mark.parametrize("neg", ["pebble_terrier", None])
def test_matches_brute_force_rule(store, trained, neg):
    _examples, rows = store
    ids, X, y = _task_arrays(rows, "heath_terrier", neg)
    train_side = _split(ids)
    w_bf, t_bf = brute_force_fit(X[train_side], y[train_side])
    fit, counts = trained[Task("heath_terrier", neg)]
    assert fit.iterations_run == t_bf
    np.testing.assert_allclose(fit.weights, w_bf, rtol=1e-9, atol=1e-12)
    pred = (X[~train_side] @ w_bf > 0).astype(float)
    assert counts.n_test == int((~train_side).sum())
    assert counts.n_correct == int((pred == y[~train_side]).sum())
    assert counts.n_train == int(train_side.sum())


def test_matches_mllib(spark, store, trained):
    from pyspark.mllib.classification import SVMWithSGD
    from pyspark.mllib.regression import LabeledPoint

    _examples, rows = store
    ids, X, y = _task_arrays(rows, "heath_terrier", "pebble_terrier")
    side = _split(ids)
    points = [LabeledPoint(label, x) for label, x in zip(y[side], X[side])]
    model = SVMWithSGD.train(spark.sparkContext.parallelize(points, 3), iterations=100)
    np.testing.assert_allclose(trained[PAIR][0].weights, np.array(model.weights), rtol=1e-9, atol=1e-12)


def test_joint_training_equals_alone_and_partitioning(store):
    examples, _rows = store
    tasks = [Task("heath_terrier", "pebble_terrier", s, iterations=20) for s in (0.3, 0.7)] + [
        Task("pug", iterations=20), Task("terrier", "hound", iterations=10), Task("Kestrel", seed=5, iterations=20)]
    fits, counts = train(examples, tasks, strict=False)
    reshuffled = examples.repartition(7, "class_name")
    for t, f, c in zip(tasks, fits, counts):
        alone_f, alone_c = train(reshuffled, [t], strict=False)
        assert f.iterations_run == alone_f[0].iterations_run
        assert f.ok == alone_f[0].ok
        if f.ok:
            np.testing.assert_allclose(f.weights, alone_f[0].weights, rtol=1e-9, atol=1e-12)
        assert (c.n_train, c.n_test, c.n_correct) == (alone_c[0].n_train, alone_c[0].n_test,
                                                     alone_c[0].n_correct)


def test_iteration_snapshots_match_separate_runs(store):
    examples, _rows = store
    tasks = [Task("heath_terrier", "pebble_terrier", iterations=t) for t in (1, 10, 50)]
    with TaskBlocks(examples, tasks) as blocks:
        joint = blocks.fit(tasks, strict=True)
        for t, f in zip(tasks, joint):
            alone = blocks.fit([t], strict=True)[0]
            assert f.iterations_run == alone.iterations_run == t.iterations
            np.testing.assert_array_equal(f.weights, alone.weights)


def test_many_partitions_and_blocks_give_the_same_fit(store, trained):
    examples, _rows = store
    tasks = list(trained)
    with TaskBlocks(examples.repartition(9), tasks, rows_per_block=3) as blocks:
        # Small tables are read in few partitions; here each sends partial sums in several slices.
        blocks.blocks = blocks.blocks.repartition(9)
        fits = blocks.fit(tasks, trace=True)
        counts = blocks.evaluate(fits)
    for task, b, cb in zip(tasks, fits, counts):
        a, ca = trained[task]
        assert a.iterations_run == b.iterations_run
        np.testing.assert_allclose(a.weights, b.weights, rtol=1e-9, atol=1e-12)
        assert [r[:2] for r in a.trace] == [r[:2] for r in b.trace]
        assert (ca.tp, ca.fp, ca.fn, ca.tn) == (cb.tp, cb.fp, cb.fn, cb.tn)


def test_blocks_are_deleted_after_training(spark, scratch):
    before = set(os.listdir(os.path.join(scratch, "checkpoints")))
    train(two_rows(spark, 2), [Task("pos", "neg", train_share=1.0)])
    left = set(os.listdir(os.path.join(scratch, "checkpoints"))) - before
    assert not [name for name in left if "blocks" in name]


def test_folds_divide_the_training_side(store):
    examples, rows = store
    ids, X, y = _task_arrays(rows, "heath_terrier", None)
    numbers = np.array([int(hashlib.md5(f"20:{i}".encode()).hexdigest()[:8], 16) for i in ids])
    side, held = numbers / 2**32 < 0.7, numbers % 5 == 3
    fits, counts = train(examples, [Task("heath_terrier", penalty=0.1, fold=(3, 5))], strict=True)
    w, _ = brute_force_fit(X[side & ~held], y[side & ~held], reg=0.1)
    np.testing.assert_allclose(fits[0].weights, w, rtol=1e-9, atol=1e-12)
    test = side & held
    assert counts[0].n_test == test.sum()
    assert counts[0].n_correct == ((X[test] @ w > 0) == (y[test] == 1)).sum()


def test_task_groups_bound_the_weight_broadcast(store, monkeypatch):
    from pelage.operators import svm

    examples, _rows = store
    tasks = [Task(c, iterations=20) for c in ("heath_terrier", "pug", "hound")] + [Task("heath_terrier", "pebble_terrier", iterations=20)]
    whole, whole_counts = train(examples, tasks)
    monkeypatch.setattr(svm, "MAX_WEIGHT_BYTES", 8 * 4096)
    grouped, grouped_counts = train(examples, tasks)
    assert sum(f.ok for f in whole) >= 2
    for a, b, ca, cb in zip(whole, grouped, whole_counts, grouped_counts):
        assert a.ok == b.ok and a.iterations_run == b.iterations_run
        if a.ok:
            np.testing.assert_allclose(a.weights, b.weights, rtol=1e-9, atol=1e-12)
        assert (ca.tp, ca.fp, ca.fn, ca.tn) == (cb.tp, cb.fp, cb.fn, cb.tn)


def test_partials_leave_out_tasks_without_violators():
    from pelage.operators import svm

    batch = pa.RecordBatch.from_pydict({
        "class_name": ["a_x", "a_x", "b_y"],
        "class_lower": ["a_x", "a_x", "b_y"],
        "u": [[0.1], [0.2], [0.3]],
        "features": [[1.0, 0.0], [0.0, 1.0], [2.0, 0.5]],
    })
    blocks = [Row(**r) for b in svm._pack_blocks([batch], 1024) for r in b.to_pylist()]
    setup = svm.Setup.of([Task("a_x", "b_y"), Task("zzz", "qqq")], {n: n for n in ("a_x", "b_y", "zzz", "qqq")}, [20])
    out = svm._gradient_partials(blocks, setup, 2, np.arange(2), np.zeros((2, 2)), np.ones(2))
    # Three violators of three rows, all within reach of the margin.
    assert [(key, part.tolist()) for key, part in out] == [((0, 0), [1.0 - 2.0]), ((0, 1), [1.0 - 0.5]), ((0, 2), [3, 3, 3, 3, 3])]


def test_screened_rows_change_no_weight(spark):
    """Overlapping classes: some rows stay near the margin, the others need no new product."""
    from pelage.operators import svm

    rng = np.random.default_rng(7)
    y = (rng.random(600) < 0.4).astype(float)
    X = rng.normal(size=(600, 12)) + np.outer(2 * y - 1, np.linspace(0, 1.2, 12))
    rows = [(f"r{i}", "pos" if label else "neg", x.tolist()) for i, (label, x) in enumerate(zip(y, X))]
    examples = spark.createDataFrame(rows, "id string, class_name string, features array<double>")
    task = Task("pos", "neg", train_share=1.0, iterations=300)
    w, steps = brute_force_fit(X, y, iterations=300, tol=0)
    with TaskBlocks(examples, [task], rows_per_block=100) as blocks:
        setup = svm.Setup.of([task], {"pos": "pos", "neg": "neg"}, blocks.seeds)
        with svm.Subgradients(blocks.blocks, setup, blocks.dim) as gradient:
            snaps, traces = svm.descend(gradient, [600], [task.penalty], [{300}], blocks.dim, tol=0)
            products = gradient.products
        violators = {t: int(((2 * y - 1) * (X @ brute_force_fit(X, y, iterations=t - 1, tol=0)[0]) < 1).sum()) for t in (2, 60, 300)}
    np.testing.assert_allclose(snaps[0][300][1], w, rtol=1e-9)
    assert {t: traces[0][t - 1][1] for t in violators} == violators
    assert min(violators.values()) > 0
    assert products < 0.6 * 300 * 600, products


def test_blocks_of_long_vectors_stay_small():
    from pelage.operators import svm

    rows = 600
    vectors = pa.FixedSizeListArray.from_arrays(pa.array(np.arange(rows * 4096, dtype=np.float64)), 4096).cast(pa.list_(pa.float64()))
    names = [f"c{i % 7}" for i in range(rows)]
    batch = pa.RecordBatch.from_pydict({"class_name": names, "class_lower": names, "u": [[0.5]] * rows, "features": vectors})
    blocks = [r for b in svm._pack_blocks([batch], svm.ROWS_PER_BLOCK) for r in b.to_pylist()]
    assert max(len(b["x"]) for b in blocks) <= 8 * 1024 * 1024
    packed = np.concatenate([np.frombuffer(b["x"]).reshape(-1, 4096)[:, 0] for b in blocks])
    assert sorted(packed) == [4096.0 * i for i in range(rows)]


def test_tasks_against_all_others_take_a_block_at_once():
    from pelage.operators import svm

    names = [f"c{i:02}" for i in range(40)]
    batch = pa.RecordBatch.from_pydict({"class_name": names, "class_lower": names, "u": [[0.1]] * 40, "features": [[1.0, float(i)] for i in range(40)]})
    block, = [Row(**r) for b in svm._pack_blocks([batch], 1024) for r in b.to_pylist()]
    lower = {n: n for n in names}
    X, tasks, positive, train, _test = next(parts := svm.Setup.of([Task("c03"), Task("c17")], lower, [20]).parts(block, np.arange(2)))
    assert next(parts, None) is None
    assert len(X) == 40 and tasks.tolist() == [0, 1] and train.all()
    assert [X[row, 1].tolist() for row in positive] == [[3.0], [17.0]]
    pair = svm.Setup.of([Task("c03", "c17")], lower, [20]).parts(block, np.arange(1))
    assert [(X[:, 1].tolist(), positive.tolist()) for X, _tasks, positive, _train, _test in pair] == [([3.0], [[True]]), ([17.0], [[False]])]


def test_tasks_whose_rows_keep_their_sides_need_no_further_look(spark):
    """Small classes against all others settle at once, while a large overlapping one keeps changing."""
    from pelage.operators import svm

    rng = np.random.default_rng(3)
    names = np.array(["wide"] * 120 + [f"single{i:02}" for i in range(20)] + ["rest"] * 260)
    X = np.abs(rng.normal(size=(400, 30))) * 4
    X[:120] += np.linspace(0, 1, 30)
    examples = spark.createDataFrame([(f"r{i}", str(n), x.tolist()) for i, (n, x) in enumerate(zip(names, X))],
                                     "id string, class_name string, features array<double>")
    tasks = [Task("wide", None, 1.0)] + [Task(f"single{i:02}", None, 1.0) for i in range(20)]
    summed = []
    add_up = svm.Subgradients._sum

    def counted(self, partials, W, n_counts):
        summed.append(len(W))
        return add_up(self, partials, W, n_counts)

    with pytest.MonkeyPatch.context() as patch, TaskBlocks(examples, tasks, rows_per_block=64) as blocks:
        patch.setattr(svm.Subgradients, "_sum", counted)
        fits = blocks.fit(tasks, trace=True)
    for task, fit in zip(tasks, fits):
        w, steps = brute_force_fit(X, (names == task.positive).astype(float))
        assert fit.iterations_run == steps
        np.testing.assert_allclose(fit.weights, w, rtol=1e-9, atol=1e-12)
    assert len({row[1] for row in fits[0].trace}) > 5
    assert sum(summed) < 10 * len(tasks), summed
