"""Classification jobs on a small store, against the rules worked out row by row."""

from __future__ import annotations

import hashlib
import json
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from pelage.operators import examples as ex
from pelage.plans import classification as jobs
from pelage.plans import store

COUNTS = {"heath_terrier": 14, "pebble_terrier": 12, "pug": 9, "Heath_Terrier_x": 2}
START = datetime(2019, 6, 1)
ROOT = "s3a://petpix-lab.example/features/"
SCHEMA = "path string, modification_time timestamp, length long, value string"


def photos():
    """Vectors of six numbers that overlap between classes, so that some rows are misclassified."""
    rng = random.Random(11)
    centre = {name: [rng.uniform(0, 2) for _ in range(6)] for name in COUNTS}
    return {f"{name}_{k}.jpg.json": (name, [round(max(0.0, c + rng.gauss(0, 0.8)), 3) for c in centre[name]])
            for name, n in COUNTS.items() for k in range(n)}


def value(vector):
    return json.dumps([*vector, *[0.0] * (4096 - len(vector))])


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("store"))
    rows = [(ROOT + name, START + timedelta(hours=k), 1, value(v)) for k, (name, (_, v)) in enumerate(photos().items())]
    rows += [(ROOT + "bad_1.json", START, 1, "[1"), (ROOT + "notes.txt", START, 1, "[1.0]"), (ROOT + "pug_0.jpg.json", START - timedelta(1), 1, value([9.0]))]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/feature_files.parquet")
    return folder


def trained(positive, negative, share=0.7, iterations=100):
    """Weights, steps, and each row of a task as ``id, class, label, on the training side, vector``."""
    rows = [(i, c, int(positive in c.lower()), int(hashlib.md5(f"20:{i}".encode()).hexdigest()[:8], 16) / 2 ** 32 < share, np.array(v))
            for i, (c, v) in photos().items() if negative is None or positive in c.lower() or negative in c.lower()]
    train = [(2 * label - 1, v) for _, _, label, side, v in rows if side]
    w, steps = np.zeros(6), []
    for t in range(1, iterations + 1):
        wrong = [z * v for z, v in train if z * (w @ v) < 1]
        new = (1 - 0.01 / t ** 0.5) * w + sum(wrong, np.zeros(6)) / t ** 0.5 / len(train)
        moved, size = np.linalg.norm(new - w), np.linalg.norm(new)
        w = new
        steps.append((t, len(wrong), moved, size))
        if t > 1 and moved < 0.001 * max(size, 1):
            break
    return w, steps, rows


def scored(positive, negative):
    w, _, rows = trained(positive, negative)
    return {i: (c, label, w @ v, int(w @ v > 0)) for i, c, label, side, v in rows if not side}


PAIR = ("heath_terrier", "pebble_terrier")


def counts(positive, negative):
    n_train = sum(side for *_, side, _ in trained(positive, negative)[2])
    test = scored(positive, negative)
    right = sum(label == p for _, label, _, p in test.values())
    return n_train, len(test), right, right / len(test)


def test_weights_and_steps(spark, root):
    w, steps, rows = trained(*PAIR)
    found = jobs.train_svm(spark, root).first()
    assert (found["n_train"], found["iterations_run"]) == (sum(side for *_, side, _ in rows), len(steps))
    assert found["weights"][:6] == pytest.approx(list(w), abs=1e-9) and not any(found["weights"][6:])
    trace = jobs.svm_convergence(spark, root).orderBy("t").collect()
    assert [(r["t"], r["n_violators"]) for r in trace] == [s[:2] for s in steps]
    assert [x for r in trace for x in (r["update_norm"], r["weight_norm"])] == pytest.approx([x for s in steps for x in s[2:]], abs=1e-9)


def test_predictions_and_errors(spark, root):
    test = scored(*PAIR)
    found = {r["id"]: r for r in jobs.predict_svm(spark, root).collect()}
    assert {i: (r["label"], r["prediction"]) for i, r in found.items()} == {i: (label, p) for i, (_, label, _, p) in test.items()}
    assert [found[i]["margin"] for i in test] == pytest.approx([m for _, _, m, _ in test.values()], abs=1e-9)
    right = {(i, label) for i, (_, label, _, p) in test.items() if label == p}
    assert {tuple(r) for r in jobs.filter_correct(spark, root).collect()} == right
    wrong = {(i, ROOT + i, c, label, p) for i, (c, label, _, p) in test.items() if label != p}
    assert {tuple(r)[:5] for r in jobs.misclassified_rows(spark, root).collect()} == wrong and wrong


def test_accuracies(spark, root):
    _, n_test, right, share = counts(*PAIR)
    assert tuple(jobs.accuracy(spark, root).first()) == (n_test, right, share)
    found = jobs.compare_tasks(spark, root, [jobs.Task(*PAIR), jobs.Task("pug"), jobs.Task("nobody", "pug")]).collect()
    assert [tuple(r) for r in found] == [(*PAIR, *counts(*PAIR)), ("pug", None, *counts("pug", None)), (
        "nobody", "pug", *[sum(s == side for *_, s, _ in trained("nobody", "pug", iterations=1)[2]) for side in (True, False)], None, None)]


def test_results_by_class_and_side(spark, root):
    by_class = {}
    for c, label, _, p in scored("heath_terrier", None).values():
        _, n, right = by_class.get(c, (label, 0, 0))
        by_class[c] = (label, n + 1, right + (label == p))
    assert {r[0]: tuple(r)[1:] for r in jobs.accuracy_by_class(spark, root).collect()} == by_class
    expected = {}
    for mode, negative in (("one_vs_one", "pebble_terrier"), ("one_vs_rest", None)):
        pairs = [(label, p) for _, label, _, p in scored("heath_terrier", negative).values()]
        expected[mode] = tuple(pairs.count(x) for x in ((1, 1), (0, 1), (1, 0), (0, 0)))
    assert {r[0]: tuple(r)[1:] for r in jobs.confusion_counts(spark, root).collect()} == expected


def test_every_example_is_scored(spark, root):
    w = trained(*PAIR)[0]
    found = {r["id"]: (r["class_name"], r["margin"], r["prediction"]) for r in jobs.score_with_weights(spark, root).collect()}
    assert found == {i: (c, pytest.approx(w @ np.array(v), abs=1e-9), int(w @ np.array(v) > 0)) for i, (c, v) in photos().items()}


def test_examples_and_quarantine_come_from_one_write(spark, root, tmp_path):
    found = store.load_examples(spark, root, str(tmp_path)).collect()
    assert {r["id"]: (r["class_name"], r["features"][:6]) for r in found} == photos()
    rest = spark.read.parquet(f"{tmp_path}/versions").where("status <> 'ok'").collect()
    assert {(r["path"].removeprefix(ROOT), r["status"]) for r in rest} == {
        ("bad_1.json", "invalid"), ("notes.txt", "not_json"), ("pug_0.jpg.json", "superseded")}


def test_ragged_vectors_fail_the_job(spark):
    rows = spark.createDataFrame([([1.0, 2.0],), ([1.0],)], "features array<double>")
    assert rows.limit(1).select(ex.checked_vector("features", 2)).count() == 1
    with pytest.raises(Exception, match="has not 2 numbers but 1"):
        rows.select(ex.checked_vector("features", 2).alias("v")).collect()
