"""Held-out counts on vectors with a planted class signal, against published expected values.

The input is built by the test from the ``embeddings`` table: each vector gets
0.5 added at the position of its label, the label names a class, and the
example id is the vector id as text. Every run takes all 100 iterations.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from pelage.operators.svm import Task, train

#: Class names given to labels 0-9 of the embeddings table.
NAMES = ["wheaten_terrier", "yorkshire_terrier", "Abyssinian", "American_pit_bull_terrier", "beagle",
         "Bengal", "boxer", "Maine_Coon", "pug", "Siamese"]

#: (n_train, n_test, n_correct, tp, fp, fn, tn) per scale, against label 1 and against the rest.
EXPECTED = {
    "sf0.001": {"pair": (74, 29, 29, 15, 0, 0, 14), "rest": (356, 144, 125, 12, 16, 3, 113)},
    "sf0.01": {"pair": (66, 30, 30, 15, 0, 0, 15), "rest": (356, 144, 123, 12, 18, 3, 111)},
    "sf0.1": {"pair": (260, 121, 121, 62, 0, 0, 59), "rest": (1370, 630, 564, 55, 59, 7, 509)},
}

#: share -> (n_train, n_test, n_correct) at sf0.01, against label 1 and against the rest.
CURVE = {
    0.1: ((11, 85, 83), (51, 449, 368)),
    0.3: ((24, 72, 72), (151, 349, 293)),
    0.5: ((45, 51, 51), (245, 255, 214)),
    0.7: ((66, 30, 30), (356, 144, 123)),
    0.9: ((84, 12, 12), (443, 57, 46)),
}


def planted(spark, sf):
    emb = spark.read.parquet(f"{data_dir(sf)}/embeddings.parquet")
    names = F.array(*[F.lit(n) for n in NAMES])
    return emb.select(
        F.col("vec_id").cast("string").alias("id"),
        F.element_at(names, F.col("label") + 1).alias("class_name"),
        F.transform(F.col("embedding").cast("array<double>"),
                    lambda v, i: F.when(i == F.col("label"), v + 0.5).otherwise(v)).alias("features"),
    )


@pytest.mark.parametrize("sf", sorted(EXPECTED))
def test_counts_match_published_values(spark, sf):
    tasks = [Task(NAMES[0], NAMES[1]), Task(NAMES[0])]
    fits, counts = train(planted(spark, sf), tasks, strict=True)
    for key, f, c in zip(("pair", "rest"), fits, counts):
        assert f.iterations_run == 100
        assert (c.n_train, c.n_test, c.n_correct, c.tp, c.fp, c.fn, c.tn) == EXPECTED[sf][key]


def test_learning_curve_matches_published_values(spark):
    shares = sorted(CURVE)
    tasks = [Task(NAMES[0], NAMES[1], s) for s in shares] + [Task(NAMES[0], None, s) for s in shares]
    _fits, counts = train(planted(spark, "sf0.01"), tasks, strict=True)
    got = [(c.n_train, c.n_test, c.n_correct) for c in counts]
    assert got == [CURVE[s][0] for s in shares] + [CURVE[s][1] for s in shares]
