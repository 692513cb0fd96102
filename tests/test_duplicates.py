"""Shared vectors and split leakage against a brute-force grouping of built rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import types as T

from pelage.operators.duplicates import duplicate_groups, split_leakage

SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("class_name", T.StringType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
])

# One vector held by many examples of several classes (a hot group), a pair
# differing only in the sign of a zero, a pair of empty vectors, a copy under
# another spelling of the same class, rows without a vector and unique rows.
HOT = [0.25, 1.0, -3.5]
ROWS = (
    [(f"hot_{i:03d}.jpg.json", ["pug", "Pug", "heath_terrier", "pebble_terrier"][i % 4], HOT)
     for i in range(60)]
    + [
        ("zero_a.jpg.json", "pug", [0.0, 1.0]),
        ("zero_b.jpg.json", "heath_terrier", [-0.0, 1.0]),
        ("empty_a.jpg.json", "pug", []),
        ("empty_b.jpg.json", "pug", []),
        ("case_a.jpg.json", "Heath_Terrier", [7.0, 7.0, 7.0]),
        ("case_b.jpg.json", "heath_terrier", [7.0, 7.0, 7.0]),
        ("none_a.jpg.json", "pug", None),
        ("none_b.jpg.json", "pug", None),
        ("alone.jpg.json", "pug", [7.0, 7.0]),
    ]
    + [(f"unique_{i}.jpg.json", "pebble_terrier", [float(i), 0.5]) for i in range(20)]
)


def _groups(rows):
    by_vec: dict[tuple, list] = {}
    for row_id, cls, vec in rows:
        if vec is not None:
            by_vec.setdefault(tuple(v + 0.0 for v in vec), []).append((row_id, cls))
    return [m for m in by_vec.values() if len(m) > 1]


def _brute_duplicates(rows):
    out = set()
    for members in _groups(rows):
        classes = len({c.lower() for _i, c in members})
        first = min(i for i, _c in members)
        for row_id, cls in members:
            out.add((first, row_id, cls, len(members), classes))
    return out


def _side(row_id, seed, share):
    digest = hashlib.md5(f"{seed}:{row_id}".encode()).hexdigest()
    return "train" if int(digest[:8], 16) / 4294967296.0 < share else "test"


def _brute_leakage(rows, positive, negative, seed, share):
    chosen = [r for r in rows if negative is None
              or positive.lower() in r[1].lower() or negative.lower() in r[1].lower()]
    out = set()
    for members in _groups(chosen):
        sides = [_side(i, seed, share) for i, _c in members]
        labels = [int(positive.lower() in c.lower()) for _i, c in members]
        n_train, n_test = sides.count("train"), sides.count("test")
        if n_train and n_test:
            first = min(i for i, _c in members)
            for (row_id, cls), side, label in zip(members, sides, labels):
                out.add((first, row_id, cls, label, side, n_train, n_test, min(labels) == max(labels)))
    return out


@pytest.fixture(scope="module")
def examples(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(5)


def test_duplicates_equal_brute_force(examples):
    got = {tuple(r) for r in duplicate_groups(examples).collect()}
    assert got == _brute_duplicates(ROWS)
    assert ("hot_000.jpg.json", "hot_005.jpg.json", "Pug", 60, 3) in got
    assert ("zero_a.jpg.json", "zero_b.jpg.json", "heath_terrier", 2, 2) in got


def test_no_duplicates_gives_no_rows(spark):
    rows = [("a", "pug", [1.0]), ("b", "pug", [2.0]), ("c", "pug", None)]
    assert duplicate_groups(spark.createDataFrame(rows, SCHEMA)).count() == 0


@pytest.mark.parametrize("positive,negative,seed,share", [
    ("heath_terrier", "pebble_terrier", 20, 0.7),
    ("pug", None, 20, 0.7),
    ("PUG", "heath", 5, 0.5),
    ("pug", None, 20, 0.1),
])
def test_leakage_equals_brute_force(examples, positive, negative, seed, share):
    got = {tuple(r) for r in split_leakage(examples, positive, negative, seed, share).collect()}
    assert got == _brute_leakage(ROWS, positive, negative, seed, share)


def test_hot_group_leaks_with_mixed_labels(examples):
    rows = split_leakage(examples, "pug", None, 20, 0.7).where("group_id = 'hot_000.jpg.json'").collect()
    assert len(rows) == 60
    assert {r["labels_agree"] for r in rows} == {False}
    assert rows[0]["n_train"] + rows[0]["n_test"] == 60
