"""Short vectors against a plain singular value decomposition."""

from __future__ import annotations

import numpy as np
import pytest

from pelage.plans.reduction import principal_directions, reduced

SCHEMA = "id string, features array<double>"


def short(spark, vectors: np.ndarray, count: int) -> np.ndarray:
    rows = [(f"{i:04}", v.tolist()) for i, v in enumerate(vectors)]
    found = reduced(spark.createDataFrame(rows, SCHEMA).repartition(3), count).collect()
    assert len(found) == len(rows)
    return np.array([r["reduced"] for r in sorted(found)])


def expected(vectors: np.ndarray, count: int) -> np.ndarray:
    centred = vectors - vectors.mean(axis=0)
    directions = np.linalg.svd(centred, full_matrices=False)[2][:count]
    directions = directions * np.sign(directions[range(len(directions)), np.abs(directions).argmax(axis=1)])[:, None]
    return centred @ directions.T


@pytest.mark.parametrize("n, length, count", [(80, 50, 3), (40, 300, 5), (30, 4, 4)])
def test_values_equal_a_full_decomposition(spark, n, length, count):
    rng = np.random.default_rng(n)
    vectors = np.abs(rng.standard_normal((n, length)) * np.linspace(3, 0.5, length)) + 5
    assert np.allclose(short(spark, vectors, count), expected(vectors, count), atol=1e-6)


def test_without_variation_values_are_zero(spark):
    rng = np.random.default_rng(1)
    few = rng.random((4, 30))
    found = short(spark, few[[0, 1, 2, 3, 1]], 6)
    assert np.allclose(found[:, :3], expected(few[[0, 1, 2, 3, 1]], 3), atol=1e-8) and not found[:, 3:].any()
    assert (found[1] == found[4]).all()
    assert not short(spark, np.repeat(few[:1], 7, axis=0), 3).any()
    assert not short(spark, np.zeros((2, 5)), 3).any()
    assert reduced(spark.createDataFrame([], SCHEMA)).collect() == []


def test_the_mean_needs_no_pass_of_its_own(spark):
    vectors = np.random.default_rng(2).random((60, 5))
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = spark.createDataFrame([(v.tolist(),) for v in vectors], "features array<double>").repartition(3).localCheckpoint()
    mean, _ = principal_directions(rows.mapInArrow(counted, "features array<double>"), 3)
    assert np.allclose(mean, vectors.mean(axis=0), atol=1e-12)
    # All rows once, and one partition to see a first vector.
    assert 60 <= read.value < 120


def test_a_first_vector_far_from_the_others_costs_no_digits(spark):
    vectors = np.random.default_rng(3).random((2000, 6))
    vectors[0] += 100
    rows = spark.createDataFrame([(f"{i:04}", v.tolist()) for i, v in enumerate(vectors)], SCHEMA).coalesce(1)
    found = np.array([r["reduced"] for r in sorted(reduced(rows, 6).collect())])
    assert np.allclose(found[:, 1:], expected(vectors, 6)[:, 1:], atol=1e-6)
    assert not short(spark, np.full((5, 4), 1e200), 2).any()
