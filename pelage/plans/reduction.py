"""Short vectors for photos: each photo's place along the directions in which photos vary most.

The directions are the leading eigenvectors of the covariance matrix, which is
never built. Each pass over the vectors multiplies it with a block of
directions; the products widen a basis on the driver until the best directions
in the basis are eigenvectors. A pass sends and returns one vector a direction,
however many photos there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.plans.classification import examples_of
from pelage.runtime import SharedTable, attach_package, stored

#: Numbers kept of each vector.
KEPT = 20
#: How far a direction may be turned by the covariance matrix, and the least variation that counts, both as shares of the largest variation.
EXACT, NO_VARIATION = 1e-10, 1e-13
SEED = 20
#: How much larger than the products themselves their correction for another centre may be; beyond that too many digits are lost.
CORRECTED = 1e3


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(batch.column("features")).to_numpy().reshape(batch.num_rows, -1)


def covariance_times(vectors: DataFrame, centre: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The unscaled covariance matrix of ``vectors`` times the columns of ``block``, with variation taken around ``centre``.

    Also the sum of all differences from ``centre``, and their number.
    """
    shared = vectors.sparkSession.sparkContext.broadcast((centre, block))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, block = shared.value
        n, total = 0, np.zeros((len(centre), block.shape[1] + 1))
        for batch in batches:
            if batch.num_rows:
                X = _matrix(batch) - centre
                n += len(X)
                total[:, :-1] += X.T @ (X @ block)
                total[:, -1] += X.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(total.shape[1]), pa.int32()), pa.array([n] * total.shape[1], pa.int64()),
                                          pa.array(list(total.T), pa.list_(pa.float64()))], ["direction", "n", "part"])

    parts = vectors.select("features").mapInArrow(multiply, "direction int, n long, part array<double>")
    sums = parts.groupBy("direction").agg(F.sum("n").alias("n"), vector_to_array(Summarizer.sum(array_to_vector("part"))).alias("total")).collect()
    shared.destroy()
    total = np.array([r["total"] for r in sorted(sums)]).T
    return total[:, :-1], total[:, -1], sums[0]["n"]


def principal_directions(vectors: DataFrame, count: int = KEPT) -> tuple[np.ndarray, np.ndarray] | None:
    """The mean of ``features`` and, as columns, the ``count`` directions in which they vary most.

    Directions are unit vectors at right angles whose largest element is
    positive. Where no variation is left they are zero. Without rows the result
    is None.
    """
    one = vectors.select("features").first()
    if one is None:
        return None
    mean = np.array(one["features"])
    block = np.linalg.qr(np.random.default_rng(SEED).standard_normal((len(mean), min(len(mean), 2 * count))))[0]
    # The mean comes from the same pass as the first products, which are taken around one of the vectors and then corrected.
    product, differences, n = covariance_times(vectors, mean, block)
    mean = mean + differences / n
    correction = np.outer(differences, differences @ block / n)
    product = product - correction
    if np.linalg.norm(correction) > CORRECTED * np.linalg.norm(product):
        product = covariance_times(vectors, mean, block)[0]
    basis, products = np.zeros((len(mean), 0)), np.zeros((len(mean), 0))
    while True:
        basis, products = np.hstack((basis, block)), np.hstack((products, product))
        inner = basis.T @ products
        variation, mix = np.linalg.eigh((inner + inner.T) / 2)
        variation, mix = variation[::-1][:count], mix[:, ::-1][:, :count]
        directions = basis @ mix
        if np.linalg.norm(products @ mix - directions * variation, axis=0).max() <= EXACT * variation[0]:
            break
        for _ in range(2):
            product = product - basis @ (basis.T @ product)
        block, sizes, _ = np.linalg.svd(product, full_matrices=False)
        block = block[:, sizes > NO_VARIATION * variation[0]]
        if not block.shape[1]:
            break
        block = np.linalg.qr(block - basis @ (basis.T @ block))[0]
        product = covariance_times(vectors, mean, block)[0]
    # Equal vectors differ from their mean by rounding only.
    directions = directions * (variation > NO_VARIATION * (variation[0] + NO_VARIATION * n * (mean @ mean)))
    signs = np.sign(directions[np.abs(directions).argmax(axis=0), range(directions.shape[1])])
    out = np.zeros((len(mean), count))
    out[:, :directions.shape[1]] = directions * signs
    return mean, out


def reduced(examples: DataFrame, count: int = KEPT) -> DataFrame:
    """``id`` and ``reduced``: the centred ``features`` of each row along the ``count`` directions of most variation.

    All vectors have one length. Values are not scaled; where no variation is
    left they are 0. Without rows the result is empty.
    """
    attach_package(examples.sparkSession)
    with SharedTable(examples.select("id", "features"), "examples") as rows:
        found = principal_directions(rows, count)
        if found is None:
            return rows.sparkSession.createDataFrame([], "id string, reduced array<double>")
        shared = rows.sparkSession.sparkContext.broadcast(found)

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            mean, directions = shared.value
            for batch in batches:
                if batch.num_rows:
                    # Row by row, so that equal vectors get equal values wherever they stand.
                    values = [(x - mean) @ directions for x in _matrix(batch)]
                    yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(values, pa.list_(pa.float64()))], ["id", "reduced"])

        return stored(rows.mapInArrow(project, "id string, reduced array<double>"), "reduced")


def reduce_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 numbers of each photo in the store that keep most of the variation between photos."""
    return reduced(examples_of(spark, root))
