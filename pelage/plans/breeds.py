"""Breeds told apart by their mean vectors: names for unnamed photos, and which breeds look alike.

A breed is a class name in lower case with at least two examples. Both jobs
take two passes over the vectors, however many breeds there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage import catalog
from pelage.config import SPLIT_SEED, TRAIN_SHARE
from pelage.functions.split import split_side
from pelage.operators.examples import load_examples
from pelage.runtime import SharedTable, attach_package, stored

#: Mean vectors sent to the executors at a time (64 MB of 4096-long ones); more go in further steps.
MEANS_AT_A_TIME = 2048


def breed() -> Column:
    return F.lower("class_name").alias("breed")


def known_breeds(examples: DataFrame) -> DataFrame:
    return examples.where("class_name <> ''").groupBy(breed()).count().where("count > 1").select("breed")


def mean_vectors(examples: DataFrame) -> DataFrame:
    """``breed`` and ``mean`` of the rows of each breed; partial sums come before the shuffle."""
    mean = Summarizer.mean(array_to_vector("features"))
    return examples.groupBy("breed").agg(vector_to_array(mean).alias("mean"))


def with_nearest(rows: DataFrame, means: DataFrame) -> DataFrame:
    """``rows`` without their vectors but with ``nearest``, the breed of the closest mean, and its ``distance``.

    Equally close breeds go by code-point order; without means both are null.
    """
    attach_package(rows.sparkSession)
    rows = rows.withColumns({"nearest": F.lit(None).cast("string"), "distance": F.lit(None).cast("double")})
    for group in batched(means.orderBy("breed").toLocalIterator(), MEANS_AT_A_TIME):
        shared = rows.sparkSession.sparkContext.broadcast(([r["breed"] for r in group], np.array([r["mean"] for r in group])))

        def compare(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            names, centres = shared.value
            for batch in batches:
                X = pc.list_flatten(batch.column("features")).to_numpy().reshape(batch.num_rows, -1)
                best = batch.column("distance").fill_null(np.inf).to_numpy().copy()
                nearest = batch.column("nearest").to_pylist()
                for i, x in enumerate(X):
                    away = np.sqrt(((centres - x) ** 2).sum(axis=1))
                    k = int(away.argmin())
                    if away[k] < best[i]:
                        best[i], nearest[i] = away[k], names[k]
                columns = dict(zip(batch.schema.names, batch.columns))
                yield pa.RecordBatch.from_pydict(columns | {"nearest": pa.array(nearest, pa.string()), "distance": pa.array(best)})

        rows = rows.mapInArrow(compare, rows.schema)
    return rows.drop("features")


def named_photos(examples: DataFrame) -> DataFrame:
    """``id``, ``breed`` and ``distance`` of every example whose file name carries no class."""
    known = examples.withColumn("breed", breed()).join(known_breeds(examples), "breed", "left_semi")
    unnamed = examples.where("class_name = ''").select("id", "features")
    return with_nearest(unnamed, mean_vectors(known)).select("id", F.col("nearest").alias("breed"), "distance")


def confused_breeds(examples: DataFrame, seed: int = SPLIT_SEED, share: float = TRAIN_SHARE) -> DataFrame:
    """``breed``, ``predicted`` and ``n_test``: held-out examples by their own and the nearest breed."""
    known = (examples.select(breed(), split_side("id", seed, share).alias("side"), "features")
             .join(known_breeds(examples), "breed", "left_semi"))
    test = with_nearest(known.where("side = 'test'").select("breed", "features"), mean_vectors(known.where("side = 'train'")))
    return test.groupBy("breed", F.col("nearest").alias("predicted")).agg(F.count("*").alias("n_test"))


def _of_store(job, spark: SparkSession, root: str) -> DataFrame:
    """``job`` over the example table, whose texts are parsed once."""
    examples = load_examples(catalog.feature_files(spark, root)).select("id", "class_name", "features")
    with SharedTable(examples, "examples") as rows:
        return stored(job(rows), "breeds")


def identify_breeds(spark: SparkSession, root: str) -> DataFrame:
    """Name the breed of every photo whose file name carries none."""
    return _of_store(named_photos, spark, root)


def breed_confusion(spark: SparkSession, root: str) -> DataFrame:
    """How often held-out photos of each breed are taken for another."""
    return _of_store(confused_breeds, spark, root)
