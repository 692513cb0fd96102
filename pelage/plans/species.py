"""Cats against dogs over all breeds, which no class name selects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.functions.split import split_side
from pelage.operators.svm import Task, TaskBlocks, score
from pelage.plans.classification import examples_of
from pelage.runtime import SharedTable, stored

CAT, DOG = "cat", "dog"


def species_of(examples: DataFrame) -> DataFrame:
    """``breed`` and ``species`` of all named examples.

    Cat breeds are written with a capital and dog breeds without, but some
    names come in the wrong case, so most of a breed's examples decide.
    """
    capital = F.count_if(F.col("class_name").rlike(r"^\p{Lu}"))
    return (examples.where("class_name <> ''").groupBy(F.lower("class_name").alias("breed"))
            .agg(F.when(2 * capital > F.count("*"), CAT).otherwise(DOG).alias("species")))


def species_results(examples: DataFrame) -> DataFrame:
    """Held-out results of one cat-or-dog model for each breed: ``breed, species, n_test, n_correct``.

    ``n_correct`` is null when the training side lacks cats or dogs. Examples
    without a class name take no part.
    """
    task = Task(CAT, DOG)
    with SharedTable(examples.where("class_name <> ''").select("id", "class_name", "features"), "examples") as rows:
        named = rows.withColumn("breed", F.lower("class_name")).join(species_of(rows), "breed").select(
            "id", "breed", F.col("species").alias("class_name"), "features")
        with TaskBlocks(named.drop("breed"), [task]) as blocks:
            fit = blocks.fit([task])[0]
        tested = named.where(split_side("id", task.seed, task.train_share) == "test")
        right = F.lit(None).cast("long")
        if fit.ok:
            tested = score(tested, fit.weights)
            right = F.count_if((F.col("prediction") == 1) == (F.col("class_name") == CAT))
        return stored(tested.groupBy("breed", F.col("class_name").alias("species")).agg(
            F.count("*").alias("n_test"), right.alias("n_correct")), "species")


def classify_cats_vs_dogs(spark: SparkSession, root: str) -> DataFrame:
    """How many held-out photos of each breed are taken for the right animal."""
    return species_results(examples_of(spark, root))
