"""Examples that share one exact feature vector, and the copies a task's split leaks.

One image saved under several names, or featurized twice without change,
gives equal vectors. Such copies matter twice: a copy filed under another
class is label noise, and copies that land on both sides of a task's split
put test rows into training, which flatters held-out accuracy.

Finding them never compares pairs of rows. Each vector gets a 64-bit hash,
and a count per hash (combined map-side before the shuffle) keeps only the
hashes seen more than once. Only the rows under such a hash move with their
vectors; among them a count per ``(hash, vector)`` confirms the copies
exactly, so a hash collision never joins two different vectors. A vector
shared by a third of the store is one key in each aggregation, where the
partial step folds it to one buffer per task, and one key on the small side
of each join, which adaptive execution splits on the large side when skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pelage.functions.matching import binary_label, selects
from pelage.functions.split import split_side


def _canonical(features) -> F.Column:
    # Adding 0.0 turns -0.0 into 0.0, so the hash agrees with how Spark groups doubles.
    return F.transform(F.col(features), lambda x: x + F.lit(0.0))


def duplicate_groups(examples: DataFrame) -> DataFrame:
    """Examples whose vector at least one other example has.

    ``examples`` needs ``id``, ``class_name`` and ``features``; rows without
    a vector are left out. One row per such example:
    ``group_id`` (the smallest id holding that vector), ``id``, ``class_name``,
    ``copies`` (examples holding the vector) and ``classes`` (distinct class
    names among them, ignoring case).
    """
    keyed = examples.where(F.col("features").isNotNull()).select(
        "id", "class_name", _canonical("features").alias("features")
    ).withColumn("vector_hash", F.xxhash64("features"))
    repeated = keyed.groupBy("vector_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    candidates = keyed.join(repeated.select("vector_hash"), "vector_hash", "left_semi")
    groups = candidates.groupBy("vector_hash", "features").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.lower("class_name")).alias("classes"),
        F.min("id").alias("group_id"),
    ).where("copies > 1")
    return candidates.join(groups, ["vector_hash", "features"]).select(
        "group_id", "id", "class_name", "copies", "classes"
    )


def split_leakage(examples: DataFrame, positive: str, negative: str | None,
                  seed: int, train_share: float) -> DataFrame:
    """Copies among a task's rows that fall on both sides of its split.

    Only the task's own rows count (both names for one-vs-one, every row for
    one-vs-rest). One row per example of a leaking group: ``group_id``,
    ``id``, ``class_name``, ``label``, ``side``, the group's ``n_train`` and
    ``n_test``, and ``labels_agree`` (false when the copies carry both labels).
    """
    chosen = examples.where(selects(positive, negative, "class_name"))
    members = duplicate_groups(chosen).select(
        "group_id", "id", "class_name",
        binary_label(positive, "class_name").alias("label"),
        split_side("id", seed, train_share).alias("side"),
    )
    sides = members.groupBy("group_id").agg(
        F.count_if(F.col("side") == "train").alias("n_train"),
        F.count_if(F.col("side") == "test").alias("n_test"),
        (F.min("label") == F.max("label")).alias("labels_agree"),
    ).where("n_train > 0 AND n_test > 0")
    return members.join(sides, "group_id").select(
        "group_id", "id", "class_name", "label", "side", "n_train", "n_test", "labels_agree"
    )
