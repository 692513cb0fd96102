"""Score feature files as they arrive, with a model trained on those that were there before."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.config import FEATURE_LENGTH
from pelage.operators.examples import latest_versions
from pelage.operators.svm import Task, TaskBlocks, score
from pelage.streaming.ingest import version_rows


def start_scoring(stream: DataFrame, weights: np.ndarray | None, table_dir: str, checkpoint_dir: str,
                  dimension: int = FEATURE_LENGTH, available_now: bool = True):
    """Start the query that scores the versions of ``stream`` and logs them under ``table_dir``.

    A replayed batch rewrites its own folder. Without ``weights`` margins and
    predictions are null.
    """
    def log_batch(batch: DataFrame, batch_id: int) -> None:
        rows = version_rows(batch, dimension)
        usable = F.col("status") == "ok"
        if weights is None:
            scored = rows.drop("features").withColumn("margin", F.lit(None).cast("double")).withColumn("prediction", F.lit(None).cast("int"))
        else:
            # Unusable versions are logged too, so that they replace earlier ones; they get a vector to pass the scorer.
            scored = score(rows.withColumn("features", F.coalesce("features", F.array_repeat(F.lit(0.0), dimension))), weights)
            scored = scored.withColumns({c: F.when(usable, F.col(c)) for c in ("margin", "prediction")})
        scored.write.mode("overwrite").parquet(f"{table_dir}/log/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(log_batch).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """``id, class_name, modification_time, margin, prediction`` of each path whose latest version is usable."""
    return latest_versions(spark.read.parquet(f"{table_dir}/log").drop("batch")).where("status = 'ok'").select(
        "id", "class_name", "modification_time", "margin", "prediction")


def unusable_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quarantine: arrived versions without a usable vector, with the reason."""
    return spark.read.parquet(f"{table_dir}/log").where("status <> 'ok'").select(
        "path", "modification_time", "n_values", F.col("status").alias("reason"))


def score_arriving(examples: DataFrame, stream: DataFrame, positive: str, table_dir: str, dimension: int = FEATURE_LENGTH) -> DataFrame:
    """Train ``positive`` against all others on every row of ``examples``, then score what ``stream`` holds.

    ``table_dir`` also keeps the stream's progress, so a restart goes on where the last run stopped.
    """
    task = Task(positive, None, train_share=1.0)
    with TaskBlocks(examples, [task]) as blocks:
        weights = blocks.fit([task])[0].weights
    start_scoring(stream, weights, table_dir, f"{table_dir}/checkpoint", dimension).awaitTermination()
    return current_scores(examples.sparkSession, table_dir)
