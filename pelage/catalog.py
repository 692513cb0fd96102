"""Access to the source tables of one deployment.

A deployment keeps its inputs as Parquet tables side by side in one folder:

``image_objects``   one row per object under the image root (path, time, size, bytes)
``feature_files``   one row per feature object version read under the feature root
``class_tasks``     classification requests as typed
``image_requests``  paths given to the command-line extractor
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def image_objects(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "image_objects")


def feature_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feature_files")


def class_tasks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "class_tasks")


def image_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "image_requests")
