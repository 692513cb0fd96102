"""Writing single files and one-file-per-row layouts.

Spark's writers name their own part files, but the feature store needs a
file per image at a path derived from the image, and the report is one file.
Per-row files are written by executors through ``pyarrow.fs`` (local, S3,
HDFS and other Arrow file systems), so no data passes through the driver; a
retried task rewrites the same bytes to the same names. The single report
file, a few bytes, is written by the driver through Hadoop's file system API,
which reaches any URI the session can read.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pelage.runtime import attach_package


def arrow_filesystem(uri: str):
    """``(filesystem, path)`` for a URI or a plain local path."""
    if uri.startswith("s3a://") or uri.startswith("s3n://"):
        uri = "s3://" + uri.split("://", 1)[1]
    if uri.startswith("file:"):
        path = uri[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return pafs.LocalFileSystem(), path
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(uri)


def qualified(spark: SparkSession, uri: str) -> str:
    """``uri`` with the scheme of the file system that the session reads it from."""
    fs, path = hadoop_path(spark, uri)
    return fs.makeQualified(path).toString()


def _copy_rows(batches, source_col: str, target_col: str):
    import shutil

    created: set[str] = set()
    for batch in batches:
        targets = batch.column(target_col).to_pylist()
        for source, target in zip(batch.column(source_col).to_pylist(), targets):
            (source_fs, source_path), (target_fs, target_path) = arrow_filesystem(source), arrow_filesystem(target)
            parent = target_path.rsplit("/", 1)[0]
            if parent not in created:
                target_fs.create_dir(parent, recursive=True)
                created.add(parent)
            with source_fs.open_input_stream(source_path) as read, target_fs.open_output_stream(target_path) as write:
                shutil.copyfileobj(read, write, 1 << 20)
        yield pa.RecordBatch.from_arrays([pa.array(targets, pa.string())], [target_col])


def copy_files(df: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Lazily copy each row's file to its target, replacing it; executors copy, and only names are in the table."""
    attach_package(df.sparkSession)
    return df.select(source_col, target_col).mapInArrow(
        lambda it: _copy_rows(it, source_col, target_col), T.StructType([T.StructField(target_col, T.StringType())]))


def _write_rows(batches, path_col: str, text_col: str):
    cache: dict[str, tuple] = {}
    created: set[str] = set()
    for batch in batches:
        paths = batch.column(path_col).to_pylist()
        sizes = []
        # A batch may hold many megabytes, so only one file's content is copied out of it at a time.
        for path, content in zip(paths, batch.column(text_col)):
            text = content.as_py()
            scheme = path.split("://", 1)[0] if "://" in path else ""
            if scheme not in cache:
                cache[scheme] = arrow_filesystem(path)[0]
            fs = cache[scheme]
            local = arrow_filesystem(path)[1]
            parent = local.rsplit("/", 1)[0]
            if parent and parent not in created:
                fs.create_dir(parent, recursive=True)
                created.add(parent)
            data = text.encode("utf-8") if isinstance(text, str) else bytes(text)
            with fs.open_output_stream(local) as out:
                out.write(data)
            sizes.append(len(data))
        yield pa.RecordBatch.from_pydict(
            {path_col: pa.array(paths, pa.string()), "bytes_written": pa.array(sizes, pa.int64())}
        )


def write_files(df: DataFrame, path_col: str, text_col: str) -> DataFrame:
    """Lazily write ``text_col`` of each row to the file ``path_col``, replacing it.

    Returns ``(path_col, bytes_written)`` rows; an action on them does the writes.
    Two rows with the same target must not exist (check before writing).
    """
    schema = T.StructType([
        T.StructField(path_col, T.StringType()),
        T.StructField("bytes_written", T.LongType()),
    ])
    attach_package(df.sparkSession)
    return df.select(path_col, text_col).mapInArrow(
        lambda it: _write_rows(it, path_col, text_col), schema
    )


def assert_unique_targets(df: DataFrame, path_col: str) -> None:
    """Raise when two rows would write the same file."""
    dup = df.groupBy(path_col).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"two rows would write the same file: {dup[0][path_col]}")


def hadoop_path(spark: SparkSession, uri: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, path


def write_text_file(spark: SparkSession, uri: str, text: str) -> None:
    """Replace the file at ``uri`` with ``text`` (UTF-8, no newline added)."""
    fs, path = hadoop_path(spark, uri)
    out = fs.create(path, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, uri: str) -> DataFrame:
    """The whole text of one file as a one-row ``value`` table."""
    return spark.read.text(uri, wholetext=True).select("value")
