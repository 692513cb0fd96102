"""Session-level helpers: shared scratch folders and reliable persistence.

Jobs that iterate (training) or write intermediate tables need a folder every
executor can reach. The cluster names it in ``spark.checkpoint.dir``; when
that is unset the session's warehouse folder is used instead, which a cluster
deployment points at shared storage as well.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root (not created yet)."""
    return f"{shared_root(spark)}/pelage-{name}-{uuid.uuid4().hex[:12]}"


def has_checkpoint_dir(spark: SparkSession) -> bool:
    if spark.sparkContext.getCheckpointDir():
        return True
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        spark.sparkContext.setCheckpointDir(root)
        return True
    return False


def stable(df: DataFrame) -> DataFrame:
    """Materialize ``df`` so repeated passes neither recompute nor depend on lineage.

    With a checkpoint folder configured the rows are written there (surviving
    executor loss without recomputation) and also kept in memory; otherwise
    they are persisted in memory and on disk, and lost blocks are recomputed.
    """
    spark = df.sparkSession
    if has_checkpoint_dir(spark):
        return df.checkpoint(eager=True).persist(StorageLevel.MEMORY_AND_DISK)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in a new shared folder and read back; the folder stays."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class SharedTable:
    """Rows of ``df`` written once to a new shared folder, for jobs that pass over them again.

    Lost executors cost no recomputation. The folder is deleted by
    :meth:`release`, so results that are read later must not depend on it.
    """

    def __init__(self, df: DataFrame, name: str):
        self._spark = df.sparkSession
        self._path = fresh_dir(self._spark, name)
        df.write.parquet(self._path)
        self.rows = self._spark.read.schema(df.schema).parquet(self._path)

    def release(self) -> None:
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *exc):
        self.release()


_ATTACHED: set[str] = set()


def attach_package(spark: SparkSession) -> None:
    """Make this package importable on the session's executors, like ``--py-files``.

    Executors import the package to run its Arrow kernels. The package is
    zipped in memory, written once per application under the shared root and
    added with ``addPyFile``; Spark copies it to every executor. Clusters that
    install the package on their nodes lose nothing by it.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _ATTACHED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(package_dir):
            for name in sorted(files):
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = f"{fresh_dir(spark, 'pyfiles')}/pelage.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(path, True)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    sc.addPyFile(str(fs.makeQualified(path).toString()))
    _ATTACHED.add(app)
