"""What the corpus operators share: bounded Arrow batches and tables that cut lineage."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pelage.runtime import attach_package, fresh_dir, has_checkpoint_dir, shared_root

#: Text bytes that a kernel works on at a time, whatever the size of the Arrow batch.
PIECE_BYTES = 4 << 20


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``root``; also makes the package importable on executors."""
    attach_package(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that lost executors cost no recomputation."""
    spark = df.sparkSession
    if not has_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(shared_root(spark))
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in a new shared folder and read back.

    Unlike a checkpoint the columns can be pruned, and the partitioning is
    forgotten, so a later join shuffles both sides and can split a hot key.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pieces(batches: Iterator[pa.RecordBatch], column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batches`` whose values of ``column`` hold about ``limit`` bytes or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = batch.column(column).cast(pa.large_binary())
        ends = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset:sizes.offset + len(sizes) + 1]
        lo = 0
        while lo < batch.num_rows:
            hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] + limit, "right")) - 1)
            yield batch.slice(lo, min(hi, batch.num_rows) - lo)
            lo = hi
