"""Reproducible shuffle of a table into shards of equal row counts.

Rows are numbered in the order of given columns, and a keyed Feistel
permutation of those numbers says where each row goes. Any row's shard and slot
can be computed from its number, and the number from shard and slot, without
reading the table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.llm.common import checkpointed, free_name, read
from pelage.llm.words import mix

ROUNDS = 6


def permute(rows: np.ndarray, total: int, seed: int = 0, inverse: bool = False) -> np.ndarray:
    """The place of each row number in a fixed random order of 0 to ``total`` - 1.

    The network permutes the next power of four; a value outside the range is
    sent through again until it falls inside, at most four times on average.
    """
    half = np.uint64(max(1, ((max(total, 2) - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed % (1 << 32)) * np.uint64(ROUNDS + 1))
    out = np.asarray(rows).astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for key in keys[::-1] if inverse else keys:
            if inverse:
                left, right = right ^ (mix(left ^ key) & mask), left
            else:
                left, right = right, left ^ (mix(right ^ key) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= total]
    return out.astype(np.int64)


def row_at(shard: np.ndarray, slot: np.ndarray, total: int, shards: int, seed: int = 0) -> np.ndarray:
    """The row number that lies at ``slot`` of ``shard``."""
    return permute(np.asarray(slot) * shards + np.asarray(shard), total, seed, inverse=True)


def number_rows(df: DataFrame, order_by: list[Column]) -> tuple[DataFrame, int]:
    """``df`` with its rows numbered from 0 in column ``row_number``, and their count.

    Rows are sorted across partitions, never in one. Rows equal in
    ``order_by`` are told apart by their place in the input, so many repeated
    rows spread over partitions too. Only a count a partition reaches the driver.
    """
    spark = df.sparkSession
    place, partition, offset = (free_name(df, name) for name in ("place", "partition", "before"))
    order = [*order_by, F.col(place)]
    ordered = checkpointed(df.withColumn(place, F.monotonically_increasing_id())
                           .repartitionByRange(*order).sortWithinPartitions(*order).drop(place))
    placed = ordered.withColumn(partition, F.spark_partition_id()).withColumn(
        place, F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1))
    counts = sorted(tuple(r) for r in placed.groupBy(F.col(partition).alias("part")).count().collect())
    before, total = [], 0
    for part, count in counts:
        before.append((part, total))
        total += count
    offsets = spark.createDataFrame(before, f"{partition} int, {offset} long")
    numbered = placed.join(F.broadcast(offsets), partition).withColumn("row_number", F.col(offset) + F.col(place))
    return numbered.drop(partition, place, offset), total


def shuffle_into_shards(df: DataFrame, order_by: list[Column], shards: int = 8, seed: int = 0) -> DataFrame:
    """``df`` with ``row_number``, ``shard`` and ``slot``.

    Shards differ by at most one row, and slots count from 0 without gaps. The
    same rows get the same places however the table is stored or partitioned,
    as long as ``order_by`` tells different rows apart. Nulls sort first;
    repeated rows get places of their own; an empty table stays empty. Columns
    of ``df`` named like the new ones are replaced.
    """
    numbered, total = number_rows(df.drop("row_number", "shard", "slot"), order_by)

    @F.pandas_udf("long")
    def position(rows: pd.Series) -> pd.Series:
        return pd.Series(permute(rows.to_numpy(), total, seed))

    at = free_name(numbered, "position")
    return (numbered.withColumn(at, position("row_number"))
            .withColumn("shard", (F.col(at) % shards).cast("int"))
            .withColumn("slot", F.expr(f"{at} div {int(shards)}")).drop(at))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Eight training shards of all documents, with size and checksum of each text.

    The size is the text's UTF-8 bytes plus one; a null text counts as empty.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = read(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = shuffle_into_shards(rows, [F.col("doc_id"), F.col("size"), F.col("text_crc32")])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
