"""Exact copies of whole texts, found without comparing texts pair by pair.

Each text is cut into blocks of a fixed size. Sorted blocks get integer names,
equal ones the same; then neighbouring names are paired and each distinct pair
gets a name, until one is left. Texts of equally many blocks are equal when
that name is, with no chance of a collision. Everything is Spark SQL, and each
distinct block is shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.llm.common import read, stored

#: Bytes of a block. Most documents are a single one.
BLOCK_BYTES = 1 << 14


def _blocks(docs: DataFrame, id_col: str, text_col: str, size: int, mark: Callable[[Column], Column]) -> DataFrame:
    """``id``, ``parts`` (blocks of the text), ``place``, ``block`` and its ``mark``; an empty text is one empty block."""
    data = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data"))
    parts = F.greatest(F.lit(1), F.ceil(F.octet_length("data") / size)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.substring("data", k * size + 1, F.lit(size)))
    blocks = data.withColumn("parts", parts).select("id", "parts", F.posexplode(cut).alias("place", "block"))
    return blocks.withColumn("mark", mark(F.col("block")))


def _numbered(distinct: DataFrame, name: str) -> DataFrame:
    """``distinct`` with an integer ``name`` a row, by its sorted place; written, so that names never change."""
    return stored(distinct.sortWithinPartitions(*distinct.columns).withColumn("name", F.monotonically_increasing_id()), name)


def _computed(key: str) -> Column:
    """The column ``key``, never null here, as a join key whose sides are both shuffled, so that Spark can split a very common value."""
    return F.coalesce(F.col(key), F.lit(b"") if key == "block" else F.lit(0))


def _matched(rows: DataFrame, names: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the name of their ``keys``."""
    named = names.select("name", *[_computed(k).alias(f"named_{k}") for k in keys])
    on = [F.col(k) == F.col(f"named_{k}") for k in keys]
    return rows.join(named, on).drop(*[f"named_{k}" for k in keys])


def named_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES,
                mark: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """``id``, ``parts`` and ``name``: texts are equal exactly when both ``parts`` and ``name`` are.

    ``mark`` shortens a block to an integer that travels in its place. Marks
    that different blocks share are found by comparing all distinct blocks, and
    such blocks are then named by their bytes. A null text is empty. Ids must
    be unique.
    """
    blocks = _blocks(docs, id_col, text_col, block_bytes, mark)
    marks = stored(blocks.select("mark", "block").distinct().groupBy("mark").count(), "marks")
    single = _numbered(marks.where("count = 1").select("mark"), "block-names")
    named = _matched(blocks.drop("block"), single, ["mark"])
    if not (clashing := marks.where("count > 1").select("mark")).isEmpty():
        shared = blocks.join(clashing, "mark", "left_semi")
        apart = _numbered(shared.select("block").distinct(), "block-names").withColumn("name", -1 - F.col("name"))
        named = named.unionByName(_matched(shared, apart, ["block"]).drop("block"))
    named = stored(named.drop("mark"), "named-blocks")

    done, width = named.where("parts = 1").select("id", "parts", "name"), 1
    longest = named.agg(F.max("parts")).first()[0] or 1
    while width < longest:
        width *= 2
        half = F.col("place") % 2
        pairs = (named.where(F.col("parts") > width // 2).groupBy("id", "parts", F.expr("place div 2").cast("int").alias("place"))
                 .agg(F.max(F.when(half == 0, F.struct("name")))["name"].alias("first"),
                      F.max(F.when(half == 1, F.struct("name")))["name"].alias("second")))
        # A last block without a neighbour pairs with a value that is no name.
        pairs = pairs.withColumn("second", F.coalesce("second", F.lit(-1 << 63)))
        names = _numbered(pairs.select("first", "second").distinct(), "pair-names")
        named = stored(_matched(pairs, names, ["first", "second"]).drop("first", "second"), "named-pairs")
        done = done.unionByName(named.where(F.col("parts") <= width).select("id", "parts", "name"))
    return done


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``id``, ``keep_id`` and ``group_size`` of every document; of equal texts the one with the largest id stays.

    A null text equals an empty one. Texts are compared as they are, byte for
    byte. An empty table gives an empty one; other columns are not looked at.
    """
    named = named_texts(docs, id_col, text_col, **options)
    groups = named.groupBy("parts", "name").agg(F.max("id").alias("largest"), F.count("*").alias("n")).where("n > 1")
    groups = groups.select(_computed("parts").alias("p"), _computed("name").alias("m"), "largest", "n")
    return named.join(groups, (F.col("parts") == F.col("p")) & (F.col("name") == F.col("m")), "left").select(
        "id", F.coalesce("largest", "id").alias("keep_id"), F.coalesce("n", F.lit(1).cast("long")).alias("group_size"))


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, all columns kept."""
    dropped = exact_copies(docs, id_col, text_col).where("id <> keep_id").select(F.col("id").alias(id_col))
    return docs.join(dropped, id_col, "left_anti")


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which copy of each document stays, with the checksum of its text."""
    docs = read(spark, root, "documents")
    sums = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("text_sha256"))
    found = exact_copies(docs).withColumnRenamed("id", "doc_id")
    return found.join(sums, "doc_id").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
