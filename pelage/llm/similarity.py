"""Documents linked by the Jaccard similarity of their word shingles, exactly.

The join never compares all documents that share a shingle. It draws on what is
already known about similar sets:

* Equal sets are one node.
* Each set lists its rarest shingles only, as many as any partner must share.
  A list is stored in blocks of similar set size; from a place deep in a set
  only smaller partners are still possible, so the other blocks are skipped.
* A set is first compared with the one that heads most of its lists. Where the
  two differ is kept as a bit pattern. The patterns of two sets with the same
  head bound their overlap, and most pairs need no comparison.
* Large groups grow together through a few entries of each list. Only sets that
  are still apart are set against whole lists, and only if they share a list of
  which entries were left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pelage.llm.common import free_name, pieces, read, stored
from pelage.llm.components import connected
from pelage.llm.words import mix, sequences, words_of

U = np.uint64
SHINGLE = 5
#: Counters of the sketch that tells frequent shingles, which are listed last, and the parts it is summed in.
#: A shingle counts as frequent when its counter is this many standard deviations above the usual one.
COUNTERS, PARTS, UNUSUAL = 1 << 18, 16, 4.0
#: Set sizes in one block differ by less than this factor, the largest between linked sets.
BLOCK = 1.25


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, sorted."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted; texts shorter than a shingle are one shingle."""
    words = words_of(texts, lower=True)
    runs = sequences(words.hashes, SHINGLE)
    out = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= SHINGLE:
            out.append(distinct(runs[a:b - SHINGLE + 1]))
        else:
            out.append(sequences(words.hashes[a:b], b - a) if b > a else runs[:0])
    return out


def node_of(shingles: np.ndarray) -> int:
    """A 64-bit name of a set."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))]))[0].astype(np.int64))


def described(docs: DataFrame, text: str, key: str) -> DataFrame:
    """Node and set size of each document, and in rows of their own the parts of a sketch of how often shingles occur."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch, kind = np.zeros(COUNTERS, np.int64), None
        for batch in pieces(batches, text):
            sets = shingle_sets(batch.column(text))
            sketch += np.bincount((np.concatenate(sets) % U(COUNTERS)).astype(np.int64), minlength=COUNTERS)
            kind = batch.schema.field(key).type
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array([node_of(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array([len(s) for s in sets], pa.int64()), pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary())],
                ["id", "node", "size", "part", "counts"])
        if kind is not None:
            sketch = sketch.astype(np.min_scalar_type(sketch.max()))
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(PARTS, kind), pa.nulls(PARTS, pa.int64()), pa.nulls(PARTS, pa.int64()), pa.array(range(PARTS), pa.int32()),
                 pa.array([part.tobytes() for part in np.split(sketch, PARTS)])], ["id", "node", "size", "part", "counts"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(describe, f"id {kind}, node long, size long, part int, counts binary")


def frequency_levels(described: DataFrame) -> np.ndarray:
    """How frequent the shingles of each counter are: 0 for most, and up to 63.

    The usual counter grows with the corpus and its spread with the square
    root, so a passage in a fixed share of the documents stands out more, the
    larger the corpus is.
    """
    def add(keys: tuple, tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS // PARTS, np.int64)
        for table in tables:
            for packed in table.column("counts").to_pylist():
                total += np.frombuffer(packed, f"u{len(packed) // len(total)}").astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([keys[0].as_py()], pa.int32()), pa.array([total.tobytes()])], ["part", "counts"])

    parts = described.where("counts is not null").select("part", "counts").groupBy("part").applyInArrow(add, "part int, counts binary").collect()
    counts = np.frombuffer(b"".join(bytes(r["counts"]) for r in sorted(parts)), np.int64) if parts else np.zeros(COUNTERS, np.int64)
    usual = np.median(counts)
    excess = (counts - usual) / np.sqrt(max(usual, 1)) / UNUSUAL
    return np.clip(1 + 3 * np.log2(np.maximum(excess, 0.5)), 0, 63).astype(U) * (excess >= 1)


def postings(docs: DataFrame, text: str, levels: np.ndarray) -> DataFrame:
    """The list entries that sets have in common: shingle, node, set size and the shingle's place in the set.

    ``levels`` comes from :func:`frequency_levels`; its order steers speed only.
    Entries that repeat within a batch are known to be common and spread over
    partitions; one of them stands for all where the others are looked up.
    """
    known = docs.sparkSession.sparkContext.broadcast(levels)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            sets = {node_of(s): s for s in shingle_sets(batch.column(text)) if len(s)}
            if not sets:
                continue
            sizes = np.array([len(s) for s in sets.values()])
            every = np.concatenate(list(sets.values()))
            rank = every >> U(6) | known.value[(every % U(COUNTERS)).astype(np.int64)] << U(58)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            every = every[np.lexsort((rank, owner))]
            place = np.arange(len(every)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            # A partner shares at least 4/5 of the set, so one of these is shared.
            listed = place < (sizes - -(-4 * sizes // 5) + 1)[owner]
            shingle, owner, place = every[listed], owner[listed], place[listed]
            _, first, group, often = np.unique(shingle, return_index=True, return_inverse=True, return_counts=True)
            spread = 1 + owner % 64
            spread[first] = 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(shingle.view(np.int64)), pa.array(np.array(list(sets))[owner]), pa.array(sizes[owner].astype(np.int32)),
                 pa.array(place.astype(np.int32)), pa.array(spread.astype(np.int32)), pa.array(often[group] == 1)],
                ["shingle", "node", "size", "place", "spread", "alone"])

    entries = docs.select(text).mapInArrow(post, "shingle long, node long, size int, place int, spread int, alone boolean")
    same = Window.partitionBy("shingle", "spread")
    return (entries.withColumns({"least": F.min("node").over(same), "most": F.max("node").over(same)}).where("least < most or not alone")
            .select("shingle", "node", "size", "place").dropDuplicates(["shingle", "node"]))


def block_of(size: Column) -> Column:
    return F.floor(F.log(size.cast("double")) / F.log(F.lit(BLOCK))).cast("int")


#: Bits that tell which documents' sets a comparison may need; a wrong bit costs time, not correctness.
MARKS = 1 << 24


def sets_of(docs: DataFrame, text: str, key: str, nodes: DataFrame) -> DataFrame:
    """Shingles of the sets in ``nodes(node, low)``, taken from the document ``low`` of each."""
    words = (nodes.select(F.pmod(F.xxhash64("low"), F.lit(MARKS)).alias("slot"))
             .selectExpr("slot div 64 as word", "shiftleft(1L, cast(slot % 64 as int)) as bit"))
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    marks = np.zeros(MARKS // 64, np.int64)
    marks[found["word"]] = found["bits"]
    marked = docs.sparkSession.sparkContext.broadcast(marks)

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("slot").to_numpy()
            wanted = batch.filter(pa.array((marked.value[at // 64] >> (at % 64)) & 1 == 1))
            for part in pieces(iter([wanted]), text):
                sets = shingle_sets(part.column(text))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([node_of(s) if len(s) else None for s in sets], pa.int64()), part.column(key),
                     pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "low", "shingles"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.where(F.col(key).isNotNull()).select(key, text, F.pmod(F.xxhash64(key), F.lit(MARKS)).alias("slot"))
    sets = rows.mapInArrow(needed, f"node long, low {kind}, shingles binary")
    wanted = nodes.select(F.col("node").alias("n"), F.col("low").alias("l"))
    # Partitioned by node alone, the sets need not be shuffled again to drop repeated rows.
    found = sets.hint("merge").join(wanted, (F.col("node") == F.col("n")) & F.col("low").between(F.col("l"), F.col("l")), "left_semi")
    return stored(found.groupBy("node").agg(F.first("shingles").alias("shingles")), "sets")


#: Longs in the bit pattern of the shingles that only one of two compared sets has.
PATTERN = 8


def overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs(a, b)`` with the sizes of both sets, the number of shingles they share, and the bit pattern of all others."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "other"):
            found, patterns = [], np.zeros((batch.num_rows, PATTERN * 64), bool)
            for pattern, x, y in zip(patterns, batch.column("shingles"), batch.column("other")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.sort(np.concatenate((x, y)))
                same = np.concatenate(([False], both[1:] == both[:-1], [False]))
                pattern[(both[~same[1:] & ~same[:-1]] % U(len(pattern))).astype(np.int64)] = True
                found.append((len(x), len(y), int(same.sum())))
            bits = pa.array(np.packbits(patterns, axis=1).view(np.int64).reshape(-1))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), *(pa.array(c, pa.int64()) for c in zip(*found)),
                                              pa.FixedSizeListArray.from_arrays(bits, PATTERN).cast(pa.list_(pa.int64()))],
                                             ["a", "b", "size_a", "size_b", "both", "pattern"])

    left, right = sets.withColumnRenamed("node", "a"), sets.select(F.col("node").alias("b"), F.col("shingles").alias("other"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "shingles", "other").mapInArrow(
        compare, "a long, b long, size_a long, size_b long, both long, pattern array<long>")


#: 100 shared >= 80 in either, with the union written as both sizes less the shared ones.
LINKED = "180 * both >= 80 * (size_a + size_b)"


def headed(entries: DataFrame) -> DataFrame:
    """``a`` and ``b``: each set and the one that heads most of its lists, unless it heads them itself.

    Linked sets of one size share a tenth of their shingles in lists. Sets that
    meet in far fewer have a passage in common and are left to the full count.
    """
    heads = entries.groupBy("shingle").agg(F.min("node").alias("head"), F.count("*").alias("n")).where("n > 1")
    met = entries.join(heads.select(F.col("shingle").alias("s"), "head"), (F.col("shingle") == F.col("s")) & (F.col("node") != F.col("head")))
    return (met.groupBy("node", "head").agg(F.count("*").alias("count"), F.first("size").alias("size"))
            .where("25 * count >= size").groupBy("node").agg(F.max_by("head", F.struct("count", "head")).alias("b"))
            .select(F.col("node").alias("a"), "b"))


#: About how many entries outside the main component one join key sets against a list. All pairs of a long list would
#: otherwise fall to one task, which Spark does not split because the entries themselves are few.
SLICE = 64


def contested(entries: DataFrame, known: DataFrame, roots: DataFrame) -> DataFrame:
    """The lists that may hold links between components, with the component of each entry and the one with most entries.

    ``slices`` is the number of parts in which the entries outside that component are joined with the list.
    A list of two sets that were compared with each other holds none.
    """
    heads = known.select(F.col("a").alias("node"), F.col("b").alias("head"))
    rows = stored(entries.join(roots, "node", "left").join(heads, "node", "left")
                  .select("shingle", "node", "size", "place", "block", F.coalesce("root", "node").alias("part"), "head"), "parts")
    # A head is smaller than the sets compared with it.
    lists = (rows.groupBy("shingle", "part").agg(F.count("*").alias("count"), F.min("node").alias("low"), F.max("head").alias("head"))
             .groupBy(F.col("shingle").alias("s")).agg(F.max_by("part", F.struct("count", "part")).alias("main"), F.count("*").alias("parts"),
                                                       F.sum("count").alias("count"), F.max("count").alias("most"),
                                                       F.min("low").alias("low"), F.max("head").alias("top"))
             .where("parts > 1 and not (count = 2 and top <=> low)")
             .select("s", "main", F.ceil((F.col("count") - F.col("most")) / SLICE).alias("slices")))
    return stored(rows.drop("head").join(lists, F.col("shingle") == F.col("s")).drop("s"), "contested")


def crowded(entries: DataFrame, most: int) -> DataFrame:
    """All entries of the sets in lists of which :func:`undecided` leaves entries out."""
    lists = entries.groupBy("shingle", "block", F.col("part") == F.col("main")).count().where(F.col("count") > most).select("shingle").distinct()
    nodes = entries.join(lists, "shingle", "left_semi").select("node").distinct()
    return entries.join(nodes, "node", "left_semi").drop("part", "main", "slices")


def undecided(entries: DataFrame, known: DataFrame, most: int | None) -> DataFrame:
    """Pairs of sets in different components that may still be linked.

    ``entries`` comes from :func:`contested`; ``known`` has the comparisons made
    so far. In each list the component with most entries is set against the
    others only, with ``most`` of its entries or all of them.
    """
    facts = known.select(F.col("a").alias("node"), F.col("b").alias("head"), "both", (F.col("size_a") - F.col("both")).alias("outside"),
                         F.col("size_b").alias("head_size"), "pattern")
    rows = (entries.join(facts, "node", "left")
            .select("shingle", "node", "size", "place", "block", "part", "main", "slices", F.coalesce("head", "node").alias("head"),
                    F.coalesce("both", "size").alias("both"), F.coalesce("outside", F.lit(0)).alias("outside"),
                    F.coalesce("head_size", "size").alias("head_size"), F.coalesce("pattern", F.array_repeat(F.lit(0).cast("long"), PATTERN)).alias("pattern")))
    names = ["node", "size", "place", "part", "head", "both", "outside", "head_size", "pattern"]
    x = rows.where("part <> main").select("shingle", F.explode(F.sequence(F.col("block") - 1, F.col("block") + 1)).alias("block"),
                                          F.pmod("node", "slices").alias("slice"), *[F.col(c).alias(f"{c}_x") for c in names])
    if most:
        listed = Window.partitionBy("shingle", "block", F.col("part") == F.col("main")).orderBy("node")
        rows = rows.withColumn("turn", F.row_number().over(listed)).where(F.col("turn") <= most)
    y = rows.select("shingle", "block", F.expr("explode(sequence(0L, slices - 1))").alias("slice"),
                    (F.col("part") == F.col("main")).alias("main"), *[F.col(c).alias(f"{c}_y") for c in names])
    wanted = "9 * ({}) >= 4 * (size_x + size_y)"
    # At least so many shingles are in the head and missing from one of the two, or the other way round.
    differing = " + ".join(f"bit_count(pattern_x[{k}] | pattern_y[{k}])" for k in range(PATTERN))
    possible = F.expr(" and ".join([
        "part_x <> part_y and (main or node_x < node_y)",
        "5 * size_x >= 4 * size_y and 5 * size_y >= 4 * size_x",
        # Shared shingles before this one and from it on, by its places in the two sets.
        wanted.format("least(place_x, place_y) + least(size_x - place_x, size_y - place_y)"),
        # Shared shingles inside and outside the set that both were compared with.
        f"(head_x <> head_y or {wanted.format('least(both_x, both_y) + least(outside_x, outside_y)')}"
        f" and {wanted.format(f'head_size_x + outside_x + outside_y - ({differing})')})"]))
    pairs = x.join(y, ["shingle", "block", "slice"]).where(possible).groupBy(
        F.least("node_x", "node_y").alias("a"), F.greatest("node_x", "node_y").alias("b")).agg(
        F.count("*").alias("met"), F.first("size_x").alias("size_x"), F.first("size_y").alias("size_y"))
    # Beyond the listed shingles a set has one less than 4/5 of its own to share.
    return pairs.where(wanted.format("met + greatest(ceil(4 * size_x / 5), ceil(4 * size_y / 5)) - 1")).select("a", "b", "met")


def similar_groups(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of each row of ``docs``.

    Rows are linked when the Jaccard similarity of their sets of five-word
    shingles is at least 0.8, A to Z counting as a to z; ``component_id`` is
    the smallest key that links lead to. A text of fewer words is one shingle.
    A row without words is linked with nothing, nor is one whose key is null;
    its component is its own key. Repeated rows are returned each.
    """
    docs = docs.select(key, text)
    found = stored(described(docs, text, key), "described")
    levels = frequency_levels(found)
    rows = found.where("counts is null").select(F.col("id").alias(key), "node", "size")

    placed = rows.where(F.col("node").isNotNull() & F.col(key).isNotNull())
    nodes = stored(placed.groupBy("node").agg(F.min(key).alias("low")), "nodes")
    entries = stored(postings(docs.where(F.col(key).isNotNull()), text, levels)
                     .withColumn("block", block_of(F.col("size"))), "entries")

    first = stored(headed(entries), "pairs")
    known = stored(compared(docs, text, key, nodes, first), "known")
    links = stored(known.where(LINKED).select("a", "b"), "links")
    roots = connected(links)
    done = first.select(F.col("b").alias("a"), F.col("a").alias("b"))
    for most in PARTNERS:
        entries = contested(entries, known, roots)
        pairs = stored(undecided(entries, known, most).join(done, ["a", "b"], "left_anti"), "pairs")
        links, roots = settled(docs, text, key, nodes, pairs, links, roots)
        if most:
            # Two sets that share none of the shortened lists are settled.
            done, entries = done.union(pairs.select("a", "b")), crowded(entries, most)

    parts = nodes.join(roots, "node", "left").select("node", "low", F.coalesce("root", "node").alias("part"))
    lowest = parts.groupBy("part").agg(F.min("low").alias("component_id"))
    found = stored(parts.join(lowest, "part").select("node", "component_id"), "groups")
    return (rows.join(found, "node", "left")
            .select(key, F.col("size").alias("n_shingles"),
                    F.when(F.col(key).isNotNull(), F.coalesce("component_id", key)).alias("component_id")))


#: Pairs compared between two components in each round; the last round compares all that are left.
ROUNDS = (1, 8, None)
#: Entries of a list that others are set against, first a few and then all. Most sets of a large group join it
#: through the few, and sets of one component need no pairs.
PARTNERS = (32, None)


def settled(docs: DataFrame, text: str, key: str, nodes: DataFrame, pairs: DataFrame, links: DataFrame, roots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links and components once ``pairs`` are compared as well.

    Between two components the pairs that meet most often come first. One link
    makes the other pairs of both components needless.
    """
    if pairs.isEmpty():
        return links, roots
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    sets = sets_of(docs, text, key, stored(nodes.join(wanted, "node"), "wanted"))
    for most in ROUNDS:
        part_a, part_b = (roots.select(F.col("node").alias(c), F.col("root").alias(f"part_{c}")) for c in "ab")
        pairs = (pairs.select("a", "b", "met").join(part_a, "a", "left").join(part_b, "b", "left")
                 .withColumns({f"part_{c}": F.coalesce(f"part_{c}", c) for c in "ab"}).where("part_a <> part_b"))
        if most:
            between = Window.partitionBy(F.least("part_a", "part_b"), F.greatest("part_a", "part_b")).orderBy(F.desc("met"), "a", "b")
            pairs = pairs.withColumn("turn", F.row_number().over(between))
        pairs = stored(pairs, "pairs")
        if pairs.isEmpty():
            break
        now = pairs.where(F.col("turn") <= most) if most else pairs
        links = stored(links.union(overlaps(now.select("a", "b"), sets).where(LINKED).select("a", "b")), "links")
        roots = connected(links)
        pairs = pairs.where(F.col("turn") > most) if most else pairs
    return links, roots


def compared(docs: DataFrame, text: str, key: str, nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` with their overlaps; only the texts of sets in a pair are read in full."""
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    return overlaps(pairs, sets_of(docs, text, key, stored(nodes.join(wanted, "node"), "wanted")))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return similar_groups(read(spark, root, "documents"))


def one_of_each_group(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` without near duplicates: of each group the rows with the smallest key stay, with all columns.

    Of rows that repeat a kept key, all stay; so do rows whose key is null.
    """
    name = free_name(docs, "dropped_key")
    dropped = similar_groups(docs, text, key).where(F.col(key) != F.col("component_id")).select(F.col(key).alias(name)).distinct()
    return docs.join(stored(dropped, "dropped"), F.col(key) == F.col(name), "left_anti")
