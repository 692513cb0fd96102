"""Phrases whose words occur together far more often than apart.

Words that are frequent enough get integer ids, and texts become sequences of
them. Phrases of two words, then three and so on, are packed into keys and
counted in counting quotient filters: a task sends one compact filter for each
range of keys, and filters of a range merge in one task. Only phrases whose
first and last words are themselves part of frequent phrases are counted, which
loses none.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.llm import quotient
from pelage.llm.common import pieces, read, stored
from pelage.llm.sharding import number_rows
from pelage.llm.words import mix, words_of
from pelage.runtime import SharedTable

U = np.uint64
#: Words of a task that share one dictionary.
BLOCK_WORDS = 4 << 20
#: Characters between which words form a piece; phrases do not reach over them.
STOPS = np.zeros(256, bool)
STOPS[[*b".,;:!?\n\v\f\r"]] = True
BLANKS = STOPS.copy()
BLANKS[[9, 32]] = True
#: Tokens whose phrases are looked at together.
STEP = 1 << 18
#: Frequent words that are sent to every task, some 20 MB.
SENT_WORDS = 1_000_000
#: Words are dealt over so many buckets before ids are given.
BUCKETS = 4096
#: Bits by which key ranges are split at a time, and bytes of filters that merge in one task.
SPLIT_BITS = 8
MERGE_BYTES = 32 << 20
#: Bits of the map that says which phrases may be frequent. When it fills up more phrases are counted, not fewer.
MAP_BITS = 1 << 26
BLOCK_SCHEMA = "lang string, n_words long, words array<struct<word:string,n:long>>, tokens binary"


def _packed(tokens: np.ndarray) -> bytes:
    return tokens.nbytes.to_bytes(8, "little") + pa.compress(pa.py_buffer(tokens), codec="zstd", asbytes=True)


def _unpacked(data: pa.BinaryScalar, kind: str) -> np.ndarray:
    buffer = data.as_buffer()
    size = int.from_bytes(buffer[:8].to_pybytes(), "little")
    return np.frombuffer(pa.decompress(buffer[8:], size, codec="zstd"), kind)


def _part(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Hashes, spelling and counts of the distinct words of ``texts``; tokens: 0 before a piece, or else a word's place plus 1."""
    words = words_of(texts, True, BLANKS)
    n = len(words.hashes)
    hashes, first, place, counts = np.unique(words.hashes, return_index=True, return_inverse=True, return_counts=True)
    stops = np.concatenate([[0], np.cumsum(STOPS[words.data], dtype=np.int64)])
    apart = np.ones(n, bool)
    apart[1:] = stops[words.starts[1:]] > stops[words.ends[:-1]]
    apart[words.first[:-1][words.first[:-1] < n]] = True
    tokens = np.zeros(n + int(apart.sum()), "<u4")
    tokens[np.arange(n) + np.cumsum(apart)] = place + 1
    sizes = (words.ends - words.starts)[first]
    ends = np.cumsum(sizes)
    data = words.data[np.repeat(words.starts[first] - ends + sizes, sizes) + np.arange(sizes.sum())].tobytes().lower()
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    return hashes, pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(data)), counts, tokens


def _block(lang: str, parts: list[tuple]) -> pa.RecordBatch:
    """One row for all ``parts``, with a dictionary of their own."""
    hashes, spelled, counts, tokens = zip(*parts)
    _, first, place = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    total, names, before = np.zeros(len(first), np.int64), [], 0
    np.add.at(total, place, np.concatenate(counts))
    for part, local in zip(hashes, tokens):
        names.append(np.append(0, place[before:before + len(part)] + 1).astype("<u4")[local])
        before += len(part)
    words = pa.concat_arrays(spelled).take(pa.array(first)).cast(pa.string())
    entries = pa.StructArray.from_arrays([words, pa.array(total)], ["word", "n"])
    return pa.RecordBatch.from_arrays(
        [pa.array([lang]), pa.array([total.sum()]), pa.ListArray.from_arrays(pa.array([0, len(first)], pa.int32()), entries),
         pa.array([_packed(np.concatenate(names))], pa.binary())], ["lang", "n_words", "words", "tokens"])


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of a task by language, as rows of about ``BLOCK_WORDS`` words."""
    held = defaultdict(list)
    for batch in pieces(batches, "text"):
        for lang in pc.unique(batch.column("lang")).to_pylist():
            held[lang].append(_part(batch.column("text").filter(pc.equal(batch.column("lang"), lang))))
            if sum(len(tokens) for *_, tokens in held[lang]) >= BLOCK_WORDS:
                yield _block(lang, held.pop(lang))
    for lang, parts in held.items():
        yield _block(lang, parts)


def _runs(tokens: np.ndarray, length: int) -> np.ndarray:
    """Each run of ``length`` neighbouring tokens as a row."""
    if len(tokens) < length:
        return np.zeros((0, length), U)
    return np.lib.stride_tricks.sliding_window_view(tokens, length)


def _keys(ids: np.ndarray, bits: int) -> np.ndarray:
    """Each row of ``ids`` as unsigned columns, as many ids a column as fit in 64 bits."""
    each, length = 64 // bits, ids.shape[1]
    keys = np.zeros((len(ids), -(-length // each)), U)
    for k in range(length):
        keys[:, k // each] = keys[:, k // each] << U(bits) | ids[:, k]
    return keys


def _ids(keys: np.ndarray, length: int, bits: int) -> np.ndarray:
    """The ids that :func:`_keys` packed."""
    each = 64 // bits
    out = np.zeros((len(keys), length), np.int64)
    for k in range(length):
        after = min(length, (k // each + 1) * each) - 1 - k
        out[:, k] = keys[:, k // each] >> U(after * bits) & U((1 << bits) - 1)
    return out


def _slots(keys: np.ndarray) -> np.ndarray:
    """Places of ``keys`` in the map of phrases that may be frequent."""
    out = np.zeros(len(keys), U)
    for column in keys.T:
        out = mix(out + column)
    return out & U(MAP_BITS - 1)


def _count(encoded: DataFrame, length: int, bits: int, marks) -> DataFrame:
    """Filters of all phrases of ``length`` words that may be frequent: ``shard`` (the key's first bits) and ``filter``."""
    head = min(length, 64 // bits) * bits

    def keys(tokens: np.ndarray) -> np.ndarray:
        runs = _runs(tokens, length)
        if marks is None:
            runs = runs[(runs != 0).all(axis=1)]
        elif len(runs):
            parts = _runs(tokens, length - 1)
            slots = _slots(_keys(parts, bits))
            known = (marks.value[slots >> U(6)] >> (slots & U(63)) & U(1) == 1) & (parts != 0).all(axis=1)
            runs = runs[known[:-1] & known[1:]]
        return quotient.permute(_keys(runs, bits), head)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("tokens"):
                tokens = _unpacked(data, "<u8" if bits > 32 else "<u4")
                found = [keys(tokens[k:k + STEP + length - 1].astype(U)) for k in range(0, len(tokens), STEP)]
                if found:
                    yield from _cut(*quotient.counted(np.concatenate(found)), head, SPLIT_BITS)

    return encoded.mapInArrow(find, "shard long, filter binary")


def _cut(keys: np.ndarray, counts: np.ndarray, head: int, depth: int) -> Iterator[pa.RecordBatch]:
    """One filter for each value of the first ``depth`` bits of the sorted ``keys``."""
    rest = head - min(depth, head)
    shards = (keys[:, 0] >> U(rest)).astype(np.int64)
    edges = np.flatnonzero(np.diff(shards, prepend=-1, append=-1))
    found = []
    for a, b in zip(edges, edges[1:]):
        low = keys[a:b].copy()
        low[:, 0] &= U((1 << rest) - 1)
        found.append((shards[a], quotient.pack(low, counts[a:b], rest)))
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.binary()))], ["shard", "filter"])


def _total(shard: int, table: pa.Table, head: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    rest = head - min(depth, head)
    keys, counts = quotient.merged(table["filter"].to_pylist(), rest)
    keys[:, 0] |= U(shard) << U(rest) if rest < 64 else U(0)
    return keys, counts


def _frequent(filters: DataFrame, length: int, bits: int, least: int) -> DataFrame:
    """``ids`` and count ``a`` of the phrases found at least ``least`` times.

    Filters of a range merge in one task. While those of any range are too
    large for one, they merge in groups and are cut into finer ranges.
    """
    head, depth = min(length, 64 // bits) * bits, SPLIT_BITS
    while depth < head:
        sizes = filters.groupBy("shard").agg(F.sum(F.length("filter")).alias("size"))
        if (sizes.agg(F.max("size")).first()[0] or 0) <= MERGE_BYTES:
            break

        def finer(key: tuple, table: pa.Table, depth: int = depth) -> Iterator[pa.RecordBatch]:
            yield from _cut(*_total(key[0].as_py(), table, head, depth), head, depth + SPLIT_BITS)

        parts = F.ceil(F.col("size") / MERGE_BYTES)
        dealt = filters.join(sizes, "shard").withColumn("part", F.pmod(F.xxhash64("filter"), parts)).select("shard", "part", "filter")
        filters = stored(dealt.groupBy("shard", "part").applyInArrow(lambda key, table: pa.Table.from_batches(
            list(finer(key, table)), pa.schema([("shard", pa.int64()), ("filter", pa.binary())])), "shard long, filter binary"), "phrase-filters")
        depth += SPLIT_BITS

    def total(key: tuple, table: pa.Table) -> pa.Table:
        keys, counts = _total(key[0].as_py(), table, head, depth)
        ids = _ids(quotient.permute(keys[counts >= least], head, inverse=True), length, bits)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1) * length, pa.int32()), pa.array(ids.ravel()))
        return pa.table({"ids": lists, "a": counts[counts >= least]})

    return filters.groupBy("shard").applyInArrow(total, "ids array<long>, a long")


def _marked(phrases: DataFrame, length: int, bits: int) -> np.ndarray:
    """The map of ``phrases``; whatever their number, the driver gets its fixed size at most."""
    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids").flatten().to_numpy(zero_copy_only=False).astype(U).reshape(-1, length)
            yield pa.RecordBatch.from_arrays([pa.array(_slots(_keys(ids, bits)).astype(np.int64))], ["slot"])

    found = (phrases.select("ids").mapInArrow(slots, "slot long")
             .selectExpr("slot div 64 as word", "shiftleft(1L, cast(slot % 64 as int)) as bit")
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())
    marks = np.zeros(MAP_BITS // 64, np.int64)
    marks[found["word"].to_numpy(np.int64)] = found["bits"]
    return marks.view(U)


def _renamed(data: pa.BinaryScalar, ids: np.ndarray) -> pa.RecordBatch:
    """A block's tokens, places in ``ids``, as word ids; 0 for rare words and between pieces."""
    tokens = ids[_unpacked(data, "<u4")]
    tokens = tokens[(tokens != 0) | (np.append(0, tokens[:-1]) != 0)]
    return pa.RecordBatch.from_arrays([pa.array([_packed(tokens)], pa.binary())], ["tokens"])


def _encoded(rows: DataFrame, entries: DataFrame, vocabulary: DataFrame, kind: str) -> DataFrame:
    """The tokens of each block as word ids.

    A vocabulary of up to ``SENT_WORDS`` is sent to all tasks. A larger one is
    joined with the dictionaries of the blocks, so each task gets its own words.
    """
    if vocabulary.count() <= SENT_WORDS:
        sent = rows.sparkSession.sparkContext.broadcast(vocabulary.select("lang", "word", "id").toArrow().combine_chunks())

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = {}
            for batch in batches:
                for lang, words, data in zip(batch.column("lang").to_pylist(), batch.column("word"), batch.column("tokens")):
                    if lang not in known:
                        known[lang] = sent.value.filter(pc.equal(sent.value["lang"], lang)).combine_chunks()
                    at = pc.index_in(words.values, known[lang]["word"])
                    ids = pc.fill_null(known[lang]["id"].take(at), 0).to_numpy()
                    yield _renamed(data, np.append(0, ids).astype(kind))

        return rows.select("lang", F.col("words.word").alias("word"), "tokens").mapInArrow(look_up, "tokens binary")

    found = (entries.join(vocabulary.select("lang", "word", "id"), ["lang", "word"]).groupBy("block")
             .agg(F.collect_list(F.struct("at", "id")).alias("found"), F.max("size").alias("size")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, at, known, data in zip(*map(batch.column, ("size", "at", "id", "tokens"))):
                ids = np.zeros(size.as_py() + 1, kind)
                ids[at.values.to_numpy() + 1] = known.values.to_numpy()
                yield _renamed(data, ids)

    return rows.select("block", "tokens").join(found, "block").select(
        "size", F.col("found.at").alias("at"), F.col("found.id").alias("id"), "tokens").mapInArrow(place, "tokens binary")


def frequent_phrases(docs: DataFrame, longest: int = 5, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """All words and phrases of up to ``longest`` words that occur ``least`` times within one language.

    ``docs`` has ``text`` and ``lang``. Returns the words (``lang``, ``word``,
    ``id``, ``n``: words of the language) and the phrases (``ids``, ``a``: count),
    single words included.
    """
    rows = stored(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(blocks, BLOCK_SCHEMA)
                  .withColumn("block", F.monotonically_increasing_id()), "word-blocks")
    entries = rows.select("block", "lang", F.size("words").alias("size"), F.posexplode("words").alias("at", "entry")).select(
        "block", "size", "lang", "at", "entry.word", "entry.n")
    counts = entries.groupBy("lang", "word").agg(F.sum("n").alias("a")).where(F.col("a") >= least)
    bucket = F.pmod(F.xxhash64("lang", "word"), F.lit(BUCKETS))
    numbered = counts.withColumn("bucket", bucket).withColumn("nth", F.expr("row_number() over (partition by bucket order by lang, word)"))
    totals = rows.groupBy("lang").agg(F.sum("n_words").alias("n"))
    vocabulary = stored(numbered.withColumn("id", (F.col("nth") - 1) * BUCKETS + F.col("bucket") + 1)
                        .join(totals, "lang").select("lang", "word", "id", "a", "n"), "vocabulary")
    bits = max(1, (vocabulary.agg(F.max("id")).first()[0] or 0).bit_length())
    found, marks = [vocabulary.select(F.array("id").alias("ids"), "a")], None
    with SharedTable(_encoded(rows, entries, vocabulary, "<u8" if bits > 32 else "<u4"), "word-ids") as encoded:
        for length in range(2, longest + 1):
            with SharedTable(_count(encoded, length, bits, marks), "phrase-filters") as filters:
                found.append(stored(_frequent(filters, length, bits, least), "phrases"))
            if length < longest:
                marks = docs.sparkSession.sparkContext.broadcast(_marked(found[-1], length, bits))
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.unionByName(more)
    return vocabulary, phrases


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their parts meet than by chance.

    ``docs`` has ``text`` and ``lang``; a null text is empty and a null language
    ``und``. The score is that of the weakest cut in two. A phrase is left out
    when a longer one occurs as often. Equal scores are ordered by count, then
    by phrase. An empty table gives an empty one.
    """
    vocabulary, counted = frequent_phrases(docs, longest, least)
    candidates = counted.where(F.size("ids") > 1)
    part = counted.select(F.col("ids").alias("part"), F.col("a").alias("times"))
    words = (candidates.select("ids", F.posexplode("ids").alias("at", "id")).join(vocabulary.select("id", "lang", "word", "n"), "id")
             .groupBy("ids").agg(F.first("lang").alias("lang"), F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("at", "word"))).alias("w"))
             .select("ids", "lang", "n", F.array_join("w.word", " ").alias("phrase")))
    whole = F.size("ids")
    inner = candidates.select("a", "ids", F.explode(F.sequence(F.lit(2), whole - 1)).alias("size")).where("size between 2 and size(ids) - 1")
    inner = inner.select("a", F.explode(F.expr("transform(sequence(1, size(ids) - size + 1), k -> slice(ids, k, size))")).alias("inside"))
    hidden = inner.groupBy("inside").agg(F.max("a").alias("longer"))
    kept = candidates.join(hidden, F.col("ids") == F.col("inside"), "left").where("longer is null or longer < a").select("ids", "a")
    cuts = kept.join(words, "ids").select("*", F.explode(F.sequence(F.lit(1), whole - 1)).alias("k")).select(
        "*", F.expr("slice(ids, 1, k)").alias("left"), F.expr("slice(ids, k + 1, size(ids))").alias("right"))
    cuts = (cuts.join(part.withColumnsRenamed({"part": "left", "times": "l"}), "left")
            .join(part.withColumnsRenamed({"part": "right", "times": "r"}), "right"))
    wide = {c: F.col(c).cast("decimal(19,0)") for c in "anlr"}
    score = F.call_function("div", wide["a"] * wide["n"] * F.lit(1000).cast("decimal(4,0)"), wide["l"] * wide["r"])
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    ordered, _ = number_rows(scored, [F.col("lang"), F.col("score").desc(), F.col("a").desc(), F.col("phrase")])
    first = ordered.groupBy("lang").agg(F.min("row_number").alias("first"))
    rank = F.col("row_number") - F.col("first") + 1
    return ordered.join(first, "lang").withColumn("rank", rank).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return collocations(read(spark, root, "documents"))
