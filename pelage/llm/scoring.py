"""Language-model scores from a compact table of word and word-pair counts.

Counts are kept by their powers of two in a log-frequency Bloom filter: a sequence is
entered once for each level its count reaches, and looking it up means probing
level after level until one is missing. Every executor has one filter with all
words and the most frequent pairs. All pairs are also in filter blocks, one for
each range of hashes; pairs that the first filter lacks are sent to their block,
so no count is lost however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.llm.common import pieces, read, stored
from pelage.llm.words import mix, sequences, words_of

U = np.uint64
#: The token that ends each text; it also stands before the first word.
END = U(0xE0F)
#: Least words of 64 bits in the shared filter (16 MB), chunks that are built apart, and bits set for an entry.
FILTER, CHUNKS, PROBES = 1 << 21, 1 << 10, 4
#: Bits of the shared filter and of a block for each entry, and entries that the shared filter has for pairs beside those of all words.
BITS_AN_ENTRY, BLOCK_BITS = 10, 16
PAIR_ENTRIES = FILTER * 64 // BITS_AN_ENTRY * 3 // 4
#: Word counts sent to every executor; those of rarer words are joined.
KNOWN_WORDS = 250_000
#: Tokens whose counts are added up in one task at a time.
TOKENS_A_BUCKET = 1 << 21
#: Leading bits of a hash by which counts are dealt out in one shuffle.
STEP_BITS = 10
#: Weight of the single-word probability, in uses of the word before.
SMOOTHING = 2000.0
#: Bytes of text whose counts are added up before they are shuffled.
COUNTED_BYTES = 8 << 20


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts with an end after each, and where each text begins."""
    words = words_of(texts, lower=True)
    return np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first))


def pairs_of(tokens: np.ndarray) -> np.ndarray:
    """Each token with the one before it, as hashes of 48 leading bits; an end stands before the first."""
    return sequences(np.concatenate(([END], tokens)), 2) & ~U(0xFFFF)


def packed_pairs(pairs: np.ndarray) -> bytes:
    """The six bytes of each pair that can differ from 0."""
    return np.ascontiguousarray(pairs, "<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def unpacked_pairs(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // 6, 8), np.uint8)
    out[:, 2:] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return out.reshape(-1).view("<u8")


def added_up(values: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values, sorted, and the sum of their counts."""
    if counts is None:
        return np.unique(values, return_counts=True)
    order = np.argsort(values)
    values, counts = values[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))[:len(values)]
    return values[first], np.add.reduceat(counts, first) if len(first) else counts


#: Columns of counts; names and types alternate.
COUNTED = "bucket long, words binary, word_counts binary, pairs binary, pair_counts binary"


def bucket_bits(column: str, *tables: DataFrame) -> int:
    """Leading bits of a hash that name its bucket, so that the largest table has few tokens in each."""
    sizes = [t.agg(F.coalesce(F.sum(F.octet_length(column)), F.lit(0))).first()[0] for t in tables]
    return max(4, int(max(sizes) // 5 // TOKENS_A_BUCKET).bit_length())


def in_buckets(words: tuple, pairs: tuple, begin: int, have: int, bits: int, slices: int) -> pa.RecordBatch:
    """Rows by the first ``bits`` of the hashes, for sorted words and pairs with their counts.

    All of them are in bucket ``begin`` by their first ``have`` bits. ``slice``
    spreads the rows of a bucket that come from different texts.
    """
    buckets = np.arange(begin << (bits - have), (begin + 1 << (bits - have)) + 1)
    columns = [pa.array(buckets[:-1])]
    for (found, often), packed in ((words, np.ndarray.tobytes), (pairs, packed_pairs)):
        ends = np.searchsorted((found >> U(64 - bits)).astype(np.int64), buckets)
        for x, pack in ((found, packed), (often.astype(np.int64), np.ndarray.tobytes)):
            columns.append(pa.array([pack(x[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.binary()))
    slice_ = int(pairs[0].sum() >> U(16)) % slices
    return pa.RecordBatch.from_arrays([*columns, pa.array([slice_] * (len(buckets) - 1), pa.int64())], f"{COUNTED}, slice long".replace(",", "").split()[::2])


def summed(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words or pairs of all rows, sorted, with the sums of their counts."""
    values, often = (b"".join(table.column(c).to_pylist()) for c in (f"{name}s", f"{name}_counts"))
    return added_up(unpacked_pairs(values) if name == "pair" else np.frombuffer(values, U), np.frombuffer(often, np.int64))


def count_sequences(texts: DataFrame, column: str, bits: int) -> DataFrame:
    """Counts of all words and word pairs, packed by the first ``bits`` of their hashes.

    Each row has the words of one bucket, and its pairs seen more than once, as
    sorted 64-bit hashes with 64-bit counts; ``block`` is a filter over all its
    pairs. A very frequent word adds one count a batch, not one a use. Buckets
    are reached in steps of ``STEP_BITS``, so the rows that are shuffled grow in
    proportion to the text, and every group on the way has about the size of a bucket.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, column, COUNTED_BYTES):
            tokens, _ = tokens_of(batch.column(column))
            yield in_buckets(added_up(tokens), added_up(pairs_of(tokens)), 0, 0, have, 1 << (bits - have))

    def finer(have: int, wanted: int):
        def cut(table: pa.Table) -> pa.Table:
            rows = in_buckets(summed(table, "word"), summed(table, "pair"), table.column("bucket")[0].as_py(), have, wanted, 1 << (bits - wanted))
            return pa.Table.from_batches([rows])
        return cut

    def total(table: pa.Table) -> pa.Table:
        columns = [table.column("bucket").slice(0, 1)]
        for name in ("word", "pair"):
            values, often = summed(table, name)
            if name == "pair":
                top = levels(often)
                block = np.zeros(int(top.sum()) * BLOCK_BITS // 64 + 1, U)
                at, set_bits = entries(values, top, len(block))
                block[at] = set_bits
                values, often = values[often > 1], often[often > 1]
            columns += [pa.array([x.tobytes()], pa.binary()) for x in (values, often)]
        return pa.table([*columns, pa.array([block.tobytes()], pa.binary())], [*COUNTED.replace(",", "").split()[::2], "block"])

    have = min(bits, STEP_BITS)
    rows = texts.select(column).mapInArrow(count, f"{COUNTED}, slice long")
    for reached in range(have, bits, STEP_BITS):
        rows = rows.groupBy("bucket", "slice").applyInArrow(finer(reached, min(bits, reached + STEP_BITS)), f"{COUNTED}, slice long")
    return stored(rows.drop("slice").groupBy("bucket").applyInArrow(total, f"{COUNTED}, block binary"), "counts")


def levels(counts: np.ndarray) -> np.ndarray:
    """1 for a count of 1, 2 for 2 and 3, 3 for 4 to 7, and so on."""
    return np.frexp(counts.astype(np.float64))[1]


def middle(level: np.ndarray | int) -> np.ndarray:
    """The count that stands for all counts of a level."""
    return np.where(np.asarray(level) > 0, 1.5 * 2.0 ** (np.asarray(level) - 1.0) - 0.5, 0.0)


def places(values: np.ndarray, level: np.ndarray | int, size: int = FILTER) -> tuple[np.ndarray, np.ndarray]:
    """The word of a filter of ``size`` words for a value at a level, and its bits in that word."""
    at = mix(values + U(0x9E3779B97F4A7C15) * np.asarray(level).astype(U))
    bits = np.zeros(len(values), U)
    for k in range(PROBES):
        bits |= U(1) << ((at >> U(40 + 6 * k)) & U(63))
    return (at % U(size)).astype(np.int64), bits


def entries(values: np.ndarray, top: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct filter words, sorted, and their bits once each value is entered at all levels up to its ``top``."""
    found = [places(values[top >= level], level, size) for level in range(1, int(top.max(initial=0)) + 1)]
    at, bits = (np.concatenate([np.zeros(0, t), *(f[i] for f in found)]) for i, t in enumerate((np.int64, U)))
    order = np.argsort(at)
    at, bits = at[order], bits[order]
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))[:len(at)]
    return at[first], np.bitwise_or.reduceat(bits, first) if len(first) else bits


def build_filter(counted: DataFrame) -> tuple[np.ndarray, int, np.ndarray]:
    """The shared filter over all words and the most frequent pairs, the least level of pairs in it, and their mean counts by level."""
    def histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in ("word_counts", "pair_counts"):
                for packed in batch.column(name).to_pylist():
                    counts = np.frombuffer(packed, np.int64)
                    level, often = np.unique(levels(counts), return_counts=True)
                    uses = np.bincount(levels(counts), counts, minlength=65)[level].astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(level), pa.string()), pa.array(level, pa.int32()), pa.array(often, pa.int64()), pa.array(uses)],
                        ["name", "level", "n", "uses"])

    sizes = (counted.select("word_counts", "pair_counts").mapInArrow(histogram, "name string, level int, n long, uses long")
             .groupBy("name", "level").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")).orderBy(F.desc("level")).collect())
    least, held = 64, 0
    for r in sizes:
        if r["name"] == "pair_counts":
            if held + r["n"] * r["level"] > PAIR_ENTRIES:
                break
            least, held = r["level"], held + r["n"] * r["level"]
    held += sum(r["n"] * r["level"] for r in sizes if r["name"] == "word_counts")
    part = max(FILTER, held * BITS_AN_ENTRY // 64) // CHUNKS + 1
    size = part * CHUNKS

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                words, word_counts, pairs, pair_counts = (
                    np.frombuffer(batch.column(c)[row].as_py(), t) for c, t in (("words", U), ("word_counts", np.int64), ("pairs", U), ("pair_counts", np.int64)))
                top = levels(pair_counts)
                at, bits = entries(np.concatenate((words, pairs[top >= least])), np.concatenate((levels(word_counts), top[top >= least])), size)
                ends = np.searchsorted(at, np.arange(CHUNKS + 1) * part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(CHUNKS), pa.int32()), *(pa.array([x[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary()) for x in (at, bits))],
                    ["chunk", "at", "bits"])

    def join(keys: tuple, tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = np.zeros(part, U)
        for table in tables:
            for at, bits in zip(table.column("at").to_pylist(), table.column("bits").to_pylist()):
                chunk[np.frombuffer(at, np.int64) % len(chunk)] |= np.frombuffer(bits, U)
        yield pa.RecordBatch.from_arrays([pa.array([keys[0].as_py()], pa.int32()), pa.array([chunk.tobytes()], pa.binary())], ["chunk", "bits"])

    out = np.zeros(size, U)
    chunks = counted.select("words", "word_counts", "pairs", "pair_counts").mapInArrow(enter, "chunk int, at binary, bits binary").groupBy("chunk").applyInArrow(join, "chunk int, bits binary")
    for chunk, bits in chunks.toLocalIterator():
        out[chunk * part:(chunk + 1) * part] = np.frombuffer(bits, U)
    return out, least, mean_counts([r for r in sizes if r["name"] == "pair_counts"])


def mean_counts(rows: list) -> np.ndarray:
    """The mean count by level, from rows with ``level``, ``n`` and ``uses``; the middle where there is none."""
    out = middle(np.arange(65))
    for r in rows:
        out[r["level"]] = r["uses"] / r["n"]
    return out


def looked_up(table: np.ndarray, values: np.ndarray, counts: np.ndarray | None = None) -> np.ndarray:
    """About how often each value occurred: 0, or what ``counts`` has for its level, by default the middle."""
    counts = middle(np.arange(65)) if counts is None else counts
    out = np.zeros(len(values))
    left, level = np.arange(len(values)), 1
    while len(left) and level < len(counts):
        at, bits = places(values[left], level, len(table))
        left = left[table[at] & bits == bits]
        out[left] = counts[level]
        level += 1
    return out


@dataclass
class Model:
    """Corpus counts in reach of a task: the shared filter, and the exact counts of frequent words."""

    table: np.ndarray
    least: int
    words: np.ndarray
    counts: np.ndarray
    total: int
    distinct: int
    #: The mean count of the words and of the pairs in each level. It stands for each of them, so that probabilities add up to 1.
    word_means: np.ndarray
    pair_means: np.ndarray

    def uses(self, tokens: np.ndarray, about: np.ndarray) -> np.ndarray:
        """How often each token occurred: exactly for frequent words, and as ``about`` says for others."""
        if not len(self.words):
            return about
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        return np.where(self.words[at] == tokens, self.counts[at], about)

    def single(self, often: np.ndarray) -> np.ndarray:
        """Weighted probability of words that occurred ``often``, whatever stands before them."""
        return SMOOTHING * (often + 1) / (self.total + self.distinct + 1)

    def score(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """log10 probability of each token after the one before it, and what is missing in it.

        For tokens whose pair has to be looked up in its block, only the
        divisor is in the result. Their places follow, their pairs, and the
        levels of their words.
        """
        words, word = np.unique(tokens, return_inverse=True)
        runs = pairs_of(tokens)
        pairs, pair = np.unique(runs, return_inverse=True)
        often = looked_up(self.table, words, self.word_means)
        ends = np.array([END])
        about = np.concatenate((looked_up(self.table, ends, self.word_means), often[word][:-1]))
        before = np.concatenate((self.uses(ends, about[:1]), self.uses(words, often)[word][:-1]))
        often = often[word]
        both = looked_up(self.table, pairs, self.pair_means)[pair]
        rare = levels(both) < self.least
        # A pair with an unseen word is unseen.
        asked = np.flatnonzero(rare & (about > 0) & (often > 0))
        out = np.log10(np.where(rare, 0, np.where(levels(both) > levels(about), about, both)) + self.single(often))
        out[asked] = 0
        return out - np.log10(before + SMOOTHING), asked, runs[asked], levels(often[asked]).astype(np.uint8)


def train(texts: DataFrame, column: str, bits: int) -> tuple[Model, DataFrame]:
    """A model of all ``texts``, and the packed counts it was made from, in buckets by ``bits``."""
    counted = count_sequences(texts, column, bits)

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column("word_counts").to_pylist():
                often = np.frombuffer(packed, np.int64)
                level, n = np.unique(levels(often), return_counts=True)
                uses = np.bincount(levels(often), often, minlength=65)[level].astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(level, pa.int32()), pa.array(n, pa.int64()), pa.array(uses)], ["level", "n", "uses"])

    found = (counted.select("word_counts").mapInArrow(sizes, "level int, n long, uses long")
             .groupBy("level").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")).orderBy(F.desc("level")).collect())
    least, held = 64, 0
    for r in found:
        held += r["n"]
        if held > KNOWN_WORDS:
            break
        least = r["level"]
    frequent = word_counts(counted, least).toPandas()
    words = frequent["word"].to_numpy(np.int64).view(U)
    order = np.argsort(words)
    table, least, pair_means = build_filter(counted)
    return Model(table, least, words[order], frequent["count"].to_numpy(np.int64)[order],
                 sum(r["uses"] for r in found), sum(r["n"] for r in found), mean_counts(found), pair_means), counted


def word_counts(counted: DataFrame, least: int = 1, below: int = 65) -> DataFrame:
    """``word`` and ``count`` of words whose count lies in the levels from ``least`` to before ``below``."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, often in zip(batch.column("words").to_pylist(), batch.column("word_counts").to_pylist()):
                words, often = np.frombuffer(words, np.int64), np.frombuffer(often, np.int64)
                level = levels(often)
                wanted = (level >= least) & (level < below)
                yield pa.RecordBatch.from_arrays([pa.array(words[wanted]), pa.array(often[wanted])], ["word", "count"])

    return counted.select("words", "word_counts").mapInArrow(unpack, "word long, count long")


def looked_up_in_blocks(asked: DataFrame, counted: DataFrame, model: Broadcast, bits: int) -> DataFrame:
    """``row`` and the sum of what its ``pairs`` add to the score, each after a look into the pair's block.

    Pairs and answers travel packed, one row for each batch of texts and block.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "pairs"):
            packed = batch.column("pairs").to_pylist()
            pairs, level = unpacked_pairs(b"".join(packed)), np.frombuffer(b"".join(batch.column("levels").to_pylist()), np.uint8)
            owner = np.repeat(np.arange(len(packed)), [len(x) // 6 for x in packed])
            bucket = (pairs >> U(64 - bits)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            ends = np.searchsorted(bucket[order], np.arange((1 << bits) + 1))
            rows = batch.column("row").to_numpy()
            for k in np.flatnonzero(np.diff(ends)):
                here = order[ends[k]:ends[k + 1]]
                texts, uses = np.unique(owner[here], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k], pa.int64()), pa.array(rows[:1]),
                     *(pa.array([x], pa.binary()) for x in (rows[texts].tobytes(), uses.astype(np.int32).tobytes(), packed_pairs(pairs[here]), level[here].tobytes()))],
                    ["bucket", "batch", "rows", "uses", "pairs", "levels"])

    def answer(sent: pa.Table, blocks: pa.Table) -> pa.Table:
        sums = []
        if sent.num_rows:
            block = np.frombuffer(blocks.column("block")[0].as_py(), U)
            single = model.value.single(model.value.word_means)
            for uses, pairs, level in zip(*(sent.column(c).to_pylist() for c in ("uses", "pairs", "levels"))):
                logs = np.log10(looked_up(block, unpacked_pairs(pairs), model.value.pair_means) + single[np.frombuffer(level, np.uint8)])
                uses = np.frombuffer(uses, np.int32)
                sums.append(np.add.reduceat(logs, np.cumsum(uses) - uses).tobytes())
        return pa.table([sent.column("batch"), sent.column("rows"), pa.array(sums, pa.binary())], ["batch", "rows", "sums"])

    def add(answers: pa.Table) -> pa.Table:
        rows, sums = (np.frombuffer(b"".join(answers.column(c).to_pylist()), t) for c, t in (("rows", np.int64), ("sums", np.float64)))
        rows, at = np.unique(rows, return_inverse=True)
        return pa.table([rows, np.bincount(at, sums, len(rows))], ["row", "pair_logs"])

    sent = asked.mapInArrow(send, "bucket long, batch long, rows binary, uses binary, pairs binary, levels binary")
    answers = sent.groupBy("bucket").cogroup(counted.select("bucket", "block").groupBy("bucket")).applyInArrow(answer, "batch long, rows binary, sums binary")
    return answers.groupBy("batch").applyInArrow(add, "row long, pair_logs double")


def scored(docs: DataFrame, text: str, keys: list[str], texts: DataFrame) -> DataFrame:
    """``keys`` of ``docs`` with scores from a model of ``texts``, whose column is ``text`` as well.

    ``score`` is the model's log10 probability of the text and its end;
    ``base_score`` the same from exact single-word counts with one added to
    each. ``n_tokens`` counts words and the end, ``n_known`` those in the
    training texts, which have ``train_tokens``. A null text counts as empty;
    repeated rows are scored each.
    """
    bits = bucket_bits(text, docs, texts)
    model, counted = train(texts, text, bits)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in pieces(batches, text):
            tokens, first = tokens_of(batch.column(text))
            at = np.minimum(np.searchsorted(model.words, tokens), max(0, len(model.words) - 1))
            known = model.words[at] == tokens if len(model.words) else np.zeros(len(tokens), bool)
            logs = np.zeros(len(tokens))
            logs[known] = np.log10(model.counts[at[known]] + 1.0)
            rare = [tokens[a:b][~known[a:b]].view(np.int64) for a, b in zip(first[:-1], first[1:])]
            score, asked, pairs, level = model.score(tokens)
            sums = [np.add.reduceat(x, first[:-1]) for x in (known.astype(np.int64), logs, score)]
            ends = np.searchsorted(asked, first)
            packed = [pa.array([pack(x[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.binary())
                      for x, pack in ((pairs, packed_pairs), (level, np.ndarray.tobytes))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in keys] + [pa.array(np.diff(first)), *map(pa.array, sums), pa.array(rare, pa.list_(pa.int64())), *packed],
                [*keys, "n_tokens", "known", "logs", "part_score", "rare", "pairs", "levels"])

    rows = docs.select(*dict.fromkeys([*keys, text]))
    kinds = "".join(f"`{c}` {rows.schema[c].dataType.simpleString()}, " for c in keys)
    part = stored(rows.mapInArrow(apply, f"{kinds}n_tokens long, known long, logs double, part_score double, rare array<long>, pairs binary, levels binary")
                  .withColumn("row", F.monotonically_increasing_id()), "scores")
    uses = part.select("row", F.explode("rare").alias("rare_word"))
    rest = (uses.join(word_counts(counted), F.col("rare_word") == F.col("word")).groupBy("row")
            .agg(F.count("*").alias("more"), F.sum(F.log10(F.col("count") + 1)).alias("more_logs")))
    pairs = looked_up_in_blocks(part.select("row", "pairs", "levels"), counted, shared, bits)
    spread = float(np.log10(model.total + model.distinct + 1))
    return part.join(rest, "row", "left").join(pairs, "row", "left").select(
        *keys, "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * spread).alias("base_score"),
        (F.col("part_score") + F.coalesce("pair_logs", F.lit(0.0))).alias("score"))


def held_out(key: Column) -> Column:
    """The seventh of the documents that the model does not learn from."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % 7 == 2


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's score under a model of the documents that are not held out."""
    docs = read(spark, root, "documents").select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))
    return scored(docs, "text", ["doc_id", "held_out"], docs.where(~F.col("held_out")))
