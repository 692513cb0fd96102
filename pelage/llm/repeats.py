"""Removal of passages that an earlier document already has.

Suffix automata of earlier text say, for each place of a later document, how
long a passage ending there has been seen. Sending every automaton to every
document would cost the square of the corpus, so text is routed: each window of
words belongs to the smallest hash among its short word sequences, its anchor,
and equal windows have equal anchors. Only stretches whose anchor occurs in
several documents travel, and each anchor has an automaton of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.llm.common import pieces, read, stored
from pelage.llm.words import sequences, words_of

WINDOW, ANCHOR = 50, 8
#: Bits that tell which anchors several documents have; a wrong bit sends text in vain.
MARKS = 1 << 26


class Automaton:
    """A suffix automaton over word numbers that takes in one passage after another."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, link: int, arrows: dict[int, int]) -> int:
        self.next.append(arrows)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, before: int, word: int, state: int) -> int:
        """The state for the suffixes of ``state`` that are no longer than those of ``before`` and the word."""
        if self.length[state] == self.length[before] + 1:
            return state
        copy = self._state(self.length[before] + 1, self.link[state], dict(self.next[state]))
        self.link[state] = copy
        while before >= 0 and self.next[before].get(word) == state:
            self.next[before][word] = copy
            before = self.link[before]
        return copy

    def add(self, passage: list[int]) -> None:
        last = 0
        for word in passage:
            if word in self.next[last]:
                last = self._split(last, word, self.next[last][word])
                continue
            new, before = self._state(self.length[last] + 1, 0, {}), last
            while before >= 0 and word not in self.next[before]:
                self.next[before][word] = new
                before = self.link[before]
            if before >= 0:
                self.link[new] = self._split(before, word, self.next[before][word])
            last = new

    def seen(self, passage: list[int]) -> list[int]:
        """For each word, how many words up to it occur together in what was added."""
        out, state, length = [], 0, 0
        for word in passage:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            else:
                length = 0
            out.append(length)
        return out


def stretches(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor.

    Returns the anchor, text, first word in the text and number of words of
    each run, and where it begins in ``words``, the 32-bit numbers of all words.
    """
    words = words_of(texts, lower=False)
    least, width, wanted = sequences(words.hashes, ANCHOR), 1, WINDOW - ANCHOR + 1
    while 2 * width <= wanted:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < wanted:
        least = np.minimum(least[:width - wanted], least[wanted - width:])
    owner = words.texts()
    if len(owner) < WINDOW:
        none = np.zeros(0, np.int64)
        return none, none, none, none, none, words.hashes
    whole = owner[WINDOW - 1:] == owner[:len(least)]
    new = whole.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~whole[:-1]
    ends = whole.copy()
    ends[:-1] &= (least[1:] != least[:-1]) | ~whole[1:]
    first, last = np.flatnonzero(new), np.flatnonzero(ends)
    text = owner[first]
    return (least[first].view(np.int64), text, first - words.first[text], last - first + WINDOW, first,
            (words.hashes >> np.uint64(32)).astype(np.uint32))


def slot_of(anchor):
    return anchor & (MARKS - 1)


def shared_anchors(docs: DataFrame, text: str, key: str) -> np.ndarray:
    """Marks for all anchors that occur in more than one document."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            anchor, owner, *_ = stretches(batch.column(text))
            yield pa.RecordBatch.from_arrays([pa.array(anchor), batch.column(key).take(pa.array(owner))], ["anchor", key])

    found = (docs.select(key, text).mapInArrow(find, f"anchor long, `{key}` {docs.schema[key].dataType.simpleString()}")
             .groupBy("anchor").agg(F.min(key).alias("low"), F.max(key).alias("high")).where("low < high"))
    bits = (found.selectExpr(f"anchor & {MARKS - 1} as slot").selectExpr("slot div 64 as word", "shiftleft(1L, cast(slot % 64 as int)) as bit")
            .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())
    marks = np.zeros(MARKS // 64, np.int64)
    marks[bits["word"]] = bits["bits"]
    return marks


def covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of each distinct stretch that an earlier one of the same anchor has.

    Rows come sorted by anchor and first document. ``ranges`` holds pairs of
    first word and end, counted from the start of the stretch.
    """
    anchor = automaton = document = None
    waiting: list[list[int]] = []
    for batch in batches:
        out = []
        for name, passage, first in zip(batch.column("anchor").to_pylist(), batch.column("words").to_pylist(), batch.column("first").to_pylist()):
            words = np.frombuffer(passage, np.uint32).tolist()
            if name != anchor:
                anchor, automaton, document, waiting = name, None, first, []
            elif first != document:
                automaton = automaton or Automaton()
                for earlier in waiting:
                    automaton.add(earlier)
                document, waiting = first, []
            ranges: list[int] = []
            lengths = automaton.seen(words) if automaton else []
            for end, length in enumerate(lengths, 1):
                if length >= WINDOW:
                    if ranges and ranges[-1] >= end - WINDOW:
                        ranges[-1] = end
                    else:
                        ranges += [end - WINDOW, end]
            if min(lengths[WINDOW - 1:], default=0) < WINDOW:
                waiting.append(words)
            out.append(ranges)
        yield pa.RecordBatch.from_arrays([batch.column("anchor"), batch.column("stretch"), batch.column("first"), pa.array(out, pa.list_(pa.int32()))],
                                         ["anchor", "stretch", "first", "ranges"])


def repeated_ranges(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For each document with words to remove, ``ranges``: first word and end of each repeated passage.

    A word is removed when it lies in 50 neighbouring words that also occur in
    a document with a smaller key, as the texts are given. Ranges may overlap.
    """
    docs = docs.where(F.col(key).isNotNull())
    kind = docs.schema[key].dataType.simpleString()
    marked = docs.sparkSession.sparkContext.broadcast(shared_anchors(docs, text, key))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            anchor, owner, at, size, begin, words = stretches(batch.column(text))
            slot = slot_of(anchor)
            wanted = (marked.value[slot // 64] >> (slot % 64)) & 1 == 1
            anchor, owner, at, size, begin = (x[wanted] for x in (anchor, owner, at, size, begin))
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), batch.column(key).take(pa.array(owner)), pa.array(at), pa.array(size),
                 pa.array([words[a:a + n].tobytes() for a, n in zip(begin, size)], pa.binary())], ["anchor", key, "at", "size", "words"])

    found = stored(docs.select(key, text).mapInArrow(cut, f"anchor long, `{key}` {kind}, at long, size long, words binary")
                   .withColumn("stretch", F.xxhash64("words")), "stretches")
    # Equal stretches are compared once, for the first document that has them; all others lose them whole.
    distinct = found.groupBy("anchor", "stretch", "words").agg(F.min(key).alias("first"))
    judged = stored(distinct.repartition("anchor").sortWithinPartitions("anchor", "first")
                    .mapInArrow(covered, f"anchor long, stretch long, first {kind}, ranges array<int>"), "judged")
    judged = judged.select(F.col("anchor").alias("a"), F.col("stretch").alias("s"), "first", "ranges")
    whole = F.array(F.col("at"), F.col("at") + F.col("size"))
    ranges = F.when(F.col(key) > F.col("first"), whole).otherwise(F.transform("ranges", lambda x: x + F.col("at")))
    return (found.select("anchor", "stretch", key, "at", "size").join(judged, (F.col("anchor") == F.col("a")) & (F.col("stretch") == F.col("s")))
            .select(key, ranges.alias("ranges")).where(F.size("ranges") > 0).groupBy(key).agg(F.flatten(F.collect_list("ranges")).alias("ranges")))


def without_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by single spaces.

    A null or empty text has no words. A row whose key is null keeps all its
    words and takes none from others; rows that repeat a key must be copies,
    and are treated alike.
    """
    ranges = stored(repeated_ranges(docs, text, key), "ranges").withColumnRenamed(key, "ranges_key")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            rows = []
            for content, removed in zip(batch.column(text).cast(pa.binary()).to_pylist(), batch.column("ranges").to_pylist()):
                words = (content or b"").split()
                total = len(words)
                if removed:
                    change = np.zeros(total + 1, np.int64)
                    np.add.at(change, np.minimum(removed[::2], total), 1)
                    np.add.at(change, np.minimum(removed[1::2], total), -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                rows.append((total, total - len(words), b" ".join(words).decode()))
            yield pa.RecordBatch.from_arrays([batch.column(key), *map(pa.array, zip(*rows))], [key, "n_words", "n_removed", "kept"])

    joined = docs.select(key, text).join(ranges, F.col(key) == F.col("ranges_key"), "left").select(key, text, "ranges")
    return joined.mapInArrow(keep, f"`{key}` {docs.schema[key].dataType.simpleString()}, n_words long, n_removed long, kept string")


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document are left once earlier documents' passages are gone, and their checksum."""
    found = without_repeats(read(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
