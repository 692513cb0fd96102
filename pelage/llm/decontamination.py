"""Benchmark items that leaked into training documents, whole, edited or paraphrased.

The seeds of an item are its pairs of words that are neighbours or have one word
between them; a document may hold them either way. Documents with enough seeds
of an item close together are aligned with it by the Smith-Waterman method over
words, which forgives changed, added and missing words.

No alignment that counts is missed. Between two matches that are further apart,
at least two words cost as much as a match brings. So an alignment with half the
score of a full one, on n words, has seeds at n/2 - 1 places of the item or more.
Seeds that are frequent in the documents can therefore be left out at half as
many places, and the rest of them is still enough to look for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.llm.common import pieces, read, stored
from pelage.llm.words import BASE, PUNCTUATION, Words, mix, words_of

U = np.uint64
#: Items of fewer words are too common in part to prove a leak and have to be there word for word; still shorter ones prove nothing.
SHORTEST_EDITED, SHORTEST = 6, 3
#: Alignment score a matching, a differing and a missing word, and the share of a full match that counts as a leak.
MATCH, DIFFER, GAP = 1.0, -0.5, -0.5
LEAKED = 0.5
#: Items searched in one pass over the documents; more take further passes.
ITEMS_A_PASS = 50_000
#: Slots of the table that most words of a document are ruled out with.
SLOTS = 1 << 22
#: Counters of seeds in the documents, and the parts they are summed in. Seeds that share a counter only seem more frequent.
COUNTERS, PARTS = 1 << 18, 16


def words_in(texts: pa.Array) -> Words:
    return words_of(texts, True, PUNCTUATION, characters=True)


def pairs(words: Words, apart: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word pairs within a text whose places differ by ``apart``, and the first word of each."""
    owner = words.texts()
    first = np.flatnonzero(owner[apart:] == owner[:-apart])
    return mix(words.hashes[first] * U(BASE) + words.hashes[first + apart]), first


@dataclass
class Items:
    """A block of items: the word hashes of each, at how many places it needs a seed, and the seeds sorted by hash."""

    ids: list
    words: list[np.ndarray]
    needed: np.ndarray
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, ids: list, texts: list[str | None]) -> Items:
        found = words_in(pa.array(texts, pa.string()))
        sizes = np.diff(found.first)
        needed = np.where(sizes < SHORTEST_EDITED, sizes - 1, -(-sizes // 2) - 1)
        seeds, first = (np.concatenate(x) for x in zip(pairs(found, 1), pairs(found, 2)))
        item = found.texts()[first]
        order = np.argsort(seeds, kind="stable")
        order = order[sizes[item[order]] >= SHORTEST]
        out = cls(ids, np.split(found.hashes, found.first[1:-1]), needed, seeds, item, first - found.first[item], np.zeros(SLOTS, bool))
        return out.only(order)

    def only(self, chosen: np.ndarray) -> Items:
        """These items with the ``chosen`` seeds."""
        slots = np.zeros(SLOTS, bool)
        slots[self.seeds[chosen] % U(SLOTS)] = True
        return Items(self.ids, self.words, self.needed, self.seeds[chosen], self.item[chosen], self.place[chosen], slots)

    def found_in(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the seeds in a batch of texts, and the first word of each."""
        hits = []
        for apart in (1, 2):
            seeds, first = pairs(words, apart)
            likely = np.flatnonzero(self.slots[seeds % U(SLOTS)])
            likely = likely[np.searchsorted(self.seeds, seeds[likely], "right") > np.searchsorted(self.seeds, seeds[likely])]
            hits.append((seeds[likely], first[likely]))
        return tuple(np.concatenate(x) for x in zip(*hits))

    def without_frequent(self, often: np.ndarray) -> Items:
        """These items without the seeds of their most frequent places, given counters of all seeds in the documents."""
        start = np.cumsum([0, *map(len, self.words)])
        uses = np.bincount(start[self.item] + self.place, often[self.seeds % U(COUNTERS)], minlength=start[-1])
        owner = np.repeat(np.arange(len(self.words)), np.diff(start))
        turn = np.empty(len(uses), np.int64)
        turn[np.lexsort((-uses, owner))] = np.arange(len(uses)) - start[owner]
        dropped = np.where(np.diff(start) < SHORTEST_EDITED, 0, self.needed // 2)
        out = self.only(np.flatnonzero(turn[start[self.item] + self.place] >= dropped[self.item]))
        out.needed = self.needed - dropped
        return out


def rare_seeds(docs: DataFrame, text: str, items: Items) -> Items:
    """``items`` without the seeds that are most frequent in ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = np.zeros(COUNTERS)
        for batch in pieces(batches, text):
            seeds, _ = shared.value.found_in(words_in(batch.column(text)))
            often += np.bincount((seeds % U(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array(np.split(often, PARTS), pa.list_(pa.float64()))], ["part", "often"])

    parts = docs.select(text).mapInArrow(count, "part int, often array<double>")
    sums = parts.groupBy("part").agg(vector_to_array(Summarizer.sum(array_to_vector("often"))).alias("often")).collect()
    shared.destroy()
    return items.without_frequent(np.concatenate([r["often"] for r in sorted(sums)]) if sums else np.zeros(COUNTERS))


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Best local alignment: its score, and the passage word after its end."""
    steps = GAP * np.arange(len(passage) + 1)
    above, best, end = np.zeros(len(passage) + 1), 0.0, 0
    for word in item:
        row = np.maximum(above + GAP, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(passage == word, MATCH, DIFFER))
        # Words missing from the item: the best score to the left less a gap a word.
        above = np.maximum.accumulate(row - steps) + steps
        k = int(above.argmax())
        if above[k] > best:
            best, end = float(above[k]), k
    return best, end


def leaks(words: Words, items: Items) -> Iterator[tuple[int, int, float, int, int]]:
    """(text, item, similarity, first word, words) of the best match of each item in each text."""
    seeds, places = items.found_in(words)
    lo, hi = np.searchsorted(items.seeds, seeds, "left"), np.searchsorted(items.seeds, seeds, "right")
    each = np.repeat(np.arange(len(places)), hi - lo)
    entry = np.arange(len(each)) - np.repeat(np.cumsum(hi - lo) - (hi - lo), hi - lo) + lo[each]
    text = np.searchsorted(words.first, places[each], "right") - 1
    item, begins = items.item[entry], places[each] - items.place[entry]
    order = np.lexsort((begins, item, text))
    text, item, begins, place = text[order], item[order], begins[order], items.place[entry][order]
    sizes = np.array([len(w) for w in items.words])[item] if len(item) else item
    # Hits of one item near each other are one passage. An alignment has at most as many added words as the item has words.
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (begins[1:] - begins[:-1] > sizes[1:])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(text))
    passage = np.cumsum(new) - 1
    order = np.lexsort((place, passage))
    passage, place = passage[order], place[order]
    once = np.ones(len(text), bool)
    once[1:] = (passage[1:] != passage[:-1]) | (place[1:] != place[:-1])
    enough = np.bincount(passage[once], minlength=len(first)) >= items.needed[item[first]]
    best: dict[tuple[int, int], tuple[float, int, int]] = {}
    for a, b in zip(first[enough], last[enough]):
        t, k, size = int(text[a]), int(item[a]), int(sizes[a])
        start = max(words.first[t], begins[a] - size)
        passage = words.hashes[start:min(words.first[t + 1], begins[b - 1] + 2 * size)]
        wanted, least = items.words[k], LEAKED if size >= SHORTEST_EDITED else 1.0
        # The alignment cannot score more than the words that both have.
        there = set(passage.tolist())
        if sum(w in there for w in wanted.tolist()) < least * size:
            continue
        score, end = align(wanted, passage)
        back, begin = align(wanted[::-1], passage[:end][::-1])
        if score / (MATCH * size) >= max(least, best.get((t, k), (0,))[0]):
            best[t, k] = score / (MATCH * size), int(start - words.first[t] + end - begin), begin
    for (t, k), found in best.items():
        yield t, k, *found


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id",
               item_text: str = "text", item_key: str = "item_id") -> DataFrame:
    """Pairs of document and benchmark item whose alignment reaches half of a full match.

    ``similarity`` is 1 for a verbatim copy; ``first_word`` and ``n_words`` say
    where the passage lies. Case and punctuation do not count. Null texts match
    nothing, repeated rows are reported each, and empty tables give no pairs.
    Items of three to five words are found word for word only; one or two words
    prove nothing and are not searched. Each character of a script without
    spaces is a word. The documents are read twice for each block of items, to
    count its seeds and to find them, and never shuffled.
    """
    spark = docs.sparkSession
    rows = docs.select(key, text)
    kind, item_kind = rows.schema[key].dataType, benchmark.schema[item_key].dataType

    def searched(items: Items) -> DataFrame:
        shared = spark.sparkContext.broadcast(items)

        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches, text):
                found = list(leaks(words_in(batch.column(text)), shared.value))
                if found:
                    owner, *columns = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(key).take(pa.array(owner)), *map(pa.array, columns)],
                        [key, "item", "similarity", "first_word", "n_words"])

        names = spark.createDataFrame(list(enumerate(items.ids)), f"item long, item_id {item_kind.simpleString()}")
        found = rows.mapInArrow(match, f"`{key}` {kind.simpleString()}, item long, similarity double, first_word long, n_words long")
        return found.join(F.broadcast(names), "item").select(key, "item_id", "similarity", "first_word", "n_words")

    blocks, out = blocks_of(benchmark, item_key, item_text), None
    block = next(blocks, ([], []))
    while block:
        following = next(blocks, None)
        found = searched(rare_seeds(rows, text, Items.of(*block)))
        # With several blocks each is finished before the next one is loaded.
        found = found if out is None and following is None else stored(found, "leaks")
        out, block = found if out is None else out.unionByName(found), following
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                  item_text: str = "text", item_key: str = "item_id") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns and in their place."""
    def clean(items: Broadcast):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches, text):
                kept = np.ones(batch.num_rows, bool)
                kept[[found[0] for found in leaks(words_in(batch.column(text)), items.value)]] = False
                yield batch.filter(pa.array(kept))
        return keep

    out = docs
    for block in blocks_of(benchmark, item_key, item_text):
        out = out.mapInArrow(clean(docs.sparkSession.sparkContext.broadcast(rare_seeds(docs, text, Items.of(*block)))), docs.schema)
    return out


def blocks_of(benchmark: DataFrame, key: str, text: str) -> Iterator[tuple[list, list]]:
    """Ids and texts of the items, ``ITEMS_A_PASS`` at a time."""
    ids, texts = [], []
    for item_id, text in benchmark.select(key, text).toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        if len(ids) == ITEMS_A_PASS:
            yield ids, texts
            ids, texts = [], []
    if ids:
        yield ids, texts


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    return find_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))

