"""Packing of tokenized documents into training sequences of fixed length.

Best-fit decreasing places the longest pieces first, each in the open sequence
with the least room that still takes it. Pieces of one length are
interchangeable, so the method runs on the counts of lengths: it needs as many
steps as there are lengths, not documents, and places whole ranges of pieces.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pelage.llm.common import pieces, read, stored

SEQUENCE = 1024
END_OF_TEXT = 2
#: How the vocabulary's authors split text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A run of white space this long is encoded apart; the splitting expression gives up on a million.
LONG_BLANK = 100_000
SPECIAL = {"<|endoftext|>": 50256}


def blanks(least: int) -> re.Pattern:
    """Runs of at least ``least`` characters that Unicode calls white space."""
    return re.compile(r"[^\S\x1c-\x1f]{%d,}" % least)


BLANKS = blanks(LONG_BLANK)


def encoding_of(ranks: bytes):
    """The tokenizer of a file of byte-pair ranks."""
    import tiktoken

    lines = map(bytes.split, ranks.splitlines())
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, special_tokens=SPECIAL,
                             mergeable_ranks={base64.b64decode(a): int(b) for a, b in lines})


class OpenSequences:
    """Sequences with room left, by how much, in a segment tree.

    A leaf stands for an amount of room and holds ranges of sequences; an inner
    node knows whether any leaf below it has some.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any = [False] * (2 * self.leaves)
        self.ranges: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _update(self, room: int) -> None:
        node = room + self.leaves
        self.any[node] = bool(self.ranges[room])
        while node > 1:
            node //= 2
            self.any[node] = self.any[2 * node] or self.any[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        if count and room:
            self.ranges[room].append((first, count))
            self._update(room)

    def take(self, room: int) -> tuple[int, int, int] | None:
        """Remove the tightest range with at least ``room``; its room, first sequence and count."""
        node = room + self.leaves
        while not self.any[node]:
            while node & 1:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        found = node - self.leaves
        first, count = self.ranges[found].pop()
        self._update(found)
        return found, first, count


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length, longest first.

    Returns runs (length, first piece, pieces, first sequence, offset): piece
    ``first piece`` + i of that length lies in ``first sequence`` + i.
    """
    runs, opened = [], 0
    free = OpenSequences(capacity)
    for length in sorted(counts, reverse=True):
        piece, left = 0, counts[length]
        while left:
            found = free.take(length)
            if found is None:
                each = capacity // length
                found = capacity, opened, -(-left // each)
                opened += found[2]
            room, first, count = found
            # A sequence that took a piece is the tightest for the next one while it has room.
            each = min(room // length, left)
            used = min(count, left // each)
            for k in range(each):
                runs.append((length, piece, used, first, capacity - room + k * length))
                piece += used
            left -= each * used
            free.add(room - each * length, first, used)
            free.add(room, first + used, count - used)
    return runs


def token_ids(encoding, text: str) -> np.ndarray:
    """Token ids of ``text``, also when it holds very long runs of white space."""
    parts, done = [], 0
    for run in BLANKS.finditer(text) if len(text) > LONG_BLANK else ():
        # The last blank of a run goes with the word after it.
        end = run.end() - (run.end() < len(text))
        parts += [encoding.encode_to_numpy(text[done:run.start()], allowed_special="all"),
                  np.array(encoding._encode_single_piece(text[run.start():end]), np.uint32)]
        done = end
    return np.concatenate([*parts, encoding.encode_to_numpy(text[done:], allowed_special="all")])


def token_pieces(docs: DataFrame, text: str, keys: list[str], vocabulary: str, capacity: int) -> DataFrame:
    """Each text's token ids with an end mark, cut into pieces of ``capacity`` counted from the end.

    Also numbers the pieces of each length within the task that made them.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(open(vocabulary, "rb").read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoding_of(ranks.value)
        task, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in pieces(batches, text):
            rows: list[tuple] = []
            for k, content in enumerate(batch.column(text).to_pylist()):
                ids = np.append(token_ids(encoding, content or ""), END_OF_TEXT).astype("<u4")
                ends = [*range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip([0, *ends], ends)):
                    rows.append((k, piece, start, end - start, zlib.crc32(ids[start:end].tobytes()), task, seen[end - start]))
                    seen[end - start] += 1
            owner, *columns = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).take(pa.array(owner)) for c in keys]
                + [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()))],
                keys + ["piece", "start", "length", "ids_crc32", "task", "place"])

    rows = docs.select(*dict.fromkeys([*keys, text]))
    schema = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keys]
    return rows.mapInArrow(cut, ", ".join([*schema, "piece int", "start long", "length long", "ids_crc32 long", "task int", "place long"]))


def pack(docs: DataFrame, vocabulary: str, text: str = "text", keys: tuple[str, ...] = ("doc_id",),
         capacity: int = SEQUENCE) -> DataFrame:
    """Where each piece of each document lies: ``sequence_id`` and ``offset``.

    ``vocabulary`` is a file of byte-pair ranks. A null or empty text is one
    piece that holds only the end mark; repeated rows are packed each. Only the
    columns ``keys`` of ``docs`` are returned. The driver holds the number of
    pieces of each length, nothing a document.
    """
    cut = stored(token_pieces(docs, text, list(keys), vocabulary, capacity), "pieces")
    tasks = cut.groupBy("length", "task").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("task")) - F.col("count")
    counts = {r["length"]: r["n"] for r in tasks.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = best_fit(counts, capacity)
    # Runs are in order of falling length, then piece; one sorted key finds the run of a piece.
    lengths, first, _, sequences, offsets = (np.array(x, np.int64) for x in (zip(*runs) if runs else [[0]] * 5))
    starts = ((capacity - lengths) << 48) + first

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        number = number.to_numpy()
        run = np.searchsorted(starts, ((capacity - length.to_numpy()) << 48) + number, "right") - 1
        return pd.DataFrame({"sequence_id": sequences[run] + number - first[run], "offset": offsets[run]})

    numbered = cut.join(tasks.select("length", "task", before.alias("before")), ["length", "task"])
    return (numbered.withColumn("at", placed("length", F.col("before") + F.col("place")))
            .select(*keys, "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset"))


def rank_file(folder: str | None = None) -> str:
    """The byte-pair vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return pack(read(spark, root, "documents"), rank_file())
