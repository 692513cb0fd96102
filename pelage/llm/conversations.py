"""Repair of conversations whose turns are missing, repeated, cut short or out of order.

Each conversation becomes a short string, one symbol a turn for its role and
fault. The cheapest edits that make the roles alternate depend on that string
alone. Pairs of symbols that recur across conversations become the rules of a
grammar, and each rule gets one table of cheapest edits between the states
before and after it, made from the tables of its two parts. A conversation is
then solved from the tables of the few symbols that are left of it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pelage.llm.common import pieces, stored

BLANKS = " \t\n\v\f\r"
RETYPE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: States by the last role so far: none, system, user, assistant. A conversation may end in the first or the last.
STATES = range(4)
AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
ROLES = {"u": "user", "a": "assistant"}
#: Bytes of role strings that share one grammar.
GRAMMAR_BYTES = 1 << 18


class Rope:
    """A string of edits, joined only when it is compared or read."""

    __slots__ = ("left", "right", "joined")

    def __init__(self, left: Rope | None, right: Rope | None, joined: str | None = None):
        self.left, self.right, self.joined = left, right, joined

    def __str__(self) -> str:
        if self.joined is None:
            out, todo = [], [self]
            while todo:
                rope = todo.pop()
                if rope.joined is None:
                    todo += rope.right, rope.left
                else:
                    out.append(rope.joined)
            self.joined = "".join(out)
        return self.joined


def next_role(state: int) -> str:
    """The role, user or assistant, that may follow ``state``."""
    return "a" if state == 2 else "u"


def better(a: tuple[int, Rope] | None, b: tuple[int, Rope]) -> bool:
    """Whether ``b`` costs less than ``a``, or as much with edits that sort first."""
    return a is None or b[0] < a[0] or b[0] == a[0] and str(b[1]) < str(a[1])


def inserted(state: int) -> Iterator[tuple[int, int]]:
    """States that can be reached from ``state`` by insertions alone, with their number."""
    seen, n = [], 0
    while state not in seen:
        yield state, n
        seen.append(state)
        state, n = AFTER[state, next_role(state)], n + 1


def symbol_table(symbol: str) -> dict:
    """Cheapest insertions and then one edit of a turn, by state before and after; upper case marks a cut text, d a turn that must go."""
    table = {}
    for before in STATES:
        for state, n in inserted(before):
            role, extra = symbol.lower(), TRUNCATED * symbol.isupper()
            edits = [("D", DELETE, state)]
            if symbol != "d":
                edits.append(("R", RETYPE + extra, AFTER[state, next_role(state)]))
                if (state, role) in AFTER:
                    edits.append(("K", extra, AFTER[state, role]))
            for letter, cost, after in edits:
                entry = (INSERT * n + cost, Rope(None, None, "I" * n + letter))
                if better(table.get((before, after)), entry):
                    table[before, after] = entry
    return table


def product(first: dict, second: dict) -> dict:
    """The table of two neighbouring parts: least sums over the state between them.

    Both parts end in an edit of a turn, so no string of edits for the same
    turns begins another, and the first of two stays first whatever follows.
    """
    table = {}
    for (before, middle), (cost, edits) in first.items():
        for after in STATES:
            if (middle, after) in second:
                more, rest = second[middle, after]
                entry = (cost + more, Rope(edits, rest))
                if better(table.get((before, after)), entry):
                    table[before, after] = entry
    return table


def grammar(sequences: list[str]) -> tuple[list[tuple[int, int]], list[np.ndarray]]:
    """Rules for pairs that recur, numbered from 256, and what is left of each sequence.

    The most frequent pairs are replaced first; pairs without a common symbol in
    the same step.
    """
    left = np.frombuffer("".join(s + "\n" for s in sequences).encode(), np.uint8).astype(np.int64)
    rules, end = [], ord("\n")
    while True:
        size = 256 + len(rules)
        pairs = left[:-1] * size + left[1:]
        inside = (left[:-1] != end) & (left[1:] != end)
        values, counts = np.unique(pairs[inside], return_counts=True)
        used, chosen = set(), []
        for k in np.argsort(-counts, kind="stable"):
            a, b = divmod(int(values[k]), size)
            if counts[k] < 2:
                break
            if a not in used and b not in used:
                used |= {a, b}
                chosen.append(int(values[k]))
        if not chosen:
            break
        chosen = np.sort(chosen)
        at = np.flatnonzero(inside & np.isin(pairs, chosen))
        # Only pairs of a symbol with itself overlap: in a row of them every other one is replaced.
        row = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, np.arange(len(at)), 0))
        at = at[(np.arange(len(at)) - row) % 2 == 0]
        left[at] = size + np.searchsorted(chosen, pairs[at])
        left = np.delete(left, at + 1)
        rules += [divmod(int(pair), size) for pair in chosen]
    ends = np.flatnonzero(left == end)
    return rules, [left[a:b] for a, b in zip(np.append(0, ends[:-1] + 1), ends)]


def cheapest_edits(sequences: list[str]) -> list[tuple[int, str]]:
    """Cost and edits of each sequence; of equally cheap edits those that sort first."""
    rules, compressed = grammar(sequences)
    tables = {ord(s): symbol_table(s) for s in set("".join(sequences))}
    for k, (a, b) in enumerate(rules):
        tables[256 + k] = product(tables[a], tables[b])
    out = []
    for symbols in compressed:
        parts = [tables[s] for s in symbols.tolist()]
        while len(parts) > 1:
            parts = [product(*parts[k:k + 2]) if k + 1 < len(parts) else parts[k] for k in range(0, len(parts), 2)]
        best = None if parts else (0, Rope(None, None, ""))
        for (before, state), (cost, edits) in parts[0].items() if parts else ():
            for after, n in inserted(state):
                entry = (cost + INSERT * n, Rope(edits, Rope(None, None, "I" * n)))
                if before == 0 and after in (0, 3) and better(best, entry):
                    best = entry
        out.append((best[0], str(best[1])))
    return out


def steps(sequence: str, edits: str) -> Iterator[tuple[int | None, str | None]]:
    """For each repaired turn, the number of the turn it comes from and the role it is given, if any."""
    state, at = 0, 0
    for edit in edits:
        at += edit != "I"
        if edit != "D":
            role = sequence[at - 1].lower() if edit == "K" else next_role(state)
            state = AFTER[state, role]
            yield None if edit == "I" else at, None if edit == "K" else ROLES[role]


def examined(turns: DataFrame) -> DataFrame:
    """``turns`` numbered within their conversation, with their first fault and symbol."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    said = F.rtrim("text", F.lit(BLANKS))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    conversation = Window.partitionBy("conv_id").orderBy(*order)
    initial = F.substring("role", 1, 1)
    before = F.lag(initial).over(conversation)
    kind = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    fault = (F.when(said == "", "blank").when(F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1, "duplicate")
             .when(~F.right(said, F.lit(1)).isin(*".!?"), "truncated"))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).select(
        "*", F.row_number().over(conversation).alias("at"), fault.alias("fault"),
        F.coalesce(F.col("turn") != F.coalesce(F.lag("turn").over(conversation), F.col("turn") - 1), F.lit(False)).alias("new_turn"),
        (before.isNotNull() & ~F.concat(before, initial).isin("su", "ua", "au")).alias("illegal")).withColumn(
        "symbol", F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(kind)).otherwise(kind))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on each conversation of ``turns`` and its repaired turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null role or
    text counts as one space, and turns without a number come first. Turns with
    the same number are ordered by role and text. The repaired roles are an
    optional system turn and then user and assistant by turns. Blank and
    repeated turns are deleted, others are kept, given the other role or
    deleted, and missing ones inserted without a text, whichever costs least.

    The report has ``gaps`` (turn numbers left out), the number of turns by
    their first fault, ``illegal`` (neighbours whose roles do not follow each
    other), ``cost`` and ``audit``, a letter an edit: K, R, D or I. The repaired
    turns have ``conv_id``, ``place``, ``role`` and ``text``. Without turns both
    are empty.
    """
    lines = stored(examined(turns), "turns")
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    symbols = F.array_join(F.sort_array(F.collect_list(F.struct("at", "symbol")))["symbol"], "")
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")
    found = stored(lines.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), count("blank"), count("duplicate"), count("truncated"),
        F.count_if("illegal").alias("illegal"), symbols.alias("sequence")), "conversations")

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = pa.struct([("at", pa.int32()), ("new_role", pa.string())])
        for batch in pieces(batches, "solved", GRAMMAR_BYTES):
            sequences = batch.column("solved").to_pylist()
            solved = cheapest_edits(sequences)
            made = [[{"at": at, "new_role": role} for at, role in steps(s, edits)] for s, (_, edits) in zip(sequences, solved)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("solved"), pa.array([c for c, _ in solved], pa.int64()), pa.array([e for _, e in solved]), pa.array(made, pa.list_(step))],
                ["solved", "cost", "audit", "steps"])

    # Conversations with the same symbols are solved once.
    solved = found.select(F.concat("sequence", F.lit("")).alias("solved")).distinct().mapInArrow(
        solve, "solved string, cost long, audit string, steps array<struct<at:int,new_role:string>>")
    planned = stored(found.join(solved, F.col("sequence") == F.col("solved")).drop("sequence", "solved"), "repairs")
    made = planned.select("conv_id", F.posexplode("steps").alias("place", "step")).select("conv_id", "place", "step.*")
    repaired = made.join(lines.select("conv_id", "at", "role", "text"), ["conv_id", "at"], "left").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return planned.drop("steps"), repaired


def checksums(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines ``role:text``. Turns are read in order, one batch at a time, however long it is."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sha = None, None
        for batch in batches:
            ids, sums = [], []
            for conversation, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                line = f"{role}:{text}".encode()
                if sha is not None and conversation == current:
                    sha.update(b"\n" + line)
                    continue
                if sha is not None:
                    ids.append(current)
                    sums.append(sha.hexdigest())
                current, sha = conversation, hashlib.sha256(line)
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field("conv_id").type), pa.array(sums, pa.string())], ["conv_id", "repaired_sha256"])
            kind = batch.schema.field("conv_id").type
        if sha is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([sha.hexdigest()])], ["conv_id", "repaired_sha256"])

    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "role", "text")
    return ordered.mapInArrow(digest, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report of :func:`repair` with a checksum of the repaired turns, for each ``conv_id`` of ``conversations``, also those without turns."""
    report, repaired = repair(turns)
    full = conversations.select("conv_id").distinct().join(report, "conv_id", "left").join(checksums(repaired), "conv_id", "left")
    zeros = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return full.select("conv_id", *zeros, F.coalesce("audit", F.lit("")).alias("audit"),
                       F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
