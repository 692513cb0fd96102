"""Toxic documents, found by a learned word list that tolerates misspelling.

The word list comes from labelled documents: words, and beginnings of words in
languages that compound them, that only toxic documents use in their own voice. It is kept as
a trie. Each distinct word of a text becomes a Levenshtein automaton that walks
the trie, so a term matches with one letter changed, added, dropped. A window
around each match tells quotation from abuse, and a logistic regression turns
the kinds of matches into a score.
"""

from __future__ import annotations

import math
import re
import zlib
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.llm.common import free_name, pieces, read, stored

WORD = re.compile(r"[^\W_]+")
QUOTED = re.compile(r"\"[^\"\n]*\"|“[^”\n]*”|„[^“\n]*“|«[^»\n]*»")
#: Words that report what someone else said, in the four languages of the corpus.
REPORTING = frozenset("said says wrote called word quote quoted sagte schrieb nannte wort "
                      "dit écrit appelé mot dijo escribió llamó palabra".split())
WINDOW = 4
SHORTEST, LONGEST = 4, 16
#: Only terms of this many letters match when misspelled.
MISSPELLED_FROM = 5
#: Text bytes whose words are counted together; a worker holds an entry for each beginning of a word in them.
COUNTED_BYTES = 1 << 19
#: Verdicts on words that a worker remembers before it starts anew.
REMEMBERED = 400_000


class Lexicon:
    """A trie of terms; ``match`` says whether a word is a term, a misspelled one or neither."""

    def __init__(self, terms: dict[str, bool], forms: Iterable[str] = ()):
        """``terms``: each term, and whether longer words that begin with it count too.

        ``forms``: whole words that begin with such an open term. Only whole
        words match when misspelled.
        """
        self.root: dict = {}
        self.longest = max(map(len, [*terms, *forms]), default=0)
        whole = {*forms, *(term for term, opens in terms.items() if not opens)}
        for term in {*terms, *whole}:
            node = self.root
            for letter in term:
                node = node.setdefault(letter, {})
            node[""] = (terms.get(term, False), len(term) >= MISSPELLED_FROM and term in whole)
        self.known: dict[str, int] = {}

    def match(self, word: str) -> int:
        """0: no term, 1: a term or a word that begins with an open one, 2: one edit away from a term."""
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            found = self.known[word] = self._walk(word)
        return found

    def _walk(self, word: str) -> int:
        """Run the automaton of ``word`` along the trie.

        Bit i of ``exact`` and ``edited`` is set when the letters on the path
        so far spell the first i letters of the word, with no edit and with at
        most one. A path ends as soon as both are empty.
        """
        places: dict[str, int] = defaultdict(int)
        for i, letter in enumerate(word[:self.longest + 2]):
            places[letter] |= 1 << i
        full = 1 << len(word)
        best = 0
        paths = [(self.root, 1, 3)]
        while paths:
            node, exact, edited = paths.pop()
            for letter, child in node.items():
                if not letter:
                    opens, misspelled = child
                    if exact & full or opens and exact:
                        return 1
                    if misspelled and edited & full:
                        best = 2
                    continue
                here = places.get(letter, 0)
                stays = (exact & here) << 1
                moves = (edited & here) << 1 | exact | exact << 1 | stays << 1
                if moves:
                    paths.append((child, stays, moves))
        return best


def cited(text: str, words: list[re.Match]) -> set[int]:
    """Numbers of the words that stand in quotation marks or near a word that reports speech."""
    out: set[int] = set()
    for k, word in enumerate(words):
        if word.group() in REPORTING:
            out.update(range(k - WINDOW, k + WINDOW + 1))
    quotes = [m.span() for m in QUOTED.finditer(text)]
    if quotes:
        starts = [w.start() for w in words]
        for a, b in quotes:
            out.update(range(bisect_right(starts, a), bisect_left(starts, b)))
    return out


FEATURES = 6


def features(text: str, lexicon: Lexicon) -> list[float]:
    """Numbers of terms said and quoted, spelled right and wrong, and their share of the words."""
    match = lexicon.match
    lowered = text.lower()
    hits = [(k, found) for k, word in enumerate(WORD.findall(lowered)) if (found := match(word))]
    if not hits:
        return [1.0, 0, 0, 0, 0, 0]
    words = list(WORD.finditer(lowered))
    reported = cited(lowered, words)
    counts = [0, 0, 0, 0]
    for k, found in hits:
        counts[found - 1 + 2 * (k in reported)] += 1
    return [1.0, *map(math.log1p, counts), min(1.0, 5 * (counts[0] + counts[1]) / len(words))]


def learn_terms(labelled: DataFrame, text: str, label: str) -> tuple[dict[str, bool], list[str]]:
    """Terms whose use in toxic documents only cannot be chance, and the frequent whole words of open terms.

    Counts, over all rows of ``labelled``, the documents with each beginning of
    a word. Words that a document only cites do not count, since clean ones
    quote insults too. One that is practically never seen in clean documents is a term if
    chance alone would give less than one such case among a million beginnings.
    Its uses must also follow that many different words, because copies of one
    toxic document repeat all its words. A longer form replaces a term when
    nine tenths of its uses go on that way.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text, COUNTED_BYTES):
            seen: dict[tuple[str, bool], list[int]] = defaultdict(lambda: [0, 0, 0])
            for content, toxic in zip(batch.column(text).to_pylist(), batch.column(label).to_pylist()):
                lowered = (content or "").lower()
                places = list(WORD.finditer(lowered))
                reported, words = cited(lowered, places), [m.group() for m in places]
                said = [(word, before) for k, (word, before) in enumerate(zip(words, ["", *words])) if k not in reported]
                for word, before in dict(reversed(said)).items():
                    follows = 1 << zlib.crc32(before.encode()) % 63 if toxic else 0
                    for n in range(SHORTEST, min(len(word), LONGEST) + 1):
                        entry = seen[word[:n], n == len(word)]
                        entry[toxic] += 1
                        entry[2] |= follows
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in seen], pa.string()), pa.array([k[1] for k in seen], pa.bool_()),
                 *(pa.array([v[i] for v in seen.values()], pa.int64()) for i in (1, 0, 2))],
                ["start", "whole", "toxic", "clean", "follows"])

    rows = labelled.select(F.col(text), (F.col(label) == 1).cast("int").alias(label))
    total, toxic = rows.agg(F.count("*"), F.coalesce(F.sum(label), F.lit(0))).first()
    if not toxic or toxic == total:
        return {}, []
    ends = F.sum(F.when(F.col("whole"), F.col("toxic")).otherwise(0))
    starts = (rows.mapInArrow(count, "start string, whole boolean, toxic long, clean long, follows long").groupBy("start")
              .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), ends.alias("ends"),
                   F.bit_count(F.bit_or("follows")).alias("settings")))
    least = max(4, math.ceil(math.log(1e6) / -math.log(toxic / total)))
    certain = (F.col("settings") >= least) & (F.col("clean") * 100 <= F.col("toxic"))
    found = {r["start"]: r for r in starts.where(certain).collect()}
    terms = {}
    for start in sorted(found, key=len):
        if start[:-1] in found:
            continue
        row = found[start]
        while longer := [r for s, r in found.items() if len(s) == len(start) + 1 and s.startswith(start)
                         and r["toxic"] >= 0.9 * row["toxic"]]:
            row, start = longer[0], longer[0]["start"]
        terms[start] = row["ends"] < 0.9 * row["toxic"]
    open_terms = tuple(term for term, opens in terms.items() if opens)
    return terms, sorted(s for s, r in found.items() if r["ends"] >= least and s.startswith(open_terms))


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Weights of a logistic regression with a small ridge penalty, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


class Model:
    """A word list with the weights of its kinds of matches."""

    def __init__(self, terms: dict[str, bool], forms: list[str], weights: np.ndarray):
        self.terms, self.forms, self.weights = terms, forms, weights

    def score(self, docs: DataFrame, text: str = "text", column: str = "score") -> DataFrame:
        """``docs`` with the chance that each text is toxic, from 0 to 1; a null text counts as empty."""
        terms, forms, weights = self.terms, self.forms, self.weights

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            lexicon = Lexicon(terms, forms)
            for texts in batches:
                x = np.array([features(t or "", lexicon) for t in texts]).reshape(-1, FEATURES)
                yield pd.Series(1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))))

        return docs.withColumn(column, scored(F.col(text)))


def train(labelled: DataFrame, text: str = "text", label: str = "toxic") -> Model:
    """Learn terms and weights from all rows of ``labelled``; rows without a label are left out.

    The texts' feature values, six numbers a row, are gathered on the driver.
    """
    rows = labelled.where(F.col(label).isNotNull()).select(text, label)
    terms, forms = learn_terms(rows, text, label)

    @F.pandas_udf("array<double>")
    def described(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(terms, forms)
        for texts in batches:
            yield pd.Series([features(t or "", lexicon) for t in texts])

    found = rows.select(described(text).alias("x"), (F.col(label) == 1).cast("int").alias("y")).collect()
    if not found:
        return Model({}, [], np.array([-3.0, 0, 0, 0, 0, 0]))
    return Model(terms, forms, fit(np.array([r["x"] for r in found]), np.array([r["y"] for r in found], float)))


#: Most labelled documents that a model is trained on; the sample is the same in every run.
TRAINING_ROWS = 20_000
REJECTED_FROM = 0.7


def held_out(doc_id: str = "doc_id"):
    """The third of the documents that training never sees."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def trained_on(spark: SparkSession, root: str, rows: int = TRAINING_ROWS) -> Model:
    """A model from at most ``rows`` labelled documents outside the held-out third."""
    labels = read(spark, root, "labels").where("toxic is not null and doc_id is not null").where(~held_out())
    sample = labels.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(rows)
    docs = read(spark, root, "documents").select("doc_id", "text")
    return train(stored(docs.join(F.broadcast(sample), "doc_id"), "labelled"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score and verdict, and whether training could have seen it."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    scored = trained_on(spark, root).score(docs)
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= REJECTED_FROM).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs`` that the model does not reject, with their columns."""
    column = free_name(docs, "toxicity")
    return model.score(docs, "text", column).where(F.col(column) < REJECTED_FROM).drop(column)
