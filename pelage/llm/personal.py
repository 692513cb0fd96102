"""Personal data and credentials in texts: fixed patterns, and a skip-chain model for what they miss.

Patterns find e-mail addresses, IP addresses, card and phone numbers. Other
words with digits or an at sign then form a conditional random field: each is
joined to the next one nearby and, however far away, to the next one that
repeats its characters or its last digits. Loopy message passing over those
links carries a label from one place of a document to the others, so a number
that is recognised once is found where it is written differently.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.llm.common import pieces, read

KINDS = ["email", "ip", "card", "phone", "secret"]
LABELS = len(KINDS) + 1
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Words after which a credential follows, and access keys with a fixed form.
SECRET = re.compile(r"(?i:password|passwd|secret|token|api_?key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?([^\s\"']{8,})|\b(AKIA[0-9A-Z]{16})\b")
#: Words that may be personal data: with a digit or an at sign, without punctuation around them.
SUSPECT = re.compile(r"[^\s]*[0-9@][^\s]*")
AROUND = "\"'.,;:!?()[]{}<>"
NEAR = 24


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from each at sign outward so that long words cost no more than their length."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            done = found.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def luhn(digits: str) -> bool:
    total = 0
    for k, digit in enumerate(reversed(digits)):
        n = int(digit) * (1 + k % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def patterns(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of what the fixed patterns find, by kind and place."""
    spans = [(0, a, b) for a, b in emails(text)]
    spans += [(1, *m.span()) for m in IP.finditer(text) if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m[0].split("."))]
    spans += [(2, *m.span()) for m in CARD.finditer(text) if 16 <= len(d := digits_of(m[0])) <= 19 and luhn(d)]
    return spans + [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15]


LOOKS = 16


def features(word: str) -> list[float]:
    """What a word looks like, in ``LOOKS`` numbers."""
    digits = len(digits_of(word))
    letters = any(c.isalpha() for c in word)
    return [1, "@" in word, word.count(".") == 3, digits == len(word), digits > 4, digits > 8, digits > 12, digits > 15, letters,
            letters and digits > 3, len(word) > 15, len(word) > 30, "=" in word, "-" in word, word[0] in "+(", word.isupper() and letters]


class Graph:
    """Suspect words of a batch of texts: places, features, labels that the patterns give, and links."""

    def __init__(self, texts: list[str | None]):
        self.spans: list[list[tuple[int, int, int]]] = []
        words, looks, labels, near, far = [], [], [], [], []
        for number, text in enumerate(texts):
            text = text or ""
            if not any(c in text for c in "0123456789@"):
                self.spans.append([])
                continue
            self.spans.append(patterns(text))
            known = sorted((a, b, kind + 1) for kind, a, b in self.spans[-1])
            known += [(*m.span(m.lastindex), len(KINDS)) for m in SECRET.finditer(text)]
            known.sort()
            seen: dict[str, int] = {}
            before, k = -NEAR, 0
            for match in SUSPECT.finditer(text):
                word = match[0].strip(AROUND)
                if not word:
                    continue
                start = match.start() + match[0].index(word)
                end = start + len(word)
                while k < len(known) and known[k][1] <= start:
                    k += 1
                node = len(words)
                if start - before < NEAR:
                    near.append((node - 1, node))
                digits = digits_of(word)
                for key in {word.lower() if len(word) > 5 else "", digits[-7:] if len(digits) > 6 else ""} - {""}:
                    if key in seen:
                        far.append((seen[key], node))
                    seen[key] = node
                words.append((number, start, end))
                looks.append(features(word))
                labels.append(known[k][2] if k < len(known) and known[k][0] < end else 0)
                before = end
        self.words = words
        self.looks = np.array(looks, float).reshape(-1, LOOKS)
        self.labels = np.array(labels, np.int64)
        self.near, self.far = (np.array(x, np.int64).reshape(-1, 2) for x in (near, far))


class Model:
    """Weights of word looks, of neighbouring labels, and of equal labels on repeated words."""

    def __init__(self, looks: np.ndarray, near: np.ndarray, far: np.ndarray):
        self.looks, self.near, self.far = looks, near, far

    def marginals(self, graph: Graph, rounds: int = 10) -> np.ndarray:
        """Chances of each label for each word, with those that patterns found held fixed."""
        scores = graph.looks @ self.looks
        fixed = np.flatnonzero(graph.labels)
        scores[fixed] = -30.0
        scores[fixed, graph.labels[fixed]] = 0.0
        a, b = np.concatenate((graph.near, graph.far)).T
        tables = np.concatenate((np.broadcast_to(self.near, (len(graph.near), LABELS, LABELS)), np.broadcast_to(self.far, (len(graph.far), LABELS, LABELS))))
        source, target = np.concatenate((a, b)), np.concatenate((b, a))
        tables = np.concatenate((tables, tables.transpose(0, 2, 1)))
        back = np.roll(np.arange(len(source)), len(a))
        sent = np.zeros((len(source), LABELS))
        belief = scores.copy()
        for _ in range(rounds if len(source) else 0):
            open_ = (belief[source] - sent[back])[:, :, None] + tables
            top = open_.max(1)
            new = top + np.log(np.exp(open_ - top[:, None]).sum(1))
            sent = 0.5 * sent + 0.5 * (new - new.max(1, keepdims=True))
            belief = scores.copy()
            np.add.at(belief, target, sent)
        chances = np.exp(belief - belief.max(1, keepdims=True)) if len(belief) else belief
        return chances / chances.sum(1, keepdims=True)

    def find(self, texts: list[str | None], least: float = 0.8) -> list[list[tuple[int, int, int]]]:
        """(kind, start, end) of all personal data in each text, by kind and place; pattern matches always stay."""
        graph = Graph(texts)
        if graph.words:
            chances = self.marginals(graph)
            label = chances.argmax(1)
            added: list[list[int]] = []
            for k in np.flatnonzero((label > 0) & (chances.max(1) >= least) & np.isin(graph.labels, (0, len(KINDS)))):
                number, start, end = graph.words[k]
                # Parts of one number, such as "1 (822) 555-1197", are one span.
                if added and added[-1][:2] == [number, label[k]] and start - added[-1][3] <= 3:
                    added[-1][3] = end
                else:
                    added.append([number, int(label[k]), start, end])
            for number, kind, start, end in added:
                graph.spans[number].append((kind - 1, start, end))
        return [sorted(s) for s in graph.spans]


def fit(graphs: list[Graph], steps: int = 300, ridge: float = 1e-3) -> Model:
    """Weights that best predict each word's label from its looks and the labels linked to it."""
    looks, labels = np.concatenate([g.looks for g in graphs]), np.concatenate([g.labels for g in graphs])
    starts = np.cumsum([0] + [len(g.words) for g in graphs])
    inputs = [looks]
    for links in ("near", "far"):
        edges = np.concatenate([getattr(g, links) + s for g, s in zip(graphs, starts)])
        for here, there in ((edges[:, 1], edges[:, 0]), (edges[:, 0], edges[:, 1])):
            around = np.zeros((len(labels), LABELS))
            np.add.at(around, (here, labels[there]), 1)
            inputs.append(around)
    x = np.concatenate(inputs, 1)
    y = np.eye(LABELS)[labels]
    w, speed = np.zeros((x.shape[1], LABELS)), np.zeros((x.shape[1], LABELS))
    for _ in range(steps):
        z = x @ w
        p = np.exp(z - z.max(1, keepdims=True))
        speed = 0.9 * speed + (x.T @ (y - p / p.sum(1, keepdims=True)) / max(1, len(x)) - ridge * w)
        w += 0.5 * speed
    n = looks.shape[1]
    near, far = ((w[a:a + LABELS] + w[a + LABELS:a + 2 * LABELS].T) / 2 for a in (n, n + 2 * LABELS))
    # A repeated word keeps its label: the link must outweigh what the word looks like alone.
    return Model(w[:n], near, (far + far.T) / 2 + 6 * np.eye(LABELS) * (np.arange(LABELS) > 0))


#: Most documents that the model learns from; the sample is the same in every run.
TRAINING_ROWS = 5_000


def train(docs: DataFrame, text: str = "text", rows: int = TRAINING_ROWS) -> Model:
    """A model of at most ``rows`` texts with digits or at signs, labelled by the patterns."""
    known = docs.where(F.col(text).rlike("[0-9@]")).select(F.xxhash64(text).alias("order"), F.col(text).alias("text"))
    # The hashes alone say which texts are needed, so that no task gets more texts than the sample has.
    last = known.select("order").orderBy("order").limit(rows).agg(F.max("order")).first()[0]
    sample = known.where(F.col("order") <= F.lit(last)).orderBy("order").limit(rows).select("text").toLocalIterator()
    graphs, held = [], []
    for row in sample:
        held.append(row["text"])
        if len(held) == 500:
            graphs.append(Graph(held))
            held = []
    return fit([*graphs, Graph(held)])


def described(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Places of personal data in every document: counts by pattern, a checksum of those, and all spans."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    shared = spark.sparkContext.broadcast(train(docs))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            texts = batch.column("text").to_pylist()
            rows = []
            for text, spans in zip(texts, shared.value.find(texts)):
                base = patterns(text) if spans else []
                counts = [sum(kind == k for kind, _, _ in base) for k in range(4)]
                rows.append((*counts, hashlib.sha256(described(base).encode()).hexdigest(), described(spans)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*rows))],
                                             ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(find, f"doc_id {kind}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with each span, or run of overlapping ones, replaced by its kind in angle brackets."""
    out, done = [], 0
    for start, end, kind in sorted((a, b, k) for k, a, b in spans):
        if start >= done:
            out += [text[done:start], f"<{KINDS[kind].upper()}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def without_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data masked in ``text``; rows, order and other columns stay, and null texts stay null."""
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, text))

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            texts = batch.column(text).to_pylist()
            clean = [masked(t, spans) if spans else t for t, spans in zip(texts, shared.value.find(texts))]
            at = batch.schema.get_field_index(text)
            yield batch.set_column(at, batch.schema.field(at), pa.array(clean, batch.schema.field(at).type))

    return docs.mapInArrow(mask, docs.schema)
