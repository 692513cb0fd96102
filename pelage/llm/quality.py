"""Quality rules whose cutoffs come with a guarantee on good documents.

A rule rejects documents whose measure exceeds a cutoff. Cutoffs are not set by
hand: for each stratum and rule, labelled good documents test ever stricter
cutoffs with exact binomial bounds. Of those that the bounds prove harmless, the
one that removes the most poor documents in exchange for good ones is used.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.llm.common import pieces, read, stored
from pelage.llm.words import mix, sequences, text_bytes, words_of

SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
RUN = 5
#: Poor documents that a cutoff must remove for each good one it costs.
GOOD_FOR_POOR = 5
#: Share of good documents that all rules together may reject, and the chance that this fails.
FALSE_REJECTIONS, RISK = 0.04, 0.05
#: Measures in thousandths; a document is rejected when one lies above its cutoff.
RULES = {
    "symbols": "1000 * n_symbols div greatest(n_words, 1)",
    "repeated_lines": "1000 * n_dup_lines div greatest(n_lines, 1)",
    "repeated_words": "1000 * n_repeat_words div greatest(n_words, 1)",
    "long_words": "least(1000000, 1000 * word_chars div greatest(n_words, 1))",
}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]


def repeated_lines(text: bytes) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and all lines with a word."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines)), len(lines)


def measure(texts: pa.Array) -> list[np.ndarray]:
    """``COUNTS`` of each text; a null text counts as empty."""
    data, places = text_bytes(texts)
    words = words_of(texts, lower=False)

    def total(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(mask, dtype=np.int64)))[places])

    runs, owner = sequences(words.hashes, RUN), words.texts()
    whole = owner[RUN - 1:] == owner[:len(runs)] if len(runs) else np.zeros(0, bool)
    at = np.flatnonzero(whole)
    order = at[np.argsort(keys := mix(runs[at] ^ mix(owner[at].astype(np.uint64))), kind="stable")]
    keys = np.sort(keys)
    same = keys[1:] == keys[:-1]
    twice = order[np.concatenate(([False], same)) | np.concatenate((same, [False]))] if len(keys) else order
    covered = np.zeros(len(owner) + 1, np.int64)
    np.add.at(covered, twice, 1)
    np.add.at(covered, twice + RUN, -1)
    in_repeat = np.concatenate(([0], np.cumsum(np.cumsum(covered[:-1]) > 0)))
    lines = np.array([repeated_lines(data[a:b].tobytes()) for a, b in zip(places[:-1], places[1:])]).reshape(-1, 2)
    return [np.diff(words.first), total((data & 0xC0) != 0x80) - total(BLANK[data]), total(SYMBOL[data]),
            lines[:, 0], np.diff(in_repeat[words.first]), lines[:, 1]]


def measured(docs: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``COUNTS`` of the text beside them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in keep] + [pa.array(x, pa.int64()) for x in measure(batch.column(text))], keep + COUNTS)

    rows = docs.select(*dict.fromkeys([*keep, text]))
    schema = ", ".join([f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep] + [f"{c} long" for c in COUNTS])
    return rows.mapInArrow(count, schema)


def proven(rejected: int, good: int, rate: float, risk: float) -> bool:
    """Whether so few rejections among the good documents show a rate of at most ``rate``.

    True when a rate of ``rate`` would give ``rejected`` or fewer with a
    chance of at most ``risk``, the exact binomial bound.
    """
    if rejected >= good * rate:
        return False
    k = np.arange(rejected + 1)
    choose = np.array([math.lgamma(good + 1) - math.lgamma(i + 1) - math.lgamma(good - i + 1) for i in k])
    return float(np.exp(choose + k * math.log(rate) + (good - k) * math.log1p(-rate)).sum()) <= risk


def cutoffs(labelled: DataFrame, stratum: str, good: str, rate: float = FALSE_REJECTIONS,
            risk: float = RISK) -> dict[tuple[str | None, str], int]:
    """The best proven cutoff for each stratum and rule; without one the rule rejects nothing.

    The risk is shared equally among all strata and rules, and the rate among
    the rules. Within one of them cutoffs are tried from the loosest on and
    the first failure ends the search, which needs no further correction.
    """
    values = F.explode(F.create_map(*[x for k, v in RULES.items() for x in (F.lit(k), F.expr(v))]))
    counted = (labelled.where(F.col(good).isNotNull())
               .select(F.col(stratum).alias("stratum"), (F.col(good) == 1).alias("good"), values.alias("rule", "value"))
               .groupBy("stratum", "rule", "value").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("poor"))
               .collect())
    found: dict[tuple[str | None, str], list[tuple[int, int, int]]] = {}
    for r in counted:
        found.setdefault((r["stratum"], r["rule"]), []).append((r["value"], r["good"], r["poor"]))
    out = {}
    for key, values in found.items():
        documents = sum(n for _, n, _ in values)
        rejected = gain = best = 0
        for value, n_good, n_poor in sorted(values, reverse=True):
            if not proven(rejected, documents, rate / len(RULES), risk / len(found)):
                break
            if gain > best:
                out[key], best = value, gain
            rejected += n_good
            gain += n_poor - GOOD_FOR_POOR * n_good
    return out


def judged(counts: DataFrame, stratum: str, limits: dict[tuple[str | None, str], int]) -> DataFrame:
    """``counts`` with ``base_failed`` and ``kept``."""
    base = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    passes = F.lit(True)
    for (value, rule), limit in sorted(limits.items(), key=str):
        passes &= ~(F.col(stratum).eqNullSafe(F.lit(value)) & (F.expr(RULES[rule]) > limit))
    return counts.withColumn("base_failed", base).withColumn("kept", ~F.col("base_failed") & passes)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every document, with cutoffs proven for each language."""
    docs = read(spark, root, "documents")
    counts = stored(measured(docs, "text", ["doc_id", "lang"]), "quality")
    labels = read(spark, root, "labels").select("doc_id", "quality")
    limits = cutoffs(counts.join(labels, "doc_id"), "lang", "quality")
    return judged(counts, "lang", limits).drop("lang", "n_lines")
