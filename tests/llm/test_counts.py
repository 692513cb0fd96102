"""Counts of words and pairs do not depend on the steps in which they are dealt out."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from pelage.llm import scoring


def test_counts_in_several_steps_equal_plain_counts(spark, monkeypatch):
    rng = random.Random(3)
    texts = [" ".join(f"w{int(rng.expovariate(0.02))}" for _ in range(rng.randrange(200))) for _ in range(60)] + [None, ""]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(5)
    words = Counter(w for t in texts for w in re.findall(r"\S+", t or ""))
    pairs = Counter(p for t in texts for p in zip(["", *(t or "").split()], [*(t or "").split(), ""]))

    def counts(steps):
        monkeypatch.setattr(scoring, "STEP_BITS", steps)
        rows = sorted(scoring.count_sequences(docs, "text", 5).collect())
        assert [r["bucket"] for r in rows] == list(range(32))
        return [tuple(map(bytes, r[1:])) for r in rows]

    found = counts(5)
    assert found == counts(2) == counts(3)
    often, twice = (np.concatenate([np.frombuffer(r[k], np.int64) for r in found]) for k in (1, 3))
    assert sorted(often) == sorted([*words.values(), len(texts)])
    assert sorted(twice) == sorted(n for n in pairs.values() if n > 1)
