"""Phrase counts and scores against a plain statement of the rules. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pelage.llm import phrases, quotient


@pytest.mark.parametrize("bits,columns", [(1, 1), (9, 1), (38, 1), (64, 1), (57, 2), (64, 3)])
def test_filters_give_back_keys_and_counts(bits, columns):
    rng = np.random.default_rng(bits)
    keys = rng.integers(0, min(50, 2 ** bits), (4000, columns)).astype(np.uint64)
    keys[:, 0] |= (keys[:, 0] << np.uint64(bits - 6)) & np.uint64(2 ** bits - 1) if bits > 6 else np.uint64(0)
    permuted = quotient.permute(keys, bits)
    assert (quotient.permute(permuted, bits, inverse=True) == keys).all()
    halves = [quotient.pack(*quotient.counted(part), bits) for part in (permuted[:1500], permuted[1500:], permuted[:0])]
    found, counts = quotient.merged(halves, bits)
    found = quotient.permute(found, bits, inverse=True)
    assert {tuple(k): c for k, c in zip(found.tolist(), counts.tolist())} == Counter(map(tuple, keys.tolist()))


def expected(rows, longest, least, top):
    found, n = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                found[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in found.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q[i:i + k] for q, a in candidates.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if a >= f[q[i:i + k]]}
        scored = []
        for p, a in candidates.items():
            if p not in inside:
                score, k = min((1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, n[lang], -s) for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def texts(count):
    rng = random.Random(8)
    vocabulary = ["a", "B", "c'", "dé", "E", "é", "(f)", "gg", "h", "i"]
    fixed = ["one two three four five six", "new york", "new york city"]
    rows = [(i, "".join(rng.choice([*vocabulary, *fixed]) + rng.choice([" "] * 12 + ["\t ", ". ", ",", "\n", " "])
                        for _ in range(rng.randrange(60))), rng.choice(["en", "en", "de", None])) for i in range(count)]
    return [*rows, (900, None, "en"), (901, "", None), (902, " .\n", "xx"), (903, "a " * 5000, "en")]


@pytest.mark.parametrize("merge_bytes,sent_words", [(phrases.MERGE_BYTES, phrases.SENT_WORDS), (200, 3)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, merge_bytes, sent_words):
    monkeypatch.setattr(phrases, "MERGE_BYTES", merge_bytes)
    monkeypatch.setattr(phrases, "SENT_WORDS", sent_words)
    monkeypatch.setattr(phrases, "STEP", 1000)
    rows = texts(200)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, n int").repartition(4)
    found = phrases.collocations(docs, longest=5, least=6, top=40)
    assert sorted(map(tuple, found.collect())) == expected(rows, 5, 6, 40)


def test_empty_table_has_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
