"""Benchmark items in edited copies, against aligning every document with every item."""

from __future__ import annotations

import random

import pyarrow as pa

from pelage.llm import decontamination as d


def all_alignments(docs, items):
    """Pairs whose whole texts align well enough, without any seeds."""
    texts, wanted = (d.words_in(pa.array([t for _, t in rows], pa.string())) for rows in (docs, items))
    out = set()
    for i, (doc, _) in enumerate(docs):
        for k, (item, _) in enumerate(items):
            words = wanted.hashes[wanted.first[k]:wanted.first[k + 1]]
            if len(words) >= 3:
                score, _ = d.align(words, texts.hashes[texts.first[i]:texts.first[i + 1]])
                if score >= (0.5 if len(words) >= 6 else 1) * len(words):
                    out.add((doc, item))
    return out


def edited(rng, item, words):
    out = []
    for word in item:
        kind = rng.random()
        out += [] if kind < 0.1 else [rng.choice(words)] if kind < 0.25 else [word, rng.choice(words)] if kind < 0.4 else [word]
    return out


def test_leaks_equal_all_alignments(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)]
    items = [[rng.choice(words) for _ in range(n)] for n in (3, 4, 5, 6, 7, 8, 9, 12, 15, 30, 31, 50)] + [["w1", "w2"], ["w3"] * 9]
    every_second = [x for k, w in enumerate(items[9]) for x in ([w, f"x{k}"] if k % 2 else [w])]
    each_third = [f"x{k}" if k % 3 == 2 else w for k, w in enumerate(items[9])]
    docs = [every_second, each_third] + [
        [rng.choice(words) for _ in range(rng.randrange(40))] + edited(rng, rng.choice(items), words) + [rng.choice(words) for _ in range(rng.randrange(40))]
        for _ in range(150)]
    docs = [*enumerate(map(" ".join, docs)), (900, None), (901, ""), (902, "w3 " * 500)]
    items = [*enumerate(map(" ".join, items)), (90, None), (91, "")]
    expected = all_alignments(docs, items)
    assert {(0, 9), (1, 9)} <= expected and len(expected) > 60
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in d.find_leaks(table, benchmark).collect()} == expected
    assert {r["doc_id"] for r in d.without_leaks(table, benchmark).collect()} == {i for i, _ in docs} - {i for i, _ in expected}


def test_scripts_without_spaces_are_compared_by_character(spark):
    item = "東京は日本の首都であり最大の都市です"
    docs = spark.createDataFrame([(1, f"これは{item}。"), (2, f"前{item[:6]}い{item[7:]}後"), (3, "大阪は西日本にある町である")], "doc_id long, text string")
    found = d.find_leaks(docs, spark.createDataFrame([(5, item)], "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["similarity"]) for r in found)[0] == (1, 1.0) and {r["doc_id"] for r in found} == {1, 2}
