"""Exact copies against a plain grouping of texts. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pelage.llm import copies


def expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    return sorted((i, max(g), len(g)) for g in groups.values() for i in g)


def texts():
    rng = random.Random(4)
    long = "".join(rng.choice("ab") for _ in range(300))
    pool = [None, "", " ", "a", "A", "é", "é", long, long + "a", long[:-1], long[::-1], "ab" * 16, "ab" * 17, "ab" * 32, "ba" * 16, "\0", "\0\0"]
    return [(i, rng.choice(pool)) for i in range(120)]


@pytest.mark.parametrize("mark", [F.xxhash64, lambda block: F.octet_length(block).cast("long"), lambda block: F.ascii(F.hex(block)).cast("long")])
@pytest.mark.parametrize("size", [8, 64])
def test_copies_equal_a_plain_grouping(spark, size, mark):
    rows = texts()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, name int, parts string").repartition(5)
    found = copies.exact_copies(docs, block_bytes=size, mark=mark)
    assert sorted(map(tuple, found.collect())) == expected(rows)
    assert copies.without_copies(docs).count() == len({t or "" for _, t in rows})


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert copies.exact_copies(docs).count() == 0


def test_query_returns_every_document(spark, tmp_path):
    rows = texts()
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    keep = {i: k for i, k, _ in expected(rows)}
    found = {r["doc_id"]: r for r in copies.duplicate_documents(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        assert found[i]["kept"] == (keep[i] == i) and found[i]["keep_id"] == keep[i]
        assert found[i]["text_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
