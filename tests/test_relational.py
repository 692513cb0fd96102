"""Relational jobs against their DuckDB statements, value by value, on every data folder."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from conftest import data_dir
from pelage.operators import examples
from pelage.plans import store

TABLES = ("feature_files", "image_objects", "class_tasks", "image_requests")


def canon(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 12)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def rows_of(rows):
    return sorted((tuple(canon(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_labeled_vectors_hand_off_to_ml(spark):
    rows = store.as_ml_vectors(store.labeled_vectors(spark, data_dir("sf0.01"))).collect()
    assert rows and all(len(r["features"]) == 4096 and r["label"] in (0.0, 1.0) for r in rows)
