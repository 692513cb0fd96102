"""Column functions against plain-Python statements of the same rules."""

from __future__ import annotations

import hashlib
import json
import math
import random

import pytest

from pelage.functions.matching import binary_label, name_matches, selects
from pelage.functions.paths import class_from_path, example_id, feature_path_for, image_path_for
from pelage.functions.split import split_fraction, split_side
from pelage.functions.vectors import parse_vector, serialize_vector


def test_class_from_path(spark):
    cases = {
        "file:/a_b/features/wheaten_terrier_12.jpg.json": "wheaten_terrier",
        "features/Abyssinian_1.jpg.json": "Abyssinian",
        "american_pit_bull_terrier_7.jpg": "american_pit_bull_terrier",
        "pug_1_copy.jpg.json": "pug_1",
        "x__1.json": "x_",
        "a_b/plain.json": "",
        "_1.json": "",
        "features/sub/": "",
        "s3a://b/features/heath_terrier_12 (1).jpg.json": "heath_terrier",
        "s3a://b/features/oakridge_shepherd_été_1048.jpg.json": "oakridge_shepherd_été",
    }
    df = spark.createDataFrame([(p,) for p in cases], "path string")
    got = dict(df.select("path", class_from_path("path")).collect())
    assert got == cases


def test_paths_between_trees(spark):
    df = spark.createDataFrame([("s3a://b/images/batch_1/a_1.jpg",)], "path string")
    row = df.select(feature_path_for("path").alias("f")).select(
        "f", image_path_for("f").alias("i"), example_id("f").alias("id")
    ).first()
    assert row["f"] == "s3a://b/features/batch_1/a_1.jpg.json"
    assert row["i"] == "s3a://b/images/batch_1/a_1.jpg"
    assert row["id"] == "batch_1/a_1.jpg.json"


def plain_python_parse(text):
    """The vector rule in plain Python: one flat, non-empty JSON array of finite numbers."""

    def refuse(_token):
        raise ValueError("non-numeric constant")

    try:
        value = json.loads(text, parse_constant=refuse)
    except (ValueError, RecursionError):
        return None
    if not isinstance(value, list) or not value:
        return None
    out = []
    for v in value:
        if isinstance(v, bool) or not isinstance(v, (int, float)):
            return None
        f = float(v)
        if not math.isfinite(f):
            return None
        out.append(f)
    return out


TEXTS = [
    "[0.0, 1.5, 2e-3]", "[1,\n2]", "[1,2]\n", "1,2", "[[1, 2]]", "[1 2, 3]", "[1,,2]", "", "[]",
    "[1, null]", "[NaN, Infinity]", '["1.5"]', '["NaN"]', "[1,2] x", "[1,2]]", "[1,2][3]", "[1,2,]",
    "[01, 2]", "[.5]", "[+1]", "[1.]", "[1e400]", "[-0.0, 12345678901234567890]", "  [1,2]  ",
    "[1, 2", "[1, 2.", "[true]", '{"a":1}', "[1,2]/*c*/", "\t[3.25]\r\n", "[-1E-2,4E+1]",
    "[0.6674520969390869, 0.0, 1]", " ", "[", "]", "null", "[1][", "[1]\n\n",
]


def test_parse_vector_matches_json_rule(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "value string")
    rows = df.select("value", parse_vector("value").alias("v")).collect()
    for r in rows:
        expected = plain_python_parse(r["value"])
        assert r["v"]["valid"] == (expected is not None), r["value"]
        if expected is None:
            assert r["v"]["features"] is None and r["v"]["n_values"] is None
        else:
            assert r["v"]["features"] == expected, r["value"]
            assert r["v"]["n_values"] == len(expected)


def test_serialize_round_trip_is_exact(spark):
    rng = random.Random(7)
    vectors = []
    for _ in range(50):
        v = [rng.choice([0.0, -0.0, 1.0, 1e-300, 5e-324, 1.7976931348623157e308])
             if rng.random() < 0.2 else rng.uniform(-1e6, 1e6) * 10 ** rng.randint(-30, 30)
             for _ in range(rng.randint(1, 40))]
        vectors.append(v)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "i int, f array<double>")
    back = df.select("i", parse_vector(serialize_vector("f")).alias("v")).orderBy("i").collect()
    for v, r in zip(vectors, back):
        assert r["v"]["valid"]
        assert [x.hex() for x in r["v"]["features"]] == [x.hex() for x in v]


def c_format(x):
    text = "%.12g" % x
    if "." not in text and "e" not in text:
        text += ".0"
    return text


def test_split_fraction_is_md5_of_seed_and_id(spark):
    ids = ["batch_000_3/x.jpg.json", "a", "été/ü_1.json", ""]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    got = df.select("id", split_fraction("id", 20).alias("u"), split_side("id", 20, 0.7).alias("s")).collect()
    for r in got:
        digest = hashlib.md5(f"20:{r['id']}".encode("utf-8")).hexdigest()
        u = int(digest[:8], 16) / 4294967296
        assert r["u"] == u
        assert r["s"] == ("train" if u < 0.7 else "test")


@pytest.mark.parametrize(
    "cls,pos,neg,selected,label",
    [
        ("Abyssinian", "ABYSSINIAN", "pug", True, 1),
        ("pug", "Abyssinian", "pug", True, 0),
        ("beagle", "Abyssinian", "pug", False, 0),
        ("yorkshire_terrier", "terrier", "yorkshire_terrier", True, 1),
        ("wheatenXterrier", "wheaten_terrier", None, True, 0),
        ("", "pug", None, True, 0),
        ("", "", "x", True, 1),
    ],
)
def test_class_matching(spark, cls, pos, neg, selected, label):
    df = spark.createDataFrame([(cls,)], "class_name string")
    row = df.select(
        selects(pos, neg, "class_name").alias("s"), binary_label(pos, "class_name").alias("l"),
        name_matches(pos, "class_name").alias("m"),
    ).first()
    assert row["s"] == selected
    assert row["l"] == label
