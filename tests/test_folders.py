"""Folders of photos and feature files, with names and contents that file sources tend to lose."""

from __future__ import annotations

import hashlib
import json
import os

import pytest
from pelage.plans import store

NAMES = ["plain_1.jpg", "_MG_12.jpg", ".side_1.jpg", "a b_1.jpg", "100%_1.jpg", "x%20y_1.jpg", "a+b_1.jpg", "été_1.jpg", "album 1/_in_1.jpg", "_album/in_1.jpg"]


def encoded(spark, kind, blue, green, red, size=40):
    """The bytes of an image of one colour, written by the JVM's encoder."""
    jvm = spark._jvm
    image = jvm.java.awt.image.BufferedImage(size, size, jvm.java.awt.image.BufferedImage.TYPE_INT_RGB)
    pen = image.createGraphics()
    pen.setColor(jvm.java.awt.Color(red, green, blue))
    pen.fillRect(0, 0, size, size)
    out = jvm.java.io.ByteArrayOutputStream()
    jvm.javax.imageio.ImageIO.write(image, kind, out)
    return bytes(out.toByteArray())


def lay_out(folder, files):
    for name, content in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as file:
            file.write(content)
    return str(folder)


def test_feature_files_with_hidden_names_come_back(spark, tmp_path):
    from datetime import datetime

    vector = [0.1 * k for k in range(4096)]
    rows = [(f"s3a://petpix-lab.example/features/{name}.json", datetime(2019, 6, 1), 1, json.dumps(vector)) for name in NAMES]
    spark.createDataFrame(rows, "path string, modification_time timestamp, length long, value string").write.parquet(f"{tmp_path}/feature_files.parquet")
    found = store.write_features(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert {r["feature_path"].split("/out/")[1] for r in found} == {f"{n}.json" for n in NAMES}
    assert all(r["features"] == vector for r in found)
