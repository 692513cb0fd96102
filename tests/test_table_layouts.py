"""Tables stored as one file or as a folder of part files, and files with unusual names."""

from __future__ import annotations

import struct
import zlib

import pytest
from pelage.plans.store import load_examples
from pelage.sources.images import read_image_objects


def test_file_names_are_read_as_they_are(spark, tmp_path):
    names = ["a%20b_1.png", "100%_1.png", "a+b_2.png", "plain_3.png"]
    for name in names:
        (tmp_path / name).write_bytes(b"x")
    assert sorted(r["path"].rsplit("/", 1)[1] for r in read_image_objects(spark, str(tmp_path)).collect()) == sorted(names)


def chunk(kind, body):
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))
