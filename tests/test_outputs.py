"""Jobs that write: feature files, report file, example table, results and models, streams."""

from __future__ import annotations

import glob
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pelage.operators.examples import load_examples
from pelage.plans import store


def _examples(spark, root):
    return load_examples(spark.read.parquet(f"{root}/feature_files.parquet"))


def test_write_features_round_trip(spark, sf01, tmp_path):
    out = str(tmp_path) + "/"
    back = {r["feature_path"]: r["features"] for r in store.write_features(spark, sf01, out).collect()}
    expected = {out + r["id"]: r["features"] for r in _examples(spark, sf01).collect()}
    assert back.keys() == expected.keys()
    for k, v in expected.items():
        assert [x.hex() for x in back[k]] == [x.hex() for x in v]
    again = store.write_features(spark, sf01, out).collect()
    assert len(again) == len(expected)


def test_report_file_is_replaced(spark, sf01, tmp_path):
    first = store.write_report(spark, sf01, str(tmp_path)).collect()
    assert len(first) == 1
    text = first[0]["value"]
    assert text.startswith("heath_terrier  -  pebble_terrier ----->  ") and not text.endswith("\n")
    with open(tmp_path / "resultat.txt", "w") as fh:
        fh.write("old content that is longer than the report line\n" * 3)
    second = store.write_report(spark, sf01, str(tmp_path)).collect()
    assert second[0]["value"] == text
    with open(tmp_path / "resultat.txt") as fh:
        assert fh.read() == text


def test_feature_table_and_quarantine(spark, odd, tmp_path):
    table = store.build_feature_table(spark, odd, str(tmp_path))
    rows = table.collect()
    assert len(rows) == _examples(spark, odd).count()
    reasons = {r["reason"] for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()}
    assert reasons <= {"marker", "not_json", "superseded", "invalid", "wrong_length"}
    again = store.build_feature_table(spark, odd, str(tmp_path)).collect()
    assert sorted(r["id"] for r in again) == sorted(r["id"] for r in rows)


def _split_into_files(src: str, folder: str, parts: int) -> list[str]:
    """Cut a table into Parquet files in its row order, as arrivals of a stream (test input)."""
    table = pq.read_table(src)
    size = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), name)
        names.append(name)
    return names


@pytest.mark.parametrize("job", [store.orphan_features, store.class_coverage])
def test_audits_run_on_odd_tables(spark, odd, job):
    assert job(spark, odd).count() >= 0


def test_incremental_featurize_does_each_image_once(spark, sf01, tmp_path):
    from pelage.plans.featurization import incremental_featurize, missing_features

    state = str(tmp_path / "state")
    first = sorted(map(tuple, incremental_featurize(spark, sf01, state_dir=state).collect()))
    files = {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{state}/features/**/*.json", recursive=True)}
    assert len(files) == len(first) > 0
    wanted = {r["image_path"] for r in missing_features(spark, sf01).collect()}
    assert {r[0] for r in first} <= wanted
    again = sorted(map(tuple, incremental_featurize(spark, sf01, state_dir=state).collect()))
    assert again == first
    assert {p: os.stat(p).st_mtime_ns for p in files} == files


def test_incremental_featurize_redoes_new_uploads_and_broken_files(spark, sf01, tmp_path):
    from pyspark.sql import functions as F

    from pelage.plans.featurization import incremental_featurize

    state, root = str(tmp_path / "state"), str(tmp_path / "tables")
    first = sorted(map(tuple, incremental_featurize(spark, sf01, state_dir=state).collect()))
    files = sorted(glob.glob(f"{state}/features/**/*.json", recursive=True))
    assert len(files) >= 3
    # As a stop in the middle of a run leaves them: one file cut short, one never written.
    with open(files[0], "r+") as f:
        f.truncate(5)
    os.remove(files[1])
    # A photo uploaded again after its vector was written.
    again = next(r[0] for r in first if r[1].endswith(files[2].split("/features/", 1)[1]))
    images = spark.read.parquet(f"{sf01}/image_objects.parquet")
    images.withColumn("modification_time", F.when(F.col("path") == again, F.current_timestamp()).otherwise(
        F.col("modification_time"))).write.parquet(f"{root}/image_objects.parquet")
    spark.read.parquet(f"{sf01}/feature_files.parquet").write.parquet(f"{root}/feature_files.parquet")
    before = {p: os.stat(p).st_mtime_ns for p in files if os.path.exists(p)}
    assert sorted(map(tuple, incremental_featurize(spark, root, state_dir=state).collect())) == first
    changed = {p for p in files if before.get(p) != os.stat(p).st_mtime_ns}
    assert changed == set(files[:3])


def test_writing_files_copies_one_content_at_a_time(tmp_path):
    import tracemalloc

    import pyarrow as pa

    from pelage.sinks.files import _write_rows

    size = 1 << 20
    paths = [f"file://{tmp_path}/{i}.json" for i in range(24)]
    batch = pa.RecordBatch.from_pydict({"path": paths, "text": [f"{i:02}" * (size // 2) for i in range(24)]})
    tracemalloc.start()
    try:
        written, = _write_rows(iter([batch]), "path", "text")
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert written.column("bytes_written").to_pylist() == [size] * 24
    assert [(tmp_path / f"{i}.json").read_text() for i in (0, 23)] == ["00" * (size // 2), "23" * (size // 2)]
    assert peak < 6 * size, peak
