"""Image collection sources.

An image collection is an object listing with the bytes of each object:
``path, modification_time, length, content``, the schema of Spark's
``binaryFile`` source. ``read_image_objects`` reads it from storage in
parallel; ``scan_images`` drops folder markers from a listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.functions.paths import is_marker


def read_image_objects(spark: SparkSession, uri: str, glob: str | None = None) -> DataFrame:
    """Every file under ``uri`` (any depth) as ``path, modification_time, length, content``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(uri)
    return df.select(
        "path",
        F.col("modificationTime").alias("modification_time"),
        F.col("length"),
        F.col("content"),
    )


def scan_images(image_objects: DataFrame) -> DataFrame:
    """Image objects without folder markers, all suffixes and depths, unchanged."""
    return image_objects.where(~is_marker("path")).select(
        "path", "modification_time", "length", "content"
    )


def _image_rows(batches):
    import numpy as np
    import pyarrow as pa

    for batch in batches:
        image = batch.column("image")
        origins = image.field("origin").to_pylist()
        heights = image.field("height").to_pylist()
        widths = image.field("width").to_pylist()
        channels = image.field("nChannels").to_pylist()
        datas = image.field("data").to_pylist()
        out = []
        for h, w, n, data in zip(heights, widths, channels, datas):
            if h is None or h < 0 or not data:
                out.append(None)
                continue
            pixels = np.frombuffer(data, dtype=np.uint8).reshape(h, w, n)
            if n == 1:
                pixels = np.repeat(pixels, 3, axis=2)
            out.append(np.ascontiguousarray(pixels[..., :3]).tobytes())
        yield pa.RecordBatch.from_pydict({
            "path": pa.array(origins, pa.string()),
            "readable": pa.array([d is not None for d in out], pa.bool_()),
            "height": pa.array([h if d is not None else None for h, d in zip(heights, out)], pa.int32()),
            "width": pa.array([w if d is not None else None for w, d in zip(widths, out)], pa.int32()),
            "n_channels": pa.array([n if d is not None else None for n, d in zip(channels, out)],
                                   pa.int32()),
            "data": pa.array(out, pa.binary()),
        })


def read_images(spark: SparkSession, uri: str, glob: str | None = None) -> DataFrame:
    """Decode every image file under ``uri`` with Spark's image source (JPEG, PNG, BMP, GIF).

    Returns ``path, readable, height, width, n_channels, data`` with ``data``
    as B, G, R bytes like :func:`pelage.operators.images.decode_images`; grey
    is copied to three channels and alpha dropped. Unreadable files keep a row
    with ``readable`` false, for quarantine. Decoding runs on the JVM; only the
    channel layout is adjusted in Arrow batches.
    """
    from pyspark.sql import types as T

    from pelage.runtime import attach_package

    reader = spark.read.format("image").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    images = reader.load(uri).select("image")
    schema = T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("readable", T.BooleanType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("n_channels", T.IntegerType()),
        T.StructField("data", T.BinaryType()),
    ])
    attach_package(spark)
    decoded = images.mapInArrow(_image_rows, schema)
    return decoded.withColumn(
        "path", F.url_decode(F.replace(F.col("path"), F.lit("+"), F.lit("%2B")))
    )
