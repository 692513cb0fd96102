"""Featurization jobs: image collection to feature store.

The feature store mirrors the image tree: the vector of ``.../images/<rel>``
lives in ``.../features/<rel>.json``, one JSON array per file. Jobs compute
the logical ``feature_path`` of each image and write the files under
``write_root`` (the feature root itself in production, any folder in a
dry run), keeping the path relative to the feature root.

All work is narrow and runs on executors: decode, resize, normalize and the
network in one Arrow pass, then one file write per row. Only the joins
against listings (requests, existing feature files) shuffle, on the path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage import catalog
from pelage.config import FEATURES_MARKER
from pelage.functions.paths import feature_path_for, is_marker
from pelage.functions.vectors import serialize_vector, with_parsed_vector
from pelage.models import QuadrantMeans
from pelage.operators.examples import examples_sql, load_examples
from pelage.operators.images import featurize
from pelage.runtime import fresh_dir, stable, stored
from pelage.sinks.files import assert_unique_targets, write_files
from pelage.sources.folder import read_folder

#: Prefix that relative request paths (``images/...``) live under.
BUCKET_ROOT = "s3a://petpix-lab.example/"

FEATURIZED_COLUMNS = ("image_path", "feature_path", "features")


def feature_keys(image_objects: DataFrame) -> DataFrame:
    """``image_path, feature_path`` of every non-marker object."""
    return image_objects.where(~is_marker("path")).select(
        F.col("path").alias("image_path"), feature_path_for("path").alias("feature_path")
    )


def physical_path(feature_path, write_root: str | None) -> F.Column:
    """Where a feature file is written: ``write_root`` plus the path below the feature root."""
    col = F.col(feature_path) if isinstance(feature_path, str) else feature_path
    if write_root is None:
        return col
    root = write_root.rstrip("/") + "/"
    pos = F.instr(col, FEATURES_MARKER)
    return F.concat(F.lit(root), col.substr(pos + len(FEATURES_MARKER), F.lit(2**31 - 1)))


def write_feature_files(featurized: DataFrame, write_root: str | None) -> int:
    """Write one JSON file per row of ``image_path, feature_path, features``; returns the count."""
    targets = featurized.select(
        physical_path("feature_path", write_root).alias("target"),
        serialize_vector("features").alias("text"),
    )
    assert_unique_targets(targets, "target")
    return write_files(targets, "target", "text").count()


def _featurize_and_write(objects: DataFrame, spec, write_root: str | None,
                         quarantine_dir: str | None = None):
    """``(outcome, done)``: the persisted network outcome and the rows whose files were written."""
    outcome = stable(featurize(objects, spec))
    if quarantine_dir:
        outcome.where(F.col("error").isNotNull()).select(
            "path", F.col("error").alias("reason")
        ).write.mode("overwrite").parquet(quarantine_dir)
    done = outcome.where(F.col("error").isNull()).select(
        F.col("path").alias("image_path"),
        feature_path_for("path").alias("feature_path"),
        "features",
    )
    write_feature_files(done, write_root)
    return outcome, done


def featurize_objects(objects: DataFrame, spec, write_root: str | None,
                      quarantine_dir: str | None = None) -> DataFrame:
    """Featurize decodable objects, write their files and quarantine the rest.

    Returns the persisted ``image_path, feature_path, features`` rows, so the
    network runs once per image even though the rows are both written and
    returned.
    """
    return _featurize_and_write(objects, spec, write_root, quarantine_dir)[1]


def featurize_images(spark: SparkSession, root: str, spec=None,
                     out_dir: str | None = None) -> DataFrame:
    """Every decodable image under the image root to a feature vector and a JSON file."""
    out_dir = out_dir or fresh_dir(spark, "featurize")
    objects = catalog.image_objects(spark, root)
    return featurize_objects(objects, spec or QuadrantMeans(), f"{out_dir}/features",
                             f"{out_dir}/unreadable")


def resolve_requests(image_requests: DataFrame, image_objects: DataFrame,
                     bucket_root: str = BUCKET_ROOT) -> DataFrame:
    """Match each typed path to the object it names: ``request_id, position, path, image_path``.

    The typed path is taken as is when it names an object; otherwise one
    leading ``./`` is removed and a path starting with ``images/`` is placed
    under ``bucket_root``. ``image_path`` is null unless the result is a
    non-marker object. No trimming and no case folding.
    """
    requests = image_requests.dropDuplicates(["request_id", "position"]).select(
        "request_id", "position", "path"
    )
    stripped = F.when(F.col("path").startswith("./"), F.col("path").substr(3, 2**31 - 1)) \
        .otherwise(F.col("path"))
    rewritten = F.when(stripped.startswith("images/"), F.concat(F.lit(bucket_root), stripped))
    candidates = requests.select(
        "request_id", "position", "path",
        F.explode(F.array(
            F.struct(F.lit(0).alias("rank"), F.col("path").alias("candidate")),
            F.struct(F.lit(1).alias("rank"), rewritten.alias("candidate")),
        )).alias("c"),
    ).select("request_id", "position", "path", "c.rank", "c.candidate").where(
        F.col("candidate").isNotNull()
    )
    objects = image_objects.select(
        F.col("path").alias("candidate"), is_marker("path").alias("marker")
    )
    matched = candidates.join(objects, "candidate", "inner")
    best = matched.groupBy("request_id", "position").agg(
        F.min_by(F.struct("candidate", "marker"), F.col("rank")).alias("hit")
    )
    return requests.join(best, ["request_id", "position"], "left").select(
        "request_id", "position", "path",
        F.when(~F.col("hit.marker"), F.col("hit.candidate")).alias("image_path"),
    )


def resolve_image_requests(spark: SparkSession, root: str) -> DataFrame:
    return resolve_requests(catalog.image_requests(spark, root), catalog.image_objects(spark, root))


def featurize_requested_images(spark: SparkSession, root: str, spec=None,
                               out_dir: str | None = None) -> DataFrame:
    """Featurize only the images named in extractor path lists; report paths naming nothing."""
    out_dir = out_dir or fresh_dir(spark, "featurize-requested")
    objects = catalog.image_objects(spark, root)
    resolved = resolve_requests(catalog.image_requests(spark, root), objects)
    resolved.where(F.col("image_path").isNull()).write.mode("overwrite").parquet(f"{out_dir}/unmatched")
    wanted = resolved.where(F.col("image_path").isNotNull()).select(
        F.col("image_path").alias("path")
    ).distinct()
    chosen = objects.join(wanted, "path", "left_semi")
    return featurize_objects(chosen, spec or QuadrantMeans(), f"{out_dir}/features",
                             f"{out_dir}/unreadable")


def missing_feature_rows(image_objects: DataFrame, feature_files: DataFrame) -> DataFrame:
    """Images needing featurizing: ``image_path, feature_path, reason`` (missing or stale)."""
    images = image_objects.where(~is_marker("path")).select(
        F.col("path").alias("image_path"),
        feature_path_for("path").alias("feature_path"),
        F.col("modification_time").alias("image_time"),
    )
    examples = load_examples(feature_files).select(
        F.col("path").alias("feature_path"), F.col("modification_time").alias("feature_time")
    )
    joined = images.join(examples, "feature_path", "left")
    reason = F.when(F.col("feature_time").isNull(), "missing").when(
        F.col("feature_time") < F.col("image_time"), "stale"
    )
    return joined.select("image_path", "feature_path", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def missing_features(spark: SparkSession, root: str) -> DataFrame:
    return missing_feature_rows(catalog.image_objects(spark, root), catalog.feature_files(spark, root))


def written_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """``file``, ``written_at`` and ``features`` of the whole feature files below ``folder``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], "file string, written_at timestamp, features array<double>")
    files = read_folder(spark, folder, suffix=".json").withColumn("value", F.col("content").cast("string")).drop("content")
    return with_parsed_vector(files).where("v.valid").select(
        F.col("path").alias("file"), F.col("modification_time").alias("written_at"), "v.features")


def incremental_featurize(spark: SparkSession, root: str, spec=None, state_dir: str | None = None) -> DataFrame:
    """Featurize only images whose feature file is missing or older than the image.

    The files written under ``state_dir`` are the record of what is done: after
    a stop, and in later runs, an image is done again only when its file there
    is missing, cut short or older than the image. Returns the vectors of all
    images that needed work, whichever run did them.
    """
    folder = f"{state_dir or fresh_dir(spark, 'incremental')}/features"
    objects = catalog.image_objects(spark, root)
    needed = (
        missing_feature_rows(objects, catalog.feature_files(spark, root))
        .withColumn("file", physical_path("feature_path", "").substr(2, 2**31 - 1))
        .join(objects.select(F.col("path").alias("image_path"), "modification_time"), "image_path")
    )
    done = stored(
        needed.join(written_vectors(spark, folder), "file").where("written_at >= modification_time").select(*FEATURIZED_COLUMNS),
        "featurized")
    left = needed.join(done, "image_path", "left_anti").select(F.col("image_path").alias("path"))
    return done.unionByName(featurize_objects(objects.join(left, "path", "left_semi"), spec or QuadrantMeans(), folder))


def extract_then_classify(spark: SparkSession, root: str, spec=None, out_dir: str | None = None,
                          positive: str = "heath_terrier", negative: str = "pebble_terrier") -> DataFrame:
    """Featurize every image, then classify two classes on the fresh feature files.

    The second step reads the written JSON files back from storage, as the
    cluster run does, so it sees exactly what step one produced; example ids
    are the file paths below the feature root.
    """
    from pelage.operators.svm import Task, train
    from pelage.plans.classification import RESULT_SCHEMA, _result_row, report_text
    from pelage.sinks.files import write_text_file

    out_dir = out_dir or fresh_dir(spark, "extract-classify")
    write_root = f"{out_dir}/features"
    featurized = featurize_images(spark, root, spec, out_dir)
    dimension = len(featurized.select("features").first()[0]) if featurized.take(1) else 0
    featurized.unpersist()
    files = read_folder(spark, write_root, suffix=".json").select(
        "path", "modification_time", F.col("content").cast("string").alias("value"))
    examples = load_examples(files, dimension=dimension)
    fits, counts = train(examples, [Task(positive, negative)], strict=True)
    row = _result_row(fits[0], counts[0])
    text = report_text(spark, row)
    if text is not None:
        write_text_file(spark, f"{out_dir}/resultat.txt", text)
    return spark.createDataFrame([row], RESULT_SCHEMA)



# ---------------------------------------------------------------------------
# The image steps one by one, over the image listing of a deployment
# ---------------------------------------------------------------------------

def scan_images_job(spark: SparkSession, root: str) -> DataFrame:
    from pelage.sources.images import scan_images

    return scan_images(catalog.image_objects(spark, root))


def feature_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return feature_keys(catalog.image_objects(spark, root))


def decode_images_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Pixels of every decodable image, decoded once; ``out_dir``/readable=false lists the others with the reason."""
    from pelage.operators.images import DECODED_SCHEMA, decode_all

    out_dir = out_dir or fresh_dir(spark, "decoded")
    decode_all(catalog.image_objects(spark, root)).write.mode("overwrite").partitionBy("readable").parquet(out_dir)
    return spark.read.schema(DECODED_SCHEMA).parquet(out_dir).where("readable").select("path", "height", "width", "n_channels", "data")


def unreadable_images_job(spark: SparkSession, root: str) -> DataFrame:
    from pelage.operators.images import unreadable_images

    return unreadable_images(catalog.image_objects(spark, root))


def resize_images_job(spark: SparkSession, root: str) -> DataFrame:
    from pelage.operators.images import decode_images, resize_images

    return resize_images(decode_images(catalog.image_objects(spark, root)))


def images_to_tensors_job(spark: SparkSession, root: str) -> DataFrame:
    from pelage.operators.images import decode_images, images_to_tensors, resize_images

    return images_to_tensors(resize_images(decode_images(catalog.image_objects(spark, root))))


def normalize_tensors_job(spark: SparkSession, root: str) -> DataFrame:
    from pelage.operators.images import normalize_tensors

    return normalize_tensors(images_to_tensors_job(spark, root))


def embed_images_job(spark: SparkSession, root: str, spec=None) -> DataFrame:
    from pelage.operators.images import embed_images

    return embed_images(normalize_tensors_job(spark, root), spec or QuadrantMeans())


# ---------------------------------------------------------------------------
# Listing jobs stated in DuckDB SQL over views named after the source tables
# ---------------------------------------------------------------------------

_FEATURE_PATH_SQL = (
    "CASE WHEN strpos(path, '/images/') > 0 "
    "THEN substr(path, 1, strpos(path, '/images/') - 1) || '/features/' "
    "|| substr(path, strpos(path, '/images/') + 8) ELSE path END || '.json'"
)

FEATURE_KEYS_SQL = f"""SELECT path AS image_path, {_FEATURE_PATH_SQL} AS feature_path
FROM image_objects WHERE NOT ends_with(path, '/')"""

SCAN_IMAGES_SQL = """SELECT path, modification_time, length, content
FROM image_objects WHERE NOT ends_with(path, '/')"""

RESOLVE_IMAGE_REQUESTS_SQL = f"""WITH requests AS (
  SELECT DISTINCT ON (request_id, position) request_id, position, path FROM image_requests
),
candidates AS (
  SELECT request_id, position, path,
         CASE WHEN path IN (SELECT path FROM image_objects) THEN path
              WHEN starts_with(CASE WHEN starts_with(path, './') THEN substr(path, 3) ELSE path END, 'images/')
              THEN '{BUCKET_ROOT}' || CASE WHEN starts_with(path, './') THEN substr(path, 3) ELSE path END
         END AS candidate
  FROM requests
)
SELECT request_id, position, path,
       CASE WHEN candidate IN (SELECT path FROM image_objects WHERE NOT ends_with(path, '/'))
            THEN candidate END AS image_path
FROM candidates"""

MISSING_FEATURES_SQL = f"""WITH {examples_sql()},
images AS (
  SELECT path AS image_path, {_FEATURE_PATH_SQL} AS feature_path, modification_time AS image_time
  FROM image_objects WHERE NOT ends_with(path, '/')
)
SELECT image_path, feature_path,
       CASE WHEN e.path IS NULL THEN 'missing' ELSE 'stale' END AS reason
FROM images i LEFT JOIN examples e ON e.path = i.feature_path
WHERE e.path IS NULL OR e.modification_time < i.image_time"""
