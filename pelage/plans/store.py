"""Feature store jobs: scans, parsing, the typed example table and its audits."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage import catalog
from pelage.config import FEATURE_LENGTH
from pelage.functions.matching import binary_label, name_matches, selects
from pelage.functions.paths import class_from_path, feature_path_for, image_path_for, is_marker
from pelage.functions.split import split_side
from pelage.functions.vectors import serialize_vector, with_parsed_vector
from pelage.operators import drift, duplicates
from pelage.operators import examples as ex
from pelage.runtime import fresh_dir
from pelage.sinks.files import assert_unique_targets, qualified, read_text_file, write_files
from pelage.sources.features import scan_feature_folder, scan_feature_prefix
from pelage.sources.folder import read_folder

#: Folder the local classifier reads: feature files lying directly in it.
FEATURE_FOLDER = "s3a://petpix-lab.example/features/"

#: Moment the example table is rebuilt at, to repeat an old run (UTC).
AS_OF = datetime(2019, 7, 1, tzinfo=timezone.utc)

POSITIVE = "heath_terrier"
NEGATIVE = "pebble_terrier"


def _files(spark: SparkSession, root: str) -> DataFrame:
    return catalog.feature_files(spark, root)


def _examples(spark: SparkSession, root: str) -> DataFrame:
    return ex.load_examples(_files(spark, root))


def class_from_path_job(spark: SparkSession, root: str) -> DataFrame:
    """Class of every distinct path in the listing."""
    return _files(spark, root).select("path").distinct().select(
        "path", class_from_path("path").alias("class_name")
    )


def parse_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Parse every distinct version's text; invalid text is flagged, not dropped."""
    return ex.version_status(_files(spark, root)).select(
        "path", "modification_time", "valid", "n_values", "features"
    )


def serialize_vectors(spark: SparkSession, root: str) -> DataFrame:
    """JSON text of every example's vector that reads back to the same doubles."""
    return _examples(spark, root).select("id", serialize_vector("features").alias("value"))


def load_examples(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The example table: ``id, path, class_name, features``.

    ``out_dir``/versions gets all versions of the feature files, by status; those that are no examples are the quarantine.
    """
    out_dir = out_dir or fresh_dir(spark, "examples")
    return ex.stored_versions(_files(spark, root), f"{out_dir}/versions").select("id", "path", "class_name", "features")


def features_as_of(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The example table as it stood at ``as_of`` (UTC)."""
    return ex.load_examples(_files(spark, root), as_of=as_of).select(
        "id", "path", "class_name", "modification_time", "features"
    )


def feature_versions(spark: SparkSession, root: str) -> DataFrame:
    return ex.feature_versions(_files(spark, root))


def validate_feature_files(spark: SparkSession, root: str) -> DataFrame:
    """Every version with the reason it enters the example table or not."""
    return ex.version_status(_files(spark, root)).select("path", "modification_time", "n_values", "status")


def vector_length_profile(spark: SparkSession, root: str) -> DataFrame:
    return ex.vector_length_profile(_files(spark, root))


def class_counts(spark: SparkSession, root: str) -> DataFrame:
    return ex.class_counts(_examples(spark, root))


def scan_feature_files(spark: SparkSession, root: str, folder: str = FEATURE_FOLDER) -> DataFrame:
    return scan_feature_folder(_files(spark, root), folder)


def scan_feature_prefix_job(spark: SparkSession, root: str) -> DataFrame:
    return scan_feature_prefix(_files(spark, root))


def build_feature_table(spark: SparkSession, root: str, table_dir: str | None = None,
                        dimension: int = FEATURE_LENGTH) -> DataFrame:
    """Parse the raw files once into a typed Parquet example table, plus a quarantine table.

    Both tables are replaced on every run. The example table is sorted by id
    within files so readers can prune on it; training jobs read it instead of
    re-parsing JSON.
    """
    table_dir = table_dir or fresh_dir(spark, "feature-table")
    with ex.ParsedStore(_files(spark, root), dimension) as parsed:
        parsed.examples().sortWithinPartitions("id").write.mode("overwrite").parquet(f"{table_dir}/examples")
        parsed.rejected().write.mode("overwrite").parquet(f"{table_dir}/quarantine")
    return spark.read.parquet(f"{table_dir}/examples").select(
        "id", "path", "class_name", "modification_time", "features"
    )


def write_features(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One JSON file per example at ``out_dir + id``, read back as ``feature_path, features``.

    Files are read back whatever their names, also those starting with ``_`` or ``.``.
    """
    out_dir = (out_dir or fresh_dir(spark, "write-features")).rstrip("/") + "/"
    rows = _examples(spark, root).select(
        F.concat(F.lit(qualified(spark, out_dir) + "/"), F.col("id")).alias("feature_path"),
        serialize_vector("features").alias("value"),
    )
    assert_unique_targets(rows, "feature_path")
    write_files(rows, "feature_path", "value").count()
    back = with_parsed_vector(read_folder(spark, out_dir).select("path", F.col("content").cast("string").alias("value")))
    return back.select(F.concat(F.lit(out_dir), "path").alias("feature_path"), F.col("v.features").alias("features"))


def write_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run the default pair, overwrite one report file with its short line, read it back."""
    from pelage.plans.classification import classify_one_vs_one

    out_dir = out_dir or fresh_dir(spark, "report")
    classify_one_vs_one(spark, root, out_dir=out_dir)
    return read_text_file(spark, f"{out_dir}/resultat.txt")


# ---------------------------------------------------------------------------
# Audits across images, feature files and tasks
# ---------------------------------------------------------------------------

def orphan_features(spark: SparkSession, root: str) -> DataFrame:
    """Examples whose source image is not (or no longer) under the image root."""
    examples = _examples(spark, root)
    images = catalog.image_objects(spark, root).where(~is_marker("path")).select(
        F.col("path").alias("image_path")
    )
    return examples.withColumn("image_path", image_path_for("path")).join(
        images, "image_path", "left_anti"
    ).select("id", "path", "class_name")


def class_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per class of the image tree: images, and images with a usable feature vector."""
    images = catalog.image_objects(spark, root).where(~is_marker("path")).select(
        class_from_path("path").alias("class_name"),
        feature_path_for("path").alias("feature_path"),
    )
    usable = _examples(spark, root).select(F.col("path").alias("feature_path"), F.lit(True).alias("usable"))
    return images.join(usable, "feature_path", "left").groupBy("class_name").agg(
        F.count(F.lit(1)).alias("n_images"),
        F.count_if(F.col("usable").isNotNull()).alias("n_with_features"),
    )


def overlapping_class_names(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of class names where one contains the other ignoring case.

    Names are counted first. Each container name is expanded to its distinct
    lower-cased substrings (a name of length L has at most L(L+1)/2), and an
    equi-join on the lower-cased contained name finds the pairs, so the work
    grows with the number of names times their squared length, never with
    the square of the number of names.
    """
    counts = _examples(spark, root).where(F.col("class_name") != "").groupBy("class_name").agg(
        F.count(F.lit(1)).alias("n")
    )
    low = F.lower(F.col("class_name"))
    substrings = F.array_distinct(F.flatten(F.transform(
        F.sequence(F.lit(1), F.length(low)),
        lambda i: F.transform(F.sequence(i, F.length(low)), lambda j: F.substring(low, i, j - i + 1)),
    )))
    containers = counts.select(
        F.col("class_name").alias("container"),
        F.col("n").alias("n_container"),
        F.explode(substrings).alias("key"),
    )
    contained = counts.select(F.col("class_name").alias("contained"), F.lower("class_name").alias("key"))
    return contained.join(containers, "key").where(F.col("contained") != F.col("container")).select(
        "contained", "container", "n_container"
    )


def count_examples(spark: SparkSession, root: str, positive: str = POSITIVE,
                   negative: str = NEGATIVE, train_share: float = 0.7, seed: int = 20) -> DataFrame:
    """Selected rows of the pair, split sides and positives, in one aggregation pass."""
    rows = _examples(spark, root).where(selects(positive, negative, "class_name")).select(
        binary_label(positive, "class_name").alias("label"),
        split_side("id", seed, train_share).alias("side"),
    )
    return rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("side") == "train").alias("n_train"),
        F.count_if(F.col("side") == "test").alias("n_test"),
        F.count_if(F.col("label") == 1).alias("n_positive"),
        F.count_if((F.col("side") == "train") & (F.col("label") == 1)).alias("n_train_positive"),
    )


def filter_class_pair(spark: SparkSession, root: str, positive: str = POSITIVE,
                      negative: str = NEGATIVE) -> DataFrame:
    """Examples whose class contains either name, ignoring case."""
    return _examples(spark, root).where(
        name_matches(positive, "class_name") | name_matches(negative, "class_name")
    ).select("id", "class_name")


def binarize_labels(spark: SparkSession, root: str, positive: str = POSITIVE) -> DataFrame:
    """Every example labelled 1 when its class contains the positive name."""
    return _examples(spark, root).select(
        "id", "class_name", binary_label(positive, "class_name").alias("label")
    )


def train_test_split(spark: SparkSession, root: str, positive: str = POSITIVE,
                     negative: str = NEGATIVE, seed: int = 20, train_share: float = 0.7) -> DataFrame:
    """Side of each selected example, from a hash of the seed and its id."""
    return _examples(spark, root).where(selects(positive, negative, "class_name")).select(
        "id", split_side("id", seed, train_share).alias("side")
    )


def labeled_vectors(spark: SparkSession, root: str, positive: str = POSITIVE,
                    negative: str = NEGATIVE, seed: int = 20, train_share: float = 0.7) -> DataFrame:
    """Training rows of the pair as ``id, label, features``; the job fails on ragged vectors."""
    return _examples(spark, root).where(
        selects(positive, negative, "class_name")
        & (split_side("id", seed, train_share) == "train")
    ).select(
        "id",
        binary_label(positive, "class_name").cast("double").alias("label"),
        ex.checked_vector("features").alias("features"),
    )


def as_ml_vectors(labeled):
    """``label, features`` with ``features`` as a dense ``pyspark.ml`` vector, for ML estimators."""
    from pyspark.ml.functions import array_to_vector

    return labeled.withColumn("features", array_to_vector("features"))



def copy_named_examples(spark: SparkSession, root: str) -> DataFrame:
    """Examples whose file name marks a copy, with the class the copy mark hides.

    A name ending in `` (n)`` or ``_copy`` before its suffixes is a copy; the
    class rule then yields a stray class (``pug_877_copy.jpg.json`` is class
    ``pug_877``). Each such example is listed with ``original_id`` (the id
    without the copy mark), ``original_class`` (the class of that name) and
    whether the original is itself in the store. One join on the id, which is
    unique per example.
    """
    examples = _examples(spark, root).select("id", "class_name")
    original = F.regexp_replace(
        F.regexp_replace(F.col("id"), r" \(\d+\)(\.[^/]*)$", "$1"), r"_copy(\.[^/]*)$", "$1"
    )
    copies = examples.select("id", "class_name", original.alias("original_id")).where(
        F.col("original_id") != F.col("id")
    )
    present = examples.select(F.col("id").alias("original_id"), F.lit(True).alias("present"))
    return copies.join(present, "original_id", "left").select(
        "id",
        "class_name",
        "original_id",
        class_from_path("original_id").alias("original_class"),
        F.coalesce(F.col("present"), F.lit(False)).alias("original_present"),
    )



def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC upload month and vector dimension: count, mean and spread, against all months.

    A month whose means sit several overall standard deviations away on many
    dimensions marks features made by another network or preprocessing.
    """
    return drift.feature_drift(_examples(spark, root))


def vector_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Examples of the store sharing one exact vector, grouped by the smallest id holding it."""
    return duplicates.duplicate_groups(_examples(spark, root))


def split_leakage(spark: SparkSession, root: str, positive: str = POSITIVE,
                  negative: str | None = NEGATIVE, seed: int = 20,
                  train_share: float = 0.7) -> DataFrame:
    """Copies of one vector on both sides of the task's split: test rows the model trained on."""
    return duplicates.split_leakage(_examples(spark, root), positive, negative, seed, train_share)

# ---------------------------------------------------------------------------
# The same jobs stated in DuckDB SQL over views named after the source tables
# ---------------------------------------------------------------------------

def _split_sql(id_col: str, seed: int, share: float) -> str:
    """``'train'`` or ``'test'`` for an id column, as :func:`split_side` decides it."""
    return (f"CASE WHEN ('0x' || substr(md5('{seed}:' || {id_col}), 1, 8))::BIGINT / 4294967296.0 "
            f"< {share} THEN 'train' ELSE 'test' END")


def _matches_sql(name: str, col: str = "class_name") -> str:
    return f"contains(lower({col}), lower('{name}'))"


CLASS_FROM_PATH_SQL = f"""SELECT path, {ex.CLASS_SQL.format(p='path')} AS class_name
FROM (SELECT DISTINCT path FROM feature_files)"""

LOAD_EXAMPLES_SQL = f"WITH {ex.examples_sql()}\nSELECT id, path, class_name, features FROM examples"

BUILD_FEATURE_TABLE_SQL = ex.EXAMPLES_SQL

FEATURES_AS_OF_SQL = (
    f"WITH {ex.examples_sql(chr(39).join(['modification_time <= ', '2019-07-01 00:00:00+00', '::TIMESTAMPTZ']))}\n"
    "SELECT id, path, class_name, modification_time, features FROM examples"
)

SCAN_FEATURE_FILES_SQL = f"""SELECT path, value FROM feature_files
WHERE starts_with(path, '{FEATURE_FOLDER}')
  AND strpos(substr(path, {len(FEATURE_FOLDER) + 1}), '/') = 0
  AND ends_with(path, '.json')
QUALIFY row_number() OVER (PARTITION BY path ORDER BY modification_time DESC) = 1"""

SCAN_FEATURE_PREFIX_SQL = """SELECT path, value FROM feature_files
WHERE NOT ends_with(path, '/')
QUALIFY row_number() OVER (PARTITION BY path ORDER BY modification_time DESC) = 1"""

FILTER_CLASS_PAIR_SQL = f"""WITH {ex.examples_sql()}
SELECT id, class_name FROM examples
WHERE {_matches_sql(POSITIVE)} OR {_matches_sql(NEGATIVE)}"""

BINARIZE_LABELS_SQL = f"""WITH {ex.examples_sql()}
SELECT id, class_name, CAST({_matches_sql(POSITIVE)} AS INTEGER) AS label FROM examples"""

TRAIN_TEST_SPLIT_SQL = f"""WITH {ex.examples_sql()}
SELECT id, {_split_sql('id', 20, 0.7)} AS side FROM examples
WHERE {_matches_sql(POSITIVE)} OR {_matches_sql(NEGATIVE)}"""

LABELED_VECTORS_SQL = f"""WITH {ex.examples_sql()}
SELECT id, CAST({_matches_sql(POSITIVE)} AS DOUBLE) AS label, features FROM examples
WHERE ({_matches_sql(POSITIVE)} OR {_matches_sql(NEGATIVE)}) AND {_split_sql('id', 20, 0.7)} = 'train'"""

COUNT_EXAMPLES_SQL = f"""WITH {ex.examples_sql()},
rows AS (
  SELECT CAST({_matches_sql(POSITIVE)} AS INTEGER) AS label, {_split_sql('id', 20, 0.7)} AS side
  FROM examples WHERE {_matches_sql(POSITIVE)} OR {_matches_sql(NEGATIVE)}
)
SELECT count(*)::BIGINT AS n_rows, count_if(side = 'train')::BIGINT AS n_train,
       count_if(side = 'test')::BIGINT AS n_test, count_if(label = 1)::BIGINT AS n_positive,
       count_if(side = 'train' AND label = 1)::BIGINT AS n_train_positive
FROM rows"""

CLASS_COUNTS_SQL = ex.CLASS_COUNTS_SQL

ORPHAN_FEATURES_SQL = f"""WITH {ex.examples_sql()},
images AS (SELECT path AS image_path FROM image_objects WHERE NOT ends_with(path, '/')),
linked AS (
  SELECT id, path, class_name,
         regexp_replace(CASE WHEN strpos(path, '/features/') > 0
                             THEN substr(path, 1, strpos(path, '/features/') - 1) || '/images/'
                                  || substr(path, strpos(path, '/features/') + 10)
                             ELSE path END, '\\.json$', '') AS image_path
  FROM examples
)
SELECT id, path, class_name FROM linked ANTI JOIN images USING (image_path)"""

CLASS_COVERAGE_SQL = f"""WITH {ex.examples_sql()},
images AS (
  SELECT {ex.CLASS_SQL.format(p='path')} AS class_name,
         CASE WHEN strpos(path, '/images/') > 0
              THEN substr(path, 1, strpos(path, '/images/') - 1) || '/features/'
                   || substr(path, strpos(path, '/images/') + 8)
              ELSE path END || '.json' AS feature_path
  FROM image_objects WHERE NOT ends_with(path, '/')
)
SELECT i.class_name, count(*)::BIGINT AS n_images, count(e.path)::BIGINT AS n_with_features
FROM images i LEFT JOIN examples e ON e.path = i.feature_path
GROUP BY i.class_name"""

OVERLAPPING_CLASS_NAMES_SQL = f"""WITH {ex.examples_sql()},
names AS (SELECT class_name, count(*)::BIGINT AS n FROM examples WHERE class_name <> '' GROUP BY class_name)
SELECT a.class_name AS contained, b.class_name AS container, b.n AS n_container
FROM names a JOIN names b
  ON a.class_name <> b.class_name AND contains(lower(b.class_name), lower(a.class_name))"""

COPY_NAMED_EXAMPLES_SQL = f"""WITH {ex.examples_sql()},
copies AS (
  SELECT id, class_name,
         regexp_replace(regexp_replace(id, ' \\([0-9]+\\)(\\.[^/]*)$', '\\1'),
                        '_copy(\\.[^/]*)$', '\\1') AS original_id
  FROM examples
)
SELECT c.id, c.class_name, c.original_id, {ex.CLASS_SQL.format(p='c.original_id')} AS original_class,
       e.id IS NOT NULL AS original_present
FROM copies c LEFT JOIN examples e ON e.id = c.original_id
WHERE c.original_id <> c.id"""

#: Drift figures stated per month and over all months directly, without merging partial results.
FEATURE_DRIFT_SQL = f"""WITH {ex.examples_sql()},
vals AS (
  SELECT strftime(modification_time AT TIME ZONE 'UTC', '%Y-%m') AS month,
         generate_subscripts(features, 1) - 1 AS dim, unnest(features) AS value
  FROM examples
),
monthly AS (
  SELECT month, dim, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS stddev
  FROM vals GROUP BY month, dim
),
overall AS (
  SELECT dim, avg(value) AS overall_mean, stddev_samp(value) AS overall_stddev FROM vals GROUP BY dim
)
SELECT m.month, CAST(m.dim AS INTEGER) AS dim, m.n::BIGINT AS n_examples, m.mean, m.stddev,
       o.overall_mean, o.overall_stddev,
       CASE WHEN o.overall_stddev > 0 THEN (m.mean - o.overall_mean) / o.overall_stddev END AS shift
FROM monthly m JOIN overall o USING (dim)"""
