"""From raw feature file versions to the example table.

``feature_files`` is an object listing read many times over: the same path
can appear with several versions (re-extraction), exact repeats (listed
twice) and stray objects. The example table keeps, per ``.json`` path, its
latest version, and only when that text is a valid vector of the expected
length. Every other version is given a status saying why it was left out.

Deduplication shuffles once, on ``path``. Picking the latest version uses a
rank-1 window, which Spark turns into a partial group limit before the shuffle,
so repeated versions of a path in one input split are cut map-side. Text is
parsed in the scan tasks, once per row, before that shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pelage.config import FEATURE_LENGTH, FEATURES_MARKER
from pelage.functions.paths import class_from_path, example_id, is_marker
from pelage.functions.vectors import with_parsed_vector
from pelage.runtime import SharedTable

#: Status values, in the order they are tested.
STATUSES = ("marker", "not_json", "superseded", "invalid", "wrong_length", "ok")


def _json_paths(feature_files: DataFrame) -> DataFrame:
    return feature_files.where(F.col("path").endswith(".json"))


def latest_versions(feature_files: DataFrame) -> DataFrame:
    """One row per path: its version with the latest ``modification_time``.

    Rows equal in path and time are copies, so any of them may be kept.
    """
    w = Window.partitionBy("path").orderBy(F.col("modification_time").desc())
    return (
        feature_files.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def version_status(feature_files: DataFrame, dimension: int = FEATURE_LENGTH) -> DataFrame:
    """Every distinct version with ``n_values`` and the first status that applies.

    ``marker`` (folder object), ``not_json`` (suffix), ``superseded`` (a later
    version exists), ``invalid`` (not a JSON array of numbers),
    ``wrong_length`` (not ``dimension`` numbers), else ``ok``. The ``ok`` rows
    are exactly the example table.
    """
    rows = with_parsed_vector(feature_files.select("path", "modification_time", "value")).drop("value")
    # The window over paths comes first, so its shuffle serves the one over versions too.
    latest = F.max("modification_time").over(Window.partitionBy("path"))
    copies = F.row_number().over(Window.partitionBy("path", "modification_time").orderBy("v.n_values"))
    versions = rows.withColumn("latest", latest).withColumn("copy", copies).where("copy = 1").select(
        "path", "modification_time", "latest", "v.valid", "v.n_values", "v.features")
    status = (
        F.when(is_marker("path"), "marker")
        .when(~F.col("path").endswith(".json"), "not_json")
        .when(F.col("modification_time") < F.col("latest"), "superseded")
        .when(~F.col("valid"), "invalid")
        .when(F.col("n_values") != dimension, "wrong_length")
        .otherwise("ok")
    )
    return versions.withColumn("status", status).drop("latest")


def _named(df: DataFrame, features_marker: str) -> DataFrame:
    return df.select(
        example_id("path", features_marker).alias("id"),
        "path",
        class_from_path("path").alias("class_name"),
        "modification_time",
        "features",
    )


def load_examples(feature_files: DataFrame, dimension: int = FEATURE_LENGTH,
                  as_of=None, features_marker: str = FEATURES_MARKER) -> DataFrame:
    """The example table: ``id, path, class_name, modification_time, features``.

    Per ``.json`` path (any depth, case-sensitive suffix) the latest version is
    kept, and dropped when its text is not a valid vector of ``dimension``
    numbers. With ``as_of`` (a timezone-aware ``datetime``) only versions
    written at or before that moment count, which rebuilds the table as it
    stood then. Row order, repeats and
    late rows in the input do not change the result.
    """
    rows = _json_paths(feature_files)
    if as_of is not None:
        rows = rows.where(F.col("modification_time") <= F.lit(as_of))
    parsed = with_parsed_vector(rows.select("path", "modification_time", "value")).drop("value")
    kept = (
        latest_versions(parsed)
        .where(F.col("v.valid") & (F.col("v.n_values") == dimension))
        .select("path", "modification_time", F.col("v.features").alias("features"))
    )
    return _named(kept, features_marker)


def rejected_versions(feature_files: DataFrame, dimension: int = FEATURE_LENGTH) -> DataFrame:
    """Quarantine: every version that does not enter the example table, with its reason."""
    return (
        version_status(feature_files, dimension)
        .where(F.col("status") != "ok")
        .select("path", "modification_time", "n_values", F.col("status").alias("reason"))
    )


def stored_versions(feature_files: DataFrame, path: str, dimension: int = FEATURE_LENGTH,
                    features_marker: str = FEATURES_MARKER) -> DataFrame:
    """The example table, from one write of all versions to ``path``, a folder for each status.

    ``status=ok`` holds the examples; the other folders are the quarantine, with
    their status as the reason.
    """
    versions = version_status(feature_files, dimension).drop("valid")
    kept = versions.withColumn("features", F.when(F.col("status") == "ok", F.col("features")))
    kept.write.mode("overwrite").partitionBy("status").parquet(path)
    rows = feature_files.sparkSession.read.schema(kept.schema).parquet(path).where("status = 'ok'")
    return _named(rows.select("path", "modification_time", "features"), features_marker)


def checked_vector(features: str, dimension: int = FEATURE_LENGTH) -> Column:
    """The vector itself; the job fails on one that has not ``dimension`` numbers."""
    wrong = F.concat(F.lit(f"a feature vector has not {dimension} numbers but "), F.size(features))
    return F.when(F.size(features) == dimension, F.col(features)).otherwise(F.raise_error(wrong).cast("array<double>"))


class ParsedStore:
    """Every feature file version parsed once, feeding both the example table and the quarantine.

    Vectors are kept only for examples whose ``class_name`` meets ``wanted``;
    of all other versions only the small columns are written. The rows lie in
    the shared folder until the context ends.
    """

    def __init__(self, feature_files: DataFrame, dimension: int = FEATURE_LENGTH,
                 features_marker: str = FEATURES_MARKER, wanted: Column | None = None):
        wanted = F.lit(True) if wanted is None else wanted
        versions = version_status(feature_files, dimension).withColumn("class_name", class_from_path("path"))
        kept = F.when((F.col("status") == "ok") & wanted, F.col("features"))
        self._table = SharedTable(versions.withColumn("features", kept).drop("class_name", "valid"), "versions")
        self.features_marker = features_marker

    def examples(self) -> DataFrame:
        kept = self._table.rows.where(F.col("features").isNotNull())
        return _named(kept.select("path", "modification_time", "features"), self.features_marker)

    def rejected(self) -> DataFrame:
        return self._table.rows.where(F.col("status") != "ok").select(
            "path", "modification_time", "n_values", F.col("status").alias("reason")
        )

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        self._table.release()


def feature_versions(feature_files: DataFrame) -> DataFrame:
    """Per path: rows (repeats counted), distinct versions, first and last write."""
    return feature_files.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("modification_time").alias("n_versions"),
        F.min("modification_time").alias("first_written"),
        F.max("modification_time").alias("last_written"),
    )


def vector_length_profile(feature_files: DataFrame) -> DataFrame:
    """Latest ``.json`` versions counted by vector length; null groups unparsable text."""
    lengths = with_parsed_vector(
        _json_paths(feature_files).select("path", "modification_time", "value")
    ).select("path", "modification_time", F.col("v.n_values").alias("n_values"))
    return (
        latest_versions(lengths).select("n_values")
        .groupBy("n_values")
        .agg(F.count(F.lit(1)).alias("n_files"))
    )


def class_counts(examples: DataFrame) -> DataFrame:
    """Examples per class name, case-sensitive, the empty class included."""
    return examples.groupBy("class_name").agg(F.count(F.lit(1)).alias("n_examples"))


# ---------------------------------------------------------------------------
# The same rules stated in DuckDB SQL, over a view named ``feature_files``
# ---------------------------------------------------------------------------

#: Class of a path column ``p``: base name up to its last underscore.
CLASS_SQL = "regexp_extract(regexp_extract({p}, '[^/]*$'), '^(.*)_[^_]*$', 1)"

#: Example id of a path column ``p``: the text after its first ``/features/``.
ID_SQL = (
    "CASE WHEN strpos({p}, '/features/') > 0 "
    "THEN substr({p}, strpos({p}, '/features/') + 10) ELSE {p} END"
)


def parse_sql(source: str, name: str) -> str:
    """CTEs ending in ``name(path, modification_time, valid, n_values, features)`` over ``source``.

    ``source`` must have ``path, modification_time, value``. DuckDB's JSON
    reader also accepts trailing commas and NaN, so both are refused here.
    """
    return f"""
{name}_t AS (
  SELECT path, modification_time,
         CASE WHEN json_valid(trim(value, E' \\t\\r\\n')) THEN trim(value, E' \\t\\r\\n') END AS tt
  FROM {source}
),
{name}_a AS (
  SELECT path, modification_time,
         CASE WHEN json_type(tt) = 'ARRAY' AND json_array_length(tt) >= 1
               AND list_bool_and(list_transform(json_extract(tt, '$[*]'),
                                 lambda x: json_type(x) IN ('UBIGINT', 'BIGINT', 'DOUBLE')))
               AND NOT regexp_matches(tt, ',[ \\t\\r\\n]*\\]$')
              THEN tt END AS arr
  FROM {name}_t
),
{name}_n AS (
  SELECT path, modification_time, CAST(arr AS DOUBLE[]) AS nums FROM {name}_a
),
{name} AS (
  SELECT path, modification_time,
         coalesce(nums IS NOT NULL AND list_bool_and(list_transform(nums, lambda x: isfinite(x))), false) AS valid,
         CAST(CASE WHEN nums IS NOT NULL AND list_bool_and(list_transform(nums, lambda x: isfinite(x)))
                   THEN len(nums) END AS INTEGER) AS n_values,
         CASE WHEN nums IS NOT NULL AND list_bool_and(list_transform(nums, lambda x: isfinite(x)))
              THEN nums END AS features
  FROM {name}_n
)"""


def examples_sql(extra_filter: str = "TRUE") -> str:
    """CTEs ending in ``examples(id, path, class_name, modification_time, features)``."""
    return f"""
ex_latest AS (
  SELECT path, modification_time, value FROM feature_files
  WHERE ends_with(path, '.json') AND ({extra_filter})
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY modification_time DESC) = 1
),{parse_sql('ex_latest', 'ex_parsed')},
examples AS (
  SELECT {ID_SQL.format(p='path')} AS id, path, {CLASS_SQL.format(p='path')} AS class_name,
         modification_time, features
  FROM ex_parsed
  WHERE valid AND n_values = {FEATURE_LENGTH}
)"""


#: The example table.
EXAMPLES_SQL = f"WITH {examples_sql()}\nSELECT id, path, class_name, modification_time, features FROM examples"

#: Distinct versions with their parse.
PARSE_VECTORS_SQL = f"""WITH versions AS (SELECT DISTINCT path, modification_time, value FROM feature_files),
{parse_sql('versions', 'parsed')}
SELECT path, modification_time, valid, n_values, features FROM parsed"""

#: Status of every distinct version.
VALIDATE_FEATURE_FILES_SQL = f"""WITH versions AS (SELECT DISTINCT path, modification_time, value FROM feature_files),
{parse_sql('versions', 'parsed')},
latest AS (SELECT path, max(modification_time) AS last FROM feature_files GROUP BY path)
SELECT p.path, p.modification_time, p.n_values,
       CASE WHEN ends_with(p.path, '/') THEN 'marker'
            WHEN NOT ends_with(p.path, '.json') THEN 'not_json'
            WHEN p.modification_time < l.last THEN 'superseded'
            WHEN NOT p.valid THEN 'invalid'
            WHEN p.n_values <> {FEATURE_LENGTH} THEN 'wrong_length'
            ELSE 'ok' END AS status
FROM parsed p JOIN latest l USING (path)"""

#: Rows, versions and first and last writes per path.
FEATURE_VERSIONS_SQL = """SELECT path, count(*)::BIGINT AS n_rows,
       count(DISTINCT modification_time)::BIGINT AS n_versions,
       min(modification_time) AS first_written, max(modification_time) AS last_written
FROM feature_files GROUP BY path"""

#: Latest .json versions by vector length.
VECTOR_LENGTH_PROFILE_SQL = f"""WITH latest AS (
  SELECT path, modification_time, value FROM feature_files WHERE ends_with(path, '.json')
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY modification_time DESC) = 1
),{parse_sql('latest', 'parsed')}
SELECT n_values, count(*)::BIGINT AS n_files FROM parsed GROUP BY n_values"""

#: Examples per class.
CLASS_COUNTS_SQL = f"WITH {examples_sql()}\nSELECT class_name, count(*)::BIGINT AS n_examples FROM examples GROUP BY class_name"
