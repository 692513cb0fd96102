"""Feature vectors as JSON array text.

A feature file holds one JSON array of numbers. Parsing is real JSON parsing
(Spark's Jackson reader, JVM-side), not splitting text on commas, with the
checks the reader does not make itself: the array must be non-empty, flat,
free of nulls, NaN and infinities, and nothing may follow its closing bracket.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON = {"allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}

#: JSON white space, ignored around the array.
_JSON_SPACE = " \t\r\n"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _vector_struct(text: Column, parsed: Column) -> Column:
    """Struct ``(valid, n_values, features)`` from the text and its parsed array."""
    trimmed = F.btrim(text, F.lit(_JSON_SPACE))
    inf = F.lit(float("inf"))
    # NaN and Infinity tokens already fail the strict parse; what is left to
    # refuse is null elements (compacting changes the size) and numbers too
    # large for a double (the extremes become infinite).
    valid = (
        parsed.isNotNull()
        & (F.size(parsed) >= 1)
        & (F.size(F.array_compact(parsed)) == F.size(parsed))
        & (F.array_max(parsed) < inf)
        & (F.array_min(parsed) > -inf)
        & (F.instr(trimmed, "]") == F.length(trimmed))
    )
    valid = F.coalesce(valid, F.lit(False))
    return F.struct(
        valid.alias("valid"),
        F.when(valid, F.size(parsed)).cast("int").alias("n_values"),
        F.when(valid, parsed).alias("features"),
    )


def parse_vector(value) -> Column:
    """Struct ``(valid boolean, n_values int, features array<double>)`` for JSON text.

    ``valid`` is false for empty text, ``[]``, null elements, nested arrays,
    strings, NaN or Infinity, missing commas, text cut short and text after
    the closing bracket; ``n_values`` and ``features`` are then null. Each
    number becomes the nearest double. As one expression it may parse the
    text more than once; :func:`with_parsed_vector` parses it once.
    """
    text = _col(value)
    return _vector_struct(text, F.from_json(text, "array<double>", _STRICT_JSON))


def with_parsed_vector(df, value: str = "value", name: str = "v"):
    """``df`` plus the :func:`parse_vector` struct as column ``name``, parsing each text once.

    The parsed array is staged in its own projection; Spark keeps that
    projection separate because collapsing it would repeat the parse.
    """
    staged = df.withColumn("_parsed", F.from_json(F.col(value), "array<double>", _STRICT_JSON))
    return staged.withColumn(name, _vector_struct(F.col(value), F.col("_parsed"))).drop("_parsed")


def serialize_vector(features) -> Column:
    """JSON array text of a vector that parses back to the same doubles, bit for bit.

    Spark renders each double with the shortest digits that read back exactly.
    """
    return F.to_json(_col(features).cast("array<double>"))
