"""Class selection by name.

A task names its classes loosely: a name selects every class that contains it,
ignoring case (``terrier`` selects all terriers, an empty name selects
everything). ``_`` is a literal character, never a wildcard, so the test is a
substring test and not ``LIKE``. In a one-vs-one task a class that matches both
names is positive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _name(name) -> Column:
    return F.lit(name) if isinstance(name, str) or name is None else name


def name_matches(name, class_name) -> Column:
    """True when ``lower(name)`` is a substring of ``lower(class_name)``."""
    return F.contains(F.lower(_col(class_name)), F.lower(_name(name)))


def selects(positive, negative, class_name) -> Column:
    """Row takes part in the task: either name matches, or always for one-vs-rest."""
    neg = _name(negative)
    return F.when(neg.isNull(), F.lit(True)).otherwise(
        name_matches(positive, class_name) | name_matches(neg, class_name)
    )


def binary_label(positive, class_name) -> Column:
    """1 when the positive name matches the class, else 0."""
    return name_matches(positive, class_name).cast("int")
