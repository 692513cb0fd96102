"""Reproducible train/test split keyed on the example id.

A row's place is a pure function of ``(seed, id)``: the first 8 hex digits of
``md5(f"{seed}:{id}")`` read as an unsigned integer and scaled to ``[0, 1)``.
It never depends on partitioning, row order or which task asks, unlike a
per-partition random generator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fraction(example_id, seed) -> Column:
    """Uniform value in ``[0, 1)`` for ``(seed, id)``."""
    seed_col = F.lit(seed) if isinstance(seed, int) else _col(seed)
    digest = F.md5(F.concat(seed_col.cast("bigint").cast("string"), F.lit(":"), _col(example_id)))
    return F.conv(digest.substr(1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def split_side(example_id, seed, train_share) -> Column:
    """``'train'`` when the split fraction is below ``train_share``, else ``'test'``."""
    share = F.lit(float(train_share)) if isinstance(train_share, (int, float)) else _col(train_share)
    return F.when(split_fraction(example_id, seed) < share, F.lit("train")).otherwise(F.lit("test"))
