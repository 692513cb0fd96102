"""Column expressions over object paths.

A photo's class is not stored anywhere: it is the file name up to its last
underscore (``heath_terrier_1423.jpg`` is ``heath_terrier``). Feature files
mirror the image tree: ``.../images/<rel>`` has its vector in
``.../features/<rel>.json``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pelage.config import FEATURES_MARKER, IMAGES_MARKER


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path) -> Column:
    """Text after the last ``/`` (empty for a folder path ending with ``/``)."""
    return F.substring_index(_col(path), "/", -1)


def class_from_path(path) -> Column:
    """Base name up to, not including, its last ``_``; empty when it has none.

    Case, spaces and accents are kept, so ``pug_1_copy.jpg.json`` gives
    ``pug_1`` and ``x__1.json`` gives ``x_``.
    """
    base = base_name(path)
    from_end = F.instr(F.reverse(base), "_")
    return F.when(from_end == 0, F.lit("")).otherwise(
        base.substr(F.lit(1), F.length(base) - from_end)
    )


def _replace_first(path, old: str, new: str) -> Column:
    """``path`` with the first occurrence of ``old`` replaced by ``new``; unchanged if absent."""
    p = _col(path)
    pos = F.instr(p, old)
    return F.when(
        pos > 0,
        F.concat(
            p.substr(F.lit(1), pos - 1),
            F.lit(new),
            p.substr(pos + len(old), F.lit(2**31 - 1)),
        ),
    ).otherwise(p)


def feature_path_for(image_path, images_marker: str = IMAGES_MARKER,
                     features_marker: str = FEATURES_MARKER) -> Column:
    """Feature file of an image: first ``/images/`` becomes ``/features/``, ``.json`` appended."""
    return F.concat(_replace_first(image_path, images_marker, features_marker), F.lit(".json"))


def image_path_for(feature_path, images_marker: str = IMAGES_MARKER,
                   features_marker: str = FEATURES_MARKER) -> Column:
    """Source image of a feature file: first ``/features/`` becomes ``/images/``, final ``.json`` dropped."""
    swapped = _replace_first(feature_path, features_marker, images_marker)
    return F.when(
        swapped.endswith(".json"),
        swapped.substr(F.lit(1), F.length(swapped) - 5),
    ).otherwise(swapped)


def example_id(path, features_marker: str = FEATURES_MARKER) -> Column:
    """Path relative to the feature root: the text after the first ``/features/``.

    The id survives moving the store to another bucket, so splits keyed on it
    are stable. A path without the marker is its own id.
    """
    p = _col(path)
    pos = F.instr(p, features_marker)
    return F.when(pos > 0, p.substr(pos + len(features_marker), F.lit(2**31 - 1))).otherwise(p)


def is_marker(path) -> Column:
    """Folder marker objects end with ``/``."""
    return _col(path).endswith("/")
