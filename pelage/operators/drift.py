"""Feature drift: how the example vectors move from one upload month to the next.

Re-extracting part of the store with a changed network (another checkpoint,
another layer, other preprocessing) shifts the distribution of some vector
dimensions from the month it happened on. Per UTC month of the feature file's
write and per dimension this gives the count, mean and sample standard
deviation, next to the same figures over all months and the month mean's
shift from the overall mean in overall standard deviations.

Every vector value is visited once: ``posexplode`` feeds a hash aggregation
keyed by ``(month, dim)`` whose partial step runs before the shuffle, so what
crosses the network is one small buffer per key and partition, however many
examples a month holds. The overall figures are combined from the monthly
buffers (count, mean and sum of squared deviations merge exactly), over a
window on the aggregated table, which holds months times dimensions rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def upload_month(ts) -> Column:
    """UTC calendar month of a timestamp as ``yyyy-MM``, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    day = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_format(F.date_from_unix_date(day), "yyyy-MM")


def _sample_stddev(n: Column, m2: Column) -> Column:
    return F.when(n > 1, F.sqrt(m2 / (n - 1)))


def feature_drift(examples: DataFrame) -> DataFrame:
    """``month, dim, n_examples, mean, stddev, overall_mean, overall_stddev, shift``.

    ``examples`` needs ``modification_time`` and ``features``. ``dim`` counts
    from 0. Standard deviations need two values and are null otherwise;
    ``shift`` is null when the overall standard deviation is null or zero.
    A dimension whose values are all equal gets exactly that value as its
    mean and exactly zero spread (its minimum equals its maximum), so
    rounding in the sums never turns a constant into a tiny spread.
    """
    values = examples.select(
        upload_month("modification_time").alias("month"),
        F.posexplode("features").alias("dim", "value"),
    )
    monthly = values.groupBy("month", "dim").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("avg"),
        F.var_pop("value").alias("var_pop"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
    )
    constant = F.col("lo") == F.col("hi")
    monthly = monthly.select(
        "month", "dim", "n", "lo", "hi",
        F.when(constant, F.col("lo")).otherwise(F.col("avg")).alias("mean"),
        F.when(constant, F.lit(0.0)).otherwise(F.col("var_pop") * F.col("n")).alias("m2"),
    )

    per_dim = Window.partitionBy("dim")
    lo_all, hi_all = F.min("lo").over(per_dim), F.max("hi").over(per_dim)
    total = F.sum("n").over(per_dim)
    weighted = F.sum(F.col("n") * F.col("mean")).over(per_dim) / total
    combined = monthly.select(
        "*",
        total.alias("n_all"),
        (lo_all == hi_all).alias("constant_all"),
        F.when(lo_all == hi_all, lo_all).otherwise(weighted).alias("overall_mean"),
    ).withColumn(
        "m2_all",
        F.when(F.col("constant_all"), F.lit(0.0)).otherwise(F.sum(
            F.col("m2") + F.col("n") * F.pow(F.col("mean") - F.col("overall_mean"), 2)
        ).over(per_dim)),
    )
    stddev = _sample_stddev(F.col("n"), F.col("m2"))
    overall_stddev = _sample_stddev(F.col("n_all"), F.col("m2_all"))
    return combined.select(
        "month",
        "dim",
        F.col("n").alias("n_examples"),
        "mean",
        stddev.alias("stddev"),
        "overall_mean",
        overall_stddev.alias("overall_stddev"),
        F.try_divide(F.col("mean") - F.col("overall_mean"), overall_stddev).alias("shift"),
    )
