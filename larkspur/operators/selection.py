"""Exact order statistics of large groups without sorting or gathering a group.

Each pass counts a group's values in a fixed number of equal ranges, which
combines before the shuffle, and keeps only the range that holds the wanted
rank, cut to the smallest and largest value found in it. A few passes leave a
single value, however many rows share a key.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.operators.groups import with_group_columns
from larkspur.session import work_dir

RANGES = 1_024


def exact_percentile(df: DataFrame, keys: Sequence[str], value: str, p: float, out: str = "cutoff") -> DataFrame:
    """One row per group: its ``p``-th percentile (0 to 1), linearly interpolated between neighbouring values.

    NULL and NaN values do not count, and groups without others are left out.
    Decimals are interpolated as decimals, so no digit is lost to rounding.
    """
    work_dir(df.sparkSession)
    keys, share = list(keys), Fraction(str(p))
    v = F.col("__v")
    values = df.select(*keys, F.col(value).alias("__v")).filter(v.isNotNull() & ~F.isnan(v.cast("double"))).checkpoint()
    place = (F.count("*") - 1) * F.lit(share.numerator)
    found = values.groupBy(*keys).agg(
        F.floor(place / share.denominator).alias("__rank"),
        (place % share.denominator).alias("__part"),
        F.min("__v").alias("__low"),
        F.max("__v").alias("__high"),
    )
    if not keys:
        found = found.filter("__low is not null")
    found = found.withColumn("__left", F.col("__rank")).checkpoint()
    while not found.filter("__low < __high").isEmpty():
        low, high = F.col("__low").cast("double"), F.col("__high").cast("double")
        # halves keep the width finite for any two values
        share_of = (v.cast("double") / 2 - low / 2) / (high / 2 - low / 2)
        bucket = F.when(F.col("__low") == F.col("__high"), 0).otherwise(F.least(F.floor(share_of * RANGES), F.lit(RANGES - 1)))
        state = [*keys, "__rank", "__part", "__left"]
        counts = (
            with_group_columns(values, found, keys)
            .filter((v >= F.col("__low")) & (v <= F.col("__high")))
            .groupBy(*state, bucket.alias("__range"))
            .agg(F.count("*").alias("__held"), F.min("__v").alias("__low"), F.max("__v").alias("__high"))
        )
        before = F.sum("__held").over(Window.partitionBy(*keys).orderBy("__range")) - F.col("__held")
        found = (
            counts.withColumn("__before", before)
            .filter((F.col("__before") <= F.col("__left")) & (F.col("__left") < F.col("__before") + F.col("__held")))
            .withColumn("__left", F.col("__left") - F.col("__before"))
            .drop("__range", "__held", "__before")
            .checkpoint()
        )
    lower = F.col("__low")
    upper = (
        with_group_columns(values, found, keys)
        .groupBy(*keys, "__rank", "__part", "__low")
        .agg(F.count_if(v <= lower).alias("__upto"), F.min(F.when(v > lower, v)).alias("__next"))
    )
    step = F.when(F.col("__upto") > F.col("__rank") + 1, 0).otherwise(F.coalesce(F.col("__next") - lower, F.lit(0)))
    return upper.select(*keys, (lower + step * F.col("__part").cast("int") / share.denominator).alias(out))


def with_percentile(df: DataFrame, keys: Sequence[str], value: str, p: float, out: str = "cutoff") -> DataFrame:
    """``df`` with its group's exact percentile of ``value`` as ``out``; rows of groups without values are left out."""
    return with_group_columns(df, exact_percentile(df, keys, value, p, out), list(keys))
