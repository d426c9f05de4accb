"""Attaching one-row results, such as grand totals, to every row of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of ``totals`` (an aggregate of at most one row) to every row of ``df``.

    The one-row side is broadcast and matched on a constant key, so ``df`` is
    neither shuffled nor pulled into one task; an empty ``totals`` leaves the
    added columns NULL.
    """
    key = "__totals_key"
    return (
        df.withColumn(key, F.lit(1))
        .join(F.broadcast(totals.withColumn(key, F.lit(1))), key, "left")
        .drop(key)
    )
