"""Keeping one row, or the first n rows, per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def one_per_key(df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key when rows sharing a key are copies in ``columns``.

    Runs as a hash aggregate with map-side partial aggregation, so repeated rows
    are collapsed before the shuffle.
    """
    keys = list(keys)
    cols = [c for c in (columns if columns is not None else df.columns) if c not in keys]
    return df.select(*keys, *cols).dropDuplicates(keys)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The whole row with the smallest ``order`` per key (ties: any one of them).

    Expressed as ``min_by`` over a struct, an aggregate with partial aggregation
    rather than a window, so a hot key is reduced map-side.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    sort_key = order_cols[0] if len(order_cols) == 1 else F.struct(*order_cols)
    return (
        df.groupBy(*keys)
        .agg(F.min_by(F.struct(*others), sort_key).alias("__row"))
        .select(*keys, *[F.col("__row")[c].alias(c) for c in others])
    )


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The whole row with the largest ``order`` per key."""
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    sort_key = order_cols[0] if len(order_cols) == 1 else F.struct(*order_cols)
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*others), sort_key).alias("__row"))
        .select(*keys, *[F.col("__row")[c].alias(c) for c in others])
    )


def keep_first_n(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """At most ``n`` rows per key in ``order`` (a rank filter Spark plans as a group limit)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= n).drop("__rn")
