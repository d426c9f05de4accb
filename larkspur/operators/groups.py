"""Bringing a group's own figures, or those of its earlier buckets, back to its rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_group_columns(rows: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each row beside its group's line in ``groups`` (one per key); NULL is a key like any other."""
    named = groups.select(*[F.col(k).alias(f"__g_{k}") for k in keys], *[c for c in groups.columns if c not in keys])
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"__g_{k}"))
    return rows.join(named, same).drop(*[f"__g_{k}" for k in keys])


def carried_over(rows: DataFrame, keys: Sequence[str], bucket: str, total: Column, across: Callable[[Column], Column], out: str) -> DataFrame:
    """Add what the buckets before a row's own leave behind: ``across`` over their ``total``, one small row a bucket."""
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*keys, bucket).agg(total.alias(out)).select(*keys, bucket, across(F.col(out)).over(earlier).alias(out))
    return with_group_columns(rows, sums, [*keys, bucket])
