"""Trailing time windows whose partitions stay bounded under key skew.

A frame ``[t - span, t]`` never reaches further back than one bucket of width
``span``. Rows are grouped by (key, bucket) and every row is also copied, as
read-only context, into the bucket after its own; windows then run per
(key, bucket) and only the bucket's own rows are kept. No task ever sorts more
than two buckets of one key, however many rows that key has in total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_lookback_context(df: DataFrame, ts: str, span_micros: int) -> DataFrame:
    """Add ``__t`` (micros), ``__b`` (bucket) and ``__own``; rows appear in their bucket and the next."""
    t = F.unix_micros(ts)
    base = df.withColumn("__t", t).withColumn("__home", F.floor(F.col("__t") / span_micros))
    return (
        base.withColumn("__shift", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("__b", F.col("__home") + F.col("__shift"))
        .withColumn("__own", F.col("__shift") == 0)
        .drop("__home", "__shift")
    )


def rolling_time(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    span_micros: int,
    aggs: dict[str, Column],
) -> DataFrame:
    """Add one column per entry of ``aggs``, each aggregated over ``[t - span, t]`` of the key.

    Rows at the same instant see each other (a range frame), so they share results.
    """
    keys = list(keys)
    ctx = with_lookback_context(df, ts, span_micros)
    w = Window.partitionBy(*keys, "__b").orderBy("__t").rangeBetween(-span_micros, Window.currentRow)
    out = ctx
    for name, agg in aggs.items():
        out = out.withColumn(name, agg.over(w))
    return out.filter(F.col("__own")).drop("__t", "__b", "__own")


def rolling_multi(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    spans: dict[int, dict[str, Column]],
) -> DataFrame:
    """Several trailing spans at once; buckets are sized by the longest span."""
    keys = list(keys)
    longest = max(spans)
    ctx = with_lookback_context(df, ts, longest)
    out = ctx
    for span, aggs in spans.items():
        w = Window.partitionBy(*keys, "__b").orderBy("__t").rangeBetween(-span, Window.currentRow)
        for name, agg in aggs.items():
            out = out.withColumn(name, agg.over(w))
    return out.filter(F.col("__own")).drop("__t", "__b", "__own")


def carry_last_non_null(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[str],
    columns: Sequence[str],
    suffix: str = "_filled",
) -> DataFrame:
    """Forward fill: each column's latest non-NULL value at or before the row, per key.

    Filled inside (key, bucket) groups; the value leaving each earlier bucket
    is carried in from a per-bucket table, so a key is never sorted whole.
    Rows are ordered by the ``order`` columns ascending with NULLs first; the
    first must not decrease with ``bucket``.
    """
    keys = list(keys)
    columns = list(columns)
    b = "__fill_b"
    data = df.withColumn(b, bucket)
    sort = [F.col(c).asc_nulls_first() for c in order]
    w = Window.partitionBy(*keys, b).orderBy(*sort).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for c in columns:
        data = data.withColumn(f"__local_{c}", F.last(c, ignorenulls=True).over(w))
    sort_key = F.struct(*[F.col(c) for c in order])
    last_in_bucket = data.groupBy(*keys, b).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), sort_key)).alias(f"__out_{c}") for c in columns]
    )
    across = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = last_in_bucket.select(
        *keys, b, *[F.last(f"__out_{c}", ignorenulls=True).over(across).alias(f"__in_{c}") for c in columns]
    )
    joined = data.join(carry, on=[*keys, b], how="left")
    for c in columns:
        joined = joined.withColumn(c + suffix, F.coalesce(F.col(f"__local_{c}"), F.col(f"__in_{c}")))
    return joined.drop(b, *[f"__local_{c}" for c in columns], *[f"__in_{c}" for c in columns])
