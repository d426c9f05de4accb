"""Row positions and as-of lookups that stay bounded under key skew.

Both helpers avoid one window over a key's whole history. Positions are
numbered inside (key, bucket) groups and shifted by the row counts of earlier
buckets, taken from a small per-bucket table. As-of lookups with a tolerance
only ever look one bucket back, so right-side rows are copied into the bucket
after their own and each (key, bucket) group is searched on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def positions(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str | Column,
    order: Sequence[Column],
    out: str = "position",
) -> DataFrame:
    """1-based position of every row within its key, in ``order``.

    ``bucket`` must not decrease along ``order`` (for example the day of the
    leading timestamp). Ties in ``order`` get distinct positions, so callers pass
    a unique tie-breaker.
    """
    keys = list(keys)
    b = "__pos_bucket"
    with_bucket = df.withColumn(b, F.col(bucket) if isinstance(bucket, str) else bucket)
    local = with_bucket.withColumn("__local", F.row_number().over(Window.partitionBy(*keys, b).orderBy(*order)))
    sizes = local.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__n").over(Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("__n")
    return (
        local.join(offsets, on=[*keys, b], how="left")
        .withColumn(out, (F.col("__offset") + F.col("__local")).cast("long"))
        .drop("__offset", "__local", b)
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_ts: str,
    right_ts: str,
    tolerance_micros: int,
    right_cols: Sequence[str],
    strict: bool = True,
    right_tie_break: Sequence[Column] = (),
    prefix: str = "",
) -> DataFrame:
    """Attach to each left row the latest right row at most ``tolerance`` earlier.

    ``strict`` requires ``0 < left - right < tolerance``; otherwise
    ``0 <= left - right < tolerance``. Among right rows at the same time the
    one sorting first by ``right_tie_break`` wins. Left rows without a match get
    NULL right columns (filter on them for an inner join).
    """
    on = list(on)
    right_cols = list(right_cols)
    w = tolerance_micros
    lt = "__asof_t"
    kind = "__asof_kind"
    left_first = 0 if strict else 1
    right_rank = 1 - left_first

    left_part = (
        left.withColumn(lt, F.unix_micros(left_ts))
        .withColumn("__asof_b", F.floor(F.col(lt) / w))
        .withColumn(kind, F.lit(left_first))
        .withColumn("__asof_payload", F.lit(None).cast(_payload_type(right, right_ts, right_cols)))
    )
    tie_cols = [F.struct(*right_tie_break)] if right_tie_break else []
    right_base = right.select(
        *on,
        F.unix_micros(right_ts).alias(lt),
        F.struct(F.col(right_ts).alias("__ts"), *[F.col(c) for c in right_cols]).alias("__asof_payload"),
        *[t.alias(f"__asof_tie{i}") for i, t in enumerate(tie_cols)],
    ).filter(F.col(lt).isNotNull())
    right_part = right_base.withColumn(
        "__asof_b", F.explode(F.array(F.floor(F.col(lt) / w), F.floor(F.col(lt) / w) + 1))
    ).withColumn(kind, F.lit(right_rank))

    left_cols = left.columns
    for c in left_cols:
        if c not in right_part.columns:
            right_part = right_part.withColumn(c, F.lit(None).cast(left.schema[c].dataType))
    for i in range(len(tie_cols)):
        left_part = left_part.withColumn(f"__asof_tie{i}", F.lit(None).cast(right_part.schema[f"__asof_tie{i}"].dataType))
    cols = [*left_cols, lt, "__asof_b", kind, "__asof_payload", *[f"__asof_tie{i}" for i in range(len(tie_cols))]]
    unioned = left_part.select(*cols).unionByName(right_part.select(*cols))

    # Within a time, the preferred right row must come last among right rows.
    order = [F.col(lt), F.col(kind)] + [F.col(f"__asof_tie{i}").desc() for i in range(len(tie_cols))]
    win = Window.partitionBy(*on, "__asof_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = unioned.withColumn("__asof_hit", F.last("__asof_payload", ignorenulls=True).over(win)).filter(
        F.col(kind) == left_first
    )
    hit_t = F.unix_micros(F.col("__asof_hit.__ts"))
    gap = F.col(lt) - hit_t
    ok = (gap < w) & ((gap > 0) if strict else (gap >= 0))
    matched = F.when(ok, F.col("__asof_hit"))
    return found.select(
        *left_cols,
        *[matched[c].alias(prefix + c) for c in right_cols],
        matched["__ts"].alias(prefix + right_ts),
    )


def _payload_type(right: DataFrame, right_ts: str, right_cols: Sequence[str]) -> str:
    fields = [f"__ts: {right.schema[right_ts].dataType.simpleString()}"]
    fields += [f"`{c}`: {right.schema[c].dataType.simpleString()}" for c in right_cols]
    return "struct<" + ", ".join(fields) + ">"


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str | Column,
    order: str,
    value: str,
    out: str = "running_total",
) -> DataFrame:
    """Cumulative sum of ``value`` per key in ``order``; rows tied on ``order`` share a total.

    Summed inside (key, bucket) groups plus the totals of the key's earlier
    buckets, so no task sorts a whole key. ``bucket`` must not decrease with
    ``order``.
    """
    keys = list(keys)
    b = "__rt_bucket"
    data = df.withColumn(b, F.col(bucket) if isinstance(bucket, str) else bucket)
    local = data.withColumn(
        "__rt_local",
        F.sum(value).over(
            Window.partitionBy(*keys, b).orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    totals = data.groupBy(*keys, b).agg(F.sum(value).alias("__rt_total"))
    earlier = totals.withColumn(
        "__rt_before",
        F.sum("__rt_total").over(Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)),
    ).drop("__rt_total")
    return (
        local.join(earlier, on=[*keys, b], how="left")
        .withColumn(out, F.coalesce(F.col("__rt_before"), F.lit(0)) + F.col("__rt_local"))
        .drop(b, "__rt_local", "__rt_before")
    )


def global_dense_rank(df: DataFrame, value: str, descending: bool = True, out: str = "rank", buckets: int = 64) -> DataFrame:
    """Dense rank of ``value`` over the whole table without a single-task window.

    The distinct values are cut into value ranges (bounds from an approximate
    quantile pass), ranked inside each range, and shifted by the number of
    distinct values in the ranges before it. NULL values get a NULL rank.
    """
    values = df.select(F.col(value).alias("__v")).filter(F.col("__v").isNotNull()).distinct()
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(values.select(F.col("__v").cast("double").alias("__v")).approxQuantile("__v", probs, 0.001)))
    key = F.col("__v").cast("double")
    if descending:
        key = -key
        cuts = sorted(-c for c in cuts)
    bucket = F.lit(0)
    for c in cuts:
        bucket = bucket + (key > F.lit(c)).cast("int")
    order = F.col("__v").desc() if descending else F.col("__v").asc()
    ranked = values.withColumn("__rb", bucket).withColumn(
        "__local", F.row_number().over(Window.partitionBy("__rb").orderBy(order))
    )
    sizes = ranked.groupBy("__rb").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.withColumn(
        "__off", F.coalesce(F.sum("__n").over(Window.orderBy("__rb").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("__n")
    lookup = ranked.join(F.broadcast(offsets), "__rb").select(
        F.col("__v").alias(value), (F.col("__off") + F.col("__local")).cast("int").alias(out)
    )
    return df.join(lookup, on=value, how="left")
