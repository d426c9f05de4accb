"""Interval operators: overlapping pairs, merging and peak concurrency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.functions.time import MICROS_PER_DAY
from larkspur.operators.groups import carried_over
from larkspur.session import work_dir


def overlap_pairs(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    start: str,
    end: str,
    bin_micros: int,
) -> DataFrame:
    """Pairs (a < b) of closed intervals of the same key that overlap; NULL end is open.

    A self-join on the key alone is quadratic in a key's intervals. Instead
    every interval is listed under each time bin it touches and pairs are
    joined on (key, bin), so only intervals that share a bin meet. A pair is
    emitted only in the later of the two first bins, which both intervals reach
    when they overlap, so no pair repeats. Open intervals are cut at the key's
    latest start, which changes no overlap: nothing of that key starts later.
    """
    keys = list(keys)
    s = F.unix_micros(start)
    base = df.select(*keys, F.col(id_col).alias("__id"), s.alias("__s"), F.unix_micros(end).alias("__e"))
    latest = base.groupBy(*keys).agg(F.max("__s").alias("__latest"))
    spans = base.join(latest, on=keys, how="left").withColumn(
        "__e", F.coalesce(F.col("__e"), F.col("__latest"))
    ).drop("__latest")
    spans = spans.withColumn("__b0", F.floor(F.col("__s") / bin_micros)).withColumn(
        "__bin", F.explode(F.sequence(F.col("__b0"), F.greatest(F.col("__b0"), F.floor(F.col("__e") / bin_micros))))
    )
    a = spans.select(*keys, "__bin", *[F.col(c).alias("a" + c) for c in ("__id", "__s", "__e", "__b0")])
    b = spans.select(*keys, "__bin", *[F.col(c).alias("b" + c) for c in ("__id", "__s", "__e", "__b0")])
    pairs = a.join(b, on=[*keys, "__bin"]).filter(
        (F.col("a__id") < F.col("b__id"))
        & (F.col("a__s") <= F.col("b__e"))
        & (F.col("b__s") <= F.col("a__e"))
        & (F.col("__bin") == F.greatest("a__b0", "b__b0"))
    )
    return pairs.select(*keys, F.col("a__id").alias(id_col + "_a"), F.col("b__id").alias(id_col + "_b"))


def merge_intervals(
    df: DataFrame, keys: Sequence[str], start: str, end: str, bucket_micros: int = 30 * MICROS_PER_DAY
) -> DataFrame:
    """Coalesce overlapping or touching intervals per key; an open (NULL) end absorbs all later ones.

    Each interval opens a new window when it starts after every earlier
    interval has ended. Intervals are sorted within buckets of their start; how
    far earlier buckets reach, and how many windows they open, is carried over,
    so a key with very many intervals is spread over its buckets.
    """
    keys, inf = list(keys), F.lit(2**62)
    data = df.select(*keys, F.unix_micros(start).alias("__s"), F.coalesce(F.unix_micros(end), inf).alias("__e"))
    data = data.withColumn("__b", F.floor(F.col("__s") / bucket_micros))
    order = Window.partitionBy(*keys, "__b").orderBy("__s", "__e")
    reached = carried_over(data, keys, "__b", F.max("__e"), F.max, "__far").withColumn(
        "__reach", F.greatest("__far", F.max("__e").over(order.rowsBetween(Window.unboundedPreceding, -1)))
    )
    flagged = reached.withColumn("__new", F.when(F.col("__reach").isNull() | (F.col("__s") > F.col("__reach")), 1).otherwise(0))
    numbered = carried_over(flagged, keys, "__b", F.sum("__new"), F.sum, "__opened").withColumn(
        "__grp", F.coalesce("__opened", F.lit(0)) + F.sum("__new").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    merged = numbered.groupBy(*keys, "__grp").agg(
        F.min("__s").alias("__ws"), F.max("__e").alias("__we"), F.count(F.lit(1)).alias("visits")
    )
    return merged.select(
        *keys,
        F.timestamp_micros("__ws").alias("window_start"),
        F.when(F.col("__we") < inf, F.timestamp_micros("__we")).alias("window_end"),
        "visits",
    )


def covered_per_day(df: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """Per key and UTC day the microseconds covered by at least one interval: ``day, covered``.

    Intervals are cut at midnight, so days are summed independently. Intervals
    without an end, or that end at or before their start, cover nothing, and
    days without covered time are left out.
    """
    keys = list(keys)
    s, e = F.unix_micros(start), F.unix_micros(end)
    day = lambda t: F.floor(t / MICROS_PER_DAY)
    cut = df.filter(e > s).select(*keys, s.alias("__s"), e.alias("__e"), F.explode(F.sequence(day(s), day(e - 1))).alias("__d"))
    midnight = F.col("__d") * MICROS_PER_DAY
    parts = cut.select(*keys, "__d", F.greatest("__s", midnight).alias("__s"), F.least("__e", midnight + MICROS_PER_DAY).alias("__e"))
    earlier = Window.partitionBy(*keys, "__d").orderBy("__s", "__e").rowsBetween(Window.unboundedPreceding, -1)
    added = F.greatest(F.col("__e") - F.greatest(F.col("__s"), F.max("__e").over(earlier)), F.lit(0))
    return (
        parts.withColumn("__added", added)
        .groupBy(*keys, F.date_from_unix_date(F.col("__d").cast("int")).alias("day"))
        .agg(F.sum("__added").alias("covered"))
    )


def peak_concurrency(df: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """Largest number of half-open intervals ``[start, end)`` active at once, per key.

    Starts add one and ends subtract one; at equal times ends come first, so an
    interval ending as another starts does not overlap it.
    """
    keys = list(keys)
    closed = df.filter(F.col(end).isNotNull() & F.col(start).isNotNull())
    deltas = closed.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.unix_micros(start).alias("t"), F.lit(1).alias("d")),
                F.struct(F.unix_micros(end).alias("t"), F.lit(-1).alias("d")),
            )
        ).alias("ev"),
    ).select(*keys, "ev.t", "ev.d")
    w = Window.partitionBy(*keys).orderBy("t", "d").rowsBetween(Window.unboundedPreceding, 0)
    running = deltas.withColumn("active", F.sum("d").over(w))
    return running.groupBy(*keys).agg(F.max("active").cast("long").alias("peak")).withColumn(
        "conflict", F.col("peak") > 1
    )


def drop_conflicts(df: DataFrame, keys: Sequence[str], id_col: str, start: str, end: str, max_rounds: int = 64) -> DataFrame:
    """Every booking with ``kept``: true for a largest set of non-overlapping bookings per key (touching allowed).

    The greedy choice (earliest end first, then the earliest-ending booking
    that starts at or after the last end) is optimal. Each booking's
    successor -- the earliest-ending booking starting at or after its end --
    comes from one sorted pass carrying a running ``min_by``. The kept set is
    the successor chain from the first choice, found by doubling: jump tables
    for 1, 2, 4 ... steps are built by joining the table to itself, and the
    marked set grows through each table in turn, so the rounds grow with the
    log of the chain and no key's bookings are ever walked one by one.
    Bookings without a start or end are never kept.
    """
    keys = list(keys)
    b = df.select(*keys, F.col(id_col).alias("__id"), F.col(start).alias("__s"), F.col(end).alias("__e")).filter(
        F.col("__s").isNotNull() & F.col("__e").isNotNull()
    )
    have = b.select(*keys, F.col("__s").alias("__x"), F.lit(0).alias("__q"), "__id", "__e",
                    (F.col("__s") == F.col("__e")).cast("int").alias("__zero"))
    ask = b.select(*keys, F.col("__e").alias("__x"), F.lit(1).alias("__q"), "__id",
                   F.lit(None).cast(b.schema["__e"].dataType).alias("__e"), F.lit(1).alias("__zero"))
    # Sweep from the latest time down. At one instant, bookings that start there and last are seen
    # by every lookup; zero-length bookings only by lookups of smaller ids (greedy order is end, id),
    # so a booking is never its own successor.
    order = [F.col("__x").desc(), F.col("__zero"), F.col("__id").desc(), F.col("__q").desc()]
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    cand = F.when(F.col("__q") == 0, F.struct("__e", "__id"))
    succ = have.unionByName(ask).withColumn("__next", F.min_by(cand, cand).over(w)).filter(F.col("__q") == 1).select(
        *keys, "__id", F.col("__next.__id").alias("__nx")
    )
    jumps = [_cut(succ)]
    for _ in range(max_rounds):
        last = jumps[-1]
        if last.filter(F.col("__nx").isNotNull()).isEmpty():
            break
        again = last.select(*keys, F.col("__id").alias("__nx"), F.col("__nx").alias("__nx2"))
        jumps.append(_cut(last.join(again, [*keys, "__nx"], "left").select(*keys, "__id", F.col("__nx2").alias("__nx"))))
    else:
        raise RuntimeError("booking chains did not resolve")
    first = b.groupBy(*keys).agg(F.min_by("__id", F.struct("__e", "__id")).alias("__id"))
    marked = _cut(first)
    for table in jumps:
        moved = marked.join(table, [*keys, "__id"]).filter(F.col("__nx").isNotNull()).select(
            *keys, F.col("__nx").alias("__id")
        )
        marked = _cut(marked.unionByName(moved).distinct())
    flagged = df.join(
        marked.select(*keys, F.col("__id").alias(id_col), F.lit(True).alias("kept")), [*keys, id_col], "left"
    )
    return flagged.withColumn("kept", F.coalesce(F.col("kept"), F.lit(False)))


def _cut(df: DataFrame) -> DataFrame:
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
