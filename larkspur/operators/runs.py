"""Gaps, spines and run statistics over each key's ordered rows.

All are partitioned windows or grouped aggregates, so keys are processed in
parallel. A window sorts one key's rows in one task (spilling to disk when
large); operators whose inputs can hold one very hot key should pre-aggregate
per day first, as ``date_spine`` and ``missing_ranges`` do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.session import work_dir


def _cut(df: DataFrame) -> DataFrame:
    """Materialise into the shared checkpoint folder, cutting the lineage of an iterative step."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def date_spine(df: DataFrame, keys: Sequence[str], date: str, value: str, fill=0) -> DataFrame:
    """Every date from each key's first to last, with the day's summed ``value`` and ``fill`` on missing days."""
    daily = df.groupBy(*keys, date).agg(F.sum(value).alias(value))
    spans = daily.groupBy(*keys).agg(F.min(date).alias("__lo"), F.max(date).alias("__hi"))
    spine = spans.select(*keys, F.explode(F.sequence("__lo", "__hi")).alias(date))
    return spine.join(daily, [*keys, date], "left").withColumn(value, F.coalesce(F.col(value), F.lit(fill)))


def missing_ranges(df: DataFrame, keys: Sequence[str], date: str) -> DataFrame:
    """Start, end and length in days of each run of absent dates inside a key's observed span."""
    days = df.select(*keys, date).filter(F.col(date).isNotNull()).distinct()
    w = Window.partitionBy(*keys).orderBy(date)
    nxt = days.withColumn("__next", F.lead(date).over(w))
    gaps = nxt.filter(F.datediff("__next", date) > 1)
    return gaps.select(
        *keys,
        F.date_add(F.col(date), 1).alias("gap_start"),
        F.date_sub(F.col("__next"), 1).alias("gap_end"),
        (F.datediff("__next", date) - 1).alias("gap_days"),
    )


def long_gaps(df: DataFrame, keys: Sequence[str], date: str, days: int) -> DataFrame:
    """Rows more than ``days`` after the key's previous row, with the gap in days."""
    w = Window.partitionBy(*keys).orderBy(date)
    gap = F.datediff(F.col(date), F.lag(date).over(w))
    return df.withColumn("gap_days", gap).filter(F.col("gap_days") > days)


def active_time(df: DataFrame, key: str, ts: str, state: str, on=1, off=0) -> DataFrame:
    """Hours between each ``on`` row and the ``off`` row right after it, summed per key."""
    w = Window.partitionBy(key).orderBy(ts)
    paired = df.select(
        key, ts, state, F.lead(state).over(w).alias("__next_state"), F.lead(ts).over(w).alias("__next_ts")
    ).filter((F.col(state) == on) & (F.col("__next_state") == off))
    hours = (F.unix_micros("__next_ts") - F.unix_micros(ts)) / 3.6e9
    return paired.groupBy(key).agg(F.sum(hours).alias("active_hours"))


def price_runup(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str) -> DataFrame:
    """Per key: the largest rise from an earlier low (0 if prices only fall) and the sum of all single-step rises."""
    upto = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    step = Window.partitionBy(*keys).orderBy(*order)
    marked = df.select(
        *keys,
        (F.col(value) - F.min(value).over(upto)).alias("__rise"),
        F.greatest(F.col(value) - F.lag(value).over(step), F.lit(0)).alias("__step"),
    )
    return marked.groupBy(*keys).agg(
        F.coalesce(F.max("__rise"), F.lit(0)).alias("best_rise"), F.coalesce(F.sum("__step"), F.lit(0)).alias("total_rises")
    )


def best_run(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str) -> DataFrame:
    """Per key, the highest total over a non-empty run of consecutive rows.

    With running sums ``P``, a run ending at row j has total ``P[j] - P[i]`` for
    some earlier i (or the empty prefix 0); so the best is the maximum of
    ``P[j]`` minus the smallest earlier prefix, both plain running windows.
    """
    upto = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    prefixed = df.withColumn("__p", F.sum(value).over(upto))
    ends = prefixed.withColumn("__low", F.least(F.coalesce(F.min("__p").over(before), F.lit(0)), F.lit(0)))
    return ends.groupBy(*keys).agg(F.max(F.col("__p") - F.col("__low")).alias("best_total"))


def longest_distinct_run(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str) -> DataFrame:
    """Per key, the length of the longest stretch of consecutive rows with no repeated ``value``.

    A stretch ending at row j can start no earlier than one past the previous
    row holding any value seen inside it, which is the running maximum of
    "previous position of my value"; both are windows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    numbered = df.withColumn("__pos", F.row_number().over(w))
    same = Window.partitionBy(*keys, value).orderBy("__pos")
    prev = numbered.withColumn("__prev", F.coalesce(F.lag("__pos").over(same), F.lit(0)))
    upto = Window.partitionBy(*keys).orderBy("__pos").rowsBetween(Window.unboundedPreceding, 0)
    start = prev.withColumn("__start", F.max("__prev").over(upto) + 1)
    return start.groupBy(*keys).agg(F.max(F.col("__pos") - F.col("__start") + 1).alias("longest_run"))


def first_event_rate(df: DataFrame, key: str, order: Sequence[str | Column], cond: Column, digits: int = 2) -> DataFrame:
    """Percent of keys whose first row (by ``order``) meets ``cond``, as one row."""
    cols = [F.col(o) if isinstance(o, str) else o for o in order]
    firsts = df.groupBy(key).agg(F.min_by(cond, F.struct(*cols)).alias("__hit"))
    return firsts.agg(
        F.round(F.count_if(F.col("__hit")) * 100.0 / F.count(F.lit(1)), digits).alias("pct"),
        F.count(F.lit(1)).alias("keys"),
    )


def _prefixed(df: DataFrame, keys: Sequence[str], order: Sequence[str], amount: str) -> DataFrame:
    """Each row's 1-based position and running total, plus a position-0 row with total 0 per key."""
    w = Window.partitionBy(*keys).orderBy(*order)
    rows = df.select(
        *keys,
        F.row_number().over(w).cast("long").alias("__pos"),
        F.sum(amount).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("__p"),
    )
    zero = df.select(*keys).distinct().select(
        *keys, F.lit(0).cast("long").alias("__pos"), F.lit(0).cast(rows.schema["__p"].dataType).alias("__p")
    )
    return rows.unionByName(zero)


def balancing_runs(df: DataFrame, keys: Sequence[str], order: Sequence[str], amount: str, target) -> DataFrame:
    """Per key, the number of runs of consecutive rows whose amounts add up to ``target``.

    A run (i, j] balances when ``P[j] - P[i] = target``. Prefix rows and
    "looking for ``P[j] - target``" rows are put side by side, partitioned by
    key and the looked-for value; a running count of earlier prefix rows in
    that partition counts each run once, with no pairwise join.
    """
    pre = _prefixed(df, keys, order, amount)
    have = pre.select(*keys, F.col("__p").alias("__v"), "__pos", F.lit(1).alias("__have"))
    want = pre.filter(F.col("__pos") > 0).select(
        *keys, (F.col("__p") - F.lit(target)).alias("__v"), "__pos", F.lit(0).alias("__have")
    )
    # At equal positions the lookup sorts first, so only prefixes strictly before j count.
    w = Window.partitionBy(*keys, "__v").orderBy("__pos", "__have").rowsBetween(Window.unboundedPreceding, 0)
    counted = have.unionByName(want).withColumn("__earlier", F.sum("__have").over(w))
    found = counted.filter(F.col("__have") == 0)
    return found.groupBy(*keys).agg(F.sum("__earlier").cast("long").alias("runs"))


def fastest_to_target(df: DataFrame, keys: Sequence[str], order: Sequence[str], amount: str, target) -> DataFrame:
    """Per key, the fewest consecutive rows whose positive amounts reach ``target``; 0 when no run does.

    With positive amounts the running total grows with position, so the best
    run ending at j starts after the last prefix ``i`` with ``P[i] <= P[j] -
    target``. That prefix is found by sorting prefix and lookup rows together
    by value and carrying the running maximum prefix position.
    """
    pre = _prefixed(df.filter(F.col(amount) > 0), keys, order, amount)
    have = pre.select(*keys, F.col("__p").alias("__v"), "__pos", F.lit(1).alias("__have"))
    want = pre.filter(F.col("__pos") > 0).select(
        *keys, (F.col("__p") - F.lit(target)).alias("__v"), "__pos", F.lit(0).alias("__have")
    )
    w = Window.partitionBy(*keys).orderBy("__v", F.col("__have").desc()).rowsBetween(Window.unboundedPreceding, 0)
    carried = have.unionByName(want).withColumn("__start", F.max(F.when(F.col("__have") == 1, F.col("__pos"))).over(w))
    runs_ = carried.filter((F.col("__have") == 0) & F.col("__start").isNotNull())
    best = runs_.groupBy(*keys).agg(F.min(F.col("__pos") - F.col("__start")).alias("__best"))
    every = df.select(*keys).distinct()
    return every.join(best, list(keys), "left").select(*keys, F.coalesce("__best", F.lit(0)).cast("long").alias("rows"))


def pair_slots(df: DataFrame, keys: Sequence[str], position: str, value: str) -> DataFrame:
    """Values at positions 2k and 2k + 1 side by side; pairs empty on both sides are dropped."""
    slot = F.floor(F.col(position) / 2).alias("slot")
    return (
        df.groupBy(*keys, slot)
        .agg(
            F.max(F.when(F.col(position) % 2 == 0, F.col(value))).alias("even_value"),
            F.max(F.when(F.col(position) % 2 == 1, F.col(value))).alias("odd_value"),
        )
        .filter(F.col("even_value").isNotNull() | F.col("odd_value").isNotNull())
    )


def shortest_covering_run(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, required: Sequence[str]
) -> DataFrame:
    """Per key, the shortest stretch of consecutive rows holding every required value (with repeats); earliest wins.

    A stretch ending at row j covers value t needed m times when it starts at
    or before the m-th latest occurrence of t up to j. Running counts per
    required value give that occurrence's index, an equi-join on (key, index)
    gives its position, and the stretch starts at the smallest of those
    positions. Only rows holding a required value can end a shortest stretch.
    Keys without a covering stretch are left out.
    """
    keys = list(keys)
    need: dict[str, int] = {}
    for t in required:
        need[t] = need.get(t, 0) + 1
    w = Window.partitionBy(*keys).orderBy(*order)
    numbered = df.select(*keys, *order, value).withColumn("__pos", F.row_number().over(w))
    upto = Window.partitionBy(*keys).orderBy("__pos").rowsBetween(Window.unboundedPreceding, 0)
    types = list(need)
    ends = numbered.select(
        *keys, "__pos", value, *[F.sum((F.col(value) == t).cast("int")).over(upto).alias(f"__c{i}") for i, t in enumerate(types)]
    ).filter(F.col(value).isin(types))
    for i, t in enumerate(types):
        occ = numbered.filter(F.col(value) == t).select(
            *keys,
            F.row_number().over(Window.partitionBy(*keys).orderBy("__pos")).alias(f"__want{i}"),
            F.col("__pos").alias(f"__p{i}"),
        )
        ends = ends.withColumn(f"__want{i}", F.col(f"__c{i}") - need[t] + 1).join(occ, [*keys, f"__want{i}"], "left")
    starts = [F.col(f"__p{i}") for i in range(len(types))]
    found = starts[0].isNotNull()
    start = starts[0]
    for p in starts[1:]:
        found = found & p.isNotNull()
        start = F.least(start, p)
    runs_ = ends.filter(found).select(*keys, start.alias("run_start"), F.col("__pos").alias("run_end"))
    best = runs_.groupBy(*keys).agg(
        F.min_by(F.struct("run_start", "run_end"), F.struct(F.col("run_end") - F.col("run_start"), F.col("run_start"))).alias("__b")
    )
    return best.select(
        *keys, F.col("__b.run_start").alias("run_start"), F.col("__b.run_end").alias("run_end"),
        (F.col("__b.run_end") - F.col("__b.run_start") + 1).alias("run_length"),
    )


def next_higher(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str) -> DataFrame:
    """Per row, how many rows later the key's next strictly higher ``value`` comes; 0 if none does.

    Binary lifting over a sparse table of range maxima: ``M_k(i)`` is the
    maximum of the ``2^k`` values starting at position ``i``, built by joining
    ``M_k`` to itself shifted by ``2^k``. Each row then jumps from the next
    position over every block whose maximum is not higher than its value,
    largest blocks first, landing on the first higher value. Every step is an
    equi-join on (key, position), so no key is ever handled by one task, and
    the work is about ``n log n`` rows in ``2 log n`` joins, each checkpointed.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    base = _cut(
        df.select("*", F.row_number().over(w).cast("long").alias("__pos"), F.col(value).alias("__v"))
    )
    longest = base.groupBy(*keys).agg(F.max("__pos").alias("__n")).agg(F.max("__n")).first()[0] or 0
    levels = [base.select(*keys, "__pos", F.col("__v").alias("__m"))]
    step = 1
    while step * 2 <= longest:
        prev = levels[-1]
        shifted = prev.select(*keys, (F.col("__pos") - step).alias("__pos"), F.col("__m").alias("__m2"))
        levels.append(_cut(prev.join(shifted, [*keys, "__pos"], "left").select(
            *keys, "__pos", F.greatest("__m", F.coalesce("__m2", "__m")).alias("__m")
        )))
        step *= 2
    probe = base.select(*keys, "__pos", "__v", (F.col("__pos") + 1).alias("__p"))
    for k in range(len(levels) - 1, -1, -1):
        size = 1 << k
        block = levels[k].select(*keys, F.col("__pos").alias("__p"), F.col("__m").alias("__bm"), F.lit(True).alias("__in"))
        # A block inside the key is skipped when nothing in it is higher (all-NULL blocks included).
        skip = F.col("__in").isNotNull() & (F.col("__bm").isNull() | (F.col("__bm") <= F.col("__v")))
        probe = _cut(probe.join(block, [*keys, "__p"], "left").select(
            *keys, "__pos", "__v", F.when(skip, F.col("__p") + size).otherwise(F.col("__p")).alias("__p"),
        ))
    last = base.select(*keys, F.col("__pos").alias("__p"), F.col("__v").alias("__pv"))
    answer = probe.join(last, [*keys, "__p"], "left").select(
        *keys, "__pos",
        F.when(F.col("__pv").isNotNull() & (F.col("__pv") > F.col("__v")), F.col("__p") - F.col("__pos"))
        .otherwise(F.lit(0)).alias("rows_to_higher"),
    )
    return base.join(answer, [*keys, "__pos"]).drop("__pos", "__v")
