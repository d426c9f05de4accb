"""Generic ranking, top-k, set and lookup operators composed from Spark built-ins.

Each takes column names as parameters and knows nothing about particular
tables. Per-group work is expressed with partitioned windows or grouped
aggregates; table-wide orderings never use an unpartitioned window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.operators.ordering import positions
from larkspur.operators.scalars import attach_totals
from larkspur.operators.selection import with_percentile

RANKERS = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}


def _order(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], n: int, method: str = "row_number",
    out: str = "rank",
) -> DataFrame:
    """At most ``n`` rows (row_number), ``n`` ranks with ties (rank) or ``n`` distinct values (dense_rank) per group.

    A rank filter over a partitioned window lets Spark cut each partition to
    its leaders before the final sort (a window group limit).
    """
    w = Window.partitionBy(*keys).orderBy(*_order(order))
    return df.withColumn(out, RANKERS[method]().over(w).cast("int")).filter(F.col(out) <= n)


def group_winner(df: DataFrame, keys: Sequence[str], item: str, measure: str, tie_break: str | None = None) -> DataFrame:
    """The item with the largest total ``measure`` in each group; ties left after ``tie_break`` are kept."""
    totals = df.groupBy(*keys, item).agg(F.sum(measure).alias("total"))
    order = [F.col("total").desc()]
    if tie_break is not None:
        extra = df.groupBy(*keys, item).agg(F.min(tie_break).alias("__tb"))
        totals = totals.join(extra, [*keys, item])
        order.append(F.col("__tb").asc())
    ranked = top_n_per_group(totals, keys, order, 1, "rank", out="__r")
    return ranked.drop("__r", "__tb")


def top_k_with_ties(df: DataFrame, value: str, k: int, descending: bool = True) -> DataFrame:
    """Rows whose ``value`` is at least the k-th best value, so ties at the cut-off are kept.

    The cut-off is found with a top-k sort (each task keeps only its k best,
    then one merge of k rows per task) and matched back through a broadcast
    one-row table; the full table is never sorted or gathered.
    """
    o = F.col(value).desc() if descending else F.col(value).asc()
    best = df.select(value).filter(F.col(value).isNotNull()).orderBy(o).limit(k)
    cut = best.agg((F.min(value) if descending else F.max(value)).alias("__cut"), F.count(F.lit(1)).alias("__n"))
    keep = (F.col(value) >= F.col("__cut")) if descending else (F.col(value) <= F.col("__cut"))
    key = "__cut_key"
    joined = df.withColumn(key, F.lit(1)).join(F.broadcast(cut.withColumn(key, F.lit(1))), key)
    return joined.filter(keep).drop(key, "__cut", "__n")


def nth_highest(df: DataFrame, keys: Sequence[str], value: str, n: int, ascending: bool = False) -> DataFrame:
    """Per group, the n-th highest (or lowest) distinct value; groups with fewer distinct values give none.

    Without ``keys`` the whole table is one group and always gives one row, of NULL if it has fewer values.
    """
    distinct = df.select(*keys, value).filter(F.col(value).isNotNull()).distinct()
    o = F.col(value).asc() if ascending else F.col(value).desc()
    if not keys:
        last = F.max(value) if ascending else F.min(value)
        return distinct.orderBy(o).limit(n).agg(F.when(F.count("*") == n, last).alias(value))
    ranked = distinct.withColumn("__r", F.row_number().over(Window.partitionBy(*keys).orderBy(o)))
    return ranked.filter(F.col("__r") == n).drop("__r")


def previous_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, default=None) -> DataFrame:
    """Each row with the prior row's ``value`` (``default`` for a group's first row) and the difference."""
    w = Window.partitionBy(*keys).orderBy(*order)
    prev = F.lag(value, 1, default).over(w)
    return df.withColumn(f"prev_{value}", prev).withColumn(f"{value}_change", F.col(value) - F.col(f"prev_{value}"))


def change_direction(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str) -> DataFrame:
    """Label each row Increase, Decrease or Unchanged against the prior row; each group's first row is dropped."""
    w = Window.partitionBy(*keys).orderBy(*order)
    prev = F.lag(value).over(w)
    first = F.row_number().over(w) == 1
    labelled = df.withColumn("__first", first).withColumn(
        "direction",
        F.when(F.col(value) > prev, "Increase").when(F.col(value) < prev, "Decrease").otherwise("Unchanged"),
    )
    return labelled.filter(~F.col("__first")).drop("__first")


def rolling_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, preceding: int, following: int = 0,
    full_only: bool = False,
) -> DataFrame:
    """Moving sum, mean and max over a frame of rows; ``full_only`` keeps rows whose frame is complete."""
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(-preceding, following)
    out = df.select(
        "*",
        F.sum(value).over(w).alias(f"{value}_sum"),
        F.avg(value).over(w).alias(f"{value}_mean"),
        F.max(value).over(w).alias(f"{value}_max"),
        F.count(F.lit(1)).over(w).alias("__frame"),
    )
    if full_only:
        out = out.filter(F.col("__frame") == preceding + following + 1)
    return out.drop("__frame")


def band_counts(df: DataFrame, value: str, bands: Sequence[tuple[str, float | None, float | None]]) -> DataFrame:
    """Rows per labelled closed range ``(label, low, high)`` (None for open), empty bands included.

    One pass of conditional counts, then the single result row is unpivoted
    into one row per band.
    """
    v = F.col(value)
    counts = []
    for label, lo, hi in bands:
        cond = v.isNotNull()
        if lo is not None:
            cond = cond & (v >= lo)
        if hi is not None:
            cond = cond & (v <= hi)
        counts.append(F.count_if(cond).alias(label))
    return df.agg(*counts).unpivot([], [b[0] for b in bands], "band", "rows")


def pivot_counts(df: DataFrame, keys: Sequence[str], column: str, values: Sequence[str], total: str = "total") -> DataFrame:
    """Long to wide: a zero-filled count per listed value of ``column`` and a row total.

    Listing the values keeps the output schema fixed and avoids the extra job
    Spark's pivot runs to discover them.
    """
    return df.groupBy(*keys).agg(
        *[F.count_if(F.col(column) == v).alias(v) for v in values], F.count(F.lit(1)).alias(total)
    )


def salted_sum(df: DataFrame, keys: Sequence[str], value: str, salt_by: str, salts: int = 25) -> DataFrame:
    """Grouped sum and count in two stages, so a hot key is spread over ``salts`` tasks; equals the plain sum."""
    salt = F.pmod(F.xxhash64(F.col(salt_by)), F.lit(salts)).alias("__salt")
    partial = df.groupBy(*keys, salt).agg(F.sum(value).alias("__s"), F.count(F.lit(1)).alias("__n"))
    return partial.groupBy(*keys).agg(F.sum("__s").alias(f"{value}_sum"), F.sum("__n").alias("rows"))


def count_histogram(events: DataFrame, key: str, population: DataFrame | None = None) -> DataFrame:
    """Number of entities by event count; with a population, entities without events form the zero bucket."""
    counts = events.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    if population is not None:
        counts = population.select(key).distinct().join(counts, key, "left")
    return counts.groupBy(F.coalesce("__n", F.lit(0)).cast("long").alias("event_count")).agg(
        F.count(F.lit(1)).alias("entities")
    )


def dedup_priority(
    df: DataFrame, keys: Sequence[str], source: str, priority: Sequence[str], ts: str
) -> DataFrame:
    """One row per key: the best-ranked source in ``priority`` order, then the earliest; unlisted sources last."""
    rank = F.lit(None).cast("int")
    for i, s in reversed(list(enumerate(priority))):
        rank = F.when(F.col(source) == s, F.lit(i)).otherwise(rank)
    w = Window.partitionBy(*keys).orderBy(rank.asc_nulls_last(), F.col(ts).asc())
    return df.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") == 1).drop("__r")


def primary_row(df: DataFrame, key: str, flag: str) -> DataFrame:
    """Each key's flagged rows, or its only row when the key has just one."""
    sizes = df.groupBy(F.col(key).alias("__k")).agg(F.count(F.lit(1)).alias("__n"))
    counted = df.join(sizes, df[key].eqNullSafe(sizes["__k"]))
    return counted.filter(F.coalesce(F.col(flag), F.lit(False)) | (F.col("__n") == 1)).drop("__n", "__k")


def degree_counts(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Connections per node, counting both ends of every edge."""
    ends = edges.select(F.explode(F.array(F.col(src), F.col(dst))).alias("node")).filter(F.col("node").isNotNull())
    return ends.groupBy("node").agg(F.count(F.lit(1)).alias("degree"))


def multiset_shortfall(need: DataFrame, have: DataFrame, column: str) -> DataFrame:
    """Values demanded more often than supplied, with the missing count (a bag difference)."""
    missing = need.select(column).exceptAll(have.select(column))
    return missing.groupBy(column).agg(F.count(F.lit(1)).alias("missing"))


def covers_all(df: DataFrame, key: str, item: str, required: DataFrame) -> DataFrame:
    """Keys holding every required item (relational division)."""
    req = required.select(F.col(item)).distinct()
    total = req.agg(F.count(F.lit(1)).alias("__need"))
    held = df.select(key, item).join(req, item, "left_semi").groupBy(key).agg(F.countDistinct(item).alias("__held"))
    k = "__k"
    matched = held.withColumn(k, F.lit(1)).join(F.broadcast(total.withColumn(k, F.lit(1))), k)
    return matched.filter(F.col("__held") == F.col("__need")).select(key)


def compare_to_offset(df: DataFrame, keys: Sequence[str], date: str, value: str, days: int) -> DataFrame:
    """Rows whose ``value`` exceeds the same key's value exactly ``days`` earlier; a missing day is no match."""
    earlier = df.select(
        *keys, F.date_add(F.col(date), days).alias(date), F.col(value).alias(f"{value}_before")
    )
    return df.join(earlier, [*keys, date]).filter(F.col(value) > F.col(f"{value}_before"))


def complement_pairs(df: DataFrame, keys: Sequence[str], id_col: str, amount: str, target) -> DataFrame:
    """Pairs of different rows in one group whose amounts add up to ``target``, each pair once.

    An equi-join on ``target - amount`` matches only the partners that fit, so
    no group's full set of pairs is ever formed.
    """
    a = df.select(*keys, F.col(id_col).alias("id_a"), F.col(amount).alias("amount_a"))
    b = df.select(*keys, F.col(id_col).alias("id_b"), (F.lit(target) - F.col(amount)).alias("amount_a"),
                  F.col(amount).alias("amount_b"))
    return a.join(b, [*keys, "amount_a"]).filter(F.col("id_a") < F.col("id_b"))


def filter_by_percentile(df: DataFrame, keys: Sequence[str], value: str, p: float, op: str = ">=") -> DataFrame:
    """Rows whose ``value`` is at or above (``>=``) or equal to (``==``) their group's interpolated percentile."""
    joined = with_percentile(df, keys, value, p, "__cut")
    cond = F.col(value) >= F.col("__cut") if op == ">=" else F.col(value) == F.col("__cut")
    return joined.filter(cond).drop("__cut")


def filter_by_key_count(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Keep rows whose key is ``unique`` or ``repeated`` under each rule; rules on different keys combine with AND."""
    out = df
    keep = F.lit(True)
    for i, (key, kind) in enumerate(rules.items()):
        name = f"__n{i}"
        out = out.withColumn(name, F.count(F.lit(1)).over(Window.partitionBy(key)))
        keep = keep & ((F.col(name) == 1) if kind == "unique" else (F.col(name) > 1))
    return out.filter(keep).drop(*[f"__n{i}" for i in range(len(rules))])


def swap_adjacent(df: DataFrame, id_col: str) -> DataFrame:
    """Swap ids 1 and 2, 3 and 4 and so on; an odd last id keeps its place."""
    top = df.agg(F.max(id_col).alias("__max"))
    with_max = attach_totals(df, top)
    i = F.col(id_col)
    swapped = F.when((i % 2 == 1) & (i < F.col("__max")), i + 1).when(i % 2 == 0, i - 1).otherwise(i)
    return with_max.withColumn(id_col, swapped).drop("__max")


def conditional_rate(entities: DataFrame, events: DataFrame, key: str, cond: Column, digits: int = 2) -> DataFrame:
    """Percent of each entity's events that meet ``cond``; an entity without events gets 0."""
    rates = events.groupBy(key).agg((F.count_if(cond) * 100.0 / F.count(F.lit(1))).alias("__r"))
    return entities.select(key).distinct().join(rates, key, "left").select(
        key, F.round(F.coalesce(F.col("__r"), F.lit(0.0)), digits).alias("rate_pct")
    )


def period_net_change(df: DataFrame, keys: Sequence[str], period: Column, a, b) -> DataFrame:
    """Per group, the number of rows in period ``b`` minus the number in period ``a``."""
    return df.groupBy(*keys).agg((F.count_if(period == F.lit(b)) - F.count_if(period == F.lit(a))).alias("net_change"))


def middle_rows(df: DataFrame, order: str, tie_break: str, buckets: int = 64) -> DataFrame:
    """The rows at positions ``n div 2`` and ``n div 2 + 1`` of the numeric ``order`` (1-based).

    Positions come from value-range buckets numbered locally plus per-bucket
    offsets, so the table is never sorted in one task; the bucket of a value
    grows with the value, which keeps the numbering in order.
    """
    rows = df.filter(F.col(order).isNotNull())
    stats = rows.agg(F.min(order).alias("__lo"), F.max(order).alias("__hi"), F.count(F.lit(1)).alias("__n"))
    with_stats = attach_totals(rows, stats)
    span = F.col("__hi").cast("double") - F.col("__lo").cast("double") + 1.0
    bucket = F.floor((F.col(order).cast("double") - F.col("__lo").cast("double")) * buckets / span)
    numbered = positions(with_stats, [], bucket, [F.col(order), F.col(tie_break)], out="__pos")
    half = F.floor(F.col("__n") / 2)
    return numbered.filter((F.col("__pos") == half) | (F.col("__pos") == half + 1)).drop("__pos", "__lo", "__hi", "__n")


def nearest_k(df: DataFrame, vector: str, query: Sequence[float], k: int, id_col: str) -> DataFrame:
    """The ``k`` rows whose vectors are nearest ``query`` by squared Euclidean distance (ties by id).

    The distance is a JVM-side array expression; the cut is a top-k sort, so
    each task keeps only its k best before one small merge. Rows whose vector
    length differs from the query's are left out.
    """
    q = F.array(*[F.lit(float(x)) for x in query])
    diffs = F.zip_with(F.col(vector), q, lambda a, b: (a.cast("double") - b) * (a.cast("double") - b))
    dist = F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x)
    fits = F.size(F.col(vector)) == len(query)
    return (
        df.filter(fits)
        .withColumn("distance", dist)
        .orderBy(F.col("distance"), F.col(id_col))
        .limit(k)
    )
