"""Grouped summaries: percentiles, rollup shares, period growth, spikes, extremes and standings.

All are grouped aggregates or partitioned windows over aggregates; the
grouped step runs map-side partial aggregation before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.operators.relational import top_k_with_ties, top_n_per_group
from larkspur.operators.scalars import attach_totals


def percentiles(df: DataFrame, keys: Sequence[str], value: str, ps: Sequence[float]) -> DataFrame:
    """Exact, linearly interpolated percentiles of ``value`` per group, one column per ``p`` (``p25``...)."""
    return df.groupBy(*keys).agg(
        *[F.percentile(F.col(value).cast("double"), p).alias(f"p{round(p * 100):d}") for p in ps]
    )


def rollup_share(df: DataFrame, levels: Sequence[str], value: str) -> DataFrame:
    """Subtotals at every prefix of ``levels`` with each one's percent of its parent; the grand total is 100.

    The parent of a subtotal is the subtotal one level up; it is looked up by
    joining the rolled-up rows to themselves on the parent's key columns, and
    the one-row grand total is attached by broadcast.
    """
    levels = list(levels)
    n = len(levels)
    rolled = df.rollup(*levels).agg(F.sum(value).alias("total"), F.grouping_id().alias("__gid"))
    depth = F.lit(n)
    for i in range(n):
        depth = depth - F.when(F.col("__gid").bitwiseAND(1 << (n - 1 - i)) > 0, 1).otherwise(0)
    rolled = rolled.withColumn("level", depth.cast("int"))
    grand = rolled.filter(F.col("level") == 0).select(F.col("total").alias("__grand"))
    parts = []
    for d in range(1, n + 1):
        rows = rolled.filter(F.col("level") == d)
        if d == 1:
            parts.append(attach_totals(rows, grand).withColumn("__parent", F.col("__grand")).drop("__grand"))
            continue
        up = levels[: d - 1]
        parent = rolled.filter(F.col("level") == d - 1).select(
            *[F.col(c).alias(f"__up_{c}") for c in up], F.col("total").alias("__parent")
        )
        # Null-safe: a NULL key value is its own group, distinct from the rollup's "all".
        cond = [rows[c].eqNullSafe(parent[f"__up_{c}"]) for c in up]
        parts.append(rows.join(parent, cond, "left").drop(*[f"__up_{c}" for c in up]))
    top = rolled.filter(F.col("level") == 0).withColumn("__parent", F.col("total"))
    out = top
    for p in parts:
        out = out.unionByName(p)
    return out.select(
        *levels, "level", "total", F.round(F.try_divide(F.col("total") * 100.0, F.col("__parent")), 2).alias("pct_of_parent")
    )


def period_over_period(df: DataFrame, keys: Sequence[str], ts: str, value: str, grain: str = "month") -> DataFrame:
    """Per key and period: total, previous period's total (NULL when that period is absent), change and growth %.

    The previous period is matched by date arithmetic, not by row position,
    so a missing period never pairs two non-adjacent ones.
    """
    period = F.to_date(F.date_trunc(grain, F.col(ts))).alias("period")
    totals = df.groupBy(*keys, period).agg(F.sum(value).alias("total"))
    step = {"month": F.add_months("period", 1), "week": F.date_add("period", 7), "day": F.date_add("period", 1),
            "year": F.add_months("period", 12), "quarter": F.add_months("period", 3)}[grain]
    prev = totals.select(*keys, step.alias("period"), F.col("total").alias("prev_total"))
    joined = totals.join(prev, [*keys, "period"], "left")
    change = F.col("total") - F.col("prev_total")
    growth = F.when(F.col("prev_total") != 0, F.round(change * 100.0 / F.col("prev_total"), 2))
    return joined.select(*keys, "period", "total", "prev_total", change.alias("change"), growth.alias("growth_pct"))


def spike_days(df: DataFrame, keys: Sequence[str], date: str, value: str, n: int = 7, factor: float = 3.0) -> DataFrame:
    """Days whose total exceeds ``factor`` times the mean of the key's last ``n`` observed days, that day included."""
    daily = df.groupBy(*keys, date).agg(F.sum(value).alias("total"))
    w = Window.partitionBy(*keys).orderBy(date).rowsBetween(-(n - 1), 0)
    return daily.withColumn("trailing_mean", F.avg("total").over(w)).filter(
        F.col("total") > F.col("trailing_mean") * factor
    )


def extremes_with_label(df: DataFrame, key: str, value: str, label: Column | str) -> DataFrame:
    """Each key's highest and lowest ``value`` with the label (such as the month) of each; ties take the earliest label."""
    lab = F.col(label) if isinstance(label, str) else label
    return df.groupBy(key).agg(
        F.max(value).alias("highest"),
        F.max_by(lab, F.struct(F.col(value), -F.unix_date(F.to_date(lab)))).alias("highest_label"),
        F.min(value).alias("lowest"),
        F.min_by(lab, F.struct(F.col(value), F.unix_date(F.to_date(lab)))).alias("lowest_label"),
    )


def latest_vs_history(df: DataFrame, key: str, order: Sequence[str], value: str) -> DataFrame:
    """Latest value, mean of the earlier ones and the difference; a lone row compares with itself (difference 0)."""
    w = Window.partitionBy(key).orderBy(*[F.col(o).desc() for o in order])
    ranked = df.withColumn("__r", F.row_number().over(w))
    agg = ranked.groupBy(key).agg(
        F.max(F.when(F.col("__r") == 1, F.col(value))).alias("latest"),
        F.avg(F.when(F.col("__r") > 1, F.col(value))).alias("__hist"),
    )
    hist = F.coalesce(F.col("__hist"), F.col("latest"))
    return agg.select(key, "latest", hist.alias("history_mean"), (F.col("latest") - hist).alias("difference"))


def h_index(df: DataFrame, key: str, value: str) -> DataFrame:
    """Largest h such that h of the key's rows have a value of at least h."""
    w = Window.partitionBy(key).orderBy(F.col(value).desc())
    ranked = df.filter(F.col(value).isNotNull()).withColumn("__r", F.row_number().over(w))
    return ranked.groupBy(key).agg(F.count_if(F.col(value) >= F.col("__r")).alias("h_index"))


def ordered_concat(df: DataFrame, keys: Sequence[str], value: str, distinct: bool = False, sep: str = ",") -> DataFrame:
    """Values joined into one string in ascending order, with their count."""
    vals = F.collect_set(value) if distinct else F.collect_list(value)
    return df.groupBy(*keys).agg(
        F.array_join(F.array_sort(vals), sep).alias("joined"),
        (F.countDistinct(value) if distinct else F.count(value)).alias("n"),
    )


def unpivot_rank(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sum indicator columns, turn the sums into rows and rank them (largest first, ties share a rank)."""
    sums = df.agg(*[F.sum(F.col(c).cast("long")).alias(c) for c in columns])
    long = sums.unpivot([], list(columns), "name", "total")
    # One row per listed column: the window spans a handful of rows.
    return long.withColumn("rank", F.rank().over(Window.orderBy(F.col("total").desc())))


def share_of_population(df: DataFrame, key: str, entity: str, population: DataFrame) -> DataFrame:
    """Distinct entities per group as a percent of all entities in ``population``."""
    total = population.agg(F.countDistinct(entity).alias("__all"))
    per = df.groupBy(key).agg(F.countDistinct(entity).alias("entities"))
    return attach_totals(per, total).select(
        key, "entities", F.round(F.col("entities") * 100.0 / F.col("__all"), 2).alias("pct")
    )


def group_benchmark(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Each row beside its group's mean and its difference from it.

    The means are a grouped aggregate (reduced map-side, so a hot group never
    gathers in one task) joined back null-safely on the group columns; the
    join side has one row per group, which the planner can broadcast.
    """
    means = df.groupBy(*keys).agg(F.avg(value).alias("group_mean"))
    renamed = means.select(*[F.col(k).alias(f"__g_{k}") for k in keys], "group_mean")
    cond = [df[k].eqNullSafe(renamed[f"__g_{k}"]) for k in keys]
    joined = df.join(renamed, cond, "left").drop(*[f"__g_{k}" for k in keys])
    return joined.withColumn("vs_group", F.col(value) - F.col("group_mean"))


def first_period_rows(df: DataFrame, key: str, period: Column | str) -> DataFrame:
    """Every row in each key's earliest period."""
    p = F.col(period) if isinstance(period, str) else period
    marked = df.withColumn("__p", p)
    # A grouped minimum joined back: a hot key is reduced map-side instead of sorted in one task.
    firsts = marked.groupBy(F.col(key).alias("__k")).agg(F.min("__p").alias("__first"))
    joined = marked.join(firsts, marked[key].eqNullSafe(firsts["__k"]))
    return joined.filter(F.col("__p") == F.col("__first")).drop("__p", "__first", "__k")


def period_running_percentile(df: DataFrame, keys: Sequence[str], ts: str, value: str) -> DataFrame:
    """Running total that restarts each month, and each value's percent rank within its month."""
    month = F.to_date(F.date_trunc("month", F.col(ts)))
    marked = df.withColumn("month", month)
    part = Window.partitionBy(*keys, "month")
    return marked.withColumns(
        {
            "month_running": F.sum(value).over(part.orderBy(ts).rangeBetween(Window.unboundedPreceding, 0)),
            "month_pct_rank": F.percent_rank().over(part.orderBy(value)),
        }
    )


def standings(matches: DataFrame, a: str, b: str, winner: str) -> DataFrame:
    """Played, won and lost per team; a NULL winner (a draw) counts only as played."""
    sides = matches.select(F.explode(F.array(F.col(a), F.col(b))).alias("team"), F.col(winner).alias("__w"))
    return sides.groupBy("team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("__w") == F.col("team")).alias("won"),
        F.count_if(F.col("__w").isNotNull() & (F.col("__w") != F.col("team"))).alias("lost"),
    )


def top_frequent(df: DataFrame, keys: Sequence[str], value: str, k: int) -> DataFrame:
    """The k most frequent values per group with their share of the group; k = 1 gives the mode (ties kept)."""
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    part = Window.partitionBy(*keys)
    ranked = counts.withColumns(
        {"share": F.col("n") / F.sum("n").over(part), "rank": F.rank().over(part.orderBy(F.col("n").desc()))}
    )
    return ranked.filter(F.col("rank") <= k)


def top_growth(df: DataFrame, key: str, date: str, value: str, n: int = 7, k: int = 3) -> DataFrame:
    """On the latest date, the ``k`` keys with the highest positive growth of an ``n``-row mean over the ``n`` rows before.

    Both means are fixed-size row frames on one partitioned window; the
    latest date is a one-row aggregate attached by broadcast, and the final
    cut is a top-k sort of at most one row per key.
    """
    w = Window.partitionBy(key).orderBy(date)
    now = F.avg(value).over(w.rowsBetween(-(n - 1), 0))
    before = F.avg(value).over(w.rowsBetween(-(2 * n - 1), -n))
    full = F.count(F.lit(1)).over(w.rowsBetween(-(2 * n - 1), 0)) == 2 * n
    rated = df.select(key, date, F.when(full, F.try_divide(now - before, before)).alias("growth"))
    latest = df.agg(F.max(date).alias("__latest"))
    on_latest = attach_totals(rated, latest).filter(F.col(date) == F.col("__latest")).drop("__latest")
    return on_latest.filter(F.col("growth") > 0).orderBy(F.col("growth").desc(), F.col(key)).limit(k)


def retention_ratio(df: DataFrame, account: str, user: str, ts: str, a, b) -> DataFrame:
    """Per account: retention of month ``b`` over retention of month ``a`` (0 when month ``a``'s is 0).

    A month's retention is the share of its users seen again in any later
    month; each user's last active month decides whether a month's user
    returned, so no pairs of months are formed.
    """
    month = F.to_date(F.date_trunc("month", F.col(ts)))
    active = df.select(account, user, month.alias("month")).distinct()
    last = active.groupBy(account, user).agg(F.max("month").alias("__last"))
    marked = active.join(last, [account, user]).withColumn("__back", F.col("__last") > F.col("month"))
    per = marked.groupBy(account).agg(
        *[
            F.try_divide(
                F.count_if((F.col("month") == F.lit(m).cast("date")) & F.col("__back")).cast("double"),
                F.count_if(F.col("month") == F.lit(m).cast("date")).cast("double"),
            ).alias(name)
            for name, m in (("__ra", a), ("__rb", b))
        ]
    )
    ratio = F.when(F.coalesce(F.col("__ra"), F.lit(0.0)) == 0, F.lit(0.0)).otherwise(F.col("__rb") / F.col("__ra"))
    return per.select(account, F.coalesce(ratio, F.lit(0.0)).alias("retention_ratio"))


def leader_detail(items: DataFrame, flags: DataFrame, key: str, flag_id: str, reviewed: Column, k: int = 1) -> DataFrame:
    """For the entities with the most flags (ties kept), the number of flags and how many were reviewed.

    Flags with a NULL id are ignored. Counting is one grouped pass; the
    leaders are the rows at or above the k-th largest count.
    """
    counted = (
        items.select(key).distinct()
        .join(flags.filter(F.col(flag_id).isNotNull()), key)
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("flags"), F.count_if(reviewed).alias("reviewed"))
    )
    return top_k_with_ties(counted, "flags", k)


def dominant_segment(df: DataFrame, segment: str, user: str, cond: Column, share: float = 0.5) -> DataFrame:
    """The segment(s) with the most users for whom at least ``share`` of their events meet ``cond``."""
    per_user = df.groupBy(user).agg((F.count_if(cond) / F.count(F.lit(1))).alias("__share"))
    qualified = per_user.filter(F.col("__share") >= share).select(user)
    users = df.join(qualified, user, "left_semi").groupBy(segment).agg(F.countDistinct(user).alias("users"))
    return top_k_with_ties(users, "users", 1)


def prorated_overrun(
    projects: DataFrame, assignments: DataFrame, staff: DataFrame,
    project_id: str = "project_id", emp_id: str = "emp_id", salary: str = "salary",
    budget: str = "budget", start: str = "start_date", end: str = "end_date",
) -> DataFrame:
    """Projects whose staff cost, each salary prorated over the project's days, exceeds the budget.

    Cost is ``ceil(sum(salary * days / 365))`` in exact decimals; the two
    joins are equi-joins, and the sum is a grouped aggregate per project.
    """
    days = F.datediff(F.col(end), F.col(start)).cast("decimal(18,6)")
    share = F.col(salary).cast("decimal(18,2)") * days / F.lit(365).cast("decimal(18,6)")
    joined = projects.join(assignments, project_id).join(staff, emp_id)
    cost = joined.groupBy(project_id, budget).agg(F.ceil(F.sum(share)).alias("prorated_cost"))
    return cost.filter(F.col(budget) < F.col("prorated_cost"))


def main_category_ranking(df: DataFrame, entity: str, category: str, score: str, k: int = 3) -> DataFrame:
    """Each entity's most frequent category (ties: higher mean score, then name) for entities in the top ``k`` dense ranks of mean score.

    Per (entity, category) counts and means come from one grouped pass; the
    main category is a rank over each entity's few categories; the leaders are
    cut with a top-k of distinct mean scores, never a table-wide window.
    """
    per = df.filter(F.col(category).isNotNull()).groupBy(entity, category).agg(
        F.count(F.lit(1)).alias("__n"), F.avg(score).alias("__m")
    )
    main = top_n_per_group(
        per, [entity], [F.col("__n").desc(), F.col("__m").desc_nulls_last(), F.col(category)], 1, "row_number", out="__r"
    ).select(entity, F.col(category).alias("main_category"))
    means = df.groupBy(entity).agg(F.avg(score).alias("mean_score")).filter(F.col("mean_score").isNotNull())
    cut = means.select("mean_score").distinct().orderBy(F.col("mean_score").desc()).limit(k).agg(
        F.min("mean_score").alias("__cut")
    )
    leaders = attach_totals(means, cut).filter(F.col("mean_score") >= F.col("__cut")).drop("__cut")
    return leaders.join(main, entity)
