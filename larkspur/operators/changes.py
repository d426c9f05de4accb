"""Change-data operators over plain tables: upserts, type-2 history, CDC apply and diffs.

Each operator is a pure function from DataFrames to a DataFrame, so a job can
store its result wherever it keeps tables. Keys are joined or grouped, never
collected, and "newest" always means the largest sequence number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_safe_differs(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when any pair differs, NULL equal to NULL (NULL versus '' differs)."""
    cond = F.lit(False)
    for a, b in zip(left, right):
        cond = cond | ~a.eqNullSafe(b)
    return cond


def latest_per_key(df: DataFrame, keys: Sequence[str], seq: str) -> DataFrame:
    """The row with the largest ``seq`` per key, as one aggregate with map-side combining."""
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*others), F.col(seq)).alias("__r"))
        .select(*keys, *[F.col("__r")[c].alias(c) for c in others])
    )


def upsert_latest(target: DataFrame, updates: DataFrame, keys: Sequence[str], seq: str, columns: Sequence[str]) -> DataFrame:
    """Type-1 upsert: keys with updates take the newest update's ``columns``; others keep the target row.

    ``updates`` may hold several rows per key; keys only in ``updates`` are inserted.
    """
    keys = list(keys)
    newest = latest_per_key(updates.select(*keys, seq, *columns), keys, seq)
    kept = target.join(newest.select(*keys), keys, "left_anti")
    return kept.unionByName(newest, allowMissingColumns=True)


def apply_cdc(
    target: DataFrame | None,
    changes: DataFrame,
    keys: Sequence[str],
    seq: str,
    is_delete: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Fold out-of-order inserts, updates and deletes into a table that keeps tombstones.

    The result has one row per key: the change with the largest ``seq``, with
    ``_deleted`` set for deletes. Keeping tombstones means a late change with a
    smaller ``seq`` can never revive a deleted key. ``target`` is an earlier
    result of this function (or None).
    """
    keys = list(keys)
    incoming = changes.select(*keys, F.col(seq).alias("last_seq"), *columns, is_delete.alias("_deleted"))
    both = incoming if target is None else target.select(*incoming.columns).unionByName(incoming)
    return latest_per_key(both, keys, "last_seq")


def visible(cdc_table: DataFrame) -> DataFrame:
    """The live rows of an ``apply_cdc`` table (tombstones hidden)."""
    return cdc_table.filter(~F.col("_deleted")).drop("_deleted")


def scd2_merge(
    history: DataFrame | None,
    changes: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    seq: str,
    ts: str,
) -> DataFrame:
    """Merge changes into a type-2 history (``version``, ``valid_from``, ``valid_to``, ``is_active``, ``last_seq``).

    Per key, changes are taken in ``seq`` order after the active version's
    ``last_seq`` (older ones are ignored, so replaying a batch changes
    nothing). A change whose tracked values differ NULL-safely from the active
    ones closes it at the change's time and opens the next version; an
    identical change only advances ``last_seq``.
    """
    keys = list(keys)
    tracked = list(tracked)
    cols = [*keys, "version", *tracked, "valid_from", "valid_to", "is_active", "last_seq"]
    incoming = changes.select(*keys, *tracked, F.col(seq).alias("__seq"), F.col(ts).alias("__ts"))
    if history is None:
        closed = None
        active = None
    else:
        closed = history.filter(~F.col("is_active")).select(*cols)
        active = history.filter(F.col("is_active")).select(*cols)
    if active is not None:
        newer = incoming.join(active.select(*keys, F.col("last_seq").alias("__floor")), keys, "left").filter(
            F.col("__floor").isNull() | (F.col("__seq") > F.col("__floor"))
        ).drop("__floor")
        seed = active.select(
            *keys, *tracked, F.col("last_seq").alias("__seq"), F.col("valid_from").alias("__ts"),
            F.col("version").alias("__base"), F.lit(True).alias("__seed"),
        )
        rows = seed.unionByName(
            newer.withColumn("__base", F.lit(None).cast("int")).withColumn("__seed", F.lit(False))
        )
    else:
        rows = incoming.withColumn("__base", F.lit(None).cast("int")).withColumn("__seed", F.lit(False))
    w = Window.partitionBy(*keys).orderBy("__seq")
    prev = [F.lag(c).over(w) for c in tracked]
    first = F.lag("__seq").over(w).isNull()
    rows = rows.withColumn(
        "__opens", F.when(F.col("__seed"), F.lit(0)).when(first | null_safe_differs([F.col(c) for c in tracked], prev), 1).otherwise(0)
    )
    base = F.coalesce(F.max("__base").over(Window.partitionBy(*keys)), F.lit(0))
    rows = rows.withColumn(
        "version", (base + F.sum("__opens").over(w.rowsBetween(Window.unboundedPreceding, 0))).cast("int")
    )
    versions = rows.groupBy(*keys, "version").agg(
        F.min_by(F.struct(*tracked, F.col("__ts")), F.col("__seq")).alias("__open"),
        F.max("__seq").alias("last_seq"),
    )
    vw = Window.partitionBy(*keys).orderBy("version")
    out = versions.select(
        *keys,
        "version",
        *[F.col("__open")[c].alias(c) for c in tracked],
        F.col("__open.__ts").alias("valid_from"),
        F.lead(F.col("__open.__ts")).over(vw).alias("valid_to"),
        "last_seq",
    ).withColumn("is_active", F.col("valid_to").isNull())
    out = out.select(*cols)
    return out if closed is None else closed.unionByName(out)


def snapshot_diff(old: DataFrame, new: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """ADDED, REMOVED and MODIFIED keys between two snapshots, with old and new values as structs."""
    keys = list(keys)
    columns = list(columns)
    o = old.select(*keys, F.struct(*columns).alias("old_values"), F.lit(True).alias("__in_old"))
    n = new.select(*keys, F.struct(*columns).alias("new_values"), F.lit(True).alias("__in_new"))
    j = o.join(n, keys, "full")
    change = (
        F.when(F.col("__in_old").isNull(), "ADDED")
        .when(F.col("__in_new").isNull(), "REMOVED")
        .when(null_safe_differs([F.col("old_values")[c] for c in columns], [F.col("new_values")[c] for c in columns]), "MODIFIED")
    )
    return j.withColumn("change", change).filter(F.col("change").isNotNull()).select(*keys, "change", "old_values", "new_values")


def merge_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update: dict[str, Column] | None = None,
    insert: bool = True,
    delete_when: Column | None = None,
) -> DataFrame:
    """MERGE as a full outer join: matched rows updated or deleted, unmatched source rows inserted.

    ``update`` maps target columns to expressions over ``t.<col>`` and
    ``s.<col>``; ``delete_when`` is evaluated on matched rows over the same
    names and a NULL result keeps the row. Duplicate source keys are an error,
    as in SQL MERGE; the check is a grouped count, not a collect.
    """
    dupes = source.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).count()
    if dupes:
        raise ValueError("merge source holds a key more than once")
    cols = target.columns
    t = target.select(*[F.col(c).alias(f"t.{c}") for c in cols], F.lit(True).alias("__t"))
    s = source.select(*[F.col(c).alias(f"s.{c}") for c in source.columns], F.lit(True).alias("__s"))
    cond = None
    for k in keys:
        eq = F.col(f"`t.{k}`") == F.col(f"`s.{k}`")
        cond = eq if cond is None else cond & eq
    joined = t.join(s, cond, "full")
    matched = F.col("__t").isNotNull() & F.col("__s").isNotNull()
    source_only = F.col("__t").isNull()
    update = update or {}

    def expr(c: str) -> Column:
        base = F.col(f"`t.{c}`")
        if c in update:
            base = F.when(matched, update[c]).otherwise(base)
        if c in source.columns:
            base = F.when(source_only, F.col(f"`s.{c}`")).otherwise(base)
        else:
            base = F.when(source_only, F.lit(None)).otherwise(base)
        return base.alias(c)

    keep = F.col("__t").isNotNull() | F.lit(insert)
    if delete_when is not None:
        keep = keep & ~(matched & F.coalesce(delete_when, F.lit(False)))
    return joined.filter(keep).select(*[expr(c) for c in cols])


def update_delete(df: DataFrame, set_: dict[str, Column], where: Column, delete_where: Column | None = None) -> DataFrame:
    """Predicate UPDATE then DELETE as a projection and a filter; a NULL predicate leaves the row alone."""
    hit = F.coalesce(where, F.lit(False))
    out = df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in set_.items()})
    if delete_where is not None:
        out = out.filter(~F.coalesce(delete_where, F.lit(False)))
    return out
