"""Member dimension maintenance from the ``member_changes`` feed.

Operations are compared trimmed and upper-cased; rows with the same ``seq``
are copies and count once. ``version`` is the feed's table version (day of
change) and ``seq`` its commit order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators.changes import (
    apply_cdc,
    latest_per_key,
    null_safe_differs,
    scd2_merge,
    snapshot_diff,
    upsert_latest,
    visible,
)
from larkspur.session import fresh_dir
from larkspur.sources.keyed import read_as_of, read_current, upsert_batch
from larkspur.sources.tables import read_table
from larkspur.sources.versions import read_version, write_version

ATTRS = ["full_name", "email", "city", "plan"]
ATTRS_SQL = "full_name, email, city, plan"
COMPACT_EVERY = 10


def changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per seq with the operation normalised."""
    raw = read_table(spark, base_dir, "member_changes").withColumn("operation", F.upper(F.trim("operation")))
    return raw.dropDuplicates(["seq"])


def upserts(spark: SparkSession, base_dir: str) -> DataFrame:
    return changes(spark, base_dir).filter(F.col("operation").isin("INSERT", "UPDATE"))


CHANGES_SQL = "(SELECT DISTINCT member_id, upper(trim(operation)) AS operation, full_name, email, city, plan, changed_at, seq, version FROM member_changes)"
UPSERTS_SQL = f"(SELECT * FROM {CHANGES_SQL} c WHERE operation IN ('INSERT', 'UPDATE'))"


def state_at(ch: DataFrame, version: int) -> DataFrame:
    """The live table after every change up to ``version``."""
    upto = ch.filter(F.col("version") <= version)
    return visible(apply_cdc(None, upto, ["member_id"], "seq", F.col("operation") == "DELETE", ATTRS)).drop("last_seq")


def state_sql(version: int) -> str:
    return f"""(SELECT member_id, {ATTRS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY seq DESC) AS rn FROM {CHANGES_SQL} c WHERE version <= {version}
) WHERE rn = 1 AND operation <> 'DELETE')"""


# --------------------------------------------------------------------------- type 1

def member_scd1_upsert(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Type-1 dimension: each member overwritten by its newest insert or update, stored as a new table version."""
    members = read_table(spark, base_dir, "members").select("member_id", *ATTRS).withColumn(
        "updated_at", F.lit(None).cast("timestamp")
    )
    ups = upserts(spark, base_dir).select("member_id", "seq", *ATTRS, F.col("changed_at").alias("updated_at"))
    merged = upsert_latest(members, ups, ["member_id"], "seq", [*ATTRS, "updated_at"])
    root = table_dir or fresh_dir(spark, "member_scd1_upsert")
    write_version(merged.select("member_id", *ATTRS, "updated_at"), root)
    return read_version(spark, root)


MEMBER_SCD1_UPSERT_SQL = f"""
WITH n AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY seq DESC) AS rn FROM {UPSERTS_SQL} u)
  WHERE rn = 1
)
SELECT member_id, {ATTRS_SQL}, changed_at AS updated_at FROM n
UNION ALL
SELECT member_id, {ATTRS_SQL}, CAST(NULL AS TIMESTAMPTZ) FROM members m WHERE member_id NOT IN (SELECT member_id FROM n)
"""


# --------------------------------------------------------------------------- type 2

def version_batches(ch: DataFrame, per_batch: int) -> list[tuple[int, int]]:
    """Consecutive version ranges, ``per_batch`` versions each, covering the feed."""
    bounds = ch.agg(F.min("version").alias("lo"), F.max("version").alias("hi")).first()
    if bounds["lo"] is None:
        return []
    return [(v, min(v + per_batch - 1, bounds["hi"])) for v in range(bounds["lo"], bounds["hi"] + 1, per_batch)]


def apply_scd2_batch(history_root: str, batch: DataFrame, batch_number: int) -> None:
    """Merge one micro-batch of changes into the stored history.

    Closed versions never change again, so each batch appends the versions it
    closes under ``closed/batch_id=<n>``; active versions (one per member) live
    in a keyed store where the batch writes only the members it touched, and
    every 10th batch compacts. A batch reads the active versions as they stood
    before it, so running it again rewrites the same output.
    """
    spark = batch.sparkSession
    root = history_root.rstrip("/")
    # Used twice (the members it touches, and the merge): computed once.
    batch = batch.persist()
    prior = read_as_of(spark, f"{root}/active", ["member_id"], batch_number - 1)
    touched = None if prior is None else prior.join(batch.select("member_id").distinct(), "member_id", "left_semi")
    merged = scd2_merge(touched, batch, ["member_id"], ATTRS, "seq", "changed_at").persist()
    merged.filter(~F.col("is_active")).write.mode("overwrite").parquet(f"{root}/closed/batch_id={batch_number}")
    upsert_batch(merged.filter(F.col("is_active")), f"{root}/active", ["member_id"], batch_number, COMPACT_EVERY)
    merged.unpersist()
    batch.unpersist()


def read_history(spark: SparkSession, history_root: str) -> DataFrame:
    """Every stored version: the closed ones and the current active one per member."""
    root = history_root.rstrip("/")
    active = read_current(spark, f"{root}/active", ["member_id"])
    closed_dir = f"{root}/closed"
    jpath = spark._jvm.org.apache.hadoop.fs.Path(closed_dir)
    if not jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath):
        return active
    closed = spark.read.parquet(closed_dir).drop("batch_id").select(*active.columns)
    return closed.unionByName(active)


def member_scd2_history(spark: SparkSession, base_dir: str, per_batch: int = 10, table_dir: str | None = None) -> DataFrame:
    """Type-2 history built by applying the feed in micro-batches of versions."""
    ch = upserts(spark, base_dir).select("member_id", *ATTRS, "seq", "changed_at", "version")
    root = table_dir or fresh_dir(spark, "member_scd2_history")
    for n, (lo, hi) in enumerate(version_batches(ch, per_batch), start=1):
        apply_scd2_batch(root, ch.filter((F.col("version") >= lo) & (F.col("version") <= hi)), n)
    return read_history(spark, root).select(
        "member_id", "version", *ATTRS, "valid_from", "valid_to", "is_active"
    )


MEMBER_SCD2_HISTORY_SQL = f"""
WITH u AS (
  SELECT *, lag(full_name) OVER w AS p1, lag(email) OVER w AS p2, lag(city) OVER w AS p3, lag(plan) OVER w AS p4,
         lag(seq) OVER w AS ps
  FROM {UPSERTS_SQL} x WINDOW w AS (PARTITION BY member_id ORDER BY seq)
), o AS (
  SELECT * FROM u WHERE ps IS NULL OR full_name IS DISTINCT FROM p1 OR email IS DISTINCT FROM p2
                     OR city IS DISTINCT FROM p3 OR plan IS DISTINCT FROM p4
)
SELECT member_id, CAST(row_number() OVER w AS INTEGER) AS version, {ATTRS_SQL}, changed_at AS valid_from,
       lead(changed_at) OVER w AS valid_to, lead(changed_at) OVER w IS NULL AS is_active
FROM o WINDOW w AS (PARTITION BY member_id ORDER BY seq)
"""


# --------------------------------------------------------------------------- CDC apply and time travel

def member_apply_cdc(spark: SparkSession, base_dir: str, per_batch: int = 10, table_dir: str | None = None) -> DataFrame:
    """Current members after applying the feed incrementally; tombstones are stored, hidden on read.

    Each batch reads the stored rows of only the members it changes and
    writes their new rows to a keyed store (deltas merged on read, compacted
    every 10th batch), so a batch costs its own size, not the table's.
    """
    ch = changes(spark, base_dir)
    root = table_dir or fresh_dir(spark, "member_apply_cdc")
    for n, (lo, hi) in enumerate(version_batches(ch, per_batch), start=1):
        batch = ch.filter((F.col("version") >= lo) & (F.col("version") <= hi)).persist()
        prior = read_as_of(spark, root, ["member_id"], n - 1)
        touched = None if prior is None else prior.join(batch.select("member_id").distinct(), "member_id", "left_semi")
        folded = apply_cdc(touched, batch, ["member_id"], "seq", F.col("operation") == "DELETE", ATTRS)
        upsert_batch(folded, root, ["member_id"], n, COMPACT_EVERY)
        batch.unpersist()
    return visible(read_current(spark, root, ["member_id"])).select("member_id", *ATTRS, "last_seq")


MEMBER_APPLY_CDC_SQL = f"""
SELECT member_id, {ATTRS_SQL}, seq AS last_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY seq DESC) AS rn FROM {CHANGES_SQL} c
) WHERE rn = 1 AND operation <> 'DELETE'
"""


def member_state_at_version(spark: SparkSession, base_dir: str, version: int = 45) -> DataFrame:
    """The member table as it stood at ``version`` of the feed."""
    return state_at(changes(spark, base_dir), version).select("member_id", *ATTRS)


MEMBER_STATE_AT_VERSION_SQL = f"SELECT * FROM {state_sql(45)} s"


def member_change_feed(spark: SparkSession, base_dir: str, start: int = 10, end: int = 12) -> DataFrame:
    """Row-level changes between consecutive versions ``start..end``: inserts, deletes, update images.

    Only members changed at version v can differ between State(v-1) and
    State(v), so each (member, v) pair is resolved from that member's changes
    up to v; no full snapshot is built per version.
    """
    ch = changes(spark, base_dir)
    touched = ch.filter((F.col("version") >= start) & (F.col("version") <= end)).select(
        "member_id", F.col("version").alias("v")
    ).distinct()
    hist = ch.select("member_id", "version", "seq", "operation", *ATTRS)
    pairs = touched.join(hist, "member_id").filter(F.col("version") <= F.col("v"))
    row = F.struct(F.col("operation"), *[F.col(c) for c in ATTRS])
    resolved = pairs.groupBy("member_id", "v").agg(
        F.max_by(F.when(F.col("version") < F.col("v"), row), F.when(F.col("version") < F.col("v"), F.col("seq"))).alias("b"),
        F.max_by(row, F.col("seq")).alias("a"),
    )
    before_live = F.col("b").isNotNull() & (F.col("b.operation") != "DELETE")
    after_live = F.col("a.operation") != "DELETE"
    differs = null_safe_differs([F.col("b")[c] for c in ATTRS], [F.col("a")[c] for c in ATTRS])
    images = F.when(~before_live & after_live, F.array(F.struct(F.lit("insert").alias("t"), F.col("a").alias("r")))).when(
        before_live & ~after_live, F.array(F.struct(F.lit("delete").alias("t"), F.col("b").alias("r")))
    ).when(
        before_live & after_live & differs,
        F.array(
            F.struct(F.lit("update_preimage").alias("t"), F.col("b").alias("r")),
            F.struct(F.lit("update_postimage").alias("t"), F.col("a").alias("r")),
        ),
    )
    out = resolved.select("member_id", "v", F.explode(images).alias("img"))
    return out.select(
        "member_id",
        F.col("img.t").alias("change_type"),
        F.col("v").cast("long").alias("commit_version"),
        *[F.col("img.r")[c].alias(c) for c in ATTRS],
    )


def _feed_sql(start: int, end: int) -> str:
    parts = []
    for v in range(start, end + 1):
        parts.append(f"""
SELECT coalesce(n.member_id, o.member_id) AS member_id, t.change_type, CAST({v} AS BIGINT) AS commit_version,
       CASE WHEN t.change_type IN ('delete', 'update_preimage') THEN o.full_name ELSE n.full_name END AS full_name,
       CASE WHEN t.change_type IN ('delete', 'update_preimage') THEN o.email ELSE n.email END AS email,
       CASE WHEN t.change_type IN ('delete', 'update_preimage') THEN o.city ELSE n.city END AS city,
       CASE WHEN t.change_type IN ('delete', 'update_preimage') THEN o.plan ELSE n.plan END AS plan
FROM {state_sql(v - 1)} o FULL JOIN {state_sql(v)} n ON o.member_id = n.member_id
JOIN (VALUES ('insert'), ('delete'), ('update_preimage'), ('update_postimage')) t(change_type)
  ON (t.change_type = 'insert' AND o.member_id IS NULL)
  OR (t.change_type = 'delete' AND n.member_id IS NULL)
  OR (t.change_type IN ('update_preimage', 'update_postimage') AND o.member_id IS NOT NULL AND n.member_id IS NOT NULL
      AND (o.full_name IS DISTINCT FROM n.full_name OR o.email IS DISTINCT FROM n.email
           OR o.city IS DISTINCT FROM n.city OR o.plan IS DISTINCT FROM n.plan))""")
    return "\nUNION ALL\n".join(parts)


MEMBER_CHANGE_FEED_SQL = _feed_sql(10, 12)


def member_snapshot_diff(spark: SparkSession, base_dir: str, old_version: int = 30, new_version: int = 60) -> DataFrame:
    """ADDED, REMOVED and MODIFIED members between two versions of the feed."""
    ch = changes(spark, base_dir)
    diff = snapshot_diff(state_at(ch, old_version), state_at(ch, new_version), ["member_id"], ATTRS)
    return diff.withColumn("old_version", F.lit(old_version).cast("long")).withColumn(
        "new_version", F.lit(new_version).cast("long")
    )


MEMBER_SNAPSHOT_DIFF_SQL = f"""
SELECT coalesce(o.member_id, n.member_id) AS member_id,
       CASE WHEN o.member_id IS NULL THEN 'ADDED' WHEN n.member_id IS NULL THEN 'REMOVED' ELSE 'MODIFIED' END AS change,
       CASE WHEN o.member_id IS NOT NULL THEN {{'full_name': o.full_name, 'email': o.email, 'city': o.city, 'plan': o.plan}} END AS old_values,
       CASE WHEN n.member_id IS NOT NULL THEN {{'full_name': n.full_name, 'email': n.email, 'city': n.city, 'plan': n.plan}} END AS new_values,
       CAST(30 AS BIGINT) AS old_version, CAST(60 AS BIGINT) AS new_version
FROM {state_sql(30)} o FULL JOIN {state_sql(60)} n ON o.member_id = n.member_id
WHERE o.member_id IS NULL OR n.member_id IS NULL
   OR o.full_name IS DISTINCT FROM n.full_name OR o.email IS DISTINCT FROM n.email
   OR o.city IS DISTINCT FROM n.city OR o.plan IS DISTINCT FROM n.plan
"""


def member_change_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commit time and counts of inserts, updates and deletes per feed version."""
    op = F.col("operation")
    return changes(spark, base_dir).groupBy("version").agg(
        F.max("changed_at").alias("commit_time"),
        F.count(F.lit(1)).alias("changes"),
        F.count_if(op == "INSERT").alias("inserts"),
        F.count_if(op == "UPDATE").alias("updates"),
        F.count_if(op == "DELETE").alias("deletes"),
    )


MEMBER_CHANGE_HISTORY_SQL = f"""
SELECT version, max(changed_at) AS commit_time, count(*) AS changes,
       count(*) FILTER (WHERE operation = 'INSERT') AS inserts, count(*) FILTER (WHERE operation = 'UPDATE') AS updates,
       count(*) FILTER (WHERE operation = 'DELETE') AS deletes
FROM {CHANGES_SQL} c GROUP BY version
"""


def member_recover_table(
    spark: SparkSession, base_dir: str, good_version: int = 40, table_dir: str | None = None
) -> DataFrame:
    """Back to the good version, then later inserts replayed; the damaged state is kept beside it.

    Writes the latest (damaged) state and the recovered one as two versions of
    the table plus an audit row of members added, lost and modified by the
    recovery, so the damaged version can be compared before it is dropped.
    """
    ch = changes(spark, base_dir)
    good = state_at(ch, good_version)
    later_inserts = ch.filter((F.col("version") > good_version) & (F.col("operation") == "INSERT"))
    replay = latest_per_key(later_inserts.select("member_id", "seq", *ATTRS), ["member_id"], "seq").drop("seq")
    recovered = good.join(replay.select("member_id"), "member_id", "left_anti").unionByName(replay)
    root = table_dir or fresh_dir(spark, "member_recover_table")
    latest_max = ch.agg(F.max("version")).first()[0]
    write_version(state_at(ch, latest_max), f"{root}/table")
    write_version(recovered, f"{root}/table")
    damaged = read_version(spark, f"{root}/table", 1)
    restored = read_version(spark, f"{root}/table", 2)
    diff = snapshot_diff(damaged, restored, ["member_id"], ATTRS)
    diff.groupBy().agg(
        F.count_if(F.col("change") == "ADDED").alias("added"),
        F.count_if(F.col("change") == "REMOVED").alias("lost"),
        F.count_if(F.col("change") == "MODIFIED").alias("modified"),
    ).write.mode("overwrite").parquet(f"{root}/audit")
    return restored.select("member_id", *ATTRS)


MEMBER_RECOVER_TABLE_SQL = f"""
WITH g AS {state_sql(40)},
r AS (
  SELECT member_id, {ATTRS_SQL} FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY seq DESC) AS rn FROM {CHANGES_SQL} c
    WHERE version > 40 AND operation = 'INSERT'
  ) WHERE rn = 1
)
SELECT * FROM r UNION ALL SELECT * FROM g WHERE member_id NOT IN (SELECT member_id FROM r)
"""


# --------------------------------------------------------------------------- merges into the member table

def newest_upserts(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_per_key(
        upserts(spark, base_dir).select("member_id", "seq", *ATTRS, "changed_at", "version"), ["member_id"], "seq"
    )


def upsert_changed(target: DataFrame, updates: DataFrame, changed_at: str = "changed_at") -> DataFrame:
    """The merged table with ``__written`` marking new or really changed rows.

    Unchanged rows keep their ``updated_at``. ``target`` holds member_id, the
    tracked attributes, signup_date and updated_at.
    """
    t = target.withColumn("__in_t", F.lit(True)).alias("t")
    u = updates.alias("u")
    j = t.join(u, "member_id", "full")
    in_t = F.col("t.__in_t").isNotNull()
    differs = null_safe_differs([F.col(f"t.{c}") for c in ATTRS], [F.col(f"u.{c}") for c in ATTRS])
    take_u = F.col("u.seq").isNotNull() & (~in_t | differs)
    merged = j.select(
        "member_id",
        *[F.when(take_u, F.col(f"u.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in ATTRS],
        F.col("t.signup_date").alias("signup_date"),
        F.when(take_u, F.col(f"u.{changed_at}")).otherwise(F.col("t.updated_at")).alias("updated_at"),
        take_u.alias("__written"),
    )
    return merged


def member_upsert_changed(spark: SparkSession, base_dir: str, table_dir: str | None = None, buckets: int = 16) -> DataFrame:
    """Merge the newest changes into the stored member table, rewriting only buckets with new or changed rows.

    The table is stored partitioned by ``pmod(member_id, buckets)``. A run
    rewrites just the buckets its real changes touch (dynamic partition
    overwrite of a checkpointed result, never of a path still being read), so
    unchanged rows elsewhere are not rewritten and keep their ``updated_at``.
    Every 10th run also compacts the whole table.
    """
    root = table_dir or fresh_dir(spark, "member_upsert_changed")
    table = f"{root}/table"
    cols = ["member_id", *ATTRS, "signup_date", "updated_at"]
    bucket = F.pmod(F.col("member_id"), F.lit(buckets)).cast("int")
    if not versions_exist(spark, table):
        initial = (
            read_table(spark, base_dir, "members")
            .select("member_id", *ATTRS, "signup_date")
            .withColumn("updated_at", F.lit(None).cast("timestamp"))
        )
        initial.withColumn("bucket", bucket).write.mode("overwrite").partitionBy("bucket").parquet(table)
    target = spark.read.parquet(table).select(*cols)
    merged = upsert_changed(target, newest_upserts(spark, base_dir)).withColumn("bucket", bucket)
    touched = merged.filter("__written").select("bucket").distinct()
    # Materialised before writing: the rewrite must not read the files it replaces.
    rewrite = merged.join(touched, "bucket", "left_semi").checkpoint(eager=True)
    rows_written = rewrite.filter("__written").count()
    rewrite.drop("__written").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "bucket"
    ).parquet(table)
    runs = f"{root}/runs"
    spark.createDataFrame([(rows_written,)], "rows_written long").write.mode("append").parquet(runs)
    if spark.read.parquet(runs).count() % COMPACT_EVERY == 0:
        whole = spark.read.parquet(table).checkpoint(eager=True)
        whole.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "bucket"
        ).parquet(table)
    return spark.read.parquet(table).select(*cols)


def versions_exist(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


MEMBER_UPSERT_CHANGED_SQL = f"""
SELECT * EXCLUDE (take_u) FROM (
WITH u AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY seq DESC) AS rn FROM {UPSERTS_SQL} x)
  WHERE rn = 1
)
SELECT coalesce(m.member_id, u.member_id) AS member_id,
  CASE WHEN u.member_id IS NOT NULL AND (m.member_id IS NULL OR m.full_name IS DISTINCT FROM u.full_name
       OR m.email IS DISTINCT FROM u.email OR m.city IS DISTINCT FROM u.city OR m.plan IS DISTINCT FROM u.plan)
       THEN 1 ELSE 0 END AS take_u,
  CASE WHEN take_u = 1 THEN u.full_name ELSE m.full_name END AS full_name,
  CASE WHEN take_u = 1 THEN u.email ELSE m.email END AS email,
  CASE WHEN take_u = 1 THEN u.city ELSE m.city END AS city,
  CASE WHEN take_u = 1 THEN u.plan ELSE m.plan END AS plan,
  m.signup_date,
  CASE WHEN take_u = 1 THEN u.changed_at END AS updated_at
FROM members m FULL JOIN u ON u.member_id = m.member_id
)
"""


def merge_evolving(target: DataFrame, source: DataFrame, keys: list[str], defaults: dict[str, Callable[[], F.Column]]) -> tuple[DataFrame, list[str]]:
    """Merge rows that carry extra columns: matched keys take the source's values, new columns get defaults.

    Columns only in the target keep their values; keys only in the source are
    inserted with those columns NULL. Returns the merged table and the added
    column names, for the audit log.
    """
    added = [c for c in source.columns if c not in target.columns]
    shared = [c for c in source.columns if c in target.columns and c not in keys]
    only_target = [c for c in target.columns if c not in source.columns]
    t = target.withColumn("__in_t", F.lit(True)).alias("t")
    s = source.withColumn("__in_s", F.lit(True)).alias("s")
    j = t.join(s, keys, "full")
    matched_s = F.col("s.__in_s").isNotNull()
    cols = [*keys]
    cols += [F.when(matched_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in shared]
    cols += [F.col(f"t.{c}").alias(c) for c in only_target]
    for c in added:
        default = defaults[c]() if c in defaults else F.lit(None)
        cols.append(F.when(matched_s, F.col(f"s.{c}")).otherwise(default.cast(source.schema[c].dataType)).alias(c))
    return j.select(*cols), added


def member_merge_evolving(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Members merged with the newest change rows, whose extra columns are added to the stored table."""
    members = read_table(spark, base_dir, "members")
    source = newest_upserts(spark, base_dir)
    root = table_dir or fresh_dir(spark, "member_merge_evolving")
    write_version(members, f"{root}/table")
    stored = read_version(spark, f"{root}/table")
    merged, added = merge_evolving(
        stored,
        source,
        ["member_id"],
        {"seq": lambda: F.lit(-1), "version": lambda: F.lit(-1), "changed_at": F.current_timestamp},
    )
    write_version(merged, f"{root}/table")
    spark.createDataFrame([(c,) for c in added], "added_column string").write.mode("append").parquet(f"{root}/schema_audit")
    return read_version(spark, f"{root}/table").select(
        "member_id", *ATTRS, "signup_date", "changed_at", "seq", "version"
    )


MEMBER_MERGE_EVOLVING_NO_TIME_SQL = f"""
WITH u AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY seq DESC) AS rn FROM {UPSERTS_SQL} x)
  WHERE rn = 1
)
SELECT coalesce(m.member_id, u.member_id) AS member_id,
  CASE WHEN u.member_id IS NOT NULL THEN u.full_name ELSE m.full_name END AS full_name,
  CASE WHEN u.member_id IS NOT NULL THEN u.email ELSE m.email END AS email,
  CASE WHEN u.member_id IS NOT NULL THEN u.city ELSE m.city END AS city,
  CASE WHEN u.member_id IS NOT NULL THEN u.plan ELSE m.plan END AS plan,
  m.signup_date,
  coalesce(u.seq, -1) AS seq, coalesce(u.version, -1) AS version
FROM members m FULL JOIN u ON u.member_id = m.member_id
"""
