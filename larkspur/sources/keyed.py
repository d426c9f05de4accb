"""A keyed table updated by micro-batches: small deltas, merged on read, compacted periodically.

Rewriting a whole table on every micro-batch costs time proportional to the
table, not to the change. Here each batch writes only its changed rows under
``delta/batch_id=<n>`` (overwritten on replay, so a replayed batch changes
nothing), and every ``compact_every``-th batch folds the deltas since the
last base into a new ``base/v=<n>``, which becomes visible only once complete.
Readers take the newest base and the later deltas and keep the newest row per
key, a grouped ``max_by`` with no single-task step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.sources.versions import versions

BATCH = "__batch"


def _exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def _newest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    others = [c for c in rows.columns if c not in keys]
    merged = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), BATCH).alias("__r"))
    return merged.select(*keys, *[F.col(f"__r.{c}").alias(c) for c in others])


def _state(spark: SparkSession, root: str, keys: Sequence[str], upto: int | None) -> DataFrame | None:
    root = root.rstrip("/")
    bases = [v for v in versions(spark, f"{root}/base") if upto is None or v <= upto]
    parts = []
    if bases:
        parts.append(spark.read.parquet(f"{root}/base/v={bases[-1]}"))
    if _exists(spark, f"{root}/delta"):
        deltas = spark.read.parquet(f"{root}/delta").withColumnRenamed("batch_id", BATCH)
        lo = bases[-1] if bases else -1
        cond = F.col(BATCH) > lo
        if upto is not None:
            cond = cond & (F.col(BATCH) <= upto)
        parts.append(deltas.filter(cond))
    if not parts:
        return None
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p, allowMissingColumns=True)
    return _newest(rows, keys)


def upsert_batch(batch: DataFrame, root: str, keys: Sequence[str], batch_id: int, compact_every: int = 10) -> None:
    """Store ``batch``'s rows as the newest version of their keys; compact every ``compact_every`` batches."""
    root = root.rstrip("/")
    batch.write.mode("overwrite").parquet(f"{root}/delta/batch_id={batch_id}")
    if compact_every and batch_id > 0 and batch_id % compact_every == 0:
        state = _state(batch.sparkSession, root, keys, upto=batch_id)
        if state is not None:
            state.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
                f"{root}/base/v={batch_id}"
            )


def read_current(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame:
    """The newest row of every key."""
    state = _state(spark, root, keys, upto=None)
    if state is None:
        raise FileNotFoundError(f"no stored rows under {root}")
    return state.drop(BATCH)


def read_as_of(spark: SparkSession, root: str, keys: Sequence[str], upto: int) -> DataFrame | None:
    """The newest row of every key as stored by batches up to ``upto``, or None before any batch."""
    state = _state(spark, root, keys, upto=upto)
    return None if state is None else state.drop(BATCH)
