"""Keeping state in a stream for only as long as it is needed, and mending sessions that late events change."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from larkspur.functions.text import normalized
from larkspur.session import setting
from larkspur.sources.keyed import read_as_of, read_current, upsert_batch

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
NO_TIME = -(2**63)
DAY_MICROS = 86_400_000_000


def timed_state(spark: SparkSession) -> AbstractContextManager[None]:
    """Start queries inside this block with the state store that supports timers."""
    return setting(spark, PROVIDER, ROCKSDB)


class _RecentIds(StatefulProcessor):
    """The ids of one shard whose time is at most ``memory_seconds`` behind the newest time seen."""

    def __init__(self, id_col: str, memory_seconds: int):
        self.id_col, self.memory = id_col, memory_seconds * 1_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.ids = handle.getListState("ids", "id string, at bigint")

    def _keep(self, held: dict[str, int | None], newest: int) -> None:
        recent = [(i, at) for i, at in held.items() if at is not None and at + self.memory >= newest]
        if recent:
            self.ids.put(recent)
            self.handle.registerTimer((max(at for _, at in recent) + self.memory) // 1000 + 1)
        else:
            self.ids.clear()

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        held = {r[0]: r[1] for r in self.ids.get()} if self.ids.exists() else {}
        newest = max(held.values(), default=timerValues.getCurrentWatermarkInMs() * 1000)
        for part in rows:
            fresh = []
            for i, at in zip(part[self.id_col], part["at__"].tolist()):
                fresh.append(i not in held)
                if fresh[-1]:
                    held[i] = None if at == NO_TIME else at
            newest = max(newest, int(part["at__"].max()))
            yield part[fresh]
        self._keep(held, newest)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if self.ids.exists():
            self._keep({r[0]: r[1] for r in self.ids.get()}, timerValues.getCurrentWatermarkInMs() * 1000)
        yield from ()

    def close(self) -> None:
        pass


def forgetful_dedup(rows: DataFrame, id_col: str, ts: str, memory_seconds: int, shards: int = 128) -> DataFrame:
    """Each id once, as long as the stream's newest time is at most ``memory_seconds`` past the id's own.

    Rows are never dropped for lateness: an id that is already forgotten comes
    out again, and one that arrives late for the first time comes out too.
    Ids are remembered in ``shards`` groups, however long a time a micro-batch
    spans. Rows without a time are only compared within their micro-batch.
    """
    # a copy of the time column carries no watermark, so Spark does not drop late rows before they are seen
    plain = [F.timestamp_micros(F.unix_micros(ts)).alias(c) if c == ts else F.col(c) for c in rows.columns]
    keyed = rows.withWatermark(ts, "0 seconds").select(
        *plain,
        F.coalesce(F.unix_micros(ts), F.lit(NO_TIME)).alias("at__"),
        F.pmod(F.xxhash64(id_col), F.lit(shards)).cast("int").alias("shard__"),
    )
    return keyed.groupBy("shard__").transformWithStateInPandas(
        _RecentIds(id_col, memory_seconds), outputStructType=rows.schema, outputMode="Append", timeMode="EventTime"
    )


# --------------------------------------------------------------------------- sessions that late events may change

def _days(first: F.Column, last: F.Column) -> F.Column:
    day = lambda micros: F.floor(micros / DAY_MICROS)
    return F.explode(F.sequence(day(first), day(last))).alias("day")


def mended_sessions(stored: DataFrame | None, parts: DataFrame, gap_micros: int) -> DataFrame:
    """Rows to store after ``parts`` of sessions have arrived: new, longer and joined sessions.

    Both inputs have ``user_id, session_start, session_end, events, bought``.
    Stored sessions are read only on the days around the new parts. A session
    that was joined to an earlier one comes back with no events.
    """
    rows = parts.select("*", F.lit(False).alias("old"))
    if stored is not None:
        around = stored.filter("events > 0").select(
            "*", _days(F.unix_micros("session_start") - gap_micros, F.unix_micros("session_end") + gap_micros)
        )
        touched = parts.select(F.col("user_id").alias("who"), _days(F.unix_micros("session_start"), F.unix_micros("session_end"))).distinct()
        near = around.join(touched, F.col("user_id").eqNullSafe(F.col("who")) & (around["day"] == touched["day"]), "left_semi")
        rows = rows.unionByName(near.drop("day").distinct().withColumn("old", F.lit(True)))
    user = Window.partitionBy("user_id").orderBy("session_start", "session_end", "old")
    reach = F.max("session_end").over(user.rowsBetween(Window.unboundedPreceding, -1))
    opens = (F.unix_micros("session_start") - F.unix_micros(reach) > gap_micros) | reach.isNull()
    numbered = rows.withColumn("opens", opens.cast("int")).withColumn("number", F.sum("opens").over(user.rowsBetween(Window.unboundedPreceding, 0)))
    joined = numbered.groupBy("user_id", "number").agg(
        F.min("session_start").alias("start"),
        F.max("session_end").alias("end"),
        F.sum("events").alias("total"),
        F.max("bought").alias("any_bought"),
        F.collect_set(F.when(F.col("old"), F.col("session_start"))).alias("replaced"),
        F.bool_or(~F.col("old")).alias("changed"),
    ).filter("changed")
    gone = F.filter("replaced", lambda t: t != F.col("start"))
    row = lambda start, events: F.struct(start.alias("session_start"), F.col("end").alias("session_end"), events.cast("long").alias("events"), F.col("any_bought").alias("bought"))
    rewritten = F.concat(F.array(row(F.col("start"), F.col("total"))), F.transform(gone, lambda t: row(t, F.lit(0))))
    return joined.select("user_id", F.explode(rewritten).alias("r")).select("user_id", "r.*")


def store_session_parts(batch: DataFrame, root: str, batch_id: int, gap_micros: int) -> None:
    """Fold a micro-batch of distinct events into the stored sessions; a replayed batch changes nothing."""
    spark, keys = batch.sparkSession, ["user_id", "session_start"]
    # events of one slot as long as the gap always share a session, so a busy user is summed up before any sorting
    batch.groupBy("user_id", F.floor(F.unix_micros("event_time") / gap_micros).alias("slot")).agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count("*").alias("events"),
        F.bool_or(F.coalesce(normalized("event_type") == "purchase", F.lit(False))).alias("bought"),
    ).drop("slot").write.mode("overwrite").parquet(f"{root}/parts/batch_id={batch_id}")
    parts = spark.read.parquet(f"{root}/parts/batch_id={batch_id}")
    stored = read_as_of(spark, f"{root}/sessions", keys, upto=batch_id - 1)
    upsert_batch(mended_sessions(stored, parts, gap_micros), f"{root}/sessions", keys, batch_id)


def read_closed_sessions(spark: SparkSession, root: str, gap_micros: int) -> DataFrame:
    """The stored sessions whose user has been silent for longer than the gap, by the stream's newest time."""
    sessions = read_current(spark, f"{root}/sessions", ["user_id", "session_start"])
    newest = sessions.agg(F.unix_micros(F.max("session_end"))).first()[0]
    silent = F.unix_micros("session_end") + gap_micros < newest
    return sessions.filter(F.col("user_id").isNotNull() & (F.col("events") > 0) & silent).select(
        "user_id", "session_start", "session_end", "events", F.col("bought").alias("has_purchase")
    )
