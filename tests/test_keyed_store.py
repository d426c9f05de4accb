"""The micro-batch keyed store returns the newest row per key across deltas and compactions."""

import os

from pyspark.sql import functions as F

from larkspur.session import fresh_dir
from larkspur.sources.keyed import read_current, upsert_batch
from larkspur.sources.tables import read_table
from tests.compare import data_dir


def test_newest_row_per_key_across_compactions_and_replays(spark):
    events = read_table(spark, data_dir("sf0.01"), "web_events").filter(F.col("user_id").isNotNull())
    root = fresh_dir(spark, "keyed_store")
    # Each batch re-states a slice of users with a batch-specific value; the last statement wins.
    want = {}
    for batch_id in range(23):
        part = events.filter(F.pmod(F.col("user_id"), F.lit(5)) == batch_id % 5).groupBy("user_id").agg(
            (F.count(F.lit(1)) + F.lit(batch_id)).alias("value")
        )
        upsert_batch(part, root, ["user_id"], batch_id, compact_every=10)
        if batch_id == 17:
            upsert_batch(part, root, ["user_id"], batch_id, compact_every=10)
        for r in part.collect():
            want[r["user_id"]] = r["value"]
    got = {r["user_id"]: r["value"] for r in read_current(spark, root, ["user_id"]).collect()}
    assert got == want
    local = root[len("file:"):] if root.startswith("file:") else root
    assert sorted(os.listdir(os.path.join(local, "base"))) == ["v=10", "v=20"]
