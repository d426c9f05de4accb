"""Compaction keeps every row and clusters files; health rules classify file sizes."""

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from larkspur.plans import upkeep
from larkspur.session import fresh_dir
from larkspur.sources.tables import table_path
from tests.compare import assert_same, data_dir, duck


def test_compacted_events_hold_the_same_rows(spark):
    base = data_dir("sf0.01")
    got = upkeep.compact_event_files(spark, base)
    assert assert_same(got, duck(base), upkeep.COMPACT_EVENT_FILES_SQL) > 0


def test_files_stay_near_the_smallest_good_size(spark, monkeypatch):
    base = data_dir("sf0.01")
    size = upkeep.file_stats(spark, table_path(base, "web_events"))[1]
    monkeypatch.setattr(upkeep, "TARGET_MIN_BYTES", size // 4)
    files = upkeep.compact_event_files(spark, base).select(F.input_file_name()).distinct().count()
    assert files >= 4


def test_compacted_odd_rows_keep_repeats_and_nulls(spark):
    base = data_dir("odd")
    assert_same(upkeep.compact_event_files(spark, base), duck(base), upkeep.COMPACT_EVENT_FILES_SQL)


def test_small_target_gives_clustered_files_and_audit(spark):
    base = data_dir("sf0.01")
    source = table_path(base, "web_events")
    root = fresh_dir(spark, "compact_test")
    files, size = upkeep.file_stats(spark, source)
    target = max(1, size // 4)
    audit = upkeep.compact_table(spark, source, root, ["user_id", "event_time"], target).first()
    assert audit["files_before"] == files and audit["bytes_before"] == size
    assert audit["rows_before"] == audit["rows_after"]
    local = root[len("file:"):] if root.startswith("file:") else root
    written = sorted(glob.glob(os.path.join(local, "v=1", "*.parquet")))
    assert len(written) == audit["files_after"] >= 3
    ranges = []
    for path in written:
        users = pq.read_table(path, columns=["user_id"]).column("user_id").drop_null().to_pylist()
        if users:
            ranges.append((min(users), max(users)))
    ranges.sort()
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi <= lo
    stored = spark.read.parquet(os.path.join(root, "_audit"))
    assert stored.count() == 1


def test_z_order_skips_files_by_either_column(spark):
    base = data_dir("sf0.01")
    source, root = table_path(base, "web_events"), fresh_dir(spark, "z_order_test")
    columns = ["event_time", "response_ms"]
    upkeep.compact_table(spark, source, root, columns, upkeep.file_stats(spark, source)[1] // 36, z_order=True)
    assert_same(upkeep.read_compacted(spark, root).select(*upkeep.EVENT_COLUMNS), duck(base), upkeep.COMPACT_EVENT_FILES_SQL)
    files = upkeep.read_compacted(spark, root).groupBy(F.input_file_name()).agg(*[f(c).alias(f.__name__ + c) for c in columns for f in (F.min, F.max)])
    held = files.count()
    assert held >= 30
    for c in columns:
        value = spark.read.parquet(source).agg(F.percentile_approx(c, 0.4)).first()[0]
        assert files.filter((F.col(f"min{c}") <= F.lit(value)) & (F.col(f"max{c}") >= F.lit(value))).count() <= held / 3


def test_health_flags_fragmented_tables(spark, tmp_path):
    base = data_dir("sf0.01")
    many = str(tmp_path / "web_events.parquet")
    spark.read.parquet(table_path(base, "web_events")).repartition(20).write.parquet(many)
    health = {r["table_name"]: r for r in upkeep.table_health(spark, str(tmp_path), ["web_events"]).collect()}
    row = health["web_events"]
    assert row["files"] == 20 and row["small_files"] == 20
    assert row["status"] == "fragmented" and row["advice"] == "compact"
    single = upkeep.shop_table_health(spark, base).filter(F.col("table_name") == "members").first()
    assert single["files"] >= 1 and single["advice"] == "none"
