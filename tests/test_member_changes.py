"""Member change-feed jobs against their reference SQL, plus replay and restart properties."""

import pytest

from larkspur.plans import member_changes as mc
from tests.compare import assert_same, data_dir, duck

CASES = [
    (mc.member_scd1_upsert, mc.MEMBER_SCD1_UPSERT_SQL),
    (mc.member_scd2_history, mc.MEMBER_SCD2_HISTORY_SQL),
    (mc.member_apply_cdc, mc.MEMBER_APPLY_CDC_SQL),
    (mc.member_state_at_version, mc.MEMBER_STATE_AT_VERSION_SQL),
    (mc.member_change_feed, mc.MEMBER_CHANGE_FEED_SQL),
    (mc.member_snapshot_diff, mc.MEMBER_SNAPSHOT_DIFF_SQL),
    (mc.member_change_history, mc.MEMBER_CHANGE_HISTORY_SQL),
    (mc.member_recover_table, mc.MEMBER_RECOVER_TABLE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, job, sql, sf):
    base = data_dir(sf)
    n = assert_same(job(spark, base), duck(base), sql)
    assert n > 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_upsert_changed(spark, sf, tmp_path):
    base = data_dir(sf)
    sql = mc.MEMBER_UPSERT_CHANGED_SQL
    got = mc.member_upsert_changed(spark, base, table_dir=str(tmp_path))
    assert_same(got, duck(base), sql)
    again = mc.member_upsert_changed(spark, base, table_dir=str(tmp_path))
    assert_same(again, duck(base), sql)
    written = [r.rows_written for r in spark.read.parquet(str(tmp_path / "runs")).collect()]
    assert sorted(written)[0] == 0 and max(written) > 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_merge_evolving(spark, sf):
    base = data_dir(sf)
    got = mc.member_merge_evolving(spark, base)
    assert_same(got.drop("changed_at"), duck(base), mc.MEMBER_MERGE_EVOLVING_NO_TIME_SQL)
    assert got.filter("changed_at IS NULL").count() == 0


def test_scd2_replayed_batch_changes_nothing(spark, tmp_path):
    from pyspark.sql import functions as F

    base = data_dir("sf0.01")
    ch = mc.upserts(spark, base).select("member_id", *mc.ATTRS, "seq", "changed_at", "version")
    root = str(tmp_path)
    mc.apply_scd2_batch(root, ch.filter(F.col("version") <= 30), 1)
    mc.apply_scd2_batch(root, ch.filter(F.col("version") > 30), 2)
    once = mc.read_history(spark, root).collect()
    mc.apply_scd2_batch(root, ch.filter(F.col("version") > 30), 3)
    assert sorted(once) == sorted(mc.read_history(spark, root).collect())
    mc.apply_scd2_batch(root, ch.filter(F.col("version") > 30), 2)
    assert sorted(once) == sorted(mc.read_history(spark, root).collect())
