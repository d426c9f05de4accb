"""Device, maintenance and stock jobs against their reference SQL."""

import pytest

from larkspur.operators.intervals import drop_conflicts
from larkspur.plans import devices as dv
from larkspur.plans import stock as st
from larkspur.sources.tables import read_table
from tests.compare import assert_same, data_dir, duck

CASES = [
    (dv.device_health_alerts, dv.DEVICE_HEALTH_ALERTS_SQL),
    (dv.sensor_features, dv.SENSOR_FEATURES_SQL),
    (dv.device_error_spike_days, dv.DEVICE_ERROR_SPIKE_DAYS_SQL),
    (dv.service_overlap_pairs, dv.SERVICE_OVERLAP_PAIRS_SQL),
    (dv.merged_service_windows, dv.MERGED_SERVICE_WINDOWS_SQL),
    (dv.peak_service_concurrency, dv.PEAK_SERVICE_CONCURRENCY_SQL),
    (dv.device_downtime_share, dv.DEVICE_DOWNTIME_SHARE_SQL),
    (dv.forward_fill_readings, dv.FORWARD_FILL_READINGS_SQL),
    (st.stockout_periods, st.STOCKOUT_PERIODS_SQL),
    (st.stock_daily_spine, st.STOCK_DAILY_SPINE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, job, sql, sf):
    base = data_dir(sf)
    n = assert_same(job(spark, base), duck(base), sql)
    assert n > 0


@pytest.mark.parametrize("base", ["sf0.01", "odd"])
def test_drop_conflicts_matches_greedy(spark, base):
    visits = read_table(spark, data_dir(base), "device_service")
    got = drop_conflicts(visits, ["device_id"], "service_id", "started_at", "ended_at")
    assert got.count() == visits.count()
    kept = {r["service_id"] for r in got.filter("kept").collect()}
    per = {}
    for r in visits.collect():
        if r["started_at"] is not None and r["ended_at"] is not None:
            per.setdefault(r["device_id"], []).append((r["ended_at"], r["service_id"], r["started_at"]))
    want = set()
    for rows in per.values():
        last = None
        for e, sid, s in sorted(rows):
            if last is None or s >= last:
                want.add(sid)
                last = e
    assert kept == want


def test_drop_conflicts_with_zero_length_and_touching(spark):
    # Made-up bookings: touching ends, zero-length ones at shared instants, an overlap and a missing end.
    rows = [("a", 1, 0, 10), ("a", 2, 10, 10), ("a", 3, 10, 10), ("a", 4, 10, 20), ("a", 5, 5, 15),
            ("a", 6, 20, 20), ("b", 7, 3, 3), ("b", 8, 3, 3), ("b", 9, 1, None)]
    df = spark.createDataFrame(rows, "k string, id int, s int, e int")
    got = {r["id"] for r in drop_conflicts(df, ["k"], "id", "s", "e").filter("kept").collect()}
    assert got == {1, 2, 3, 4, 6, 7, 8}
