"""Approximate jobs: exact columns match, estimates stay within their stated bounds."""

import pytest

from larkspur.plans import ads, clickstream
from tests.compare import data_dir, duck


def _by_key(rows, key_len):
    return {tuple(r[:key_len]): r for r in rows}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_campaign_reach_within_bound(spark, sf):
    base = data_dir(sf)
    got = _by_key([tuple(r) for r in ads.campaign_reach(spark, base).collect()], 2)
    want = _by_key(duck(base).execute(ads.CAMPAIGN_REACH_EXACT_SQL).fetchall(), 2)
    assert got.keys() == want.keys() and got
    for k, w in want.items():
        g = got[k]
        assert abs(g[2] - w[2]) < 1e-6 and g[3] == w[3]
        assert abs(g[4] - w[4]) <= 0.15 * w[4]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_daily_users_within_bound(spark, sf):
    base = data_dir(sf)
    got = _by_key([tuple(r) for r in clickstream.approx_daily_users(spark, base).collect()], 2)
    want = _by_key(duck(base).execute(clickstream.APPROX_DAILY_USERS_EXACT_SQL).fetchall(), 2)
    assert got.keys() == want.keys() and got
    for k, w in want.items():
        assert abs(got[k][2] - w[2]) <= 0.15 * w[2]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_endpoint_health_rank_error(spark, sf):
    base = data_dir(sf)
    got = clickstream.endpoint_health(spark, base).collect()
    con = duck(base)
    exact = con.execute(
        f"""
        WITH r AS (SELECT * FROM {clickstream.FIRST_DELIVERY})
        SELECT split_part(page_url, '?', 1) AS endpoint, count(*) AS requests,
               100.0 * avg(CASE WHEN status_code >= 400 THEN 1.0 ELSE 0.0 END) AS failure_pct,
               list(response_ms ORDER BY response_ms) FILTER (WHERE response_ms IS NOT NULL) AS lat
        FROM r GROUP BY 1
        """
    ).fetchall()
    want = {e[0]: e for e in exact if e[2] > 1}
    assert {r.endpoint for r in got} == set(want)
    p95s = [r.p95_ms for r in got]
    assert p95s == sorted(p95s, key=lambda v: (v is None, -(v or 0)))
    for r in got:
        e = want[r.endpoint]
        assert r.requests == e[1] and abs(r.failure_pct - e[2]) < 1e-9
        lat = e[3] or []
        if not lat:
            assert r.p95_ms is None
            continue
        target = 0.95 * (len(lat) - 1)
        lo = sum(1 for v in lat if v < r.p95_ms)
        hi = sum(1 for v in lat if v <= r.p95_ms) - 1
        slack = 0.01 * len(lat) + 1
        assert lo - slack <= target <= hi + slack
