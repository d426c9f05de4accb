"""Order lines and large orders against reference SQL; their operators against brute force on made-up rows."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from larkspur.operators import selection
from larkspur.operators.in_force import state_in_force
from larkspur.plans import order_facts as of
from larkspur.session import fresh_dir
from tests.compare import assert_same, data_dir, duck


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_jobs_match_reference(spark, sf):
    base = data_dir(sf)
    assert assert_same(of.top_percentile_orders(spark, base), duck(base), of.TOP_PERCENTILE_ORDERS_SQL) > 0
    out = fresh_dir(spark, "facts_twice")
    of.order_line_facts(spark, base, out)
    assert assert_same(of.order_line_facts(spark, base, out), duck(base), of.ORDER_LINE_FACTS_SQL) > 0


def test_percentiles_of_a_group_with_most_rows(spark, monkeypatch):
    monkeypatch.setattr(selection, "RANGES", 4)  # many passes
    rng = random.Random(2)
    rows = [("big", Decimal(rng.randrange(10**rng.randrange(2, 9))) / 100) for _ in range(900)]
    rows += [(rng.choice(["a", "b", None]), Decimal(rng.randrange(500)) / 100) for _ in range(90)] + [("one", Decimal("-3.10")), ("none", None)]
    df = spark.createDataFrame(rows, "k string, v decimal(12,2)")
    for p in (0.95, 0.5, 0.0, 1.0):
        got = {r["k"]: float(r["cutoff"]) for r in selection.exact_percentile(df, ["k"], "v", p).collect()}
        groups = {k: [float(v) for g, v in rows if g == k and v is not None] for k, _ in rows}
        assert got == {k: pytest.approx(np.percentile(v, p * 100), abs=1e-6) for k, v in groups.items() if v}
    whole = selection.exact_percentile(df.selectExpr("cast(v as double) v"), [], "v", 0.9).collect()
    assert whole[0][0] == pytest.approx(np.percentile([float(v) for _, v in rows if v is not None], 90))
    assert selection.exact_percentile(df.limit(0), [], "v", 0.9).count() == 0


def test_state_in_force_looks_back_any_time(spark):
    rng, start = random.Random(6), datetime(2020, 1, 1)
    day = lambda d: start + timedelta(days=d)
    changes = [(rng.choice([1, 1, 1, 2, None]), day(rng.randrange(1_500)), seq, f"c{seq}" if seq % 5 else None) for seq in range(200)]
    asks = [(k, rng.choice([1, 2, 3, None]), day(rng.randrange(1_600)) if k % 9 else None) for k in range(150)]
    got = state_in_force(
        spark.createDataFrame(asks, "id int, k int, at timestamp"),
        spark.createDataFrame(changes, "k int, changed timestamp, seq int, city string"),
        ["k"], "at", "changed", "seq", ["city"],
    )
    assert got.columns == ["id", "k", "at", "city"]

    def expected(key, at):
        held = [(seq, city) for k, t, seq, city in changes if key is not None and at is not None and k == key and t <= at]
        return max(held)[1] if held else None

    assert {r["id"]: r["city"] for r in got.collect()} == {i: expected(k, at) for i, k, at in asks}
