"""Gap, spine and run operators against DuckDB statements of the same results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from larkspur.operators import runs
from larkspur.sources.tables import read_table
from tests.compare import assert_same, data_dir, duck

BASES = ["sf0.01", "odd"]


def _moves(spark, b):
    return read_table(spark, b, "stock_moves").select(
        "move_id", "product_id", "warehouse", "moved_on", F.col("quantity").cast("long").alias("q")
    )


@pytest.mark.parametrize("base", BASES)
def test_date_spine_and_missing_ranges(spark, base):
    b = data_dir(base)
    got = runs.date_spine(_moves(spark, b), ["product_id"], "moved_on", "q")
    sql = """WITH d AS (SELECT product_id, moved_on, sum(quantity) q FROM stock_moves GROUP BY 1, 2),
             s AS (SELECT product_id, CAST(unnest(generate_series(min(moved_on), max(moved_on), INTERVAL 1 DAY)) AS DATE) AS moved_on
                   FROM d GROUP BY 1)
             SELECT s.product_id, s.moved_on, coalesce(d.q, 0) FROM s LEFT JOIN d USING (product_id, moved_on)"""
    assert_same(got.select("product_id", "moved_on", "q"), duck(b), sql)
    got = runs.missing_ranges(_moves(spark, b), ["product_id"], "moved_on")
    sql = """WITH d AS (SELECT DISTINCT product_id, moved_on FROM stock_moves WHERE moved_on IS NOT NULL),
             n AS (SELECT *, lead(moved_on) OVER (PARTITION BY product_id ORDER BY moved_on) nx FROM d)
             SELECT product_id, CAST(moved_on + INTERVAL 1 DAY AS DATE), CAST(nx - INTERVAL 1 DAY AS DATE),
                    datediff('day', moved_on, nx) - 1 FROM n WHERE datediff('day', moved_on, nx) > 1"""
    assert_same(got, duck(b), sql)


@pytest.mark.parametrize("base", BASES)
def test_long_gaps(spark, base):
    b = data_dir(base)
    days = _moves(spark, b).select("product_id", "moved_on").distinct()
    got = runs.long_gaps(days, ["product_id"], "moved_on", 5)
    sql = """SELECT * FROM (SELECT product_id, moved_on,
                    datediff('day', lag(moved_on) OVER (PARTITION BY product_id ORDER BY moved_on), moved_on) g
                    FROM (SELECT DISTINCT product_id, moved_on FROM stock_moves)) WHERE g > 5"""
    assert_same(got, duck(b), sql)


@pytest.mark.parametrize("base", BASES)
def test_active_time(spark, base):
    b = data_dir(base)
    r = read_table(spark, b, "device_readings").select(
        "device_id", "reading_time", F.when(F.col("error_code").isNull(), 1).otherwise(0).alias("ok")
    ).dropDuplicates(["device_id", "reading_time"])
    sql = """WITH r AS (SELECT device_id, reading_time, CASE WHEN bool_and(error_code IS NULL) THEN 1 ELSE 0 END ok
                        FROM device_readings GROUP BY 1, 2
                        HAVING count(DISTINCT coalesce(error_code, '~')) = 1),
             n AS (SELECT *, lead(ok) OVER w ns, lead(reading_time) OVER w nt FROM r
                   WINDOW w AS (PARTITION BY device_id ORDER BY reading_time))
             SELECT device_id, sum((epoch_us(nt) - epoch_us(reading_time)) / 3.6e9) FROM n WHERE ok = 1 AND ns = 0
             GROUP BY 1"""
    unambiguous = r.join(
        read_table(spark, b, "device_readings").groupBy("device_id", "reading_time")
        .agg(F.countDistinct(F.coalesce("error_code", F.lit("~"))).alias("n")).filter("n = 1"),
        ["device_id", "reading_time"], "left_semi",
    )
    got = runs.active_time(unambiguous, "device_id", "reading_time", "ok")
    assert_same(got, duck(b), sql, digits=4)


@pytest.mark.parametrize("base", BASES)
def test_runup_best_run_and_distinct_run(spark, base):
    b = data_dir(base)
    m = _moves(spark, b).filter(F.col("q").isNotNull())
    got = runs.price_runup(m, ["product_id"], ["moved_on", "move_id"], "q")
    sql = """WITH x AS (SELECT product_id, q - min(q) OVER (PARTITION BY product_id ORDER BY moved_on, move_id
                                                        ROWS UNBOUNDED PRECEDING) rise,
                          greatest(q - lag(q) OVER (PARTITION BY product_id ORDER BY moved_on, move_id), 0) st
                        FROM (SELECT move_id, product_id, moved_on, CAST(quantity AS BIGINT) q FROM stock_moves
                              WHERE quantity IS NOT NULL))
             SELECT product_id, coalesce(max(rise), 0), coalesce(sum(st), 0) FROM x GROUP BY 1"""
    assert_same(got, duck(b), sql)
    got = runs.best_run(m, ["product_id"], ["moved_on", "move_id"], "q")
    brute = """WITH x AS (SELECT product_id, CAST(quantity AS BIGINT) q,
                          row_number() OVER (PARTITION BY product_id ORDER BY moved_on, move_id) pos
                          FROM stock_moves WHERE quantity IS NOT NULL),
               p AS (SELECT product_id, pos, sum(q) OVER (PARTITION BY product_id ORDER BY pos) pre FROM x),
               z AS (SELECT product_id, 0 AS pos, 0 AS pre FROM (SELECT DISTINCT product_id FROM x) UNION ALL
                     SELECT product_id, pos, pre FROM p)
               SELECT a.product_id, max(a.pre - b.pre) FROM p a JOIN z b ON a.product_id = b.product_id AND b.pos < a.pos
               GROUP BY 1"""
    assert_same(got, duck(b), brute)
    got = runs.longest_distinct_run(m, ["product_id"], ["moved_on", "move_id"], "warehouse")
    brute = """WITH x AS (SELECT product_id, warehouse,
                          row_number() OVER (PARTITION BY product_id ORDER BY moved_on, move_id) pos FROM stock_moves
                          WHERE quantity IS NOT NULL),
               pairs AS (SELECT a.product_id, a.pos i, c.pos j FROM x a JOIN x c ON a.product_id = c.product_id
                         AND a.pos <= c.pos),
               bad AS (SELECT p.product_id, p.i, p.j FROM pairs p JOIN x u ON u.product_id = p.product_id
                         AND u.pos BETWEEN p.i AND p.j GROUP BY 1, 2, 3 HAVING count(DISTINCT u.warehouse) < count(*))
               SELECT p.product_id, max(p.j - p.i + 1) FROM pairs p ANTI JOIN bad USING (product_id, i, j) GROUP BY 1"""
    assert_same(got, duck(b), brute)


@pytest.mark.parametrize("base", BASES)
def test_first_event_rate(spark, base):
    b = data_dir(base)
    ev = read_table(spark, b, "web_events").filter(F.col("user_id").isNotNull()).dropDuplicates(["event_id"])
    got = runs.first_event_rate(ev, "user_id", ["event_time", "event_id"], F.lower(F.trim("event_type")) == "page_view")
    sql = """WITH e AS (SELECT DISTINCT event_id, user_id, event_time, event_type FROM web_events WHERE user_id IS NOT NULL),
             f AS (SELECT user_id, arg_min(lower(trim(event_type)) = 'page_view', (event_time, event_id)) hit FROM e GROUP BY 1)
             SELECT round(count(*) FILTER (WHERE hit) * 100.0 / count(*), 2), count(*) FROM f"""
    assert_same(got, duck(b), sql)


@pytest.mark.parametrize("base", BASES)
def test_balancing_fastest_and_pair_slots(spark, base):
    b = data_dir(base)
    m = _moves(spark, b).filter(F.col("q").isNotNull())
    got = runs.balancing_runs(m, ["product_id"], ["moved_on", "move_id"], "q", 10)
    brute = """WITH x AS (SELECT product_id, CAST(quantity AS BIGINT) q,
                          row_number() OVER (PARTITION BY product_id ORDER BY moved_on, move_id) pos
                          FROM stock_moves WHERE quantity IS NOT NULL),
               p AS (SELECT product_id, pos, sum(q) OVER (PARTITION BY product_id ORDER BY pos) pre FROM x),
               z AS (SELECT product_id, 0 AS pos, 0 AS pre FROM (SELECT DISTINCT product_id FROM x) UNION ALL
                     SELECT product_id, pos, pre FROM p)
               SELECT a.product_id, count(b.pos) FROM p a LEFT JOIN z b ON a.product_id = b.product_id AND b.pos < a.pos
                      AND a.pre - b.pre = 10 GROUP BY 1"""
    assert_same(got, duck(b), brute)
    got = runs.fastest_to_target(m, ["product_id"], ["moved_on", "move_id"], "q", 50)
    brute = """WITH x AS (SELECT product_id, CAST(quantity AS BIGINT) q,
                          row_number() OVER (PARTITION BY product_id ORDER BY moved_on, move_id) pos
                          FROM stock_moves WHERE quantity > 0),
               p AS (SELECT product_id, pos, sum(q) OVER (PARTITION BY product_id ORDER BY pos) pre FROM x),
               z AS (SELECT product_id, 0 AS pos, 0 AS pre FROM (SELECT DISTINCT product_id FROM x) UNION ALL
                     SELECT product_id, pos, pre FROM p),
               best AS (SELECT a.product_id, min(a.pos - b.pos) m FROM p a JOIN z b ON a.product_id = b.product_id
                        AND b.pos < a.pos AND a.pre - b.pre >= 50 GROUP BY 1)
               SELECT k.product_id, coalesce(best.m, 0) FROM (SELECT DISTINCT product_id FROM stock_moves
                      WHERE quantity IS NOT NULL) k LEFT JOIN best USING (product_id)"""
    assert_same(got, duck(b), brute)
    numbered = m.withColumn("pos", F.row_number().over(Window.partitionBy("product_id").orderBy("moved_on", "move_id")) - 1)
    got = runs.pair_slots(numbered.withColumn("v", F.when(F.col("q") > 0, F.col("q"))), ["product_id"], "pos", "v")
    brute = """WITH x AS (SELECT product_id, CASE WHEN quantity > 0 THEN CAST(quantity AS BIGINT) END v,
                          row_number() OVER (PARTITION BY product_id ORDER BY moved_on, move_id) - 1 pos
                          FROM stock_moves WHERE quantity IS NOT NULL)
               SELECT product_id, pos // 2, max(v) FILTER (WHERE pos % 2 = 0), max(v) FILTER (WHERE pos % 2 = 1)
               FROM x GROUP BY 1, 2 HAVING count(v) > 0"""
    assert_same(got, duck(b), brute)


@pytest.mark.parametrize("base", BASES)
def test_shortest_covering_run_matches_brute_force(spark, base):
    b = data_dir(base)
    m = read_table(spark, b, "stock_moves").select("product_id", "moved_on", "move_id", F.upper(F.trim("move_type")).alias("t"))
    required = ["IN", "OUT", "OUT"]
    got = {r["product_id"]: (r["run_start"], r["run_end"], r["run_length"])
           for r in runs.shortest_covering_run(m, ["product_id"], ["moved_on", "move_id"], "t", required).collect()}
    seqs = {}
    for r in m.orderBy("product_id", "moved_on", "move_id").collect():
        seqs.setdefault(r["product_id"], []).append(r["t"])
    want = {}
    for pid, seq in seqs.items():
        best = None
        for i in range(len(seq)):
            for j in range(i, len(seq)):
                window = seq[i : j + 1]
                if window.count("IN") >= 1 and window.count("OUT") >= 2:
                    cand = (j - i, i)
                    if best is None or cand < best:
                        best = cand
                    break
        if best is not None:
            want[pid] = (best[1] + 1, best[1] + best[0] + 1, best[0] + 1)
    assert got == want


@pytest.mark.parametrize("base", BASES)
def test_next_higher_matches_brute_force(spark, base):
    b = data_dir(base)
    daily = _moves(spark, b).groupBy("product_id", "moved_on").agg(F.sum("q").alias("q"))
    got = {(r["product_id"], r["moved_on"]): r["rows_to_higher"]
           for r in runs.next_higher(daily, ["product_id"], ["moved_on"], "q").collect()}
    seqs = {}
    for r in daily.orderBy("product_id", "moved_on").collect():
        seqs.setdefault(r["product_id"], []).append((r["moved_on"], r["q"]))
    want = {}
    for pid, seq in seqs.items():
        for i, (day, v) in enumerate(seq):
            ahead = 0
            for j in range(i + 1, len(seq)):
                if v is not None and seq[j][1] is not None and seq[j][1] > v:
                    ahead = j - i
                    break
            want[(pid, day)] = ahead
    assert got == want
