"""Grouped summary operators against DuckDB statements of the same results."""

import pytest
from pyspark.sql import functions as F

from larkspur.operators import aggregates as agg
from larkspur.plans.orders import ORDERS_SQL, order_view
from larkspur.sources.tables import read_table
from tests.compare import assert_same, data_dir, duck

BASES = ["sf0.01", "odd"]
O = f"(SELECT order_id, member_id, order_time, CAST(amount AS DOUBLE) AS amount FROM {ORDERS_SQL} x WHERE amount IS NOT NULL)"


def _orders(spark, b):
    return order_view(spark, b).filter(F.col("amount").isNotNull()).withColumn("amount", F.col("amount").cast("double"))


def _moves(spark, b):
    return read_table(spark, b, "stock_moves").withColumn("q", F.col("quantity").cast("long"))


@pytest.mark.parametrize("base", BASES)
def test_percentiles_and_rollup_share(spark, base):
    b = data_dir(base)
    month = F.to_date(F.date_trunc("month", "order_time")).alias("month")
    got = agg.percentiles(_orders(spark, b).select(month, "amount"), ["month"], "amount", [0.25, 0.5, 0.9])
    sql = f"""SELECT CAST(date_trunc('month', timezone('UTC', order_time)) AS DATE), quantile_cont(amount, 0.25),
                     quantile_cont(amount, 0.5), quantile_cont(amount, 0.9) FROM {O} o GROUP BY 1"""
    assert_same(got, duck(b), sql)
    got = agg.rollup_share(_moves(spark, b), ["warehouse", "move_type"], "q")
    sql = """WITH r AS (SELECT warehouse, move_type, sum(CAST(quantity AS BIGINT)) total,
                               2 - grouping(warehouse) - grouping(move_type) AS level
                        FROM stock_moves GROUP BY ROLLUP (warehouse, move_type))
             SELECT r.warehouse, r.move_type, r.level, r.total,
                    round(r.total * 100.0 / CASE r.level WHEN 0 THEN r.total WHEN 1 THEN g.total ELSE p.total END, 2)
             FROM r CROSS JOIN (SELECT total FROM r WHERE level = 0) g
             LEFT JOIN (SELECT warehouse, total FROM r WHERE level = 1) p
               ON r.level = 2 AND p.warehouse IS NOT DISTINCT FROM r.warehouse"""
    assert_same(got, duck(b), sql)


@pytest.mark.parametrize("base", BASES)
def test_period_over_period_and_spikes(spark, base):
    b = data_dir(base)
    got = agg.period_over_period(_orders(spark, b), ["member_id"], "order_time", "amount", "month")
    sql = f"""WITH t AS (SELECT member_id, CAST(date_trunc('month', timezone('UTC', order_time)) AS DATE) p, sum(amount) total
                         FROM {O} o GROUP BY 1, 2)
              SELECT a.member_id, a.p, a.total, b.total, a.total - b.total,
                     CASE WHEN b.total <> 0 THEN round((a.total - b.total) * 100.0 / b.total, 2) END
              FROM t a LEFT JOIN t b ON a.member_id = b.member_id AND b.p = a.p - INTERVAL 1 MONTH"""
    assert_same(got, duck(b), sql)
    got = agg.spike_days(_moves(spark, b), ["product_id"], "moved_on", "q", 7, 3.0)
    sql = """WITH d AS (SELECT product_id, moved_on, sum(CAST(quantity AS BIGINT)) total FROM stock_moves GROUP BY 1, 2),
             m AS (SELECT *, avg(total) OVER (PARTITION BY product_id ORDER BY moved_on ROWS 6 PRECEDING) tm FROM d)
             SELECT * FROM m WHERE total > tm * 3"""
    assert_same(got, duck(b), sql)


@pytest.mark.parametrize("base", BASES)
def test_extremes_history_and_h_index(spark, base):
    b = data_dir(base)
    o = _orders(spark, b).withColumn("month", F.to_date(F.date_trunc("month", "order_time")))
    got = agg.extremes_with_label(o, "member_id", "amount", "month")
    sql = f"""WITH x AS (SELECT *, CAST(date_trunc('month', timezone('UTC', order_time)) AS DATE) AS month FROM {O} o)
              SELECT member_id, max(amount), arg_max(month, (amount, -epoch(month))), min(amount),
                     arg_min(month, (amount, epoch(month))) FROM x GROUP BY 1"""
    assert_same(got, duck(b), sql)
    got = agg.latest_vs_history(o, "member_id", ["order_time", "order_id"], "amount")
    sql = f"""WITH r AS (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY order_time DESC, order_id DESC) rn FROM {O} o),
              a AS (SELECT member_id, max(amount) FILTER (WHERE rn = 1) latest, avg(amount) FILTER (WHERE rn > 1) h
                    FROM r GROUP BY 1)
              SELECT member_id, latest, coalesce(h, latest), latest - coalesce(h, latest) FROM a"""
    assert_same(got, duck(b), sql)
    got = agg.h_index(_moves(spark, b), "product_id", "q")
    sql = """WITH r AS (SELECT product_id, CAST(quantity AS BIGINT) q,
                        row_number() OVER (PARTITION BY product_id ORDER BY quantity DESC) rn
                        FROM stock_moves WHERE quantity IS NOT NULL)
             SELECT product_id, count(*) FILTER (WHERE q >= rn) FROM r GROUP BY 1"""
    assert_same(got, duck(b), sql)


@pytest.mark.parametrize("base", BASES)
def test_concat_unpivot_share_and_benchmark(spark, base):
    b = data_dir(base)
    m = _moves(spark, b)
    got = agg.ordered_concat(m, ["product_id"], "warehouse", distinct=True)
    sql = """SELECT product_id, string_agg(DISTINCT warehouse, ',' ORDER BY warehouse), count(DISTINCT warehouse)
             FROM stock_moves GROUP BY 1"""
    assert_same(got, duck(b), sql)
    flags = m.select(*[(F.upper(F.trim("move_type")) == t).cast("int").alias(t) for t in ["IN", "OUT", "ADJUST"]])
    got = agg.unpivot_rank(flags, ["IN", "OUT", "ADJUST"])
    sql = """WITH s AS (SELECT t AS name, count(*) FILTER (WHERE upper(trim(move_type)) = t) total
                        FROM stock_moves, (VALUES ('IN'), ('OUT'), ('ADJUST')) v(t) GROUP BY 1)
             SELECT name, total, rank() OVER (ORDER BY total DESC) FROM s"""
    assert_same(got, duck(b), sql)
    members = read_table(spark, b, "members")
    ev = read_table(spark, b, "web_events").withColumnRenamed("user_id", "member_id").filter(F.col("member_id").isNotNull())
    got = agg.share_of_population(ev, "device", "member_id", members)
    sql = """SELECT device, count(DISTINCT user_id), round(count(DISTINCT user_id) * 100.0 / (SELECT count(DISTINCT member_id)
             FROM members), 2) FROM web_events WHERE user_id IS NOT NULL GROUP BY 1"""
    assert_same(got, duck(b), sql)
    got = agg.group_benchmark(m.select("move_id", "warehouse", "q"), ["warehouse"], "q")
    sql = """SELECT move_id, warehouse, CAST(quantity AS BIGINT), avg(quantity) OVER (PARTITION BY warehouse),
             quantity - avg(quantity) OVER (PARTITION BY warehouse) FROM stock_moves"""
    assert_same(got, duck(b), sql)


@pytest.mark.parametrize("base", BASES)
def test_first_period_running_percentile_standings_and_mode(spark, base):
    b = data_dir(base)
    o = _orders(spark, b)
    got = agg.first_period_rows(o, "member_id", F.to_date(F.date_trunc("month", "order_time")))
    sql = f"""SELECT order_id, member_id, order_time, amount FROM (SELECT *, CAST(date_trunc('month', timezone('UTC', order_time)) AS DATE) p,
              min(CAST(date_trunc('month', timezone('UTC', order_time)) AS DATE)) OVER (PARTITION BY member_id) f FROM {O} o)
              WHERE p = f"""
    assert_same(got, duck(b), sql)
    got = agg.period_running_percentile(o, ["member_id"], "order_time", "amount")
    sql = f"""WITH x AS (SELECT *, CAST(date_trunc('month', timezone('UTC', order_time)) AS DATE) AS month FROM {O} o)
              SELECT order_id, member_id, order_time, amount, month,
                     sum(amount) OVER (PARTITION BY member_id, month ORDER BY order_time RANGE UNBOUNDED PRECEDING),
                     percent_rank() OVER (PARTITION BY member_id, month ORDER BY amount) FROM x"""
    assert_same(got, duck(b), sql)
    imp = read_table(spark, b, "ad_impressions").select("user_id", "campaign_id", "placement", "country")
    matches = imp.select(F.col("placement").alias("a"), F.col("country").alias("b"),
                         F.when(F.col("user_id") % 3 == 0, F.col("placement")).when(F.col("user_id") % 3 == 1,
                                                                                    F.col("country")).alias("w"))
    got = agg.standings(matches, "a", "b", "w")
    sql = """WITH m AS (SELECT placement a, country b, CASE user_id % 3 WHEN 0 THEN placement WHEN 1 THEN country END w
                        FROM ad_impressions),
             s AS (SELECT a AS team, w FROM m UNION ALL SELECT b, w FROM m)
             SELECT team, count(*), count(*) FILTER (WHERE w = team), count(*) FILTER (WHERE w IS NOT NULL AND w <> team)
             FROM s GROUP BY 1"""
    assert_same(got, duck(b), sql)
    got = agg.top_frequent(imp, ["country"], "campaign_id", 1)
    sql = """WITH c AS (SELECT country, campaign_id, count(*) n FROM ad_impressions WHERE campaign_id IS NOT NULL GROUP BY 1, 2),
             r AS (SELECT *, n / sum(n) OVER (PARTITION BY country) share, rank() OVER (PARTITION BY country ORDER BY n DESC) rk
                   FROM c)
             SELECT * FROM r WHERE rk <= 1"""
    assert_same(got, duck(b), sql)


@pytest.mark.parametrize("base", BASES)
def test_top_growth_and_retention_ratio(spark, base):
    b = data_dir(base)
    daily = _moves(spark, b).groupBy("product_id", "moved_on").agg(F.sum("q").alias("q"))
    got = agg.top_growth(daily, "product_id", "moved_on", "q", 3, 3)
    sql = """WITH d AS (SELECT product_id, moved_on, sum(CAST(quantity AS BIGINT)) q FROM stock_moves GROUP BY 1, 2),
             g AS (SELECT product_id, moved_on,
                     CASE WHEN count(*) OVER (PARTITION BY product_id ORDER BY moved_on ROWS 5 PRECEDING) = 6
                          AND avg(q) OVER (PARTITION BY product_id ORDER BY moved_on ROWS BETWEEN 5 PRECEDING AND 3 PRECEDING) <> 0
                     THEN (avg(q) OVER (PARTITION BY product_id ORDER BY moved_on ROWS 2 PRECEDING)
                           - avg(q) OVER (PARTITION BY product_id ORDER BY moved_on ROWS BETWEEN 5 PRECEDING AND 3 PRECEDING))
                          / avg(q) OVER (PARTITION BY product_id ORDER BY moved_on ROWS BETWEEN 5 PRECEDING AND 3 PRECEDING)
                     END growth FROM d)
             SELECT * FROM g WHERE moved_on = (SELECT max(moved_on) FROM d) AND growth > 0
             ORDER BY growth DESC, product_id LIMIT 3"""
    assert_same(got, duck(b), sql)
    ev = read_table(spark, b, "web_events").filter(F.col("user_id").isNotNull())
    got = agg.retention_ratio(ev, "device", "user_id", "event_time", "2024-01-01", "2024-02-01")
    sql = """WITH a AS (SELECT DISTINCT device, user_id, CAST(date_trunc('month', timezone('UTC', event_time)) AS DATE) m
                        FROM web_events WHERE user_id IS NOT NULL),
             l AS (SELECT device, user_id, max(m) lm FROM a GROUP BY 1, 2),
             r AS (SELECT a.device,
                     count(*) FILTER (WHERE m = DATE '2024-01-01' AND lm > m) * 1.0
                       / nullif(count(*) FILTER (WHERE m = DATE '2024-01-01'), 0) ra,
                     count(*) FILTER (WHERE m = DATE '2024-02-01' AND lm > m) * 1.0
                       / nullif(count(*) FILTER (WHERE m = DATE '2024-02-01'), 0) rb
                   FROM a JOIN l USING (device, user_id) GROUP BY 1)
             SELECT device, coalesce(CASE WHEN coalesce(ra, 0) = 0 THEN 0.0 ELSE rb / ra END, 0.0) FROM r"""
    assert_same(got, duck(b), sql)


@pytest.mark.parametrize("base", BASES)
def test_leader_detail_and_dominant_segment(spark, base):
    b = data_dir(base)
    imp = read_table(spark, b, "ad_impressions")
    clicks = read_table(spark, b, "ad_clicks")
    got = agg.leader_detail(imp, clicks, "impression_id", "click_id", F.col("user_id").isNotNull(), 3)
    sql = """WITH c AS (SELECT i.impression_id, count(*) flags, count(*) FILTER (WHERE c.user_id IS NOT NULL) reviewed
                        FROM (SELECT DISTINCT impression_id FROM ad_impressions) i JOIN ad_clicks c USING (impression_id)
                        WHERE c.click_id IS NOT NULL GROUP BY 1)
             SELECT * FROM c WHERE flags >= (SELECT min(flags) FROM (SELECT flags FROM c ORDER BY flags DESC LIMIT 3))"""
    assert_same(got, duck(b), sql)
    ev = read_table(spark, b, "web_events").filter(F.col("user_id").isNotNull())
    got = agg.dominant_segment(ev, "device", "user_id", F.lower(F.trim("event_type")) == "page_view", 0.5)
    sql = """WITH u AS (SELECT user_id FROM web_events WHERE user_id IS NOT NULL GROUP BY 1
                        HAVING count(*) FILTER (WHERE lower(trim(event_type)) = 'page_view') * 1.0 / count(*) >= 0.5),
             s AS (SELECT device, count(DISTINCT user_id) users FROM web_events WHERE user_id IN (SELECT user_id FROM u)
                   GROUP BY 1)
             SELECT * FROM s WHERE users = (SELECT max(users) FROM s)"""
    assert_same(got, duck(b), sql)


@pytest.mark.parametrize("base", BASES)
def test_prorated_overrun(spark, base):
    b = data_dir(base)
    staff = read_table(spark, b, "staff").select("emp_id", "salary")
    # Made-up projects over the staff table: ten projects, members assigned by id.
    projects = spark.createDataFrame(
        [(p, 20000 + 15000 * p, f"2024-0{1 + p % 3}-01", f"2024-0{4 + p % 5}-15") for p in range(10)],
        "project_id int, budget int, start_date string, end_date string",
    ).withColumn("start_date", F.to_date("start_date")).withColumn("end_date", F.to_date("end_date"))
    assignments = staff.select((F.col("emp_id") % 10).cast("int").alias("project_id"), "emp_id").filter(
        F.col("emp_id") % 7 == 0
    )
    got = agg.prorated_overrun(projects, assignments, staff)
    con = duck(b)
    con.register("projects", projects.toPandas())
    sql = """SELECT p.project_id, p.budget,
                    ceil(sum(CAST(s.salary AS DECIMAL(18,2)) * CAST(datediff('day', p.start_date, p.end_date) AS DECIMAL(18,6))
                             / CAST(365 AS DECIMAL(18,6)))) c
             FROM projects p JOIN (SELECT emp_id % 10 AS project_id, emp_id FROM staff WHERE emp_id % 7 = 0) a USING (project_id)
             JOIN staff s USING (emp_id) GROUP BY 1, 2 HAVING p.budget < c"""
    assert_same(got, con, sql)


@pytest.mark.parametrize("base", BASES)
def test_main_category_ranking(spark, base):
    b = data_dir(base)
    got = agg.main_category_ranking(_moves(spark, b), "product_id", "warehouse", "q", 3)
    sql = """WITH per AS (SELECT product_id, warehouse, count(*) n, avg(CAST(quantity AS BIGINT)) m FROM stock_moves
                          WHERE warehouse IS NOT NULL GROUP BY 1, 2),
             main AS (SELECT product_id, warehouse FROM (SELECT *, row_number() OVER (PARTITION BY product_id
                          ORDER BY n DESC, m DESC NULLS LAST, warehouse) r FROM per) WHERE r = 1),
             means AS (SELECT product_id, avg(CAST(quantity AS BIGINT)) ms FROM stock_moves GROUP BY 1 HAVING ms IS NOT NULL),
             lead AS (SELECT * FROM means WHERE ms >= (SELECT min(ms) FROM (SELECT DISTINCT ms FROM means ORDER BY ms DESC LIMIT 3)))
             SELECT lead.product_id, lead.ms, main.warehouse FROM lead JOIN main USING (product_id)"""
    assert_same(got, duck(b), sql)
