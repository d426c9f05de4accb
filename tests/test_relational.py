"""Generic ranking, top-k, set and lookup operators against DuckDB statements of the same results."""

import pytest
from pyspark.sql import functions as F

from larkspur.operators import relational as rel
from larkspur.plans.orders import ORDERS_SQL, order_view
from larkspur.sources.tables import read_table
from tests.compare import assert_same, data_dir, duck

BASES = ["sf0.01", "odd"]


def _orders(spark, base):
    return order_view(spark, base).filter(F.col("amount").isNotNull()).withColumn("amount", F.col("amount").cast("double"))


O = f"(SELECT order_id, member_id, order_time, CAST(amount AS DOUBLE) AS amount FROM {ORDERS_SQL} x WHERE amount IS NOT NULL)"


@pytest.mark.parametrize("base", BASES)
@pytest.mark.parametrize("method", ["row_number", "rank", "dense_rank"])
def test_top_n_per_group(spark, base, method):
    b = data_dir(base)
    got = rel.top_n_per_group(_orders(spark, b), ["member_id"], [F.col("amount").desc(), "order_id"] if method == "row_number"
                              else [F.col("amount").desc()], 2, method)
    order = "amount DESC, order_id" if method == "row_number" else "amount DESC"
    sql = f"""SELECT * FROM (SELECT *, CAST({method}() OVER (PARTITION BY member_id ORDER BY {order}) AS INTEGER) AS rank
              FROM {O} o) WHERE rank <= 2"""
    assert_same(got.select("order_id", "member_id", "order_time", "amount", "rank"), duck(b), sql)


@pytest.mark.parametrize("base", BASES)
def test_top_k_with_ties(spark, base):
    b = data_dir(base)
    got = rel.top_k_with_ties(_orders(spark, b), "amount", 5)
    sql = f"SELECT * FROM {O} o WHERE amount >= (SELECT min(amount) FROM (SELECT amount FROM {O} p ORDER BY amount DESC LIMIT 5))"
    assert_same(got.select("order_id", "member_id", "order_time", "amount"), duck(b), sql)


@pytest.mark.parametrize("base", BASES)
def test_group_winner_keeps_ties(spark, base):
    b = data_dir(base)
    items = read_table(spark, b, "stock_moves").select("warehouse", "product_id", F.col("quantity").cast("long").alias("q"))
    got = rel.group_winner(items, ["warehouse"], "product_id", "q")
    sql = """WITH t AS (SELECT warehouse, product_id, sum(CAST(quantity AS BIGINT)) AS total FROM stock_moves
                        GROUP BY 1, 2)
             SELECT warehouse, product_id, total FROM (SELECT *, rank() OVER (PARTITION BY warehouse ORDER BY total DESC) r
                                                       FROM t) WHERE r = 1"""
    assert_same(got, duck(b), sql)


@pytest.mark.parametrize("base", BASES)
def test_nth_highest(spark, base):
    b = data_dir(base)
    got = rel.nth_highest(_orders(spark, b), ["member_id"], "amount", 2)
    sql = f"""SELECT member_id, amount FROM (SELECT member_id, amount,
                row_number() OVER (PARTITION BY member_id ORDER BY amount DESC) r
                FROM (SELECT DISTINCT member_id, amount FROM {O} o)) WHERE r = 2"""
    assert_same(got, duck(b), sql)


@pytest.mark.parametrize("base", BASES)
def test_previous_value_and_direction(spark, base):
    b = data_dir(base)
    o = _orders(spark, b)
    got = rel.previous_value(o, ["member_id"], ["order_time", "order_id"], "amount", 0.0)
    sql = f"""SELECT *, lag(amount, 1, 0.0) OVER w AS prev_amount, amount - lag(amount, 1, 0.0) OVER w AS amount_change
              FROM {O} o WINDOW w AS (PARTITION BY member_id ORDER BY order_time, order_id)"""
    assert_same(got.select("order_id", "member_id", "order_time", "amount", "prev_amount", "amount_change"), duck(b), sql)
    got = rel.change_direction(o, ["member_id"], ["order_time", "order_id"], "amount")
    sql = f"""SELECT order_id, member_id, order_time, amount, CASE WHEN amount > p THEN 'Increase'
                     WHEN amount < p THEN 'Decrease' ELSE 'Unchanged' END AS direction
              FROM (SELECT *, lag(amount) OVER w AS p, row_number() OVER w AS rn FROM {O} o
                    WINDOW w AS (PARTITION BY member_id ORDER BY order_time, order_id)) WHERE rn > 1"""
    assert_same(got.select("order_id", "member_id", "order_time", "amount", "direction"), duck(b), sql)


@pytest.mark.parametrize("base", BASES)
@pytest.mark.parametrize("full_only", [False, True])
def test_rolling_rows(spark, base, full_only):
    b = data_dir(base)
    got = rel.rolling_rows(_orders(spark, b), ["member_id"], ["order_time", "order_id"], "amount", 2, 0, full_only)
    sql = f"""SELECT order_id, member_id, order_time, amount, sum(amount) OVER w, avg(amount) OVER w, max(amount) OVER w
              FROM {O} o WINDOW w AS (PARTITION BY member_id ORDER BY order_time, order_id
                                     ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
              QUALIFY {'count(*) OVER w = 3' if full_only else 'true'}"""
    cols = ["order_id", "member_id", "order_time", "amount", "amount_sum", "amount_mean", "amount_max"]
    assert_same(got.select(*cols), duck(b), sql)


@pytest.mark.parametrize("base", BASES)
def test_band_counts_and_pivot(spark, base):
    b = data_dir(base)
    got = rel.band_counts(_orders(spark, b), "amount", [("low", None, 49.99), ("mid", 50, 200), ("high", 200.01, None)])
    sql = f"""SELECT 'low', count(*) FILTER (WHERE amount <= 49.99) FROM {O} o
              UNION ALL SELECT 'mid', count(*) FILTER (WHERE amount BETWEEN 50 AND 200) FROM {O} o
              UNION ALL SELECT 'high', count(*) FILTER (WHERE amount >= 200.01) FROM {O} o"""
    assert_same(got, duck(b), sql)
    ev = read_table(spark, b, "order_events")
    got = rel.pivot_counts(ev, ["member_id"], "status", ["placed", "paid", "shipped", "delivered", "cancelled"])
    sql = """SELECT member_id, count(*) FILTER (WHERE status = 'placed'), count(*) FILTER (WHERE status = 'paid'),
                    count(*) FILTER (WHERE status = 'shipped'), count(*) FILTER (WHERE status = 'delivered'),
                    count(*) FILTER (WHERE status = 'cancelled'), count(*) FROM order_events GROUP BY 1"""
    assert_same(got, duck(b), sql)


@pytest.mark.parametrize("base", BASES)
def test_salted_sum_equals_plain_sum(spark, base):
    b = data_dir(base)
    got = rel.salted_sum(_orders(spark, b), ["member_id"], "amount", "order_id", 25)
    sql = f"SELECT member_id, sum(amount), count(*) FROM {O} o GROUP BY 1"
    assert_same(got, duck(b), sql)


@pytest.mark.parametrize("base", BASES)
def test_count_histogram_with_zero_bucket(spark, base):
    b = data_dir(base)
    members = read_table(spark, b, "members")
    got = rel.count_histogram(_orders(spark, b), "member_id", members)
    sql = f"""SELECT coalesce(n, 0) AS c, count(*) FROM members m
              LEFT JOIN (SELECT member_id, count(*) AS n FROM {O} o GROUP BY 1) x USING (member_id) GROUP BY 1"""
    assert_same(got, duck(b), sql)


@pytest.mark.parametrize("base", BASES)
def test_dedup_priority_and_primary_row(spark, base):
    b = data_dir(base)
    ev = read_table(spark, b, "web_events").select("event_id", "device", "ingested_at")
    got = rel.dedup_priority(ev, ["event_id"], "device", ["mobile", "desktop"], "ingested_at")
    sql = """SELECT event_id, device, ingested_at FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY
               CASE device WHEN 'mobile' THEN 0 WHEN 'desktop' THEN 1 END NULLS LAST, ingested_at) r FROM web_events)
             WHERE r = 1"""
    assert_same(got.select("event_id", F.col("ingested_at")), duck(b), f"SELECT event_id, ingested_at FROM ({sql})")
    flagged = ev.withColumn("flag", F.col("device") == "mobile")
    got = rel.primary_row(flagged, "event_id", "flag")
    sql = """SELECT event_id, device, ingested_at FROM (SELECT *, count(*) OVER (PARTITION BY event_id) n FROM web_events)
             WHERE coalesce(device = 'mobile', false) OR n = 1"""
    assert_same(got.drop("flag"), duck(b), sql)


@pytest.mark.parametrize("base", BASES)
def test_degree_shortfall_and_division(spark, base):
    b = data_dir(base)
    staff = read_table(spark, b, "staff").select("emp_id", "manager_id")
    assert_same(rel.degree_counts(staff, "emp_id", "manager_id"), duck(b),
                """SELECT node, count(*) FROM (SELECT emp_id AS node FROM staff UNION ALL SELECT manager_id FROM staff)
                   WHERE node IS NOT NULL GROUP BY 1""")
    moves = read_table(spark, b, "stock_moves")
    need = moves.filter(F.col("move_type") == "OUT").select("product_id")
    have = moves.filter(F.col("move_type") == "IN").select("product_id")
    assert_same(rel.multiset_shortfall(need, have, "product_id"), duck(b),
                """WITH n AS (SELECT product_id, count(*) c FROM stock_moves WHERE move_type = 'OUT' GROUP BY 1),
                        h AS (SELECT product_id, count(*) c FROM stock_moves WHERE move_type = 'IN' GROUP BY 1)
                   SELECT n.product_id, n.c - coalesce(h.c, 0) FROM n LEFT JOIN h USING (product_id)
                   WHERE n.c > coalesce(h.c, 0)""")
    required = moves.select("warehouse").distinct()
    assert_same(rel.covers_all(moves, "product_id", "warehouse", required), duck(b),
                """SELECT product_id FROM stock_moves GROUP BY 1
                   HAVING count(DISTINCT warehouse) = (SELECT count(DISTINCT warehouse) FROM stock_moves)""")


@pytest.mark.parametrize("base", BASES)
def test_compare_to_offset_and_complement_pairs(spark, base):
    b = data_dir(base)
    moves = read_table(spark, b, "stock_moves").groupBy("product_id", "moved_on").agg(
        F.sum("quantity").cast("long").alias("q")
    )
    got = rel.compare_to_offset(moves, ["product_id"], "moved_on", "q", 1)
    sql = """WITH d AS (SELECT product_id, moved_on, CAST(sum(quantity) AS BIGINT) q FROM stock_moves GROUP BY 1, 2)
             SELECT a.product_id, a.moved_on, a.q, b.q FROM d a JOIN d b
             ON a.product_id = b.product_id AND b.moved_on = a.moved_on - INTERVAL 1 DAY WHERE a.q > b.q"""
    assert_same(got.select("product_id", "moved_on", "q", "q_before"), duck(b), sql)
    rows = read_table(spark, b, "stock_moves").select("warehouse", "move_id", F.col("quantity").cast("long").alias("q"))
    got = rel.complement_pairs(rows, ["warehouse"], "move_id", "q", 10)
    sql = """SELECT a.warehouse, a.move_id, CAST(a.quantity AS BIGINT), b.move_id, CAST(b.quantity AS BIGINT)
             FROM stock_moves a JOIN stock_moves b ON a.warehouse = b.warehouse AND a.move_id < b.move_id
             AND CAST(a.quantity AS BIGINT) + CAST(b.quantity AS BIGINT) = 10"""
    assert_same(got.select("warehouse", "id_a", "amount_a", "id_b", "amount_b"), duck(b), sql)


@pytest.mark.parametrize("base", BASES)
def test_percentile_and_key_count_filters(spark, base):
    b = data_dir(base)
    got = rel.filter_by_percentile(_orders(spark, b), ["member_id"], "amount", 0.75)
    sql = f"""SELECT o.* FROM {O} o JOIN (SELECT member_id, quantile_cont(amount, 0.75) c FROM {O} p GROUP BY 1) q
              USING (member_id) WHERE o.amount >= q.c"""
    assert_same(got.select("order_id", "member_id", "order_time", "amount"), duck(b), sql)
    ev = read_table(spark, b, "web_events").select("event_id", "user_id", "ingested_at")
    got = rel.filter_by_key_count(ev, {"event_id": "repeated", "user_id": "unique"})
    sql = """SELECT event_id, user_id, ingested_at FROM (SELECT *, count(*) OVER (PARTITION BY event_id) a,
             count(*) OVER (PARTITION BY user_id) b FROM web_events) WHERE a > 1 AND b = 1"""
    assert_same(got, duck(b), sql)


@pytest.mark.parametrize("base", BASES)
def test_swap_rate_and_net_change(spark, base):
    b = data_dir(base)
    staff = read_table(spark, b, "staff").select("emp_id", "emp_name")
    got = rel.swap_adjacent(staff, "emp_id")
    sql = """SELECT CASE WHEN emp_id % 2 = 1 AND emp_id < (SELECT max(emp_id) FROM staff) THEN emp_id + 1
                         WHEN emp_id % 2 = 0 THEN emp_id - 1 ELSE emp_id END, emp_name FROM staff"""
    assert_same(got, duck(b), sql)
    members = read_table(spark, b, "members")
    ev = read_table(spark, b, "web_events").withColumnRenamed("user_id", "member_id")
    got = rel.conditional_rate(members, ev, "member_id", F.lower(F.trim("event_type")) == "purchase")
    sql = """SELECT m.member_id, round(coalesce(r, 0), 2) FROM (SELECT DISTINCT member_id FROM members) m LEFT JOIN
             (SELECT user_id, count(*) FILTER (WHERE lower(trim(event_type)) = 'purchase') * 100.0 / count(*) r
              FROM web_events GROUP BY 1) e ON e.user_id = m.member_id"""
    assert_same(got, duck(b), sql)
    month = F.date_format("order_time", "yyyy-MM")
    got = rel.period_net_change(_orders(spark, b), ["member_id"], month, "2024-01", "2024-02")
    sql = f"""SELECT member_id, count(*) FILTER (WHERE strftime(timezone('UTC', order_time), '%Y-%m') = '2024-02')
                     - count(*) FILTER (WHERE strftime(timezone('UTC', order_time), '%Y-%m') = '2024-01') FROM {O} o GROUP BY 1"""
    assert_same(got, duck(b), sql)


@pytest.mark.parametrize("base", BASES)
def test_middle_rows(spark, base):
    b = data_dir(base)
    got = rel.middle_rows(_orders(spark, b), "amount", "order_id")
    sql = f"""SELECT order_id, member_id, order_time, amount FROM (SELECT *, row_number() OVER (ORDER BY amount, order_id) p,
              count(*) OVER () n FROM {O} o) WHERE p = n // 2 OR p = n // 2 + 1"""
    assert_same(got.select("order_id", "member_id", "order_time", "amount"), duck(b), sql)
