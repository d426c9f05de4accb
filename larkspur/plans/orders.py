"""Order jobs over ``order_events`` (one row per status change of an order).

An order's member, time, amount and items are the same on all its rows, so
the order-level view is one grouped pass; its amount is the non-NULL amount.
Months and days are UTC.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.functions.text import normalized
from larkspur.functions.time import utc_month, utc_timestamp
from larkspur.operators.ordering import global_dense_rank, running_total
from larkspur.operators.scalars import attach_totals
from larkspur.session import fresh_dir
from larkspur.sources.files import write_partitioned
from larkspur.sources.tables import read_table

MONEY = "decimal(28,2)"


def order_view(spark: SparkSession, base_dir: str, with_items: bool = False) -> DataFrame:
    """One row per order_id: member_id, order_time, amount (non-NULL one) and optionally items."""
    ev = read_table(spark, base_dir, "order_events")
    aggs = [
        F.any_value("member_id").alias("member_id"),
        F.any_value("order_time").alias("order_time"),
        F.max("amount").alias("amount"),
    ]
    if with_items:
        aggs.append(F.any_value("items", ignoreNulls=True).alias("items"))
    return ev.groupBy("order_id").agg(*aggs)


def order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per item of each distinct order, NULL quantities dropped, with its revenue."""
    orders = order_view(spark, base_dir, with_items=True)
    lines = orders.select("order_id", "member_id", "order_time", F.explode("items").alias("it"))
    return lines.select(
        "order_id",
        "order_time",
        F.col("it.product_id").alias("product_id"),
        F.col("it.qty").alias("qty"),
        F.col("it.unit_price").alias("unit_price"),
    ).filter(F.col("qty").isNotNull()).withColumn("revenue", F.col("qty") * F.col("unit_price"))


ORDERS_SQL = "(SELECT order_id, any_value(member_id) AS member_id, any_value(order_time) AS order_time, max(amount) AS amount FROM order_events GROUP BY order_id)"
ITEMS_SQL = """(SELECT order_id, it.product_id AS product_id, it.qty AS qty, it.unit_price AS unit_price,
       it.qty * it.unit_price AS revenue
FROM (SELECT order_id, unnest(any_value(items)) AS it FROM order_events GROUP BY order_id)
WHERE it.qty IS NOT NULL)"""


def order_amount_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact interpolated quartiles, median and 90th percentile of order amounts per month."""
    orders = order_view(spark, base_dir).filter(F.col("amount").isNotNull())
    amount = F.col("amount").cast("double")
    p = F.percentile(amount, [0.25, 0.5, 0.75, 0.9])
    agg = orders.groupBy(utc_month("order_time").alias("month")).agg(F.count(F.lit(1)).alias("orders"), p.alias("p"))
    return agg.select(
        "month",
        "orders",
        F.col("p")[0].alias("p25"),
        F.col("p")[1].alias("median"),
        F.col("p")[2].alias("p75"),
        F.col("p")[3].alias("p90"),
    )


ORDER_AMOUNT_PERCENTILES_SQL = f"""
SELECT CAST(date_trunc('month', timezone('UTC', order_time)) AS DATE) AS month, count(*) AS orders,
       quantile_cont(CAST(amount AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(amount AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(amount AS DOUBLE), 0.75) AS p75, quantile_cont(CAST(amount AS DOUBLE), 0.9) AS p90
FROM {ORDERS_SQL} o WHERE amount IS NOT NULL GROUP BY 1
"""


def order_status_as_of(spark: SparkSession, base_dir: str, as_of: str = "2024-02-15 00:00:00") -> DataFrame:
    """Each order's status at ``as_of``, or 'unknown' when it had none yet; a single grouped pass."""
    ev = read_table(spark, base_dir, "order_events")
    cutoff = utc_timestamp(as_of)
    known = F.when(F.col("updated_at") <= cutoff, F.col("updated_at"))
    agg = ev.groupBy("order_id").agg(F.max_by(F.struct("status", "updated_at"), known).alias("s"), F.max(known).alias("k"))
    return agg.select(
        "order_id",
        F.when(F.col("k").isNotNull(), F.col("s.status")).otherwise(F.lit("unknown")).alias("status"),
        F.when(F.col("k").isNotNull(), F.col("s.updated_at")).alias("status_since"),
    )


ORDER_STATUS_AS_OF_SQL = """
WITH o AS (SELECT DISTINCT order_id FROM order_events),
s AS (
  SELECT order_id, arg_max(status, updated_at) AS status, max(updated_at) AS status_since FROM order_events
  WHERE updated_at <= TIMESTAMPTZ '2024-02-15 00:00:00+00' GROUP BY order_id
)
SELECT o.order_id, coalesce(s.status, 'unknown') AS status, s.status_since FROM o LEFT JOIN s USING (order_id)
"""


def category_revenue_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue at product, subcategory, category and total level with each share of its parent."""
    items = order_items(spark, base_dir)
    products = read_table(spark, base_dir, "products").select("product_id", "category", "subcategory")
    joined = items.join(products, "product_id")
    rolled = joined.rollup("category", "subcategory", "product_id").agg(
        F.sum("revenue").alias("revenue"), F.grouping_id().alias("gid")
    )
    level = (
        F.when(F.col("gid") == 0, "product")
        .when(F.col("gid") == 1, "subcategory")
        .when(F.col("gid") == 3, "category")
        .otherwise("total")
    )
    sub_total = F.max(F.when(F.col("gid") == 1, F.col("revenue"))).over(Window.partitionBy("category", "subcategory"))
    cat_total = F.max(F.when(F.col("gid") == 3, F.col("revenue"))).over(Window.partitionBy("category"))
    # The grand total is one row: broadcast it beside every row instead of a window
    # over the whole table, which would pull all rows into one task.
    total = rolled.filter(F.col("gid") == 7).select(F.col("revenue").alias("__grand"))
    rolled = attach_totals(rolled, total)
    grand = F.col("__grand")
    parent = (
        F.when(F.col("gid") == 0, sub_total).when(F.col("gid") == 1, cat_total).when(F.col("gid") == 3, grand)
        .otherwise(F.col("revenue"))
    )
    return rolled.select(
        level.alias("level"),
        "category",
        "subcategory",
        "product_id",
        "revenue",
        F.round(F.try_divide(F.col("revenue") * 100.0, parent), 2).alias("pct_of_parent"),
    )


CATEGORY_REVENUE_ROLLUP_SQL = f"""
WITH j AS (
  SELECT p.category, p.subcategory, i.product_id, i.revenue FROM {ITEMS_SQL} i JOIN products p USING (product_id)
), r AS (
  SELECT category, subcategory, product_id, sum(revenue) AS revenue,
         grouping(category, subcategory, product_id) AS gid
  FROM j GROUP BY ROLLUP (category, subcategory, product_id)
)
SELECT CASE gid WHEN 0 THEN 'product' WHEN 1 THEN 'subcategory' WHEN 3 THEN 'category' ELSE 'total' END AS level,
       c.category, c.subcategory, c.product_id, c.revenue,
       round(100.0 * c.revenue / CASE gid
         WHEN 0 THEN (SELECT revenue FROM r x WHERE x.gid = 1 AND x.category = c.category AND x.subcategory = c.subcategory)
         WHEN 1 THEN (SELECT revenue FROM r x WHERE x.gid = 3 AND x.category = c.category)
         WHEN 3 THEN (SELECT revenue FROM r x WHERE x.gid = 7)
         ELSE c.revenue END, 2) AS pct_of_parent
FROM r c
"""


def spend_rank_shift(spark: SparkSession, base_dir: str, first: str = "2024-01-01", second: str = "2024-02-01") -> DataFrame:
    """Members whose dense spend rank improved from one month to the next (absence is zero spend)."""
    m1, m2 = F.lit(first).cast("date"), F.lit(second).cast("date")
    lo, hi = utc_timestamp(first), utc_timestamp(_next_month(second))
    orders = order_view(spark, base_dir).filter((F.col("order_time") >= lo) & (F.col("order_time") < hi))
    month = utc_month("order_time")
    spend = orders.groupBy("member_id").agg(
        F.coalesce(F.sum(F.when(month == m1, F.col("amount"))), F.lit(0)).cast(MONEY).alias("jan_spend"),
        F.coalesce(F.sum(F.when(month == m2, F.col("amount"))), F.lit(0)).cast(MONEY).alias("feb_spend"),
    )
    ranked = global_dense_rank(global_dense_rank(spend, "jan_spend", out="jan_rank"), "feb_spend", out="feb_rank")
    return ranked.filter(F.col("feb_rank") < F.col("jan_rank")).select(
        "member_id", "jan_spend", "feb_spend", "jan_rank", "feb_rank"
    )


def _next_month(day: str) -> str:
    d = datetime.fromisoformat(day)
    return datetime(d.year + d.month // 12, d.month % 12 + 1, 1).date().isoformat()


SPEND_RANK_SHIFT_SQL = f"""
WITH o AS (SELECT * FROM {ORDERS_SQL} x
           WHERE timezone('UTC', order_time) >= TIMESTAMP '2024-01-01' AND timezone('UTC', order_time) < TIMESTAMP '2024-03-01'),
s AS (
  SELECT member_id,
    CAST(coalesce(sum(amount) FILTER (WHERE timezone('UTC', order_time) < TIMESTAMP '2024-02-01'), 0) AS DECIMAL(28,2)) AS jan_spend,
    CAST(coalesce(sum(amount) FILTER (WHERE timezone('UTC', order_time) >= TIMESTAMP '2024-02-01'), 0) AS DECIMAL(28,2)) AS feb_spend
  FROM o GROUP BY member_id
), r AS (
  SELECT *, CAST(dense_rank() OVER (ORDER BY jan_spend DESC) AS INTEGER) AS jan_rank,
            CAST(dense_rank() OVER (ORDER BY feb_spend DESC) AS INTEGER) AS feb_rank FROM s
)
SELECT * FROM r WHERE feb_rank < jan_rank
"""


def top_spend_increase(spark: SparkSession, base_dir: str, top: int = 3) -> DataFrame:
    """The members with the largest rise in mean monthly order amount between consecutive active months."""
    orders = order_view(spark, base_dir).filter(F.col("amount").isNotNull())
    monthly = orders.groupBy("member_id", utc_month("order_time").alias("month")).agg(
        F.avg(F.col("amount").cast("double")).alias("mean"), F.sum("amount").alias("total")
    )
    w = Window.partitionBy("member_id").orderBy("month")
    rises = monthly.withColumn("rise", F.col("mean") - F.lag("mean").over(w))
    per_member = rises.groupBy("member_id").agg(
        F.max("rise").alias("best_rise"), F.sum("total").cast(MONEY).alias("lifetime_amount")
    ).filter(F.col("best_rise").isNotNull())
    leaders = per_member.orderBy(F.col("best_rise").desc(), F.col("lifetime_amount").desc(), F.col("member_id")).limit(top)
    return leaders.select(
        F.row_number()
        .over(Window.orderBy(F.col("best_rise").desc(), F.col("lifetime_amount").desc(), F.col("member_id")))
        .cast("int")
        .alias("place"),
        "member_id",
        "best_rise",
        "lifetime_amount",
    )


TOP_SPEND_INCREASE_SQL = f"""
WITH o AS (SELECT * FROM {ORDERS_SQL} x WHERE amount IS NOT NULL),
m AS (SELECT member_id, date_trunc('month', timezone('UTC', order_time)) AS month,
             avg(CAST(amount AS DOUBLE)) AS mean FROM o GROUP BY 1, 2),
r AS (SELECT member_id, mean - lag(mean) OVER (PARTITION BY member_id ORDER BY month) AS rise FROM m),
b AS (SELECT member_id, max(rise) AS best_rise FROM r GROUP BY member_id HAVING max(rise) IS NOT NULL),
l AS (SELECT member_id, CAST(sum(amount) AS DECIMAL(28,2)) AS lifetime_amount FROM o GROUP BY member_id)
SELECT CAST(row_number() OVER (ORDER BY best_rise DESC, lifetime_amount DESC, member_id) AS INTEGER) AS place,
       b.member_id, best_rise, lifetime_amount
FROM b JOIN l USING (member_id)
ORDER BY place LIMIT 3
"""


def running_member_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each member's cumulative spend after every order; orders at one instant share a total."""
    orders = order_view(spark, base_dir).filter(F.col("amount").isNotNull())
    totals = running_total(orders, ["member_id"], utc_month("order_time"), "order_time", "amount", out="running_total")
    return totals.select(
        "order_id", "member_id", "order_time", "amount", F.col("running_total").cast(MONEY).alias("running_total")
    )


RUNNING_MEMBER_SPEND_SQL = f"""
SELECT order_id, member_id, order_time, amount,
       CAST(sum(amount) OVER (PARTITION BY member_id ORDER BY order_time
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS running_total
FROM {ORDERS_SQL} o WHERE amount IS NOT NULL
"""

VALUE_BANDS = ["low", "mid", "high"]


def order_value_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per value band (low < 50 <= mid <= 200 < high); empty bands give 0."""
    orders = order_view(spark, base_dir).filter(F.col("amount").isNotNull())
    a = F.col("amount")
    counts = orders.agg(
        F.count_if(a < 50).alias("low"), F.count_if((a >= 50) & (a <= 200)).alias("mid"), F.count_if(a > 200).alias("high")
    )
    return counts.unpivot([], VALUE_BANDS, "band", "orders")


ORDER_VALUE_BANDS_SQL = f"""
WITH o AS (SELECT * FROM {ORDERS_SQL} x WHERE amount IS NOT NULL)
SELECT 'low' AS band, count(*) FILTER (WHERE amount < 50) AS orders FROM o
UNION ALL SELECT 'mid', count(*) FILTER (WHERE amount >= 50 AND amount <= 200) FROM o
UNION ALL SELECT 'high', count(*) FILTER (WHERE amount > 200) FROM o
"""


def flatten_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per item with its 1-based position; orders without items keep one row."""
    orders = order_view(spark, base_dir, with_items=True)
    exploded = orders.select("order_id", "member_id", "order_time", F.posexplode_outer("items").alias("pos", "it"))
    return exploded.select(
        "order_id",
        "member_id",
        "order_time",
        F.when(F.col("it").isNotNull(), F.col("pos") + 1).cast("int").alias("position"),
        F.col("it.product_id").alias("product_id"),
        F.col("it.qty").alias("qty"),
        F.col("it.unit_price").alias("unit_price"),
    )


FLATTEN_ORDER_ITEMS_SQL = """
WITH o AS (SELECT order_id, any_value(member_id) AS member_id, any_value(order_time) AS order_time,
                  any_value(items) AS items FROM order_events GROUP BY order_id),
e AS (SELECT order_id, member_id, order_time, CAST(generate_subscripts(items, 1) AS INTEGER) AS position,
             unnest(items) AS it FROM o WHERE len(items) > 0)
SELECT order_id, member_id, order_time, position, it.product_id, it.qty, it.unit_price FROM e
UNION ALL
SELECT order_id, member_id, order_time, NULL, NULL, NULL, NULL FROM o WHERE items IS NULL OR len(items) = 0
"""


def loyalty_rank(spark: SparkSession, base_dir: str, as_of: str = "2024-04-01 00:00:00", days: int = 90) -> DataFrame:
    """90-day orders, spend and returns per member, ranked by spend within the member's city."""
    end = datetime.fromisoformat(as_of).replace(tzinfo=timezone.utc)
    lo, hi = utc_timestamp(end - timedelta(days=days)), utc_timestamp(end)
    ev = read_table(spark, base_dir, "order_events").filter((F.col("order_time") >= lo) & (F.col("order_time") < hi))
    orders = ev.groupBy("order_id").agg(
        F.any_value("member_id").alias("member_id"),
        F.max("amount").alias("amount"),
        F.bool_or(normalized("status") == "returned").alias("returned"),
    )
    members = read_table(spark, base_dir, "members").select("member_id", normalized("city").alias("city"))
    per_member = (
        orders.join(members, "member_id")
        .groupBy("member_id", "city")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("total_amount"),
            F.count_if("returned").alias("returns"),
        )
    )
    return per_member.withColumn(
        "city_rank", F.rank().over(Window.partitionBy("city").orderBy(F.col("total_amount").desc()))
    )


LOYALTY_RANK_SQL = """
WITH o AS (
  SELECT order_id, any_value(member_id) AS member_id, max(amount) AS amount,
         bool_or(lower(trim(status)) = 'returned') AS returned
  FROM order_events
  WHERE order_time >= TIMESTAMPTZ '2024-01-02 00:00:00+00' AND order_time < TIMESTAMPTZ '2024-04-01 00:00:00+00'
  GROUP BY order_id
), m AS (
  SELECT o.member_id, lower(trim(mb.city)) AS city, count(*) AS orders,
         CAST(coalesce(sum(o.amount), 0) AS DECIMAL(28,2)) AS total_amount, count(*) FILTER (WHERE returned) AS returns
  FROM o JOIN members mb ON mb.member_id = o.member_id GROUP BY 1, 2
)
SELECT *, CAST(rank() OVER (PARTITION BY city ORDER BY total_amount DESC) AS INTEGER) AS city_rank FROM m
"""


def recent_city_totals_frame(spark: SparkSession, base_dir: str, as_of: str = "2024-04-01 00:00:00", days: int = 30) -> DataFrame:
    """Order count, buyers and spend per normalised city over the 30 days before ``as_of``."""
    end = datetime.fromisoformat(as_of).replace(tzinfo=timezone.utc)
    lo, hi = utc_timestamp(end - timedelta(days=days)), utc_timestamp(end)
    ev = read_table(spark, base_dir, "order_events").filter((F.col("order_time") >= lo) & (F.col("order_time") < hi))
    orders = ev.groupBy("order_id").agg(F.any_value("member_id").alias("member_id"), F.max("amount").alias("amount"))
    members = read_table(spark, base_dir, "members").select("member_id", normalized("city").alias("city"))
    return (
        orders.join(members, "member_id")
        .groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.countDistinct("member_id").alias("buyers"),
            F.sum("amount").cast(MONEY).alias("total_amount"),
        )
    )


def recent_city_totals(spark: SparkSession, base_dir: str, as_of: str = "2024-04-01 00:00:00", out_dir: str | None = None) -> DataFrame:
    """The 30-day city totals, written as files partitioned by city and read back."""
    frame = recent_city_totals_frame(spark, base_dir, as_of)
    path = out_dir or fresh_dir(spark, "recent_city_totals")
    return write_partitioned(frame, path, ["city"]).select("city", "orders", "buyers", "total_amount")


RECENT_CITY_TOTALS_SQL = """
WITH o AS (
  SELECT order_id, any_value(member_id) AS member_id, max(amount) AS amount FROM order_events
  WHERE order_time >= TIMESTAMPTZ '2024-03-02 00:00:00+00' AND order_time < TIMESTAMPTZ '2024-04-01 00:00:00+00'
  GROUP BY order_id
)
SELECT lower(trim(m.city)) AS city, count(*) AS orders, count(DISTINCT o.member_id) AS buyers,
       CAST(sum(o.amount) AS DECIMAL(28,2)) AS total_amount
FROM o JOIN members m ON m.member_id = o.member_id GROUP BY 1
"""


def category_totals_with_leader(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category total quantity and revenue beside its top-revenue product(s)."""
    items = order_items(spark, base_dir)
    products = read_table(spark, base_dir, "products").select("product_id", "category")
    per_product = items.join(products, "product_id").groupBy("category", "product_id").agg(
        F.sum("qty").alias("qty"), F.sum("revenue").alias("revenue")
    )
    w = Window.partitionBy("category")
    ranked = (
        per_product.withColumn("category_qty", F.sum("qty").over(w))
        .withColumn("category_revenue", F.sum("revenue").over(w))
        .withColumn("best", F.max("revenue").over(w))
    )
    return ranked.filter(F.col("revenue") == F.col("best")).select(
        "category",
        F.col("category_qty").cast("long").alias("category_qty"),
        "category_revenue",
        F.col("product_id").alias("top_product_id"),
        F.col("revenue").alias("top_revenue"),
    )


CATEGORY_TOTALS_WITH_LEADER_SQL = f"""
WITH p AS (
  SELECT pr.category, i.product_id, sum(i.qty) AS qty, sum(i.revenue) AS revenue
  FROM {ITEMS_SQL} i JOIN products pr USING (product_id) GROUP BY 1, 2
), c AS (
  SELECT *, sum(qty) OVER (PARTITION BY category) AS category_qty,
            sum(revenue) OVER (PARTITION BY category) AS category_revenue,
            max(revenue) OVER (PARTITION BY category) AS best FROM p
)
SELECT category, CAST(category_qty AS BIGINT) AS category_qty, category_revenue,
       product_id AS top_product_id, revenue AS top_revenue
FROM c WHERE revenue = best
"""


def top_members_per_city(spark: SparkSession, base_dir: str, top: int = 3) -> DataFrame:
    """The biggest-spending members of each city, ties at the cut-off kept.

    The rank filter lets Spark cut each city to its leaders before the shuffle.
    """
    orders = order_view(spark, base_dir).filter(F.col("amount").isNotNull())
    spend = orders.groupBy("member_id").agg(F.sum("amount").cast(MONEY).alias("spend"))
    members = read_table(spark, base_dir, "members").select("member_id", normalized("city").alias("city"))
    joined = spend.join(members, "member_id").filter(F.col("city").isNotNull())
    ranked = joined.withColumn("rank", F.rank().over(Window.partitionBy("city").orderBy(F.col("spend").desc())))
    return ranked.filter(F.col("rank") <= top).select("city", "member_id", "spend", "rank")


TOP_MEMBERS_PER_CITY_SQL = f"""
WITH s AS (SELECT member_id, CAST(sum(amount) AS DECIMAL(28,2)) AS spend FROM {ORDERS_SQL} o
           WHERE amount IS NOT NULL GROUP BY member_id),
j AS (SELECT lower(trim(m.city)) AS city, s.member_id, s.spend FROM s JOIN members m USING (member_id)
      WHERE m.city IS NOT NULL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY city ORDER BY spend DESC) AS INTEGER) AS rank FROM j)
SELECT * FROM r WHERE rank <= 3
"""


def monthly_revenue_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue of orders not cancelled at their latest status, with month-on-month growth."""
    ev = read_table(spark, base_dir, "order_events")
    orders = ev.groupBy("order_id").agg(
        F.any_value("order_time").alias("order_time"),
        F.max("amount").alias("amount"),
        F.max_by("status", "updated_at").alias("latest_status"),
    )
    kept = orders.filter(normalized("latest_status") != "cancelled")
    monthly = kept.groupBy(utc_month("order_time").alias("month")).agg(F.sum("amount").cast(MONEY).alias("revenue"))
    prev = monthly.select(F.add_months("month", 1).alias("month"), F.col("revenue").alias("prev_revenue"))
    joined = monthly.join(prev, "month", "left")
    change = (F.col("revenue") - F.col("prev_revenue")).cast(MONEY)
    return joined.select(
        "month",
        "revenue",
        "prev_revenue",
        change.alias("change"),
        F.round(F.try_divide(change.cast("double") * 100.0, F.col("prev_revenue").cast("double")), 2).alias("growth_pct"),
    ).withColumn("growth_pct", F.when(F.col("prev_revenue") != 0, F.col("growth_pct")))


MONTHLY_REVENUE_GROWTH_SQL = """
WITH o AS (
  SELECT order_id, any_value(order_time) AS order_time, max(amount) AS amount,
         arg_max(status, updated_at) AS latest_status
  FROM order_events GROUP BY order_id
), m AS (
  SELECT CAST(date_trunc('month', timezone('UTC', order_time)) AS DATE) AS month,
         CAST(sum(amount) AS DECIMAL(28,2)) AS revenue
  FROM o WHERE lower(trim(latest_status)) <> 'cancelled' GROUP BY 1
)
SELECT a.month, a.revenue, b.revenue AS prev_revenue, CAST(a.revenue - b.revenue AS DECIMAL(28,2)) AS change,
       CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL
            ELSE round(100.0 * CAST(a.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE), 2) END AS growth_pct
FROM m a LEFT JOIN m b ON b.month = a.month - INTERVAL 1 MONTH
"""


def baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (order_id, product_id) pairs from each distinct order's items."""
    orders = order_view(spark, base_dir, with_items=True)
    return (
        orders.select("order_id", F.explode("items.product_id").alias("product_id"))
        .filter(F.col("product_id").isNotNull())
        .distinct()
    )


def pair_counts(b: DataFrame) -> DataFrame:
    """Baskets holding each unordered product pair (a < b)."""
    left = b.select("order_id", F.col("product_id").alias("product_a"))
    right = b.select("order_id", F.col("product_id").alias("product_b"))
    return (
        left.join(right, "order_id")
        .filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def basket_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unordered product pairs bought together and the number of orders holding both."""
    return pair_counts(baskets(spark, base_dir))


BASKETS_SQL = """(SELECT DISTINCT order_id, pid AS product_id FROM (
  SELECT order_id, unnest(any_value(items)).product_id AS pid FROM order_events GROUP BY order_id) WHERE pid IS NOT NULL)"""

BASKET_PAIRS_SQL = f"""
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
FROM {BASKETS_SQL} a JOIN {BASKETS_SQL} b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2
"""


def basket_rules(spark: SparkSession, base_dir: str, min_orders: int = 3) -> DataFrame:
    """Pairs in at least three baskets with support and both confidences, in percent."""
    b = baskets(spark, base_dir)
    pairs = pair_counts(b).filter(F.col("orders") >= min_orders)
    item_counts = b.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = read_table(spark, base_dir, "order_events").agg(F.countDistinct("order_id").alias("total"))
    joined = (
        pairs.join(item_counts.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_a")), "product_a")
        .join(item_counts.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_b")), "product_b")
    )
    joined = attach_totals(joined, total)
    return joined.select(
        "product_a",
        "product_b",
        F.col("orders").alias("pair_orders"),
        F.round(F.col("orders") * 100.0 / F.col("total"), 1).alias("support_pct"),
        F.round(F.col("orders") * 100.0 / F.col("n_a"), 1).alias("conf_a_b"),
        F.round(F.col("orders") * 100.0 / F.col("n_b"), 1).alias("conf_b_a"),
    )


BASKET_RULES_SQL = f"""
WITH b AS {BASKETS_SQL},
p AS (SELECT a.product_id AS product_a, c.product_id AS product_b, count(*) AS pair_orders
      FROM b a JOIN b c ON a.order_id = c.order_id AND a.product_id < c.product_id GROUP BY 1, 2 HAVING count(*) >= 3),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
t AS (SELECT count(DISTINCT order_id) AS total FROM order_events)
SELECT product_a, product_b, pair_orders, round(100.0 * pair_orders / total, 1) AS support_pct,
       round(100.0 * pair_orders / na.n, 1) AS conf_a_b, round(100.0 * pair_orders / nb.n, 1) AS conf_b_a
FROM p JOIN n na ON na.product_id = p.product_a JOIN n nb ON nb.product_id = p.product_b, t
"""


def members_without_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members whose id appears in no order row (anti join)."""
    members = read_table(spark, base_dir, "members").select("member_id", "signup_date", "plan")
    orders = read_table(spark, base_dir, "order_events").select("member_id")
    return members.join(orders, "member_id", "left_anti")


MEMBERS_WITHOUT_ORDERS_SQL = """
SELECT member_id, signup_date, plan FROM members m
WHERE NOT EXISTS (SELECT 1 FROM order_events o WHERE o.member_id = m.member_id)
"""
