"""Orders in their sequence: changes from order to order, revenue by day, and milestones of the shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.functions.time import utc_date, utc_month
from larkspur.operators.groups import carried_over
from larkspur.operators.ordering import running_total
from larkspur.plans.order_facts import latest_orders

MONEY = "decimal(28,2)"

LATEST_ORDERS_SQL = """(
  SELECT order_id, arg_max(member_id, updated_at) AS member_id, arg_max(order_time, updated_at) AS order_time,
         arg_max(amount, updated_at) FILTER (WHERE amount IS NOT NULL) AS amount
  FROM order_events GROUP BY order_id)"""


def order_value_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order but a member's first, with the amount of the order before it, the change and its direction."""
    orders = latest_orders(spark, base_dir).filter("amount is not null").drop("items").withColumn("month", utc_month("order_time"))
    # a busy member's orders are followed month by month; the last amount of earlier months is carried over
    place = F.struct("order_time", "order_id")
    earlier = carried_over(orders, ["member_id"], "month", F.max_by("amount", place), F.last, "last_amount")
    before = F.lag("amount").over(Window.partitionBy("member_id", "month").orderBy("order_time", "order_id"))
    change = F.col("amount") - F.col("previous_amount")
    return (
        earlier.withColumn("previous_amount", F.coalesce(before, "last_amount"))
        .filter("previous_amount is not null")
        .select(
            "order_id",
            "member_id",
            "order_time",
            "amount",
            "previous_amount",
            change.cast("decimal(13,2)").alias("change"),
            F.when(change > 0, "Increase").when(change < 0, "Decrease").otherwise("Unchanged").alias("direction"),
        )
    )


ORDER_VALUE_CHANGES_SQL = f"""
SELECT order_id, member_id, order_time, amount, previous_amount, amount - previous_amount AS change,
       CASE sign(amount - previous_amount) WHEN 1 THEN 'Increase' WHEN -1 THEN 'Decrease' ELSE 'Unchanged' END AS direction
FROM (SELECT *, lag(amount) OVER (PARTITION BY member_id ORDER BY order_time, order_id) AS previous_amount
      FROM {LATEST_ORDERS_SQL} WHERE amount IS NOT NULL)
WHERE previous_amount IS NOT NULL
"""


def latest_order_vs_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each member's latest order amount against the mean of all their earlier ones, in one grouped pass."""
    orders = latest_orders(spark, base_dir).filter("amount is not null")
    members = orders.groupBy("member_id").agg(
        F.max_by("amount", F.struct("order_time", "order_id")).alias("latest_amount"),
        F.sum("amount").alias("total"),
        (F.count("*") - 1).cast("int").alias("others"),
    )
    earlier = F.when(F.col("others") == 0, F.col("latest_amount")).otherwise(F.try_divide(F.col("total") - F.col("latest_amount"), F.col("others")))
    return members.select(
        "member_id",
        "latest_amount",
        earlier.cast("double").alias("earlier_average"),
        F.round(F.col("latest_amount") - earlier, 2).cast("decimal(13,2)").alias("difference"),
    )


LATEST_ORDER_VS_HISTORY_SQL = f"""
WITH o AS (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY order_time DESC, order_id DESC) AS k FROM {LATEST_ORDERS_SQL} WHERE amount IS NOT NULL),
m AS (SELECT member_id, max(amount) FILTER (WHERE k = 1) AS latest_amount, sum(amount) FILTER (WHERE k > 1) AS total, count(*) - 1 AS n FROM o GROUP BY member_id)
SELECT member_id, latest_amount, CASE WHEN n = 0 THEN latest_amount ELSE CAST(total AS DOUBLE) / n END AS earlier_average,
       CASE WHEN n = 0 THEN 0 ELSE CAST(sign(latest_amount * n - total) * ((CAST(abs(latest_amount * n - total) * 200 AS BIGINT) + n) // (2 * n)) AS DECIMAL(18,2)) / 100 END AS difference
FROM m
"""


def seven_day_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue of every date and the six before it, from the first full week on."""
    daily = latest_orders(spark, base_dir).groupBy(utc_date("order_time").alias("day")).agg(F.sum("amount").alias("revenue"))
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    dates = span.select("first", "last", F.explode(F.sequence("first", "last")).alias("day")).select("day", F.lit(None).cast(MONEY).alias("revenue"), "first", "last")
    # each day's revenue counts for seven dates; calendar rows fill dates without orders
    weeks = daily.crossJoin(F.broadcast(span)).select(F.explode(F.sequence("day", F.date_add("day", 6))).alias("day"), F.col("revenue").cast(MONEY).alias("revenue"), "first", "last")
    week = F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY)
    return (
        weeks.unionByName(dates)
        .filter(F.col("day").between(F.date_add("first", 6), F.col("last")))
        .groupBy("day")
        .agg(week.alias("revenue"))
        .select("day", "revenue", F.round(F.col("revenue") / 7, 2).cast(MONEY).alias("average_revenue"))
    )


SEVEN_DAY_REVENUE_SQL = f"""
WITH o AS (SELECT CAST(timezone('UTC', order_time) AS DATE) AS day, amount FROM {LATEST_ORDERS_SQL}),
d AS (SELECT CAST(unnest(range(min(day) + INTERVAL 6 DAY, max(day) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day FROM o),
w AS (SELECT d.day, coalesce(sum(o.amount), 0) AS revenue FROM d LEFT JOIN o ON o.day BETWEEN d.day - 6 AND d.day GROUP BY d.day)
SELECT day, CAST(revenue AS DECIMAL(28,2)) AS revenue, CAST((CAST(revenue * 200 AS BIGINT) + 7) // 14 AS DECIMAL(18,2)) / 100 AS average_revenue FROM w
"""


def revenue_milestones(spark: SparkSession, base_dir: str, step: int = 10_000) -> DataFrame:
    """The first order at which the running total of all orders reached each multiple of ``step``."""
    orders = latest_orders(spark, base_dir).select(
        F.struct("order_time", "order_id").alias("place"), F.coalesce("amount", F.lit(0)).cast(MONEY).alias("amount"), utc_date("order_time").alias("day")
    )
    summed = running_total(orders, [], "day", "place", "amount")
    total, passed = F.col("running_total"), lambda sum_: F.floor(sum_ / step).cast("long")
    first, last = passed(total - F.col("amount")) + 1, passed(total)
    reached = summed.filter((last >= first) & (last > 0)).select(
        F.explode(F.sequence(F.greatest(first, F.lit(1)), last)).alias("k"), F.struct("place", total.cast(MONEY).alias("running_total")).alias("order")
    )
    return reached.groupBy("k").agg(F.min("order").alias("order")).select(
        (F.col("k") * step).alias("milestone"), "order.place.order_id", "order.place.order_time", "order.running_total"
    )


REVENUE_MILESTONES_SQL = f"""
WITH r AS (
  SELECT order_id, order_time, sum(coalesce(amount, 0)) OVER (ORDER BY order_time, order_id) AS running_total FROM {LATEST_ORDERS_SQL}
), m AS (SELECT unnest(range(1, CAST(max(running_total) // 10000 AS BIGINT) + 1)) * 10000 AS milestone FROM r)
SELECT milestone, arg_min(order_id, (order_time, order_id)) AS order_id, min(order_time) AS order_time,
       CAST(arg_min(running_total, (order_time, order_id)) AS DECIMAL(28,2)) AS running_total
FROM m JOIN r ON running_total >= milestone GROUP BY milestone
"""
