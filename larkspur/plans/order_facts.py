"""Order facts for analysts: lines with the member as they were at the time, and unusually large orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.text import normalized
from larkspur.functions.time import utc_date
from larkspur.operators.in_force import state_in_force
from larkspur.operators.selection import with_percentile
from larkspur.session import fresh_dir
from larkspur.sources.files import write_partitioned
from larkspur.sources.tables import read_table


def latest_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per order: member and time of its latest row, amount and items of the latest row that has them."""
    at = F.col("updated_at")
    return (
        read_table(spark, base_dir, "order_events")
        .groupBy("order_id")
        .agg(
            F.max_by(F.struct("member_id", "order_time"), at).alias("latest"),
            F.max_by("amount", F.when(F.col("amount").isNotNull(), at)).alias("amount"),
            F.max_by("items", F.when(F.size("items") > 0, at)).alias("items"),
        )
        .select("order_id", "latest.*", "amount", "items")
    )


def order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ordered item with product, revenue, profit and the member's city and plan at the time; ``known`` tells if the product exists."""
    changes = read_table(spark, base_dir, "member_changes").withColumn("deleted", normalized("operation") == "delete")
    orders = latest_orders(spark, base_dir).filter("items is not null").drop("amount")
    placed = state_in_force(orders, changes, ["member_id"], "order_time", "changed_at", "seq", ["deleted", "city", "plan"])
    current = lambda c: F.when(~F.col("deleted"), F.col(c)).alias(c)
    lines = placed.select("order_id", "member_id", utc_date("order_time").alias("order_date"), current("city"), current("plan"), F.posexplode("items").alias("k", "item"))
    products = read_table(spark, base_dir, "products").select(
        F.col("product_id").alias("sold"), "category", F.col("unit_cost").cast("double").alias("unit_cost")
    )
    revenue = F.col("item.qty") * F.col("item.unit_price")
    return lines.join(products, F.col("item.product_id") == F.col("sold"), "left").select(
        "order_id",
        (F.col("k") + 1).cast("int").alias("position"),
        "order_date",
        "member_id",
        F.col("item.product_id").alias("product_id"),
        "category",
        F.col("item.qty").alias("qty"),
        revenue.alias("revenue"),
        (revenue - F.col("item.qty") * F.col("unit_cost")).alias("profit"),
        "city",
        "plan",
        F.col("sold").isNotNull().alias("known"),
    )


def order_line_facts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Order lines stored by order date under ``facts``; lines without a known product go to ``unknown_products``.

    A rerun into the same folder replaces both tables.
    """
    out = out_dir or fresh_dir(spark, "order_line_facts")
    lines = order_lines(spark, base_dir)
    lines.write.mode("overwrite").parquet(f"{out}/lines")
    lines = spark.read.parquet(f"{out}/lines")
    lines.filter(~F.col("known")).drop("known").write.mode("overwrite").parquet(f"{out}/unknown_products")
    facts = lines.filter("known").drop("known")
    return write_partitioned(facts, f"{out}/facts", ["order_date"]).select(*facts.columns)


ORDER_LINE_FACTS_SQL = """
WITH o AS (
  SELECT order_id, arg_max(member_id, updated_at) AS member_id, arg_max(order_time, updated_at) AS order_time,
         arg_max(items, updated_at) FILTER (WHERE len(items) > 0) AS items
  FROM order_events GROUP BY order_id
), state AS (
  SELECT o.order_id, arg_max({'op': lower(trim(c.operation)), 'city': c.city, 'plan': c.plan}, c.seq) AS s
  FROM o JOIN member_changes c ON c.member_id = o.member_id AND c.changed_at <= o.order_time GROUP BY o.order_id
), lines AS (
  SELECT order_id, member_id, order_time, unnest(items) AS it, unnest(range(1, len(items) + 1)) AS position FROM o WHERE items IS NOT NULL
)
SELECT l.order_id, CAST(l.position AS INTEGER) AS position, CAST(timezone('UTC', l.order_time) AS DATE) AS order_date, l.member_id,
       p.product_id, p.category, l.it.qty AS qty, l.it.qty * l.it.unit_price AS revenue,
       l.it.qty * l.it.unit_price - l.it.qty * CAST(p.unit_cost AS DOUBLE) AS profit,
       CASE WHEN s.s.op <> 'delete' THEN s.s.city END AS city, CASE WHEN s.s.op <> 'delete' THEN s.s.plan END AS plan
FROM lines l JOIN products p ON p.product_id = l.it.product_id LEFT JOIN state s ON s.order_id = l.order_id
"""


def top_percentile_orders(spark: SparkSession, base_dir: str, percentile: float = 0.95) -> DataFrame:
    """Orders at or above the 95th percentile of order amounts in the member's country."""
    members = read_table(spark, base_dir, "members").select("member_id", "country")
    orders = latest_orders(spark, base_dir).filter("amount is not null").select("order_id", "member_id", "amount")
    large = with_percentile(orders.join(members, "member_id"), ["country"], "amount", percentile).filter("amount >= cutoff")
    return large.select("order_id", "member_id", "country", "amount", F.col("cutoff").cast("decimal(16,4)").alias("cutoff"))


TOP_PERCENTILE_ORDERS_SQL = """
WITH o AS (
  SELECT order_id, arg_max(member_id, updated_at) AS member_id, arg_max(amount, updated_at) FILTER (WHERE amount IS NOT NULL) AS amount
  FROM order_events GROUP BY order_id
), placed AS (
  SELECT o.*, m.country, row_number() OVER (PARTITION BY m.country ORDER BY o.amount) - 1 AS k, count(*) OVER (PARTITION BY m.country) AS n
  FROM o JOIN members m ON m.member_id = o.member_id WHERE o.amount IS NOT NULL
), cut AS (
  SELECT country, CAST(min(amount) + (max(amount) - min(amount)) * (any_value(n - 1) * 95 % 100) * 0.01 AS DECIMAL(16,4)) AS cutoff
  FROM placed WHERE k IN ((n - 1) * 95 // 100, (n - 1) * 95 // 100 + 1) GROUP BY country
)
SELECT p.order_id, p.member_id, p.country, p.amount, c.cutoff
FROM placed p JOIN cut c ON c.country IS NOT DISTINCT FROM p.country WHERE p.amount >= c.cutoff
"""
