"""Stock ledger jobs over ``stock_moves``.

IN adds its quantity, OUT subtracts it, ADJUST adds its signed quantity and a
NULL quantity counts as zero; balances are summed over all warehouses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.sources.tables import read_table


def signed_quantity() -> F.Column:
    kind = F.upper(F.trim(F.col("move_type")))
    q = F.coalesce(F.col("quantity"), F.lit(0)).cast("long")
    return F.when(kind == "OUT", -q).when(kind.isin("IN", "ADJUST"), q).otherwise(F.lit(0).cast("long"))


def daily_net(spark: SparkSession, base_dir: str) -> DataFrame:
    moves = read_table(spark, base_dir, "stock_moves")
    return moves.groupBy("product_id", F.col("moved_on").alias("day")).agg(F.sum(signed_quantity()).alias("net"))


def stockout_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the first move day with balance <= 0 to the next move day with balance > 0 (NULL if none)."""
    net = daily_net(spark, base_dir)
    w = Window.partitionBy("product_id").orderBy("day")
    bal = net.withColumn("balance", F.sum("net").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    prev = F.lag("balance").over(w)
    # Latest first, so the frame only ever grows and each product is read once.
    latest_first = Window.partitionBy("product_id").orderBy(F.desc("day"))
    next_positive = F.min(F.when(F.col("balance") > 0, F.col("day"))).over(
        latest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = bal.withColumn("prev_balance", prev).withColumn("recovered", next_positive)
    starts = flagged.filter((F.col("balance") <= 0) & (F.col("prev_balance").isNull() | (F.col("prev_balance") > 0)))
    return starts.select("product_id", F.col("day").alias("out_from"), F.col("recovered").alias("out_until"))


STOCKOUT_PERIODS_SQL = """
WITH d AS (
  SELECT product_id, moved_on AS day,
         sum(CASE upper(trim(move_type)) WHEN 'OUT' THEN -coalesce(quantity, 0)
                                         WHEN 'IN' THEN coalesce(quantity, 0)
                                         WHEN 'ADJUST' THEN coalesce(quantity, 0) ELSE 0 END) AS net
  FROM stock_moves GROUP BY 1, 2
), b AS (
  SELECT *, sum(net) OVER (PARTITION BY product_id ORDER BY day ROWS UNBOUNDED PRECEDING) AS balance FROM d
), f AS (
  SELECT *, lag(balance) OVER (PARTITION BY product_id ORDER BY day) AS prev_balance FROM b
)
SELECT s.product_id, s.day AS out_from,
       (SELECT min(x.day) FROM b x WHERE x.product_id = s.product_id AND x.day > s.day AND x.balance > 0) AS out_until
FROM f s WHERE s.balance <= 0 AND (s.prev_balance IS NULL OR s.prev_balance > 0)
"""


def stock_daily_spine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net movement and running balance per product for every date between its first and last move."""
    net = daily_net(spark, base_dir)
    spans = net.groupBy("product_id").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    spine = spans.select("product_id", F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = spine.join(net, ["product_id", "day"], "left").withColumn("net", F.coalesce("net", F.lit(0)).cast("long"))
    w = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return filled.withColumn("balance", F.sum("net").over(w).cast("long")).select("product_id", "day", "net", "balance")


STOCK_DAILY_SPINE_SQL = """
WITH d AS (
  SELECT product_id, moved_on AS day,
         sum(CASE upper(trim(move_type)) WHEN 'OUT' THEN -coalesce(quantity, 0)
                                         WHEN 'IN' THEN coalesce(quantity, 0)
                                         WHEN 'ADJUST' THEN coalesce(quantity, 0) ELSE 0 END) AS net
  FROM stock_moves GROUP BY 1, 2
), s AS (
  SELECT product_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM d GROUP BY product_id
), f AS (
  SELECT s.product_id, s.day, CAST(coalesce(d.net, 0) AS BIGINT) AS net
  FROM s LEFT JOIN d ON d.product_id = s.product_id AND d.day = s.day
)
SELECT product_id, day, net,
       CAST(sum(net) OVER (PARTITION BY product_id ORDER BY day ROWS UNBOUNDED PRECEDING) AS BIGINT) AS balance
FROM f
"""
