"""Advertising jobs over ``ad_impressions`` and ``ad_clicks``."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.functions.time import utc_timestamp
from larkspur.sources.tables import read_table


def campaign_reach(
    spark: SparkSession, base_dir: str, as_of: str = "2024-04-01 00:00:00", top: int = 3, rsd: float = 0.01
) -> DataFrame:
    """Per country, the top dense ranks of campaigns by spend in the 24 hours before ``as_of``,
    with all-time approximate reach.

    One grouped pass computes the window spend and a HyperLogLog++ sketch of
    users per (country, campaign); partial aggregation keeps a hot campaign
    from landing in one task. Only the small per-campaign result is ranked.
    """
    end = datetime.fromisoformat(as_of).replace(tzinfo=timezone.utc)
    lo, hi = utc_timestamp(end - timedelta(hours=24)), utc_timestamp(end)
    imp = read_table(spark, base_dir, "ad_impressions").select("country", "campaign_id", "user_id", "impression_time", "cost")
    in_window = (F.col("impression_time") >= lo) & (F.col("impression_time") < hi)
    per = imp.groupBy("country", "campaign_id").agg(
        F.sum(F.when(in_window, F.col("cost"))).alias("spend_window"),
        F.count_if(in_window).alias("hits"),
        F.approx_count_distinct("user_id", rsd).alias("reach"),
    )
    recent = per.filter(F.col("hits") > 0).withColumn("spend_24h", F.coalesce("spend_window", F.lit(0.0)))
    ranked = recent.withColumn(
        "rank", F.dense_rank().over(Window.partitionBy("country").orderBy(F.col("spend_24h").desc()))
    )
    return ranked.filter(F.col("rank") <= top).select("country", "campaign_id", "spend_24h", "rank", "reach")


CAMPAIGN_REACH_EXACT_SQL = """
WITH p AS (
  SELECT country, campaign_id,
         coalesce(sum(cost) FILTER (WHERE impression_time >= TIMESTAMPTZ '2024-03-31 00:00:00+00'
                                    AND impression_time < TIMESTAMPTZ '2024-04-01 00:00:00+00'), 0.0) AS spend_24h,
         count(*) FILTER (WHERE impression_time >= TIMESTAMPTZ '2024-03-31 00:00:00+00'
                          AND impression_time < TIMESTAMPTZ '2024-04-01 00:00:00+00') AS hits,
         count(DISTINCT user_id) AS reach
  FROM ad_impressions GROUP BY 1, 2
), r AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY country ORDER BY spend_24h DESC) AS INTEGER) AS rank
  FROM p WHERE hits > 0
)
SELECT country, campaign_id, spend_24h, rank, reach FROM r WHERE rank <= 3
"""
