"""Member dimension jobs over ``members``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.text import normalized, street_name, valid_email
from larkspur.sources.tables import read_table


def cohort_retention(spark: SparkSession, base_dir: str, offsets: int = 3) -> DataFrame:
    """Members per signup month still subscribed at each month offset 0..3 (NULL plan_end is active)."""
    m = read_table(spark, base_dir, "members").select("signup_date", "plan_end")
    cohort = F.trunc("signup_date", "month")
    per_offset = m.select(cohort.alias("cohort_month"), "plan_end", F.explode(F.sequence(F.lit(0), F.lit(offsets))).alias("month_offset"))
    active = F.col("plan_end").isNull() | (F.col("plan_end") >= F.add_months("cohort_month", F.col("month_offset")))
    agg = per_offset.groupBy("cohort_month", "month_offset").agg(
        F.count(F.lit(1)).alias("cohort_size"), F.count_if(active).alias("active")
    )
    return agg.withColumn("retention_pct", F.round(F.col("active") * 100.0 / F.col("cohort_size"), 2))


COHORT_RETENTION_SQL = """
WITH c AS (SELECT CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month, plan_end FROM members),
o AS (SELECT CAST(unnest(range(0, 4)) AS INTEGER) AS month_offset)
SELECT cohort_month, month_offset, count(*) AS cohort_size,
       count(*) FILTER (WHERE plan_end IS NULL OR plan_end >= cohort_month + to_months(month_offset)) AS active,
       round(100.0 * count(*) FILTER (WHERE plan_end IS NULL OR plan_end >= cohort_month + to_months(month_offset))
             / count(*), 2) AS retention_pct
FROM c, o GROUP BY 1, 2
"""


def valid_member_emails(spark: SparkSession, base_dir: str, domain: str = "example.com") -> DataFrame:
    """Members whose email, as stored, is well formed and in ``domain``."""
    m = read_table(spark, base_dir, "members").select("member_id", "email")
    return m.filter(valid_email("email", domain))


VALID_MEMBER_EMAILS_SQL = """
SELECT member_id, email FROM members
WHERE regexp_full_match(email, '[A-Za-z][A-Za-z0-9_.-]*@example\\.com')
"""


def city_street_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members and distinct street names per normalised city."""
    m = read_table(spark, base_dir, "members").select(normalized("city").alias("city"), "address")
    return (
        m.filter(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("members"), F.countDistinct(street_name("address")).alias("streets"))
    )


CITY_STREET_COUNTS_SQL = """
WITH m AS (
  SELECT lower(trim(city)) AS city, split_part(address, ' ', 1) AS w1, split_part(address, ' ', 2) AS w2 FROM members
)
SELECT city, count(*) AS members,
       count(DISTINCT lower(CASE WHEN regexp_full_match(w1, '[0-9]+') THEN w2 ELSE w1 END)) AS streets
FROM m WHERE city IS NOT NULL GROUP BY city
"""
