"""Clickstream jobs over ``web_events``.

The clickstream arrives with exact repeated rows and replays of the same event
(a later ``ingested_at``); every job first reduces it to one row per
``event_id``, selecting only the columns it needs so the Parquet scan reads
nothing else. ``event_type`` is compared trimmed and lower-cased.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.functions.text import extract_pattern, normalized, url_path
from larkspur.functions.time import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    micros,
    minutes_between,
    monday_of,
    time_bucket,
    utc_date,
    utc_timestamp,
)
from larkspur.operators.dedup import first_per_key
from larkspur.operators.ordering import asof_join, positions
from larkspur.operators.series import islands, longest_run
from larkspur.operators.sessions import session_summary as summarise_sessions
from larkspur.operators.sessions import sessionize
from larkspur.sources.tables import read_table

GAP = 30 * MICROS_PER_MINUTE

# Reference SQL reads the clickstream through this: the first delivery of each event.
FIRST_DELIVERY = (
    "(SELECT * FROM web_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1)"
    " AS web_events"
)
EVENT_TYPES = ["page_view", "click", "add_to_cart", "purchase", "search", "error", "signup"]


def distinct_events(spark: SparkSession, base_dir: str, *cols: str, known_user: bool = False) -> DataFrame:
    """One row per event_id with the given columns, taken from its first delivery.

    Repeats and replays of an event are copies; if deliveries ever disagree,
    the earliest ``ingested_at`` wins, so every job sees the same event.
    """
    raw = read_table(spark, base_dir, "web_events").select("event_id", "ingested_at", *cols)
    first = first_per_key(raw, ["event_id"], ["ingested_at"]).drop("ingested_at")
    if known_user:
        first = first.filter(F.col("user_id").isNotNull())
    return first


def typed_events(spark: SparkSession, base_dir: str, *cols: str, known_user: bool = True) -> DataFrame:
    """Distinct events with ``kind``, the normalised event type."""
    ev = distinct_events(spark, base_dir, "event_type", *cols, known_user=known_user)
    return ev.withColumn("kind", normalized("event_type"))


# --------------------------------------------------------------------------- sessions

def session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user session (gap over 30 minutes splits): start, end, events, duration, bounce."""
    ev = distinct_events(spark, base_dir, "user_id", "event_time", known_user=True)
    return summarise_sessions(ev, ["user_id"], "event_time", GAP).select(
        "user_id", "session_start", "session_end", "event_count", "duration_seconds", "is_bounce"
    )


SESSION_SUMMARY_SQL = f"""
WITH ev AS (
  SELECT DISTINCT event_id, user_id, event_time FROM {FIRST_DELIVERY} WHERE user_id IS NOT NULL
), flagged AS (
  SELECT user_id, event_time,
         CASE WHEN lag(event_time) OVER w IS NULL
                OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000
              THEN 1 ELSE 0 END AS is_new
  FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY event_time)
), numbered AS (
  SELECT user_id, event_time,
         sum(is_new) OVER (PARTITION BY user_id ORDER BY event_time
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM flagged
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS event_count,
       (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS duration_seconds,
       count(*) = 1 AS is_bounce
FROM numbered GROUP BY user_id, sid
"""


def sessionized_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every event tagged with its user's session number."""
    ev = distinct_events(spark, base_dir, "user_id", "event_time", "event_type", known_user=True)
    return sessionize(ev, ["user_id"], "event_time", GAP).select(
        "event_id", "user_id", "event_time", "event_type", "session_number"
    )


SESSIONIZED_EVENTS_SQL = f"""
WITH ev AS (
  SELECT DISTINCT event_id, user_id, event_time, event_type FROM {FIRST_DELIVERY} WHERE user_id IS NOT NULL
), flagged AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                   OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000
                 THEN 1 ELSE 0 END AS is_new
  FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY event_time)
)
SELECT event_id, user_id, event_time, event_type,
       CAST(sum(is_new) OVER (PARTITION BY user_id ORDER BY event_time
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS session_number
FROM flagged
"""


def purchase_funnel(spark: SparkSession, base_dir: str, within_micros: int = 30 * MICROS_PER_MINUTE) -> DataFrame:
    """Each user's best view -> cart -> purchase funnel inside one session and 30 minutes.

    For a view at ``v`` the cart is the earliest cart in ``[v, v + 30m]`` of the
    same session, and the purchase the earliest one at or after that cart and
    no later than ``v + 30m``. Because "the next purchase at or after t" never
    decreases with t, the purchase for the earliest cart is the smallest
    next-purchase value over the carts in the view's frame, so both steps are
    range-window minimums over one sort of each session.
    """
    ev = typed_events(spark, base_dir, "user_id", "event_time")
    tagged = sessionize(ev, ["user_id"], "event_time", GAP, out="session")
    steps = tagged.filter(F.col("kind").isin("page_view", "add_to_cart", "purchase")).withColumn(
        "t", micros("event_time")
    )
    w = Window.partitionBy("user_id", "session").orderBy("t")
    t = F.col("t")
    # Latest first, so the frame only ever grows and each session is read once.
    latest_first = Window.partitionBy("user_id", "session").orderBy(F.desc("t"))
    with_next = steps.withColumn(
        "next_purchase",
        F.min(F.when(F.col("kind") == "purchase", t)).over(
            latest_first.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    ahead = w.rangeBetween(Window.currentRow, within_micros)
    framed = (
        with_next.withColumn("cart_t", F.min(F.when(F.col("kind") == "add_to_cart", t)).over(ahead))
        .withColumn("purchase_t", F.min(F.when(F.col("kind") == "add_to_cart", F.col("next_purchase"))).over(ahead))
        .filter(F.col("kind") == "page_view")
        .withColumn("purchase_t", F.when(F.col("purchase_t") <= t + within_micros, F.col("purchase_t")))
        .withColumn(
            "stage",
            (F.lit(1) + F.col("cart_t").isNotNull().cast("int") + F.col("purchase_t").isNotNull().cast("int")),
        )
    )
    best = framed.groupBy("user_id").agg(
        F.min_by(F.struct("t", "cart_t", "purchase_t", "stage"), F.struct(-F.col("stage"), t)).alias("f")
    )
    return best.select(
        "user_id",
        F.timestamp_micros("f.t").alias("view_time"),
        F.timestamp_micros("f.cart_t").alias("cart_time"),
        F.timestamp_micros("f.purchase_t").alias("purchase_time"),
        F.col("f.stage").cast("int").alias("stage"),
    )


PURCHASE_FUNNEL_SQL = f"""
WITH ev AS (
  SELECT DISTINCT event_id, user_id, event_time, lower(trim(event_type)) AS kind
  FROM {FIRST_DELIVERY} WHERE user_id IS NOT NULL
), flagged AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                   OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000
                 THEN 1 ELSE 0 END AS is_new
  FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY event_time)
), s AS (
  SELECT *, sum(is_new) OVER (PARTITION BY user_id ORDER BY event_time
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM flagged
), views AS (
  SELECT v.user_id, v.sid, v.event_time AS view_time,
         (SELECT min(c.event_time) FROM s c
          WHERE c.user_id = v.user_id AND c.sid = v.sid AND c.kind = 'add_to_cart'
            AND c.event_time >= v.event_time
            AND epoch_us(c.event_time) <= epoch_us(v.event_time) + 1800000000) AS cart_time
  FROM s v WHERE v.kind = 'page_view'
), full_f AS (
  SELECT v.*,
         (SELECT min(p.event_time) FROM s p
          WHERE p.user_id = v.user_id AND p.sid = v.sid AND p.kind = 'purchase'
            AND v.cart_time IS NOT NULL AND p.event_time >= v.cart_time
            AND epoch_us(p.event_time) <= epoch_us(v.view_time) + 1800000000) AS purchase_time
  FROM views v
), staged AS (
  SELECT *, CAST(1 + (cart_time IS NOT NULL)::INT + (purchase_time IS NOT NULL)::INT AS INTEGER) AS stage
  FROM full_f
)
SELECT user_id, view_time, cart_time, purchase_time, stage FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY stage DESC, view_time) AS rn FROM staged
) WHERE rn = 1
"""


def time_to_convert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minutes from first view to first purchase per user and product, for purchased products."""
    ev = typed_events(spark, base_dir, "user_id", "product_id", "event_time").filter(F.col("product_id").isNotNull())
    agg = ev.groupBy("user_id", "product_id").agg(
        F.min(F.when(F.col("kind") == "page_view", F.col("event_time"))).alias("first_view"),
        F.min(F.when(F.col("kind") == "purchase", F.col("event_time"))).alias("first_purchase"),
    )
    return agg.filter(F.col("first_purchase").isNotNull()).withColumn(
        "minutes_to_convert", minutes_between("first_view", "first_purchase")
    )


TIME_TO_CONVERT_SQL = f"""
WITH ev AS (
  SELECT DISTINCT event_id, user_id, product_id, event_time, lower(trim(event_type)) AS kind
  FROM {FIRST_DELIVERY} WHERE user_id IS NOT NULL AND product_id IS NOT NULL
), agg AS (
  SELECT user_id, product_id,
         min(event_time) FILTER (WHERE kind = 'page_view') AS first_view,
         min(event_time) FILTER (WHERE kind = 'purchase') AS first_purchase
  FROM ev GROUP BY user_id, product_id
)
SELECT user_id, product_id, first_view, first_purchase,
       (epoch_us(first_purchase) - epoch_us(first_view)) / 60e6 AS minutes_to_convert
FROM agg WHERE first_purchase IS NOT NULL
"""


def rolling_top_categories(spark: SparkSession, base_dir: str, days: int = 7, top: int = 2) -> DataFrame:
    """Per user and purchase day, the top categories by trailing 7-day spend among those bought that day."""
    ev = typed_events(spark, base_dir, "user_id", "category", "amount", "event_time").filter(
        (F.col("kind") == "purchase") & F.col("category").isNotNull() & F.col("amount").isNotNull()
    )
    daily = ev.groupBy("user_id", "category", utc_date("event_time").alias("day")).agg(F.sum("amount").alias("spent"))
    trailing = Window.partitionBy("user_id", "category").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    rolled = daily.withColumn("spend_7d", F.sum("spent").over(trailing))
    ranked = rolled.withColumn(
        "rank", F.rank().over(Window.partitionBy("user_id", "day").orderBy(F.col("spend_7d").desc()))
    )
    return ranked.filter(F.col("rank") <= top).select("user_id", "day", "category", "spend_7d", "rank")


ROLLING_TOP_CATEGORIES_SQL = f"""
WITH ev AS (
  SELECT DISTINCT event_id, user_id, category, amount, event_time
  FROM {FIRST_DELIVERY}
  WHERE user_id IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
    AND lower(trim(event_type)) = 'purchase'
), daily AS (
  SELECT user_id, category, CAST(timezone('UTC', event_time) AS DATE) AS day, sum(amount) AS spent
  FROM ev GROUP BY ALL
), rolled AS (
  SELECT d.user_id, d.day, d.category,
         (SELECT sum(x.spent) FROM daily x WHERE x.user_id = d.user_id AND x.category = d.category
            AND x.day BETWEEN d.day - 6 AND d.day) AS spend_7d
  FROM daily d
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY user_id, day ORDER BY spend_7d DESC) AS INTEGER) AS rank FROM rolled
)
SELECT user_id, day, category, spend_7d, rank FROM ranked WHERE rank <= 2
"""


# --------------------------------------------------------------------------- request health

def endpoint_health(spark: SparkSession, base_dir: str, min_failure_pct: float = 1.0) -> DataFrame:
    """Approximate p95 latency and exact failure percentage per endpoint, slowest first."""
    ev = distinct_events(spark, base_dir, "page_url", "status_code", "response_ms")
    agg = ev.groupBy(url_path("page_url").alias("endpoint")).agg(
        F.count(F.lit(1)).alias("requests"),
        (F.count_if(F.col("status_code") >= 400) / F.count(F.lit(1)) * 100).alias("failure_pct"),
        F.percentile_approx("response_ms", 0.95, 10000).cast("double").alias("p95_ms"),
    )
    return agg.filter(F.col("failure_pct") > min_failure_pct).orderBy(F.col("p95_ms").desc_nulls_last())


# --------------------------------------------------------------------------- marketing

CAMPAIGN_IN_URL = r"campaign=(cmp_[0-9]+)"


def last_touch_attribution(spark: SparkSession, base_dir: str, within_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Credit purchases to the user's last campaign click in the hour before; totals per campaign."""
    ev = typed_events(spark, base_dir, "user_id", "event_time", "page_url", "amount")
    clicks = (
        ev.filter(F.col("kind") == "click")
        .withColumn("campaign", extract_pattern("page_url", CAMPAIGN_IN_URL))
        .filter(F.col("campaign").isNotNull())
        .select("user_id", F.col("event_time").alias("click_time"), "campaign", F.col("event_id").alias("click_id"))
    )
    purchases = ev.filter(F.col("kind") == "purchase").select("event_id", "user_id", "event_time", "amount")
    credited = asof_join(
        purchases,
        clicks,
        on=["user_id"],
        left_ts="event_time",
        right_ts="click_time",
        tolerance_micros=within_micros,
        right_cols=["campaign", "click_id"],
        strict=True,
        right_tie_break=[F.col("click_id")],
    ).filter(F.col("campaign").isNotNull())
    return credited.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.countDistinct("user_id").alias("buyers"),
        F.sum("amount").alias("revenue"),
        F.try_divide(F.sum("amount"), F.count("amount")).alias("avg_order"),
    )


LAST_TOUCH_ATTRIBUTION_SQL = f"""
WITH ev AS (
  SELECT DISTINCT event_id, user_id, event_time, page_url, amount, lower(trim(event_type)) AS kind
  FROM {FIRST_DELIVERY} WHERE user_id IS NOT NULL
), clicks AS (
  SELECT event_id AS click_id, user_id, event_time AS click_time,
         regexp_extract(page_url, 'campaign=(cmp_[0-9]+)', 1) AS campaign
  FROM ev WHERE kind = 'click' AND regexp_matches(page_url, 'campaign=cmp_[0-9]+')
), purchases AS (
  SELECT event_id, user_id, event_time, amount FROM ev WHERE kind = 'purchase'
), matched AS (
  SELECT p.*, c.campaign,
         row_number() OVER (PARTITION BY p.event_id ORDER BY c.click_time DESC, c.click_id) AS rn
  FROM purchases p JOIN clicks c
    ON c.user_id = p.user_id AND c.click_time < p.event_time
   AND epoch_us(p.event_time) - epoch_us(c.click_time) < 3600000000
)
SELECT campaign, count(*) AS purchases, count(DISTINCT user_id) AS buyers,
       sum(amount) AS revenue, sum(amount) / count(amount) AS avg_order
FROM matched WHERE rn = 1 GROUP BY campaign
"""

METADATA_SCHEMA = "campaign string, source string, k int"


def metadata_struct(col: str = "metadata"):
    """The metadata JSON object parsed into typed fields (NULL when malformed)."""
    return F.from_json(F.col(col), METADATA_SCHEMA, {"mode": "PERMISSIVE"})


def metadata_ok(col: str = "metadata"):
    """True when the metadata text is a well-formed JSON object."""
    return F.try_parse_json(F.col(col)).isNotNull() & F.startswith(F.ltrim(F.col(col)), F.lit("{"))


def campaign_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per metadata campaign: distinct clickers, buyers, purchase revenue and conversion."""
    ev = typed_events(spark, base_dir, "user_id", "amount", "metadata").filter(F.col("kind").isin("click", "purchase"))
    tagged = ev.withColumn("campaign", F.when(metadata_ok(), metadata_struct()["campaign"])).filter(
        F.col("campaign").isNotNull()
    )
    is_click = F.col("kind") == "click"
    is_purchase = F.col("kind") == "purchase"
    agg = tagged.groupBy("campaign").agg(
        F.countDistinct(F.when(is_click, F.col("user_id"))).alias("clickers"),
        F.countDistinct(F.when(is_purchase, F.col("user_id"))).alias("buyers"),
        F.coalesce(F.sum(F.when(is_purchase, F.col("amount"))), F.lit(0.0)).alias("revenue"),
    )
    return agg.withColumn(
        "conversion_pct", F.round(F.try_divide(F.col("buyers") * 100.0, F.col("clickers").cast("double")), 2)
    )


CAMPAIGN_CONVERSION_SQL = f"""
WITH ev AS (
  SELECT DISTINCT event_id, user_id, amount, metadata, lower(trim(event_type)) AS kind
  FROM {FIRST_DELIVERY} WHERE user_id IS NOT NULL
), valid AS (
  SELECT *, CASE WHEN json_valid(metadata) THEN metadata END AS m FROM ev WHERE kind IN ('click', 'purchase')
), tagged AS (
  SELECT *, json_extract_string(CASE WHEN json_type(m) = 'OBJECT' THEN m END, '$.campaign') AS campaign FROM valid
), agg AS (
  SELECT campaign,
         count(DISTINCT user_id) FILTER (WHERE kind = 'click') AS clickers,
         count(DISTINCT user_id) FILTER (WHERE kind = 'purchase') AS buyers,
         coalesce(sum(amount) FILTER (WHERE kind = 'purchase'), 0.0) AS revenue
  FROM tagged WHERE campaign IS NOT NULL GROUP BY campaign
)
SELECT campaign, clickers, buyers, revenue,
       CASE WHEN clickers = 0 THEN NULL ELSE round(100.0 * buyers / clickers, 2) END AS conversion_pct
FROM agg
"""


# --------------------------------------------------------------------------- activity counts

def daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct active users and distinct events per UTC day.

    Two grouped passes with map-side combining replace two distinct counts.
    """
    ev = distinct_events(spark, base_dir, "user_id", "event_time")
    per_user = ev.groupBy(utc_date("event_time").alias("day"), "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("day").agg(F.count("user_id").alias("active_users"), F.sum("n").alias("events"))


DAILY_ACTIVE_USERS_SQL = f"""
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day,
       count(DISTINCT user_id) AS active_users, count(DISTINCT event_id) AS events
FROM {FIRST_DELIVERY} GROUP BY 1
"""


def approx_daily_users(spark: SparkSession, base_dir: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per day and member country."""
    ev = read_table(spark, base_dir, "web_events").filter(F.col("user_id").isNotNull()).select("user_id", "event_time")
    members = read_table(spark, base_dir, "members").select(F.col("member_id").alias("user_id"), "country")
    joined = ev.join(members, "user_id", "inner")
    return joined.groupBy(utc_date("event_time").alias("day"), "country").agg(
        F.approx_count_distinct("user_id", rsd).alias("approx_users")
    )


APPROX_DAILY_USERS_EXACT_SQL = """
SELECT CAST(timezone('UTC', e.event_time) AS DATE) AS day, m.country, count(DISTINCT e.user_id) AS approx_users
FROM web_events e JOIN members m ON e.user_id = m.member_id GROUP BY 1, 2
"""


def hot_member_totals(spark: SparkSession, base_dir: str, salts: int = 25) -> DataFrame:
    """Per user event count, purchase count and purchase amount, summed in two salted stages.

    The first stage groups by (user, salt) so one heavy user is spread over
    ``salts`` tasks; the second adds the partial totals. The sums equal a plain
    grouped sum.
    """
    ev = typed_events(spark, base_dir, "user_id", "amount")
    is_purchase = F.col("kind") == "purchase"
    partial = ev.groupBy("user_id", F.pmod(F.xxhash64("event_id"), F.lit(salts)).alias("salt")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_purchase).alias("purchases"),
        F.sum(F.when(is_purchase, F.col("amount"))).alias("purchase_amount"),
    )
    return partial.groupBy("user_id").agg(
        F.sum("events").alias("events"),
        F.sum("purchases").alias("purchases"),
        F.coalesce(F.sum("purchase_amount"), F.lit(0.0)).alias("purchase_amount"),
    )


HOT_MEMBER_TOTALS_SQL = f"""
WITH ev AS (
  SELECT DISTINCT event_id, user_id, amount, lower(trim(event_type)) AS kind
  FROM {FIRST_DELIVERY} WHERE user_id IS NOT NULL
)
SELECT user_id, count(*) AS events, count(*) FILTER (WHERE kind = 'purchase') AS purchases,
       coalesce(sum(amount) FILTER (WHERE kind = 'purchase'), 0.0) AS purchase_amount
FROM ev GROUP BY user_id
"""


def event_type_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily counts per event type side by side, zero-filled, with the day's total."""
    ev = typed_events(spark, base_dir, "event_time", known_user=False)
    return ev.groupBy(utc_date("event_time").alias("day")).agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in EVENT_TYPES],
        F.count(F.lit(1)).alias("total"),
    )


EVENT_TYPE_PIVOT_SQL = f"""
WITH ev AS (SELECT DISTINCT event_id, event_time, lower(trim(event_type)) AS kind FROM {FIRST_DELIVERY})
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day,
       count(*) FILTER (WHERE kind = 'page_view') AS page_view,
       count(*) FILTER (WHERE kind = 'click') AS click,
       count(*) FILTER (WHERE kind = 'add_to_cart') AS add_to_cart,
       count(*) FILTER (WHERE kind = 'purchase') AS purchase,
       count(*) FILTER (WHERE kind = 'search') AS search,
       count(*) FILTER (WHERE kind = 'error') AS error,
       count(*) FILTER (WHERE kind = 'signup') AS signup,
       count(*) AS total
FROM ev GROUP BY 1
"""


def event_count_histogram(spark: SparkSession, base_dir: str, month: str = "2024-01-01") -> DataFrame:
    """Members by number of events in a month, members with no events included."""
    first = date.fromisoformat(month).replace(day=1)
    following = date(first.year + first.month // 12, first.month % 12 + 1, 1)
    lo, hi = utc_timestamp(first.isoformat()), utc_timestamp(following.isoformat())
    ev = distinct_events(spark, base_dir, "user_id", "event_time", known_user=True).filter(
        (F.col("event_time") >= lo) & (F.col("event_time") < hi)
    )
    counts = ev.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    members = read_table(spark, base_dir, "members").select(F.col("member_id").alias("user_id"))
    per_member = members.join(counts, "user_id", "left").select(F.coalesce("n", F.lit(0)).cast("long").alias("event_count"))
    return per_member.groupBy("event_count").agg(F.count(F.lit(1)).alias("members"))


EVENT_COUNT_HISTOGRAM_SQL = f"""
WITH ev AS (
  SELECT user_id, count(DISTINCT event_id) AS n FROM {FIRST_DELIVERY}
  WHERE timezone('UTC', event_time) >= TIMESTAMP '2024-01-01' AND timezone('UTC', event_time) < TIMESTAMP '2024-02-01'
  GROUP BY user_id
)
SELECT CAST(coalesce(ev.n, 0) AS BIGINT) AS event_count, count(*) AS members
FROM members m LEFT JOIN ev ON ev.user_id = m.member_id GROUP BY 1
"""


def event_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per event_id, every column taken from its first delivery."""
    raw = read_table(spark, base_dir, "web_events")
    return first_per_key(raw, ["event_id"], ["ingested_at"]).select(*raw.columns)


EVENT_DEDUP_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn FROM web_events
) WHERE rn = 1
"""


def event_metadata_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed campaign, source and counter fields from the metadata JSON, with defaults."""
    ev = distinct_events(spark, base_dir, "metadata")
    ok = metadata_ok()
    parsed = F.when(ok, metadata_struct())
    return ev.select(
        "event_id",
        F.coalesce(parsed["campaign"], F.lit("none")).alias("campaign"),
        F.coalesce(parsed["source"], F.lit("unknown")).alias("source"),
        F.coalesce(parsed["k"], F.lit(-1)).alias("k"),
        F.coalesce(ok, F.lit(False)).alias("parse_ok"),
    )


EVENT_METADATA_FIELDS_SQL = f"""
WITH ev AS (SELECT DISTINCT event_id, metadata FROM {FIRST_DELIVERY}),
v AS (SELECT event_id, CASE WHEN json_valid(metadata) THEN metadata END AS m FROM ev),
p AS (SELECT event_id, CASE WHEN json_type(m) = 'OBJECT' THEN m END AS m FROM v)
SELECT event_id,
       coalesce(json_extract_string(m, '$.campaign'), 'none') AS campaign,
       coalesce(json_extract_string(m, '$.source'), 'unknown') AS source,
       coalesce(TRY_CAST(json_extract(m, '$.k') AS INTEGER), -1) AS k,
       m IS NOT NULL AS parse_ok
FROM p
"""


# --------------------------------------------------------------------------- streaks and retention

def active_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (user_id, UTC day) pairs with any event."""
    ev = distinct_events(spark, base_dir, "user_id", "event_time", known_user=True)
    return ev.select("user_id", utc_date("event_time").alias("day")).distinct()


def activity_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of consecutive active days per user."""
    days = active_days(spark, base_dir).withColumn("idx", F.unix_date("day"))
    runs = islands(days, ["user_id"], "idx")
    return runs.select(
        "user_id",
        F.date_from_unix_date(F.col("run_start").cast("int")).alias("streak_start"),
        F.date_from_unix_date(F.col("run_end").cast("int")).alias("streak_end"),
        F.col("run_length").cast("int").alias("days"),
    )


ACTIVITY_STREAKS_SQL = f"""
WITH d AS (
  SELECT DISTINCT user_id, CAST(timezone('UTC', event_time) AS DATE) AS day
  FROM {FIRST_DELIVERY} WHERE user_id IS NOT NULL
), g AS (
  SELECT user_id, day, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS grp FROM d
)
SELECT user_id, min(day) AS streak_start, max(day) AS streak_end, CAST(count(*) AS INTEGER) AS days
FROM g GROUP BY user_id, grp
"""


def longest_streak(spark: SparkSession, base_dir: str, as_of: str = "2024-03-31") -> DataFrame:
    """Each user's longest run of consecutive active days up to ``as_of``."""
    days = active_days(spark, base_dir).filter(F.col("day") <= F.lit(as_of).cast("date")).withColumn(
        "idx", F.unix_date("day")
    )
    best = longest_run(islands(days, ["user_id"], "idx"), ["user_id"])
    return best.select(
        "user_id",
        F.col("run_length").cast("int").alias("longest_days"),
        F.date_from_unix_date(F.col("run_start").cast("int")).alias("streak_start"),
    )


LONGEST_STREAK_SQL = f"""
WITH d AS (
  SELECT DISTINCT user_id, CAST(timezone('UTC', event_time) AS DATE) AS day
  FROM {FIRST_DELIVERY} WHERE user_id IS NOT NULL AND CAST(timezone('UTC', event_time) AS DATE) <= DATE '2024-03-31'
), g AS (
  SELECT user_id, day, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS grp FROM d
), runs AS (
  SELECT user_id, min(day) AS s, count(*) AS n FROM g GROUP BY user_id, grp
)
SELECT user_id, CAST(n AS INTEGER) AS longest_days, s AS streak_start FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, s) AS rn FROM runs
) WHERE rn = 1
"""


def weekly_streak_buyers(spark: SparkSession, base_dir: str, min_weeks: int = 3) -> DataFrame:
    """Users buying in at least three consecutive Monday-started weeks, with their longest run."""
    ev = typed_events(spark, base_dir, "user_id", "event_time").filter(F.col("kind") == "purchase")
    weeks = ev.select("user_id", monday_of(utc_date("event_time")).alias("week")).distinct()
    weeks = weeks.withColumn("idx", F.floor(F.datediff("week", F.lit("1970-01-05").cast("date")) / 7))
    best = longest_run(islands(weeks, ["user_id"], "idx"), ["user_id"]).filter(F.col("run_length") >= min_weeks)
    return best.select(
        "user_id",
        F.col("run_length").cast("int").alias("longest_weeks"),
        F.date_add(F.lit("1970-01-05").cast("date"), (F.col("run_start") * 7).cast("int")).alias("first_week"),
    )


WEEKLY_STREAK_BUYERS_SQL = f"""
WITH w AS (
  SELECT DISTINCT user_id, date_trunc('week', CAST(timezone('UTC', event_time) AS DATE)) AS week
  FROM {FIRST_DELIVERY} WHERE user_id IS NOT NULL AND lower(trim(event_type)) = 'purchase'
), g AS (
  SELECT user_id, week,
         datediff('day', DATE '1970-01-05', week) // 7 - row_number() OVER (PARTITION BY user_id ORDER BY week) AS grp
  FROM w
), runs AS (SELECT user_id, min(week) AS s, count(*) AS n FROM g GROUP BY user_id, grp)
SELECT user_id, CAST(n AS INTEGER) AS longest_weeks, CAST(s AS DATE) AS first_week FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, s) AS rn FROM runs
) WHERE rn = 1 AND n >= 3
"""


def first_day_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of users active on the day after their first active day."""
    days = active_days(spark, base_dir)
    first = days.groupBy("user_id").agg(F.min("day").alias("first_day"))
    back = days.join(first, "user_id").filter(F.col("day") == F.date_add("first_day", 1)).select("user_id")
    flagged = first.join(back.withColumn("back", F.lit(1)), "user_id", "left")
    return flagged.agg(
        F.count(F.lit(1)).alias("users"),
        F.count("back").alias("retained"),
    ).withColumn("retention", F.round(F.try_divide(F.col("retained").cast("double"), F.col("users")), 4))


FIRST_DAY_RETENTION_SQL = f"""
WITH d AS (
  SELECT DISTINCT user_id, CAST(timezone('UTC', event_time) AS DATE) AS day
  FROM {FIRST_DELIVERY} WHERE user_id IS NOT NULL
), f AS (SELECT user_id, min(day) AS first_day FROM d GROUP BY user_id),
r AS (SELECT f.user_id, EXISTS (SELECT 1 FROM d WHERE d.user_id = f.user_id AND d.day = f.first_day + 1) AS back FROM f)
SELECT count(*) AS users, count(*) FILTER (WHERE back) AS retained,
       round(count(*) FILTER (WHERE back) / count(*), 4) AS retention
FROM r
"""


def payer_day7_retention(spark: SparkSession, base_dir: str, offset_days: int = 7) -> DataFrame:
    """Paying users per day and how many of them pay again exactly seven days later."""
    ev = typed_events(spark, base_dir, "user_id", "event_time").filter(F.col("kind") == "purchase")
    payers = ev.select("user_id", utc_date("event_time").alias("day")).distinct()
    later = payers.select("user_id", F.date_sub("day", offset_days).alias("day"), F.lit(1).alias("again"))
    return (
        payers.join(later, ["user_id", "day"], "left")
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("payers"), F.count("again").alias("retained_d7"))
    )


PAYER_DAY7_RETENTION_SQL = f"""
WITH p AS (
  SELECT DISTINCT user_id, CAST(timezone('UTC', event_time) AS DATE) AS day
  FROM {FIRST_DELIVERY} WHERE user_id IS NOT NULL AND lower(trim(event_type)) = 'purchase'
)
SELECT a.day, count(*) AS payers, count(b.user_id) AS retained_d7
FROM p a LEFT JOIN p b ON a.user_id = b.user_id AND b.day = a.day + 7
GROUP BY a.day
"""


def bucket_return(spark: SparkSession, base_dir: str, width_micros: int = 15 * MICROS_PER_MINUTE) -> DataFrame:
    """Events per user and 15-minute bucket, whether the next bucket is used, and the plan."""
    ev = distinct_events(spark, base_dir, "user_id", "event_time", known_user=True)
    used = ev.groupBy("user_id", time_bucket("event_time", width_micros).alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("events")
    )
    nxt = used.select(
        "user_id",
        F.timestamp_micros(F.unix_micros("bucket_start") - width_micros).alias("bucket_start"),
        F.lit(True).alias("next_used"),
    )
    members = read_table(spark, base_dir, "members").select(F.col("member_id").alias("user_id"), "plan")
    return (
        used.join(nxt, ["user_id", "bucket_start"], "left")
        .withColumn("next_used", F.coalesce("next_used", F.lit(False)))
        .join(members, "user_id", "left")
        .select("user_id", "bucket_start", "events", "next_used", "plan")
    )


BUCKET_RETURN_SQL = f"""
WITH ev AS (SELECT DISTINCT event_id, user_id, event_time FROM {FIRST_DELIVERY} WHERE user_id IS NOT NULL),
b AS (
  SELECT user_id, epoch_us(event_time) // 900000000 AS bi, count(*) AS events FROM ev GROUP BY 1, 2
)
SELECT b.user_id, make_timestamptz(b.bi * 900000000) AS bucket_start, b.events,
       EXISTS (SELECT 1 FROM b n WHERE n.user_id = b.user_id AND n.bi = b.bi + 1) AS next_used,
       m.plan
FROM b LEFT JOIN members m ON m.member_id = b.user_id
"""


# --------------------------------------------------------------------------- per-user sequences

def repeat_product_views(spark: SparkSession, base_dir: str, lookback: int = 5) -> DataFrame:
    """Views of a product the same user viewed within their previous five views.

    Views are numbered per user (bucketed by day so a heavy user is split), and
    a view repeats when the user's previous view of the same product is at most
    five positions earlier; that comparison is a window per (user, product).
    """
    ev = typed_events(spark, base_dir, "user_id", "product_id", "event_time").filter(
        (F.col("kind") == "page_view") & F.col("product_id").isNotNull()
    )
    numbered = positions(
        ev, ["user_id"], utc_date("event_time"), [F.col("event_time"), F.col("event_id")], out="pos"
    )
    prev = F.lag("pos").over(Window.partitionBy("user_id", "product_id").orderBy("pos"))
    return (
        numbered.withColumn("prev_pos", prev)
        .filter((F.col("pos") - F.col("prev_pos")) <= lookback)
        .select("event_id", "user_id", "event_time", "product_id")
    )


REPEAT_PRODUCT_VIEWS_SQL = f"""
WITH v AS (
  SELECT DISTINCT event_id, user_id, event_time, product_id FROM {FIRST_DELIVERY}
  WHERE lower(trim(event_type)) = 'page_view' AND user_id IS NOT NULL AND product_id IS NOT NULL
), p AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS pos FROM v
)
SELECT a.event_id, a.user_id, a.event_time, a.product_id FROM p a
WHERE EXISTS (SELECT 1 FROM p b WHERE b.user_id = a.user_id AND b.product_id = a.product_id
              AND b.pos BETWEEN a.pos - 5 AND a.pos - 1)
"""


def request_success_streak(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's request count and longest run of consecutive successful requests.

    Requests are numbered per user, and so are successes; inside one run of
    consecutive successes the difference of the two numbers is constant, so
    runs are groups of that difference.
    """
    ev = distinct_events(spark, base_dir, "user_id", "event_time", "status_code", known_user=True)
    order = [F.col("event_time"), F.col("event_id")]
    day = utc_date("event_time")
    numbered = positions(ev, ["user_id"], day, order, out="pos")
    ok = numbered.filter(F.col("status_code") < 400)
    ok_numbered = positions(ok, ["user_id"], day, order, out="ok_pos")
    runs = ok_numbered.groupBy("user_id", (F.col("pos") - F.col("ok_pos")).alias("grp")).agg(
        F.count(F.lit(1)).alias("n")
    )
    best = runs.groupBy("user_id").agg(F.max("n").alias("longest_success"))
    totals = ev.groupBy("user_id").agg(F.count(F.lit(1)).alias("requests"))
    return totals.join(best, "user_id", "left").select(
        "user_id", "requests", F.coalesce("longest_success", F.lit(0)).cast("long").alias("longest_success")
    )


REQUEST_SUCCESS_STREAK_SQL = f"""
WITH r AS (
  SELECT DISTINCT event_id, user_id, event_time, status_code FROM {FIRST_DELIVERY} WHERE user_id IS NOT NULL
), n AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS pos,
         sum(CASE WHEN status_code >= 400 THEN 1 ELSE 0 END)
           OVER (PARTITION BY user_id ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING) AS fails
  FROM r
), runs AS (
  SELECT user_id, fails, count(*) FILTER (WHERE status_code < 400) AS n FROM n GROUP BY user_id, fails
)
SELECT t.user_id, t.requests, coalesce(max(runs.n), 0) AS longest_success
FROM (SELECT user_id, count(*) AS requests FROM r GROUP BY user_id) t
LEFT JOIN runs ON runs.user_id = t.user_id GROUP BY t.user_id, t.requests
"""


def top_categories_per_device(spark: SparkSession, base_dir: str, top: int = 3) -> DataFrame:
    """The most viewed categories per device type with their share of the device's views."""
    ev = typed_events(spark, base_dir, "device", "category", known_user=False).filter(
        (F.col("kind") == "page_view") & F.col("category").isNotNull()
    )
    counts = ev.groupBy("device", "category").agg(F.count(F.lit(1)).alias("views"))
    per_device = Window.partitionBy("device")
    ranked = counts.withColumn(
        "place", F.row_number().over(per_device.orderBy(F.col("views").desc(), F.col("category")))
    ).withColumn("share_pct", F.round(F.col("views") * 100.0 / F.sum("views").over(per_device), 2))
    return ranked.filter(F.col("place") <= top).select("device", "place", "category", "views", "share_pct")


TOP_CATEGORIES_PER_DEVICE_SQL = f"""
WITH v AS (
  SELECT DISTINCT event_id, device, category FROM {FIRST_DELIVERY}
  WHERE lower(trim(event_type)) = 'page_view' AND category IS NOT NULL
), c AS (SELECT device, category, count(*) AS views FROM v GROUP BY 1, 2),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY device ORDER BY views DESC, category) AS INTEGER) AS place,
         round(views * 100.0 / sum(views) OVER (PARTITION BY device), 2) AS share_pct
  FROM c
)
SELECT device, place, category, views, share_pct FROM r WHERE place <= 3
"""


DEVICE_PRIORITY = ["mobile", "desktop", "tablet"]


def daily_event_by_device_priority(spark: SparkSession, base_dir: str) -> DataFrame:
    """One event per user, day and event type: from the preferred device, then the earliest."""
    event = F.struct("user_id", "event_type", "event_time", "device")
    first = read_table(spark, base_dir, "web_events").groupBy("event_id").agg(F.min_by(event, "ingested_at").alias("e"))
    rank = F.coalesce(*[F.when(normalized("e.device") == name, k) for k, name in enumerate(DEVICE_PRIORITY)], F.lit(len(DEVICE_PRIORITY)))
    choice = F.struct(rank.alias("rank"), F.col("e.event_time").alias("event_time"), "event_id", F.col("e.device").alias("device"))
    return (
        first.filter("e.user_id is not null")
        .groupBy(F.col("e.user_id").alias("user_id"), utc_date("e.event_time").alias("day"), normalized("e.event_type").alias("event_type"))
        .agg(F.min(choice).alias("c"))
        .select("user_id", "day", "event_type", "c.device", "c.event_time", "c.event_id")
    )


DAILY_EVENT_BY_DEVICE_PRIORITY_SQL = """
WITH e AS (SELECT * FROM web_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1)
SELECT user_id, CAST(timezone('UTC', event_time) AS DATE) AS day, lower(trim(event_type)) AS event_type, device, event_time, event_id
FROM e WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, CAST(timezone('UTC', event_time) AS DATE), lower(trim(event_type))
  ORDER BY coalesce(list_position(['mobile', 'desktop', 'tablet'], lower(trim(device))), 9), event_time, event_id) = 1
"""
