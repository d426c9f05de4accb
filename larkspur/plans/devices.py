"""Device telemetry and maintenance jobs over ``device_readings`` and ``device_service``.

Readings carry exact repeated rows, which count once; distinct readings at the
same instant all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, utc_date, utc_timestamp
from larkspur.operators.intervals import covered_per_day, merge_intervals, overlap_pairs, peak_concurrency
from larkspur.operators.ordering import asof_join
from larkspur.operators.scalars import attach_totals
from larkspur.operators.windows import carry_last_non_null, rolling_multi
from larkspur.sources.tables import read_table

READING_COLUMNS = ["device_id", "reading_time", "temperature", "battery_level", "vibration", "pressure", "error_code"]


def distinct_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "device_readings").select(*READING_COLUMNS).distinct()


def device_health_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Instants where 15-minute mean temperature > 80, 15-minute minimum battery < 10 or 1-hour error rate > 5%."""
    r = distinct_readings(spark, base_dir)
    rolled = rolling_multi(
        r,
        ["device_id"],
        "reading_time",
        {
            15 * MICROS_PER_MINUTE: {
                "avg_temp_15m": F.avg("temperature"),
                "min_battery_15m": F.min("battery_level"),
            },
            MICROS_PER_HOUR: {
                "error_rate_1h": F.avg(F.when(F.col("error_code").isNotNull(), 100.0).otherwise(0.0)),
            },
        },
    )
    per_instant = rolled.select("device_id", "reading_time", "avg_temp_15m", "min_battery_15m", "error_rate_1h")
    return per_instant.filter(
        (F.col("avg_temp_15m") > 80) | (F.col("min_battery_15m") < 10) | (F.col("error_rate_1h") > 5)
    ).dropDuplicates(["device_id", "reading_time"])


DEVICE_HEALTH_ALERTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM device_readings),
t AS (SELECT DISTINCT device_id, reading_time FROM r),
s AS (
  SELECT t.device_id, t.reading_time,
    (SELECT avg(x.temperature) FROM r x WHERE x.device_id = t.device_id
       AND x.reading_time BETWEEN t.reading_time - INTERVAL 15 MINUTE AND t.reading_time) AS avg_temp_15m,
    (SELECT min(x.battery_level) FROM r x WHERE x.device_id = t.device_id
       AND x.reading_time BETWEEN t.reading_time - INTERVAL 15 MINUTE AND t.reading_time) AS min_battery_15m,
    (SELECT 100.0 * avg(CASE WHEN x.error_code IS NOT NULL THEN 1.0 ELSE 0.0 END) FROM r x
       WHERE x.device_id = t.device_id
       AND x.reading_time BETWEEN t.reading_time - INTERVAL 1 HOUR AND t.reading_time) AS error_rate_1h
  FROM t
)
SELECT * FROM s WHERE avg_temp_15m > 80 OR min_battery_15m < 10 OR error_rate_1h > 5
"""


def sensor_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings with the latest maintenance of the prior 24 hours, 1-hour statistics and an anomaly flag."""
    r = distinct_readings(spark, base_dir)
    service = read_table(spark, base_dir, "device_service").select("device_id", "started_at", "kind", "service_id")
    instants = r.select("device_id", "reading_time").distinct()
    with_service = asof_join(
        instants,
        service,
        on=["device_id"],
        left_ts="reading_time",
        right_ts="started_at",
        tolerance_micros=24 * MICROS_PER_HOUR,
        right_cols=["kind", "service_id"],
        strict=True,
        right_tie_break=[F.col("service_id")],
    ).select("device_id", "reading_time", F.coalesce("kind", F.lit("none")).alias("maintenance_kind"))
    stats = rolling_multi(
        r,
        ["device_id"],
        "reading_time",
        {
            MICROS_PER_HOUR: {
                "avg_temperature": F.avg("temperature"),
                "max_vibration": F.max("vibration"),
                "std_pressure": F.stddev_samp("pressure"),
            }
        },
    ).select("device_id", "reading_time", "avg_temperature", "max_vibration", "std_pressure").dropDuplicates(
        ["device_id", "reading_time"]
    )
    joined = stats.join(with_service, ["device_id", "reading_time"])
    anomalous = (
        (F.col("avg_temperature") > 90)
        | (F.col("max_vibration") > 50)
        | ((F.col("maintenance_kind") == "none") & (F.col("std_pressure") > 10))
    )
    return joined.select(
        "device_id",
        "reading_time",
        "maintenance_kind",
        "avg_temperature",
        "max_vibration",
        "std_pressure",
        F.coalesce(anomalous, F.lit(False)).alias("is_anomalous"),
    )


SENSOR_FEATURES_SQL = """
WITH r AS (SELECT DISTINCT * FROM device_readings),
t AS (SELECT DISTINCT device_id, reading_time FROM r),
m AS (
  SELECT t.device_id, t.reading_time, s.kind,
         row_number() OVER (PARTITION BY t.device_id, t.reading_time ORDER BY s.started_at DESC, s.service_id) AS rn
  FROM t JOIN device_service s ON s.device_id = t.device_id
   AND s.started_at < t.reading_time
   AND epoch_us(t.reading_time) - epoch_us(s.started_at) < 86400000000
), f AS (
  SELECT t.device_id, t.reading_time, coalesce(m.kind, 'none') AS maintenance_kind,
    (SELECT avg(x.temperature) FROM r x WHERE x.device_id = t.device_id
       AND x.reading_time BETWEEN t.reading_time - INTERVAL 1 HOUR AND t.reading_time) AS avg_temperature,
    (SELECT max(x.vibration) FROM r x WHERE x.device_id = t.device_id
       AND x.reading_time BETWEEN t.reading_time - INTERVAL 1 HOUR AND t.reading_time) AS max_vibration,
    (SELECT stddev_samp(x.pressure) FROM r x WHERE x.device_id = t.device_id
       AND x.reading_time BETWEEN t.reading_time - INTERVAL 1 HOUR AND t.reading_time) AS std_pressure
  FROM t LEFT JOIN m ON m.device_id = t.device_id AND m.reading_time = t.reading_time AND m.rn = 1
)
SELECT *, coalesce(avg_temperature > 90 OR max_vibration > 50
                   OR (maintenance_kind = 'none' AND std_pressure > 10), false) AS is_anomalous
FROM f
"""


def forward_fill_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Temperature and battery filled from each device's last known value, column by column.

    Rows sharing an instant are ordered by their values (NULLs first) so the
    result is deterministic.
    """
    r = distinct_readings(spark, base_dir)
    order = ["reading_time", "temperature", "battery_level", "vibration", "pressure", "error_code"]
    filled = carry_last_non_null(
        r, ["device_id"], utc_date("reading_time"), order, ["temperature", "battery_level"], suffix="_filled"
    )
    return filled.select(
        "device_id",
        "reading_time",
        F.col("temperature_filled"),
        F.col("battery_level_filled").alias("battery_filled"),
    )


FORWARD_FILL_READINGS_SQL = """
WITH r AS (SELECT DISTINCT * FROM device_readings)
SELECT device_id, reading_time,
  last_value(temperature IGNORE NULLS) OVER w AS temperature_filled,
  last_value(battery_level IGNORE NULLS) OVER w AS battery_filled
FROM r
WINDOW w AS (PARTITION BY device_id
             ORDER BY reading_time, temperature NULLS FIRST, battery_level NULLS FIRST,
                      vibration NULLS FIRST, pressure NULLS FIRST, error_code NULLS FIRST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def device_error_spike_days(spark: SparkSession, base_dir: str, factor: float = 3.0, days: int = 7) -> DataFrame:
    """Days whose error count exceeds three times the mean of the last seven observed days."""
    r = distinct_readings(spark, base_dir)
    daily = r.groupBy("device_id", utc_date("reading_time").alias("day")).agg(
        F.count("error_code").alias("errors")
    )
    w = Window.partitionBy("device_id").orderBy("day").rowsBetween(-(days - 1), 0)
    rolled = daily.withColumn("mean_7", F.avg("errors").over(w))
    return rolled.filter(F.col("errors") > factor * F.col("mean_7")).withColumn(
        "ratio", F.col("errors") / F.col("mean_7")
    )


DEVICE_ERROR_SPIKE_DAYS_SQL = """
WITH r AS (SELECT DISTINCT * FROM device_readings),
d AS (SELECT device_id, CAST(timezone('UTC', reading_time) AS DATE) AS day, count(error_code) AS errors
      FROM r GROUP BY 1, 2),
m AS (SELECT *, avg(errors) OVER (PARTITION BY device_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS mean_7
      FROM d)
SELECT device_id, day, errors, mean_7, errors / mean_7 AS ratio FROM m WHERE errors > 3 * mean_7
"""


def service_overlap_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of maintenance visits of one device whose closed spans overlap."""
    s = read_table(spark, base_dir, "device_service")
    pairs = overlap_pairs(s, ["device_id"], "service_id", "started_at", "ended_at", MICROS_PER_DAY)
    return pairs.select("device_id", F.col("service_id_a").alias("service_a"), F.col("service_id_b").alias("service_b"))


SERVICE_OVERLAP_PAIRS_SQL = """
SELECT a.device_id, a.service_id AS service_a, b.service_id AS service_b
FROM device_service a JOIN device_service b
  ON a.device_id = b.device_id AND a.service_id < b.service_id
 AND (b.ended_at IS NULL OR a.started_at <= b.ended_at)
 AND (a.ended_at IS NULL OR b.started_at <= a.ended_at)
"""


def merged_service_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each device's overlapping or touching visits coalesced into downtime windows."""
    s = read_table(spark, base_dir, "device_service")
    return merge_intervals(s, ["device_id"], "started_at", "ended_at")


MERGED_SERVICE_WINDOWS_SQL = """
WITH s AS (
  SELECT device_id, started_at, coalesce(ended_at, TIMESTAMPTZ '9999-12-31 00:00:00+00') AS e FROM device_service
), f AS (
  SELECT *, CASE WHEN max(e) OVER (PARTITION BY device_id ORDER BY started_at, e
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= started_at THEN 0 ELSE 1 END AS is_new
  FROM s
), g AS (
  SELECT *, sum(is_new) OVER (PARTITION BY device_id ORDER BY started_at, e ROWS UNBOUNDED PRECEDING) AS grp FROM f
)
SELECT device_id, min(started_at) AS window_start,
       CASE WHEN max(e) = TIMESTAMPTZ '9999-12-31 00:00:00+00' THEN NULL ELSE max(e) END AS window_end,
       count(*) AS visits
FROM g GROUP BY device_id, grp
"""


def peak_service_concurrency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per technician, the most visits in progress at one moment (half-open spans)."""
    s = read_table(spark, base_dir, "device_service")
    return peak_concurrency(s, ["technician"], "started_at", "ended_at")


PEAK_SERVICE_CONCURRENCY_SQL = """
WITH c AS (SELECT * FROM device_service WHERE ended_at IS NOT NULL),
p AS (
  SELECT a.technician, a.service_id,
         (SELECT count(*) FROM c b WHERE b.technician = a.technician
            AND b.started_at <= a.started_at AND b.ended_at > a.started_at) AS active
  FROM c a
)
SELECT technician, max(active) AS peak, max(active) > 1 AS conflict FROM p GROUP BY technician
"""


def device_downtime_share(spark: SparkSession, base_dir: str, as_of: str = "2024-04-01 00:00:00") -> DataFrame:
    """Minutes and share of each UTC day a device was under maintenance; open visits last until ``as_of``."""
    visits = read_table(spark, base_dir, "device_service").select(
        "device_id", "started_at", F.coalesce("ended_at", utc_timestamp(as_of)).alias("ended_at")
    )
    return covered_per_day(visits, ["device_id"], "started_at", "ended_at").select(
        "device_id",
        "day",
        (F.col("covered") / MICROS_PER_MINUTE).alias("downtime_minutes"),
        (F.col("covered") / MICROS_PER_DAY).alias("downtime_share"),
    )


DEVICE_DOWNTIME_SHARE_SQL = """
WITH v AS (
  SELECT device_id, epoch_us(started_at) AS s, epoch_us(coalesce(ended_at, TIMESTAMPTZ '2024-04-01 00:00:00+00')) AS e FROM device_service
), flagged AS (
  SELECT *, CASE WHEN s <= max(e) OVER (PARTITION BY device_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS is_new
  FROM v WHERE e > s
), merged AS (
  SELECT device_id, min(s) AS s, max(e) AS e FROM (
    SELECT *, sum(is_new) OVER (PARTITION BY device_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS g FROM flagged) GROUP BY device_id, g
), days AS (
  SELECT device_id, s, e, unnest(range(s // 86400000000, (e - 1) // 86400000000 + 1)) AS d FROM merged
)
SELECT device_id, DATE '1970-01-01' + CAST(d AS INTEGER) AS day,
       sum(least(e, (d + 1) * 86400000000) - greatest(s, d * 86400000000)) / 60000000.0 AS downtime_minutes,
       sum(least(e, (d + 1) * 86400000000) - greatest(s, d * 86400000000)) / 86400000000.0 AS downtime_share
FROM days GROUP BY device_id, d
"""


def device_silent_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unbroken runs of days without a reading, from a device's first reading to the latest day of any device."""
    days = read_table(spark, base_dir, "device_readings").select("device_id", utc_date("reading_time").alias("day")).distinct()
    after = attach_totals(days.select("device_id").distinct(), days.agg(F.date_add(F.max("day"), 1).alias("day")))
    following = F.lead("day").over(Window.partitionBy("device_id").orderBy("day"))  # a row a day at most
    silent = days.unionByName(after).withColumn("next", following).withColumn("days", (F.datediff("next", "day") - 1).cast("long"))
    return silent.filter("days > 0").select(
        "device_id", F.date_add("day", 1).alias("silent_from"), F.date_sub("next", 1).alias("silent_to"), "days"
    )


DEVICE_SILENT_PERIODS_SQL = """
WITH d AS (SELECT DISTINCT device_id, CAST(timezone('UTC', reading_time) AS DATE) AS day FROM device_readings),
span AS (SELECT device_id, min(day) AS first, (SELECT max(day) FROM d) AS last FROM d GROUP BY device_id),
missing AS (
  SELECT s.device_id, s.day FROM (SELECT device_id, CAST(unnest(range(first, last + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day FROM span) s
  ANTI JOIN d ON d.device_id = s.device_id AND d.day = s.day
), runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY device_id ORDER BY day) AS INTEGER) AS run FROM missing)
SELECT device_id, min(day) AS silent_from, max(day) AS silent_to, count(*) AS days FROM runs GROUP BY device_id, run
"""
