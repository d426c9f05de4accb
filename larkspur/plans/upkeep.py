"""Table upkeep: file-size health and compaction of stored tables.

Many small files slow every scan (one task and one footer read per file);
a few very large ones limit parallelism. ``file_stats`` measures a table's
files with a distributed listing (path and length only, no content read),
``table_health`` turns that into advice, and ``compact_table`` rewrites a table
into files near a target size, range-clustered so that scans filtering on the
clustering columns skip most row groups.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators.clustering import KEY, with_z_order
from larkspur.session import fresh_dir
from larkspur.sources.tables import table_path
from larkspur.sources.versions import read_version, versions, write_version

MB = 1024 * 1024

# File-size limits of the health rules: healthy mean file size 64 MB to 1 GB,
# compaction target 256 MB to 1 GB, compact when the mean file is under 32 MB
# or a table has more than 5000 files.
HEALTHY_MIN_BYTES = 64 * MB
HEALTHY_MAX_BYTES = 1024 * MB
TARGET_MIN_BYTES = 256 * MB
TARGET_MAX_BYTES = 1024 * MB
SMALL_FILE_BYTES = 32 * MB
MAX_FILES = 5000


def file_listing(spark: SparkSession, path: str) -> DataFrame:
    """Every Parquet data file under ``path`` with its byte length, listed by the executors."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(path)
        .select("path", "length")
    )


def file_stats(spark: SparkSession, path: str) -> tuple[int, int]:
    """(file count, total bytes) of the Parquet files under ``path``."""
    row = file_listing(spark, path).agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")).first()
    return int(row["files"] or 0), int(row["bytes"] or 0)


def table_health(spark: SparkSession, base_dir: str, tables: list[str]) -> DataFrame:
    """Per table: file count, bytes, mean file size, a status and advice from the size rules."""
    listed = None
    for name in tables:
        one = file_listing(spark, table_path(base_dir, name)).withColumn("table_name", F.lit(name))
        listed = one if listed is None else listed.unionByName(one)
    per_table = listed.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").alias("total_bytes"),
        F.count_if(F.col("length") < SMALL_FILE_BYTES).alias("small_files"),
    )
    mean = F.col("total_bytes") / F.col("files")
    healthy = (mean >= HEALTHY_MIN_BYTES) & (mean <= HEALTHY_MAX_BYTES) & (F.col("files") <= MAX_FILES)
    compact = ((mean < SMALL_FILE_BYTES) & (F.col("files") > 1)) | (F.col("files") > MAX_FILES)
    return per_table.select(
        "table_name",
        "files",
        "total_bytes",
        "small_files",
        mean.alias("mean_file_bytes"),
        F.when(healthy, "healthy").when(compact, "fragmented").when(mean > HEALTHY_MAX_BYTES, "oversized")
        .otherwise("small").alias("status"),
        F.when(compact, "compact").when(mean > HEALTHY_MAX_BYTES, "split").otherwise("none").alias("advice"),
    )


def compact_table(
    spark: SparkSession,
    source: str,
    table_root: str,
    cluster_by: list[str],
    target_bytes: int = 512 * MB,
    z_order: bool = False,
) -> DataFrame:
    """Rewrite ``source`` as the next version under ``table_root``; returns the audit row.

    The file count is the source's bytes over ``target_bytes`` (at least one),
    so files land near the target whatever the input layout. Rows are range
    partitioned on ``cluster_by`` (boundaries sampled from the data, so a hot
    leading key is split over several files by the next column) and sorted
    within each file, which gives tight per-row-group min/max statistics.
    With ``z_order`` files follow the Z-order curve of these columns instead, so
    that a filter on any one of them skips most files.
    The new version becomes visible only when its write completes, so readers
    see the old table or the new one, never a mix. An audit row with file
    counts, bytes and rows before and after is appended under ``_audit``.
    """
    if target_bytes <= 0:
        raise ValueError("target file size must be positive")
    files_before, bytes_before = file_stats(spark, source)
    n_files = max(1, math.ceil(bytes_before / target_bytes))
    rows = spark.read.parquet(source)
    order = cluster_by
    if z_order:
        rows, order = with_z_order(rows, cluster_by), [KEY, *cluster_by]
    clustered = rows.repartitionByRange(n_files, *[F.col(c).asc_nulls_first() for c in order]).sortWithinPartitions(*order).drop(KEY)
    version = write_version(clustered, table_root)
    written = f"{table_root.rstrip('/')}/v={version}"
    files_after, bytes_after = file_stats(spark, written)
    counts = spark.read.parquet(source).agg(F.count(F.lit(1)).alias("n")).first()["n"]
    counts_after = spark.read.parquet(written).agg(F.count(F.lit(1)).alias("n")).first()["n"]
    audit = spark.createDataFrame(
        [(version, files_before, bytes_before, int(counts), files_after, bytes_after, int(counts_after))],
        "version int, files_before bigint, bytes_before bigint, rows_before bigint, "
        "files_after bigint, bytes_after bigint, rows_after bigint",
    ).withColumn("compacted_at", F.current_timestamp())
    audit.write.mode("append").parquet(f"{table_root.rstrip('/')}/_audit")
    if counts != counts_after:
        raise RuntimeError(f"compaction changed the row count: {counts} -> {counts_after}")
    return audit


def read_compacted(spark: SparkSession, table_root: str) -> DataFrame:
    """The current (latest complete) version of a compacted table."""
    if not versions(spark, table_root):
        raise FileNotFoundError(table_root)
    return read_version(spark, table_root)


EVENT_COLUMNS = [
    "event_id", "user_id", "event_time", "event_type", "page_url", "product_id", "category", "amount",
    "device", "browser", "status_code", "response_ms", "metadata", "ingested_at",
]


def compact_event_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compact the stored clickstream clustered by user and time; returns the rewritten rows.

    The audit row is kept beside the table under ``_audit``. Each file is sorted
    and written by one task, so files aim at the smallest good size.
    """
    root = fresh_dir(spark, "compacted_web_events")
    compact_table(spark, table_path(base_dir, "web_events"), root, ["user_id", "event_time"], TARGET_MIN_BYTES)
    return read_compacted(spark, root).select(*EVENT_COLUMNS)


COMPACT_EVENT_FILES_SQL = f"SELECT {', '.join(EVENT_COLUMNS)} FROM web_events"


SHOP_TABLES = [
    "members", "products", "web_events", "ad_impressions", "ad_clicks", "order_events", "device_readings",
    "device_service", "member_changes", "stock_moves", "staff", "txn_landing",
]


def shop_table_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """File-size health of every shop table under ``base_dir``."""
    return table_health(spark, base_dir, SHOP_TABLES)

