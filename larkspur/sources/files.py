"""File sources and sinks: typed CSV, partitioned Parquet and stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from larkspur.session import setting

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_csv(spark: SparkSession, path: str, schema: StructType | str, header: bool = True) -> DataFrame:
    """CSV read under a fixed schema: no inference pass over the data."""
    return spark.read.schema(schema).option("header", header).option("mode", "PERMISSIVE").csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV with a header row; empty strings are written quoted so they read back as empty, not NULL."""
    df.write.mode(mode).option("header", True).option("emptyValue", '""').csv(path)


def write_partitioned(
    df: DataFrame,
    path: str,
    by: Sequence[str],
    mode: str = "overwrite",
    max_records_per_file: int = 5_000_000,
) -> DataFrame:
    """Directory-partitioned Parquet, then the written table read back.

    Rows are clustered by the partition columns first so each partition value
    is written by one task (few, large files); ``max_records_per_file`` splits
    a very large partition into several files. The shuffle keeps the session's
    partition count: adaptive coalescing would otherwise merge a small input
    into one task that then creates every partition folder by itself. As many
    tasks list the folders afterwards, where Spark would start one for each.
    """
    by = list(by)
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        df.repartition(tasks, *by)
        .write.mode(mode)
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(*by)
        .parquet(path)
    )
    with setting(df.sparkSession, LISTING_TASKS, str(tasks)):
        return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; every other partition stays as it is."""
    by = list(by)
    (
        df.repartition(*by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


def save_table(df: DataFrame, path: str, mode: str = "append") -> DataFrame:
    """Create the table at ``path`` if absent, else append to or replace it; returns the stored rows."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
