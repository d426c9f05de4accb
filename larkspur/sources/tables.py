"""Loading the shop's Parquet tables.

Every table is one Parquet dataset named ``<table>.parquet`` under a base folder.
Reads are lazy; Catalyst prunes columns and pushes filters into the scan, so jobs
select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one table of the base folder."""
    return spark.read.parquet(table_path(base_dir, name))
