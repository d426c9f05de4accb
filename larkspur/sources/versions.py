"""Stored tables kept as numbered versions.

A job never overwrites the folder it reads: each write goes to a new
``v=<n>`` folder under the table root and readers take the highest complete
one (Spark writes ``_SUCCESS`` last). Older versions stay until an operator
removes them, so a bad run can be rolled back by reading an earlier version.
One writer per table is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, root: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def versions(spark: SparkSession, root: str) -> list[int]:
    """Complete version numbers of the table, ascending."""
    fs, path = _fs(spark, root)
    if not fs.exists(path):
        return []
    found = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            found.append(int(name[2:]))
    return sorted(found)


def write_version(df: DataFrame, root: str, partition_by: tuple[str, ...] = ()) -> int:
    """Store ``df`` as the next version of the table at ``root``; returns its number."""
    spark = df.sparkSession
    existing = versions(spark, root)
    number = (existing[-1] + 1) if existing else 1
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root.rstrip('/')}/v={number}")
    return number


def read_version(spark: SparkSession, root: str, number: int | None = None) -> DataFrame:
    """One version of the table (the latest when ``number`` is None)."""
    if number is None:
        existing = versions(spark, root)
        if not existing:
            raise FileNotFoundError(f"no stored version under {root}")
        number = existing[-1]
    return spark.read.parquet(f"{root.rstrip('/')}/v={number}")
