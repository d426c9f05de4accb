"""Landed transaction jobs against their reference SQL, and rule handling."""

import pytest
from pyspark.sql import functions as F
from larkspur.sources.files import write_partitioned


def test_many_partitions_are_listed_by_few_tasks(spark, tmp_path):
    rows = spark.range(80).select((F.col("id") % 40).alias("customer_id"), F.col("id").alias("txn_count"))
    spark.sparkContext.setJobGroup("forty_customers", "")
    try:
        stored = write_partitioned(rows, str(tmp_path / "totals"), ["customer_id"])
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    stages = [s for job in status.getJobIdsForGroup("forty_customers") for s in status.getJobInfo(job).stageIds]
    assert stages and max(status.getStageInfo(s).numTasks for s in stages) <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(list(tmp_path.glob("totals/customer_id=*"))) == 40
    assert sorted(map(tuple, stored.select("customer_id", "txn_count").collect())) == sorted((i % 40, i) for i in range(80))
