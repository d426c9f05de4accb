"""Sending whole texts to Python in batches of bounded size."""

from __future__ import annotations

from pyspark.sql import SparkSession

TEXTS_PER_BATCH = 500


def use_short_batches(spark: SparkSession) -> None:
    """Let this session hand rows to Python workers in small batches.

    The default of 10,000 rows suits numbers; that many whole texts would be
    held several times over in every worker. The setting stays, since results
    are computed only after a function has returned them.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)
