"""The state in force at a moment, looked up in a history of changes however far back the last change lies.

Histories are cut into buckets of time. Inside a bucket a window finds the
newest change so far; what earlier buckets leave behind is carried over in one
small row a bucket, so a key with a long history is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.functions.time import MICROS_PER_DAY


def state_in_force(
    moments: DataFrame,
    changes: DataFrame,
    on: Sequence[str],
    at: str,
    changed_at: str,
    newest: str,
    columns: Sequence[str],
    bucket_micros: int = 7 * MICROS_PER_DAY,
) -> DataFrame:
    """``moments`` with ``columns`` of the change in force at ``at``.

    Of all changes of the same key made at or before that time, the one with
    the largest ``newest`` counts, be it a commit number or the time itself.
    The columns are NULL if there is none, or if key or time is NULL.
    """
    on, columns = list(on), list(columns)
    known = changes.filter(F.col(newest).isNotNull() & F.col(changed_at).isNotNull()).dropna(subset=on)
    change = F.struct(F.col(newest).alias("__newest"), *columns)
    history = known.select(*on, F.unix_micros(changed_at).alias("__t"), F.lit(0).alias("__asks"), change.alias("__change"))
    asked = moments.select(*on, F.unix_micros(at).alias("__t"), F.lit(1).alias("__asks"), F.struct(*moments.columns).alias("__row"))
    both = history.unionByName(asked, allowMissingColumns=True).withColumn("__bucket", F.floor(F.col("__t") / bucket_micros))
    so_far = Window.partitionBy(*on, "__bucket").orderBy("__t", "__asks").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*on).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = history.withColumn("__bucket", F.floor(F.col("__t") / bucket_micros)).select(*on, "__bucket", "__change").unionByName(
        asked.select(*on, F.floor(F.col("__t") / bucket_micros).alias("__bucket")).distinct(), allowMissingColumns=True
    )
    carried = carried.groupBy(*on, "__bucket").agg(F.max("__change").alias("__change")).select(
        *on, "__bucket", F.max("__change").over(earlier).alias("__carried")
    )
    found = both.withColumn("__change", F.max("__change").over(so_far)).filter("__asks = 1")
    state = F.when(F.col("__t").isNotNull(), F.greatest("__change", "__carried"))
    return found.join(carried, [*on, "__bucket"], "left").withColumn("__state", state).select(
        "__row.*", *[F.col(f"__state.{c}").alias(c) for c in columns]
    )
