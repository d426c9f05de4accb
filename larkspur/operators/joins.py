"""Join patterns: full outer merge with presence flags, pre-aggregated joins, rank pairing and feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.operators.ordering import global_dense_rank


def full_coalesce(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every key from either side with ``in_left`` / ``in_right`` flags; other columns prefixed by side."""
    lcols = [c for c in left.columns if c not in keys]
    rcols = [c for c in right.columns if c not in keys]
    lhs = left.select(*keys, *[F.col(c).alias(f"left_{c}") for c in lcols], F.lit(True).alias("in_left"))
    rhs = right.select(*keys, *[F.col(c).alias(f"right_{c}") for c in rcols], F.lit(True).alias("in_right"))
    joined = lhs.join(rhs, list(keys), "full")
    return joined.withColumns(
        {"in_left": F.coalesce("in_left", F.lit(False)), "in_right": F.coalesce("in_right", F.lit(False))}
    )


def preaggregated_join(parent: DataFrame, child: DataFrame, on: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Parent rows with aggregates of their children, the child side grouped before the join.

    Grouping first means each parent meets one row, so parent measures are
    never multiplied by the number of children, and the shuffle carries the
    aggregate, not the children. Parents without children keep NULL aggregates.
    """
    summary = child.groupBy(*on).agg(*aggs)
    return parent.join(summary, list(on), "left")


def rank_zip(left: DataFrame, left_col: str, right: DataFrame, right_col: str) -> DataFrame:
    """Pair the i-th smallest distinct value of one numeric column with the i-th of another.

    Unmatched ranks are dropped. Both sides are numbered with the table-wide
    dense rank, which never gathers a side into one task.
    """
    a = global_dense_rank(left.select(left_col).filter(F.col(left_col).isNotNull()).distinct(), left_col, out="__i",
                          descending=False)
    b = global_dense_rank(right.select(right_col).filter(F.col(right_col).isNotNull()).distinct(), right_col,
                          out="__i", descending=False)
    return a.join(b, "__i").select(F.col("__i").alias("position"), left_col, right_col)


def feed_top_n(follows: DataFrame, posts: DataFrame, reader: str, author: str, ts: str, n: int) -> DataFrame:
    """Each reader's ``n`` newest posts from themselves and the authors they follow.

    Posts are cut to each author's ``n`` newest before meeting the follow
    edges, so a prolific author contributes at most ``n`` rows per follower.
    """
    w_author = Window.partitionBy(author).orderBy(F.col(ts).desc())
    recent = posts.withColumn("__r", F.row_number().over(w_author)).filter(F.col("__r") <= n).drop("__r")
    edges = follows.select(F.col(reader), F.col(author)).unionByName(
        follows.select(F.col(reader), F.col(reader).alias(author))
    ).unionByName(posts.select(F.col(author).alias(reader), F.col(author))).distinct()
    feed = edges.join(recent, author)
    w_reader = Window.partitionBy(reader).orderBy(F.col(ts).desc(), F.col(author))
    return feed.withColumn("rank", F.row_number().over(w_reader)).filter(F.col("rank") <= n)
