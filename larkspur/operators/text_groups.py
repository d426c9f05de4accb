"""Word counts, anagram groups and shared prefixes over text columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def word_count(df: DataFrame, text: str) -> DataFrame:
    """Occurrences of each word: punctuation of any script removed, lower-cased, split at white space of any kind."""
    cleaned = F.lower(F.regexp_replace(F.col(text), r"[\p{Punct}\p{IsPunctuation}]+", ""))
    words = df.select(F.explode(F.split(cleaned, r"\p{IsWhite_Space}+")).alias("word")).filter(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def signature_groups(df: DataFrame, text: str) -> DataFrame:
    """Group distinct strings made of the same multiset of characters (anagrams), with the group size."""
    sig = F.array_join(F.array_sort(F.split(F.col(text), "")), "")
    distinct = df.select(text).filter(F.col(text).isNotNull()).distinct()
    return distinct.groupBy(sig.alias("signature")).agg(
        F.array_sort(F.collect_list(text)).alias("members"), F.count(F.lit(1)).alias("size")
    )


def common_prefix(df: DataFrame, keys: Sequence[str], text: str) -> DataFrame:
    """Longest prefix shared by every non-NULL string of each group.

    The prefix shared by all strings equals the one shared by the
    lexicographically smallest and largest, so two aggregates suffice and no
    group's strings are ever collected.
    """
    ends = df.filter(F.col(text).isNotNull()).groupBy(*keys).agg(F.min(text).alias("__lo"), F.max(text).alias("__hi"))
    lo, hi = F.col("__lo"), F.col("__hi")
    n = F.least(F.length(lo), F.length(hi))
    idx = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    mismatch = F.filter(idx, lambda i: (i <= n) & (F.substring(lo, i, 1) != F.substring(hi, i, 1)))
    length = F.when(n == 0, 0).otherwise(F.coalesce(F.array_min(mismatch) - 1, n))
    return ends.withColumn("__n", length).select(*keys, F.expr("substring(__lo, 1, __n)").alias("prefix"))


def vocabulary_lookup(vocab: DataFrame, word: str, patterns: DataFrame, pattern: str, mode: str) -> DataFrame:
    """For each pattern, whether any vocabulary word matches it and how many do.

    ``mode`` is ``exact`` (the whole word), ``prefix`` (the word starts with
    the pattern) or ``wildcard`` (same length, ``.`` matches any one
    character). Exact patterns are an equi-join; prefix patterns meet the
    words' own prefixes (one row per prefix length) in an equi-join; wildcard
    patterns join on length and the literal text before their first ``.``,
    then check the rest character by character.
    """
    words = vocab.select(F.col(word).alias("__w")).filter(F.col("__w").isNotNull()).distinct()
    pats = patterns.select(F.col(pattern).alias("__p"), F.lower(F.col(mode)).alias("__m")).filter(
        F.col("__p").isNotNull()
    ).distinct()
    exact = pats.filter(F.col("__m") == "exact").join(words, F.col("__p") == F.col("__w")).select("__p", "__m", "__w")
    prefixes = words.select(
        "__w", F.explode(F.sequence(F.lit(1), F.greatest(F.length("__w"), F.lit(1)))).alias("__n")
    ).select("__w", F.expr("substring(__w, 1, __n)").alias("__pre"))
    prefix = pats.filter(F.col("__m") == "prefix").join(prefixes, F.col("__p") == F.col("__pre")).select(
        "__p", "__m", "__w"
    )
    wild = pats.filter(F.col("__m") == "wildcard").withColumns(
        {
            "__len": F.length("__p"),
            "__lit": F.expr("substring(__p, 1, CASE WHEN instr(__p, '.') = 0 THEN length(__p) ELSE instr(__p, '.') - 1 END)"),
        }
    )
    sized = words.withColumn("__len", F.length("__w"))
    idx = F.sequence(F.lit(1), F.greatest(F.col("__len"), F.lit(1)))
    same = F.forall(
        idx,
        lambda i: (F.substring(F.col("__p"), i, 1) == F.lit(".")) | (F.substring(F.col("__p"), i, 1) == F.substring(F.col("__w"), i, 1)),
    )
    wildcard = (
        wild.join(sized, "__len")
        .filter(F.expr("substring(__w, 1, length(__lit))") == F.col("__lit"))
        .filter(same)
        .select("__p", "__m", "__w")
    )
    hits = exact.unionByName(prefix).unionByName(wildcard).groupBy("__p", "__m").agg(
        F.countDistinct("__w").alias("matches")
    )
    return pats.join(hits, ["__p", "__m"], "left").select(
        F.col("__p").alias(pattern),
        F.col("__m").alias(mode),
        (F.coalesce("matches", F.lit(0)) > 0).alias("matched"),
        F.coalesce("matches", F.lit(0)).alias("matches"),
    )
