"""Jobs over the texts in ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larkspur.operators.text_groups import word_count
from larkspur.sources.tables import read_table


def word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each word occurs in all documents together."""
    return word_count(read_table(spark, base_dir, "documents"), "text")


WORD_COUNTS_SQL = r"""
SELECT word, count(*) AS occurrences FROM (
  SELECT unnest(regexp_split_to_array(lower(regexp_replace(text, '[[:punct:]]|\pP', '', 'g')), '[\s\x0B\x{85}\pZ]+')) AS word FROM documents
) WHERE word <> '' GROUP BY word
"""
