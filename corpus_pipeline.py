"""Turning raw documents into training data: filter, deduplicate, decontaminate, tokenize.

Each stage takes the session, the documents its predecessor kept and the folder
of the corpus tables. All but the last return the columns of ``documents``.
``run`` writes every stage's result to the shared working folder and reads it
back for the next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.batches import use_short_batches
from larkspur.llm.contamination import WINDOW, find_passages
from larkspur.llm.line_templates import drop_repeated_lines
from larkspur.llm.pieces import Vocabulary, encode_pieces, model_path
from larkspur.llm.similar_documents import similar_components
from larkspur.llm.toxicity import held_out, toxicity_score, train_toxicity
from larkspur.session import fresh_dir
from larkspur.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are likelier harmless than toxic."""
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels").filter(~held_out()))
    return docs.filter(toxicity_score(F.col("text"), model) < 0.5)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that an earlier document already has; every document stays."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one of the smallest id."""
    use_short_batches(spark)
    found = similar_components(docs, size=5, percent=80)
    others = found.filter(F.col("component_id") != F.col("doc_id")).select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no full window of a benchmark item; shorter items, such as "Yes", are found by chance."""
    found = find_passages(docs, read_table(spark, sf_dir, "benchmark"))
    leaked = found.filter(F.exists("passages", lambda p: p["length"] >= WINDOW)).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the piece ids of every text."""
    return encode_pieces(docs, Vocabulary.load(model_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pieces", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the tokenized corpus."""
    docs, folder = read_table(spark, sf_dir, "documents"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
