"""Scoring documents for toxicity with a sparse linear model.

A logistic regression over hashed words, stems, word pairs and skip-grams is trained
online by FTRL-proximal: every coordinate has its own learning rate, and the L1
term keeps most weights at exactly zero. What remains is a few thousand numbers
that every task holds while it scores whole texts.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from larkspur.sources.tables import read_table

BINS = 1 << 20
#: The model is fitted on at most so many labelled documents, chosen by a hash of their ids.
MAX_TRAINING_ROWS = 10_000
#: A feature of fewer training documents says more about them than about their label.
MIN_DOCUMENTS = 5
ALPHA, BETA, L1, L2, EPOCHS = 1.0, 1.0, 5.0, 1.0, 5
_WORD = re.compile(r"\w+")


class _WordHashes(dict):
    """Hashes of each word and of its stem, remembered; forgets all when it has grown large."""

    def __missing__(self, word: str) -> int:
        """One number: the word's hash in the upper half, that of its first four letters in the lower."""
        if len(self) > 1_000_000:
            self.clear()
        self[word] = value = zlib.crc32(word.encode()) << 32 | zlib.crc32(b"^" + word[:4].encode())
        return value


def features(text: str | None, hashes: _WordHashes) -> np.ndarray:
    """Bins of the words and their stems, of neighbouring pairs and of pairs with one word between.

    Stems stand for all inflections of a word, each of which may be rare.
    """
    words = _WORD.findall((text or "").lower())
    both = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    w, stems = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
    mix = np.uint64(0x9E3779B97F4A7C15)
    pairs = (w[:-1] * mix + w[1:]) * mix
    skips = (w[:-2] * mix + w[2:] + np.uint64(1)) * mix
    return np.concatenate([(x * mix) >> np.uint64(44) for x in (w, stems, pairs, skips)]).astype(np.int64)


def fit_ftrl(rows: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights of all bins and the bias after ``EPOCHS`` passes over the rows in a fixed random order."""
    z, n = np.zeros(BINS + 1), np.zeros(BINS + 1)
    rows = [np.unique(r) for r in rows]
    shared = np.bincount(np.concatenate([*rows, np.zeros(0, np.int64)]), minlength=BINS) >= MIN_DOCUMENTS
    rows = [np.append(r[shared[r]], BINS) for r in rows]
    rng = np.random.default_rng(7)

    def weights(i) -> np.ndarray:
        penalty = np.where(np.asarray(i) == BINS, 0.0, L1)
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - penalty, 0)
        return -shrunk / ((BETA + np.sqrt(n[i])) / ALPHA + L2)

    for _ in range(EPOCHS):
        for k in rng.permutation(len(rows)):
            i = rows[k]
            w = weights(i)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[k]
            rate = (np.sqrt(n[i] + error * error) - np.sqrt(n[i])) / ALPHA
            z[i] += error - rate * w
            n[i] += error * error
    final = weights(np.arange(BINS + 1))
    return final[:BINS], float(final[BINS])


def train_toxicity(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic"
) -> dict[int, float]:
    """Fit the model on labelled documents; returns its non-zero weights by bin, the bias under -1.

    Rows without id or label are left out; an id labelled twice counts as toxic
    if one of its labels says so. At most ``MAX_TRAINING_ROWS`` ids take part,
    so one task can hold them. Without labelled rows the model is empty and
    every score is one half.
    """
    chosen = (
        labels.filter(F.col(doc_id).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(doc_id).alias("__id"))
        .agg(F.max(label).cast("double").alias("__label"))
        .orderBy(F.xxhash64("__id"), "__id")
        .limit(MAX_TRAINING_ROWS)
    )
    sample = (
        docs.select(F.col(doc_id).alias("__id"), F.col(text).alias("__text"))
        .join(F.broadcast(chosen), "__id")
        .groupBy("__id", "__label")
        .agg(F.max("__text").alias("__text"))
    )

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("__id")
        hashes = _WordHashes()
        weights, bias = fit_ftrl([features(t, hashes) for t in group["__text"]], group["__label"].to_numpy())
        used = np.flatnonzero(weights)
        return pd.DataFrame({"bin": np.append(used, -1), "weight": np.append(weights[used], bias)})

    return {r["bin"]: r["weight"] for r in sample.groupBy().applyInPandas(fit, "bin long, weight double").collect()}


def toxicity_score(text: Column, model: dict[int, float]) -> Column:
    """Probability that a text is toxic; a NULL or empty text gets the score of its missing words."""
    weights = np.zeros(BINS)
    for place, weight in model.items():
        if place >= 0:
            weights[place] = weight
    bias, used = model.get(-1, 0.0), np.flatnonzero(weights).astype(np.int64)
    compact = SparkSession.getActiveSession().sparkContext.broadcast((used, weights[used], bias))

    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        places, values, start = compact.value
        table = np.zeros(BINS)
        table[places] = values
        hashes = _WordHashes()
        for texts in batches:
            sums = np.empty(len(texts))
            for k, t in enumerate(texts):
                found = features(t, hashes)
                hit = found[table[found] != 0]
                sums[k] = start + table[np.unique(hit)].sum()
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -30, 30))))

    return score(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth whose labels are never learned from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 5 == 0


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document; a fifth of the labels is held out for evaluation."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = train_toxicity(docs, read_table(spark, base_dir, "labels").filter(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), toxicity_score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
