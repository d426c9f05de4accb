"""Grouping spelling variants: words that differ by a single edit.

One inserted, deleted or replaced character leaves a common start and a common
end that together cover all but one character of the longer word. So words lie
in dense matrices of code points, one row each, and blocks of rows are compared
with each other column by column, from the front and from the back.

One of the two common parts covers half of the longer word. Only words that
share their first or their last half meet in a block, and nothing is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.session import fresh_dir

BLOCK_CHARS = 1 << 16  # characters of one block of words that share a half
TILE = 512

NEAR = "word string, n_near long, other string, other_n long"


def letter_runs(text: Column) -> Column:
    """Maximal runs of Latin letters, with A-Z lower-cased; an empty array without text."""
    runs = F.regexp_extract_all(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit("[a-z\\u00C0-\\u00FF]+"), F.lit(0))
    return F.coalesce(runs, F.array().cast("array<string>"))


def code_points(words: list[str], width: int, fill: int) -> tuple[np.ndarray, np.ndarray]:
    """Words as rows of code points, aligned at their start and at their end; ``fill`` pads both."""
    front = np.full((len(words), width), fill, np.int32)
    back = front.copy()
    for k, word in enumerate(words):
        codes = np.frombuffer(word.encode("utf-32-le", "surrogatepass"), np.int32)
        front[k, : len(codes)] = codes
        back[k, width - len(codes) :] = codes
    return front, back[:, ::-1]


def common_lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading columns each row of ``a`` has in common with each row of ``b``."""
    alive = np.ones((len(a), len(b)), bool)
    length = np.zeros((len(a), len(b)), np.int32)
    for x, y in zip(a.T, b.T):
        alive &= x[:, None] == y
        if not alive.any():
            break
        length += alive
    return length


def near_in_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    """Per word the number of near words and the best of them, for rows of whole groups.

    ``rows`` has ``longer, end, half, low, high, block, word, n`` in the order
    of the first five, which make a group: two blocks of words that share the
    half at one ``end``, of at most ``longer`` characters.
    """
    words, n, block = rows["word"].to_numpy(), rows["n"].to_numpy(), rows["block"].to_numpy()
    size = rows["word"].str.len().to_numpy()
    named = rows[["longer", "end", "half", "low", "high"]].to_numpy()
    group = np.cumsum(np.r_[True, (named[1:] != named[:-1]).any(axis=1)])
    across = (rows["low"] != rows["high"]).to_numpy()
    at_end = (rows["end"] == 1).to_numpy()
    least_first = np.lexsort((words.astype(str), -n)) if size.max(initial=0) < 256 else np.array(
        sorted(range(len(words)), key=lambda k: (-n[k], words[k])), np.int64
    )
    order = np.empty(len(words), np.int64)
    order[least_first] = np.arange(len(words))
    found, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    lengths = np.flatnonzero(np.r_[True, named[1:, 0] != named[:-1, 0], True])
    for first, last in zip(lengths[:-1], lengths[1:]):
        longer = int(named[first, 0])
        tile = max(1, min(TILE, BLOCK_CHARS * 4 // longer))
        for i in range(first, last, tile):
            a = slice(i, min(i + tile, last))
            fronts, backs = code_points(words[a].tolist(), longer, -1)
            for j in range(i, last, tile):
                if group[j] > group[a.stop - 1]:
                    break
                b = slice(j, min(j + tile, last))
                other_fronts, other_backs = code_points(words[b].tolist(), longer, -2)
                start = common_lengths(fronts, other_fronts)
                near = start + common_lengths(backs, other_backs) >= longer - 1
                near &= (group[a, None] == group[b]) & ((size[a, None] == longer) | (size[b] == longer))
                near &= (start < longer // 2) == at_end[a, None]  # pairs that share both halves count at the start only
                near &= ~across[a, None] | (block[a, None] != block[b])
                near &= words[a, None] != words[b]
                x, y = np.nonzero(near)
                found[a] += np.bincount(x, minlength=a.stop - a.start)
                np.minimum.at(best, x + i, order[y + j])
                if i != j:
                    found[b] += np.bincount(y, minlength=b.stop - b.start)
                    np.minimum.at(best, y + j, order[x + i])
    hit = np.flatnonzero(found)
    top = least_first[best[hit]]
    return pd.DataFrame({"word": words[hit], "n_near": found[hit], "other": words[top], "other_n": n[top]})


def _near_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare group by group; a group that goes on in the next batch waits for it."""
    keys, held = ["longer", "end", "half", "low", "high"], None
    for rows in batches:
        held = rows if held is None else pd.concat([held, rows], ignore_index=True)
        open_group = (held[keys] == held[keys].iloc[-1]).all(axis=1)
        yield near_in_blocks(held[~open_group])
        held = held[open_group]
    if held is not None:
        yield near_in_blocks(held)


def spelling_variants(words: DataFrame, word: str = "word", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """The likely right form of every word: ``word, form, root, n, n_near, form_n``.

    ``words`` has a row for each occurrence. Words of at least ``least_length``
    characters that occur ``least_count`` times count, with ``n`` occurrences;
    two are near if they differ by one inserted, deleted or replaced character.
    ``form`` is the most frequent near word, by equal counts the first in
    code-point order, if it is at least twice as frequent as the word itself,
    and ``root`` where following forms ends: the word itself without a form.
    NULL is no word. Other columns are left out.
    """
    spark, path = words.sparkSession, fresh_dir(words.sparkSession, "spelling")
    own = F.col(word)
    words.filter(F.length(own) >= least_length).groupBy(own.alias("word")).agg(F.count("*").alias("n")).filter(
        F.col("n") >= least_count
    ).write.parquet(f"{path}/words")
    known = spark.read.parquet(f"{path}/words")

    size = F.length("word")
    half = F.floor(F.col("longer") / 2).cast("int")
    halves = F.explode(F.array(F.struct(F.lit(0).alias("end"), F.left("word", half).alias("part")), F.struct(F.lit(1).alias("end"), F.right("word", half).alias("part"))))
    keyed = (
        known.withColumn("longer", F.explode(F.array(size, size + 1)))
        .select("word", "n", "longer", halves.alias("at"))
        .select("word", "n", "longer", "at.end", F.xxhash64("at.part").alias("half"))
    )
    key = ["longer", "end", "half"]
    # a group without a word of the full length, or of one word, has no pairs
    groups = (
        keyed.groupBy(*key)
        .agg(F.count("*").alias("held"), F.max(F.length("word")).alias("most"))
        .filter("held > 1 and most = longer")
        .select(*key, F.ceil(F.col("held") * F.col("longer") / BLOCK_CHARS).alias("blocks"))
    )
    block = F.pmod(F.xxhash64("word"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    pairs = [*key, "low", "high"]
    near = (
        keyed.join(groups, key)
        .select(*key, "word", "n", block.alias("block"), other)
        .select(*key, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "word", "n")
        .repartition(*pairs)
        .sortWithinPartitions(*pairs)
        .mapInPandas(_near_words, NEAR)
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("word"))).alias("best"))
    )
    form_n = -F.col("best.less")
    formed = F.when(form_n >= 2 * F.col("n"), F.struct(F.col("best.word").alias("form"), form_n.alias("form_n")))
    near = known.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), formed.alias("to"))
    near.select("word", "to.form", "n", "n_near", "to.form_n").write.parquet(f"{path}/near")
    near = spark.read.parquet(f"{path}/near")

    # counts double with every form, so a chain has at most log2 of their ratio steps, and each round doubles the steps taken
    chain = max(1, near.agg(F.max("form_n")).first()[0] or 1) // max(1, least_count)
    roots = near.filter("form is not null").select("word", F.col("form").alias("root"))
    for k in range(chain.bit_length().bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).write.parquet(f"{path}/roots-{k}")
        roots = spark.read.parquet(f"{path}/roots-{k}")
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
