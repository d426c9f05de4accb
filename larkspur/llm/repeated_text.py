"""Removing long strings that occur more than once in a corpus, by induced suffix sorting.

Sorting every suffix of a large corpus costs many times its size, so only
sampled suffixes are sorted, and the order of the others is induced from them:

1. Every window of ``length`` bytes picks the position in it whose next bytes
   hash lowest, so equal windows pick equal places. Runs of neighbouring windows
   with the same pick are told apart by a hash of what all of them share (the
   core) and of all they cover. Windows of a core that occurs once are unique.
2. Runs that occur whole more than once are repeats, all their windows at once.
3. What is left is sorted: Spark's external sorter, which spills runs to disk
   and merges them through a priority queue, brings the suffixes at the picked
   positions into order, core by core. Going left one byte at a time, the order
   of the suffixes there follows from that byte and the order already known,
   and their common prefixes grow by one. A window is a repeat if a neighbour in
   its order shares ``length`` bytes with it.
4. The runs of a very frequent core would all have to be sorted in one place.
   They are cut into shorter runs instead, whose windows share a longer core, and
   these go through steps 1 to 3 again. At a single window nothing is left to sort.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from xxhash import xxh3_64_intdigest

from larkspur.sources.tables import read_table

LENGTH = 400
REACH = 128  # windows of one run begin within so many bytes
ROWS_AT_ONCE = 20_000
CROWD = 1_000  # runs of cores that occur more often are not sorted, but cut into shorter ones
PARTS = 8  # into so many at most
_MIX = np.uint64(0x9E3779B97F4A7C15)


def window_runs(text: bytes, length: int = LENGTH, reach: int = REACH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First start, number of starts and picked position of each run of windows with the same pick."""
    starts = len(text) - length + 1
    if starts <= 0:
        return (np.zeros(0, np.int64),) * 3
    padded = text + b"\0" * 8
    grams = np.ndarray((len(text),), dtype="<u8", buffer=padded, strides=(1,))[: starts + reach - 1]
    lowest = ((grams * _MIX) >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    step = 1
    while step < reach:
        lowest = np.minimum(lowest[:-step], lowest[step:])
        step *= 2
    pick = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, pick[1:] != pick[:-1]])
    return first, np.diff(np.r_[first, starts]), pick[first]


def _signed(x: int) -> int:
    return x - (1 << 63)


def induced_repeats(rows: pd.DataFrame, reach: int = REACH) -> np.ndarray:
    """Which windows of sorted runs equal another window: a row for each run, a column for each distance to the pick.

    ``rows`` hold ``core``, the bytes that the run covers on both sides of the
    core (``before``, ``after``), ``lead`` (length of ``before``) and ``n``
    (number of starts), sorted by core and ``after``.
    """
    size = len(rows)
    lead, n = rows["lead"].to_numpy(), rows["n"].to_numpy()
    right, left = np.zeros((size, reach), np.int16), np.full((size, reach), -1, np.int16)
    for k, (before, after) in enumerate(zip(rows["before"], rows["after"])):
        right[k] = -1 - k % 2  # beyond its end a run equals no neighbour
        right[k, : len(after)] = np.frombuffer(after, np.uint8)
        left[k, : len(before)] = np.frombuffer(before, np.uint8)[::-1]
    core = rows["core"].to_numpy()
    common = np.r_[0, np.where(core[1:] == core[:-1], np.cumprod(right[1:] == right[:-1], axis=1).sum(axis=1), -1)]
    name = np.unique(core, return_inverse=True)[1]
    found = np.zeros((size, reach), bool)
    for d in range(reach):
        asked = np.flatnonzero((lead >= d) & (lead - n + 1 <= d))
        # neighbours in order share the length if nothing between them breaks off earlier
        stretch = np.cumsum(common < reach - 1 - d)
        key = name[asked] * (size + 1) + stretch[asked]
        _, group, count = np.unique(key, return_inverse=True, return_counts=True)
        found[asked, d] = count[group] > 1
        name = np.unique(name * 257 + left[:, d] + 1, return_inverse=True)[1]
    return found


def shorter_runs(runs: DataFrame, reach: int, step: int) -> DataFrame:
    """Runs cut where the distance to the pick is a multiple of ``step``, each with the longer core its windows share."""
    cut = runs.withColumn("part", F.explode(F.expr(f"sequence((lead - n + 1) div {step}, lead div {step})")))
    cut = cut.withColumn("near", (F.col("part") * step).cast("int"))
    cut = cut.withColumn("far", F.least("lead", F.col("near") + step - 1)).withColumn("last", F.greatest(F.col("lead") - F.col("n") + 1, "near"))
    joint = reach - step - F.col("near")  # bytes after the core that all windows share
    cut = cut.select(
        F.xxhash64("core", "near", F.substring("before", F.col("lead") - F.col("near") + 1, F.col("near")), F.substring("after", F.lit(1), joint)).alias("core"),
        "doc",
        "hash",
        (F.col("begin") + F.col("lead") - F.col("far")).alias("begin"),
        (F.col("far") - F.col("last") + 1).alias("n"),
        (F.col("far") - F.col("near")).alias("lead"),
        F.substring("before", F.col("lead") - F.col("far") + 1, F.col("far") - F.col("near")).alias("before"),
        F.substring("after", joint + 1, reach - 1 - F.col("last") - joint).alias("after"),
    )
    return cut.withColumn("whole", F.xxhash64("lead", "n", "before", "after"))


def settled_runs(every: DataFrame, length: int, crowd: int) -> tuple[DataFrame, DataFrame, bool]:
    """Byte intervals of runs that occur whole more than once, and one run of each kind whose windows may still repeat.

    The latter are ``sole`` if they occur once, and ``crowded`` if their core
    occurs more than ``crowd`` times; the last value tells whether any are.
    """
    cores = every.groupBy("core").agg(F.count("*").alias("times"), F.min("whole").alias("lo"), F.max("whole").alias("hi"))
    again = every.join(cores.filter("times > 1").select("core", (F.col("lo") < F.col("hi")).alias("mixed"), (F.col("times") > crowd).alias("crowded")), "core").checkpoint()
    end = (F.col("begin") + F.col("n") - 1 + length).alias("end")
    alike = again.filter("not mixed").select("doc", "hash", "begin", end)
    mixed = again.filter("mixed")
    run = [c for c in again.columns if c not in ("core", "whole", "mixed")]
    wholes = mixed.groupBy("core", "whole").agg(F.count("*").alias("times"), F.min(F.struct(*run)).alias("one"))
    copies = mixed.join(wholes.filter("times > 1").select("core", "whole"), ["core", "whole"]).select("doc", "hash", "begin", end)
    pending = wholes.select("core", "one.*", (F.col("times") == 1).alias("sole"))
    return alike.unionByName(copies), pending, not mixed.filter("crowded").isEmpty()


def repeated_spans(docs: DataFrame, length: int, reach: int, crowd: int = CROWD) -> DataFrame:
    """Byte intervals covered by repeated windows: ``doc, hash, begin, end``; they may overlap.

    ``docs`` has ``doc``, ``hash`` (which together tell documents apart) and ``text``.
    """
    shared = length - reach + 1

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            parts = []
            for doc, key, text in zip(rows["doc"], rows["hash"], rows["text"]):
                text = (text or "").encode()
                begin, n, pick = window_runs(text, length, reach)
                core = [_signed(xxh3_64_intdigest(text[p : p + shared])) for p in pick.tolist()]
                whole = [
                    _signed(xxh3_64_intdigest(text[b : b + k - 1 + length], seed=p - b))
                    for b, k, p in zip(begin.tolist(), n.tolist(), pick.tolist())
                ]
                parts.append([np.array(core, np.int64), np.array(whole, np.int64), np.full(len(n), doc), np.full(len(n), key), begin, n, pick - begin])
            yield pd.DataFrame(dict(zip(("core", "whole", "doc", "hash", "begin", "n", "lead"), map(np.concatenate, zip(*parts)))))

    kind = "core long, whole long, doc long, hash long, begin int, n int, lead int"
    every = docs.mapInPandas(runs, kind)
    found, pending, crowded = settled_runs(every, length, crowd)

    def with_text(asked: DataFrame) -> DataFrame:
        runs = asked.groupBy("doc", "hash").agg(F.collect_list(F.struct("core", "begin", "n", "lead", "sole")).alias("runs"))
        # a repeated row asks twice, which changes nothing: none of its runs occurs once only
        return docs.join(runs, ["doc", "hash"])

    def sides(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            cut = []
            for doc, key, text, wanted in zip(rows["doc"], rows["hash"], rows["text"], rows["runs"]):
                text = text.encode()
                for r in wanted:
                    begin, pick = r["begin"], r["begin"] + r["lead"]
                    after = text[pick + shared : begin + r["n"] - 1 + length]
                    cut.append((r["core"], text[begin:pick], after, doc, key, begin, r["n"], r["lead"], r["sole"]))
            yield pd.DataFrame(cut, columns=["core", "before", "after", "doc", "hash", "begin", "n", "lead", "sole"])

    def cut_out(asked: DataFrame) -> DataFrame:
        kind = "core long, before binary, after binary, doc long, hash long, begin int, n int, lead int, sole boolean"
        return with_text(asked).mapInPandas(sides, kind)

    found = found.unionByName(sorted_repeats(cut_out(pending.filter("not crowded")), length, reach))
    rest = cut_out(pending.filter("crowded"))
    while crowded:  # never at a reach of one, where a run is a single window
        step = max(1, reach // PARTS)
        again, pending, crowded = settled_runs(shorter_runs(rest, reach, step), length, crowd)
        found = found.unionByName(again).unionByName(sorted_repeats(pending.filter("not crowded"), length, step))
        rest, reach = pending.filter("crowded"), step
    return found


def sorted_repeats(runs: DataFrame, length: int, reach: int) -> DataFrame:
    """Byte intervals of the repeated windows in runs that occur once, by sorting the runs of each core."""

    def induced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []
        for rows in batches:
            held.append(rows)
            if sum(map(len, held)) < ROWS_AT_ONCE:
                continue
            rows = pd.concat(held, ignore_index=True)
            cut = int(np.searchsorted(rows["core"].to_numpy(), rows["core"].iloc[-1]))  # the last core may go on
            held = [rows[cut:]]
            if cut:
                yield spans(rows[:cut])
        if held:
            yield spans(pd.concat(held, ignore_index=True))

    def spans(rows: pd.DataFrame) -> pd.DataFrame:
        found = induced_repeats(rows, reach) & rows["sole"].to_numpy()[:, None]
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, near), (_, far) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        pick = (rows["begin"] + rows["lead"]).to_numpy()[row]
        return pd.DataFrame({
            "doc": rows["doc"].to_numpy()[row],
            "hash": rows["hash"].to_numpy()[row],
            "begin": pick - far + 1,
            "end": pick - near + length,
        })

    in_order = runs.select("core", "before", "after", "doc", "hash", "begin", "n", "lead", "sole").repartition("core").sortWithinPartitions("core", "after")
    return in_order.mapInPandas(induced, "doc long, hash long, begin int, end int")


def remove_repeats(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH, reach: int = REACH, crowd: int = CROWD
) -> DataFrame:
    """Cut every byte that a repeated string of ``length`` bytes covers: ``doc_id, n_bytes, spans, kept``.

    ``spans`` lists the removed ``(begin, end)`` byte ranges and ``kept`` holds
    the remaining bytes. Repeats count within a document and across documents,
    also where they overlap, and are judged on the texts as given; matches never
    cross documents. A NULL text is empty. There is one row for each row of
    ``docs``; repeated rows are copies of each other and lose what they share.
    """
    hashed = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    keyed = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.coalesce(F.col(doc_id).cast("long"), hashed).alias("doc"),
        hashed.alias("hash"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    # all joins with the texts read the same columns, so Spark shuffles the texts once a query
    found = repeated_spans(keyed, length, reach, crowd).groupBy("doc", "hash").agg(F.collect_set(F.struct("begin", "end")).alias("found"))

    @pandas_udf("n_bytes long, spans array<struct<begin:int,end:int>>, kept binary")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for body, ranges in zip(texts, found):
            body, spans, kept, at = body.encode(), [], [], 0
            for r in sorted((r["begin"], r["end"]) for r in (ranges if ranges is not None else ())):
                if spans and r[0] <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], r[1])
                else:
                    spans.append([*r])
            for begin, end in spans:
                kept.append(body[at:begin])
                at = end
            kept.append(body[at:])
            out.append((len(body), [{"begin": b, "end": e} for b, e in spans], b"".join(kept)))
        return pd.DataFrame(out, columns=["n_bytes", "spans", "kept"])

    return keyed.join(found, ["doc", "hash"], "left").select("doc_id", cut("text", "found").alias("left")).select("doc_id", "left.*")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every document loses to repeated strings of 400 bytes, and a digest of what it keeps."""
    left = remove_repeats(read_table(spark, base_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + (s["end"] - s["begin"]))
    return left.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
