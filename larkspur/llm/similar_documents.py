"""Grouping near-duplicate documents by the Jaccard similarity of their word shingles.

Two sets that differ in few elements agree wholly in at least one part when
both are cut into more parts than they have differences. Among documents that
share such a part, bitmaps of their sets rule out most pairs: bitmaps never
differ in more places than the sets do. Documents connected by what is left
form clusters, and only within clusters are texts compared: each
document's short inverted lists are merged first, and what occurs in enough of
them is looked up in the long lists by binary search (T-occurrence search with
divide-skip). No pair of similar texts is missed, and no list of pairs is built.

Exact copies count as one text. A part that many sets share and a cluster of
any size are both searched in pairs of bounded blocks, clusters by bands of set
size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from xxhash import xxh3_64_intdigest

from larkspur.llm.batches import use_short_batches
from larkspur.operators.graphs import connected_components
from larkspur.sources.tables import read_table

BAND = 1.5
#: Blocks of a cluster hold about so many shingles, so the memory of a comparison depends on no text's length.
SHINGLES_PER_BLOCK = 1_000_000
#: Hashes of so many words are remembered in each Python worker.
WORDS_REMEMBERED = 200_000
PARTS_AT_ONCE = 500_000
#: A part that more sets share is split into blocks of about so many.
SETS_PER_BLOCK = 20_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_REMEMBERED:
            self.clear()
        self[word] = value = xxh3_64_intdigest(word)
        return value


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, size: int, hashes: _WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; fewer words are one run."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    h = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    if not len(h):
        return h
    size = min(size, len(h))
    runs = np.full(len(h) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        runs = _mixed(runs + h[k : len(h) - size + 1 + k])
    return np.unique(runs)


def _set_hash(shingles: np.ndarray) -> int:
    return xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def part_signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the parts of a set, for each size band in which a similar set as large or larger may lie.

    Similar sets differ in at most a share ``(100 - percent) / (100 + percent)``
    of their summed sizes, which in a band are ``top`` each at most. More parts
    than that leave a part without difference. Parts of few shingles are often
    common to unrelated long texts, so only the fullest are kept: one more than
    the set can have differences, and those as full as the last of them. One of
    these agrees with the other set, and the set that keeps the fuller parts
    decides which, so both keep it.
    """
    n, found = len(shingles), []
    band = lambda m: int(math.log(m) / math.log(BAND) + 1e-9)
    for b in range(band(n), band(max(n, n * 100 // percent)) + 1):
        top = math.ceil(BAND ** (b + 1)) + 1
        most = 2 * top * (100 - percent) // (100 + percent)
        parts = most + most // 5 + 4  # some to spare for the emptiest
        place = ((shingles >> np.uint64(33)) % np.uint64(parts)).astype(np.int64)
        sums = np.zeros(parts, dtype=np.uint64)
        np.add.at(sums, place, _mixed(shingles))
        signatures = _mixed(sums + np.arange(parts, dtype=np.uint64) * _MIX + np.uint64(b))
        held = np.bincount(place, minlength=parts)
        differences = (n + min(top, n * 100 // percent)) * (100 - percent) // (100 + percent)
        found.append(signatures[held >= np.sort(held)[-1 - differences]])
    return np.concatenate(found)


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """512 bits, each telling whether an odd number of shingles falls on it."""
    return np.packbits(np.bincount((shingles >> np.uint64(55)).astype(np.int64), minlength=512) & 1).tobytes()


def near_in_part(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Edges ``same, least`` that connect, under each part, all sets whose sizes and bitmaps allow them to be similar.

    ``rows`` has ``part, same, n, bits`` in order of ``part``.
    """
    part, same, n = (rows[c].to_numpy() for c in ("part", "same", "n"))
    bits = np.frombuffer(b"".join(rows["bits"]), np.uint64).reshape(-1, 8)
    edges = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True])
    sources, centres = [], []
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        left = np.arange(a, b)
        while len(left) > 1:
            centre, left = left[0], left[1:]
            reached = [centre]
            while reached and len(left):
                q = reached.pop()
                apart = np.bitwise_count(bits[left] ^ bits[q]).sum(axis=1, dtype=np.int64)
                near = (100 + percent) * apart <= (100 - percent) * (n[left] + n[q])
                near &= 100 * np.minimum(n[left], n[q]) >= percent * np.maximum(n[left], n[q])
                if near.any():
                    sources.append(left[near])
                    centres.append(np.full(len(sources[-1]), centre))
                    reached.extend(sources[-1])
                    left = left[~near]
    none = [np.zeros(0, np.int64)]
    found = pd.DataFrame({"same": same[np.concatenate(sources or none)], "least": same[np.concatenate(centres or none)]})
    return found[found["same"] != found["least"]].drop_duplicates()


def t_occurrence_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets: of several ways between two sets, one is kept."""
    sizes = np.array([len(s) for s in sets])
    starts = np.r_[0, np.cumsum(sizes)]
    keys, list_of = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(list_of, kind="stable")
    owner = np.repeat(np.arange(len(sets)), sizes)[order]  # inverted lists, one after another: owners of each shingle, ascending
    begins = np.searchsorted(list_of[order], np.arange(len(keys) + 1))
    lengths = np.diff(begins)
    places = list_of[order] * len(sets) + owner  # ascending, so one binary search probes any list for any owner
    group = np.arange(len(sets))
    links = []
    for q in range(1, len(sets)):
        least = max(1, -(-sizes[q] * percent // 100))  # fewest common shingles of any similar set
        lists = list_of[starts[q] : starts[q + 1]]
        lists = lists[np.argsort(lengths[lists], kind="stable")]
        aside = int(least - max(1, least // 2))  # the longest lists are only probed
        merged, probed = lists[: len(lists) - aside], lists[len(lists) - aside :]
        ends = np.cumsum(lengths[merged])
        entries = np.arange(ends[-1]) + np.repeat(begins[merged] - ends + lengths[merged], lengths[merged])
        counts = np.bincount(owner[entries], minlength=q)[:q]
        near = np.flatnonzero((counts >= least - aside) & (100 * np.minimum(sizes[:q], sizes[q]) >= percent * np.maximum(sizes[:q], sizes[q])))
        at_once = 1  # one link often settles all other candidates
        while len(near):
            near = near[group[near] != group[q]]
            if not len(near):
                break
            some, near = near[:at_once], near[at_once:]
            at_once = min(2 * at_once, 64)
            wanted = probed[:, None] * len(sets) + some
            at = np.minimum(np.searchsorted(places, wanted), len(places) - 1)
            common = counts[some] + (places[at] == wanted).sum(axis=0)
            for s in some[100 * common >= percent * (sizes[some] + sizes[q] - common)]:
                if group[s] != group[q]:
                    links.append((int(s), q))
                    group[group == group[q]] = group[s]
    return links


def similar_components(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 3, percent: int = 90
) -> DataFrame:
    """Component of every document: ``doc_id, n_shingles, component_id``.

    Two documents link when their sets of ``size``-word shingles have a Jaccard
    similarity of at least ``percent`` per cent; the component id is the
    smallest id reachable by links. Documents without words link with nothing,
    and those without id have no component. One row for each row of ``docs``.
    """
    @pandas_udf("n long, same long, bits binary")
    def described(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = _WordHashes()
        for texts in batches:
            sets = [shingle_set(t, size, hashes) for t in texts]
            yield pd.DataFrame({
                "n": [len(s) for s in sets], "same": [_set_hash(s) for s in sets], "bits": [parity_bitmap(s) for s in sets]
            })

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, seen = _WordHashes(), set()  # copies within a task are cut once
        for rows in batches:
            held, found, waiting = [], [], 0
            for t in rows["text"]:
                shingles = shingle_set(t, size, hashes)
                same = _set_hash(shingles)
                if not len(shingles) or same in seen:
                    continue
                seen.add(same)
                found.append(part_signatures(shingles, percent).view(np.int64))
                held.append(np.full(len(found[-1]), same))
                waiting += len(found[-1])
                if waiting > PARTS_AT_ONCE:
                    yield pd.DataFrame({"same": np.concatenate(held), "part": np.concatenate(found)})
                    held, found, waiting = [], [], 0
            if held:
                yield pd.DataFrame({"same": np.concatenate(held), "part": np.concatenate(found)})

    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    known = plain.select("doc_id", described("text").alias("set")).select("doc_id", "set.*").checkpoint()
    distinct = known.filter("n > 0 and doc_id is not null").groupBy("same", "n").agg(
        F.min("doc_id").alias("node"), F.first("bits").alias("bits")
    )
    def connected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []
        for rows in batches:
            held.append(rows)
            last = rows["part"].iloc[-1]
            if held[0]["part"].iloc[0] == last:
                continue
            rows = pd.concat(held, ignore_index=True)
            whole = int(np.searchsorted(rows["part"].to_numpy(), last))  # the last part may go on
            held = [rows[whole:]]
            yield near_in_part(rows[:whole], percent)
        if held:
            yield near_in_part(pd.concat(held, ignore_index=True), percent)

    # only hashes are shuffled here; both uses read the same filtered rows, so Spark shuffles them once
    parts = plain.filter("doc_id is not null").select("text").mapInPandas(cut, "same long, part long")
    parts = parts.filter("same is not null and part is not null").repartition("part")
    shared = parts.groupBy("part").agg(
        F.min("same").alias("least"), F.max("same").alias("most"), F.ceil(F.count("*") / SETS_PER_BLOCK).cast("int").alias("blocks")
    )
    block, other = F.pmod("same", "blocks").cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    touching = (
        parts.join(shared.filter("least < most").select("part", "blocks"), "part")
        .join(distinct.select("same", "n", "bits"), "same")
        .select("part", "same", "n", "bits", block.alias("block"), other)
        .withColumn("part", F.xxhash64("part", F.least("block", "other"), F.greatest("block", "other")))
        .repartition("part")
        .sortWithinPartitions("part")
        .select("part", "same", "n", "bits")
        .mapInPandas(connected, "same long, least long")
        .distinct()
        .checkpoint()
    )
    touched = touching.select("same").union(touching.select(F.col("least").alias("same"))).distinct()
    clusters = connected_components(touched, touching, "same", "least", "same")
    clusters = clusters.select("same", F.col("component_id").alias("cluster")).checkpoint()

    members = clusters.join(distinct, "same").select("cluster", "node", "same", "n")
    texts = plain.join(members, F.col("doc_id") == F.col("node"))
    # similar sets are of similar size: a cluster is searched band by band, and the smaller set visits the larger one's
    band = lambda n: F.floor(F.log(n) / math.log(BAND) + 1e-9).cast("int")
    bands = F.explode(F.sequence(band(F.col("n")), band(F.col("n") * 100 / percent))).alias("band")
    blocks = members.select("cluster", "n", bands).groupBy("cluster", "band").agg(
        F.ceil(F.sum("n") / SHINGLES_PER_BLOCK).cast("int").alias("blocks")
    )

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        hashes, sets = _WordHashes(), {}
        for node, same, t in zip(rows["node"], rows["same"], rows["text"]):
            shingles = shingle_set(t, size, hashes)
            if _set_hash(shingles) == same:  # an id may stand on other texts too
                sets[node] = shingles
        ids = sorted(sets)
        found = t_occurrence_links([sets[i] for i in ids], percent) if len(ids) > 1 else []
        return pd.DataFrame([(ids[a], ids[b]) for a, b in found], columns=["src", "dst"], dtype="int64")

    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    similar = (
        texts.select("cluster", "n", "node", "same", "text", bands)
        .join(blocks, ["cluster", "band"])
        .select("*", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block"), other)
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .groupBy("cluster", "band", "low", "high")
        .applyInPandas(links, "src long, dst long")
        .checkpoint()
    )
    linked = similar.select(F.col("src").alias("node")).union(similar.select(F.col("dst").alias("node"))).distinct()
    groups = connected_components(linked, similar, "node", "src", "dst").select("node", F.col("component_id").alias("component"))
    classes = distinct.select("same", "n", "node").join(groups, "node", "left").select(
        "same", "n", F.coalesce("component", "node").alias("component")
    )
    own = F.when(F.col("n") == 0, F.col("doc_id")).when(F.col("doc_id").isNotNull(), F.col("component"))
    return known.join(classes, ["same", "n"], "left").select("doc_id", F.col("n").alias("n_shingles"), own.alias("component_id"))


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate component of every document: three-word shingles, similarity 0.9."""
    use_short_batches(spark)
    return similar_components(read_table(spark, base_dir, "documents"))
