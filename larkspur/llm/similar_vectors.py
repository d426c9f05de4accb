"""Grouping near-duplicate embeddings through a product-quantised inverted index.

Unit vectors are dealt to coarse lists, and what is left after subtracting a
list's centre is stored as one code for each subspace. A vector visits the
lists beyond whose borders near vectors may lie. There, table lookups estimate
its distance to each code, and since every code comes with its own error, only
vectors that cannot be near are left out. The rest are compared by their exact
cosine. So a pair can be missed only by a list that was not visited.

The index is fitted on a bounded sample and holds all vectors. Equal vectors
are compared once. Links are counted where they are found; of all ways between
two vectors one is kept, so a crowd of near copies never becomes a list of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators.graphs import connected_components
from larkspur.session import fresh_dir
from larkspur.sources.tables import read_table

MOST_LISTS = 1_024
SAMPLE_PER_LIST = 32
SUBSPACES = 8
CODES = 256
BLOCK = 4_096  # vectors of one list that meet in a task
TILE = 256
SPREAD = 3.0  # near vectors differ in a random direction; so many standard deviations of it are searched beyond borders
SLACK = 1e-9  # for rounding

INDEXED = "node long, copies long, raw binary, list int, codes binary, error double, visits array<int>"


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(1)[:, None] - 2 * a @ b.T + (b**2).sum(1)[None, :], 0)


def centres(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """At most ``k`` centres of ``points`` by Lloyd's algorithm; centres that lose all points stay where they are."""
    rng = np.random.default_rng(7)
    found = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = squared_distances(points, found).argmin(1)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, points)
        held = np.bincount(nearest, minlength=len(found))
        found = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], found)
    return found


@dataclass(frozen=True)
class ProductQuantizer:
    """Coarse centres, and for each subspace the centres of what they leave."""

    coarse: np.ndarray
    books: list[np.ndarray]

    @classmethod
    def fit(cls, units: np.ndarray, lists: int) -> ProductQuantizer:
        coarse = centres(units, lists)
        left = units - coarse[squared_distances(units, coarse).argmin(1)]
        return cls(coarse, [centres(part, CODES) for part in np.array_split(left, min(SUBSPACES, units.shape[1]), axis=1)])

    def parts(self, left: np.ndarray) -> list[np.ndarray]:
        return np.array_split(left, len(self.books), axis=1)

    def encode(self, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of what the coarse centres leave, and how far each decoded vector is from the true one."""
        codes = [squared_distances(p, book).argmin(1) for p, book in zip(self.parts(left), self.books)]
        lost = [((p - book[c]) ** 2).sum(1) for p, book, c in zip(self.parts(left), self.books, codes)]
        return np.stack(codes, axis=1).astype(np.uint8), np.sqrt(np.sum(lost, axis=0))

    def tables(self, left: np.ndarray) -> list[np.ndarray]:
        """For each subspace, squared distances of every query to every code."""
        return [squared_distances(p, book) for p, book in zip(self.parts(left), self.books)]

    def visits(self, units: np.ndarray, margin: float) -> np.ndarray:
        """Which lists (columns) each unit vector visits: its own, and those whose border is within ``margin``.

        The border of two lists is the plane halfway between their centres.
        """
        d = squared_distances(units, self.coarse)
        own = d.argmin(1)
        apart = np.sqrt(squared_distances(self.coarse, self.coarse))[own]
        visited = d - d[np.arange(len(d)), own][:, None] <= 2 * apart * margin + SLACK
        visited[np.arange(len(d)), own] = True
        return visited


def sound(vector: Column) -> Column:
    """True for vectors with a direction: no NULL, no NaN or infinity, not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(raw: pd.Series, kind: str) -> np.ndarray:
    """Unit vectors in double precision from the bytes of equally long vectors."""
    out = np.frombuffer(b"".join(raw), kind).reshape(len(raw), -1).astype(np.float64)
    out /= np.abs(out).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return out / np.sqrt((out**2).sum(axis=1, keepdims=True))


class _Groups:
    """Connected groups among ``n`` things; ``join`` says which links tie groups together for the first time."""

    def __init__(self, n: int):
        self.of = np.arange(n)

    def join(self, one: int, others: np.ndarray) -> Iterator[int]:
        apart = others[self.of[others] != self.of[one]]
        while len(apart):
            yield int(apart[0])
            self.of[self.of == self.of[apart[0]]] = self.of[one]
            apart = apart[self.of[apart] != self.of[one]]


def linked_in_list(
    visitors: pd.DataFrame, members: pd.DataFrame, model: ProductQuantizer, cosine: float, kind: str
) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """For each visitor, how many rows among ``members`` it links with; and links that connect all that belong together."""
    radius = math.sqrt(2 - 2 * cosine)
    asking, stored = (unit_rows(x["raw"], kind) for x in (visitors, members))
    codes = np.frombuffer(b"".join(members["codes"]), np.uint8).reshape(len(members), -1)
    reach = (radius + members["error"].to_numpy() + SLACK) ** 2
    copies, own, ids = members["copies"].to_numpy(), visitors["node"].to_numpy(), members["node"].to_numpy()
    centre = model.coarse[members["list"].iloc[0]]
    nodes, place = np.unique(np.concatenate([own, ids]), return_inverse=True)
    groups, links, counts = _Groups(len(nodes)), [], np.zeros(len(own), np.int64)
    for at in range(0, len(own), TILE):
        tile = asking[at : at + TILE]
        estimate = np.zeros((len(tile), len(members)))
        for table, code in zip(model.tables(tile - centre), codes.T):
            estimate += table[:, code]
        row, column = np.nonzero((estimate <= reach) & (own[at : at + TILE, None] != ids))
        near = np.zeros(len(row), bool)
        for some in range(0, len(row), 1 << 16):
            r, c = row[some : some + (1 << 16)], column[some : some + (1 << 16)]
            near[some : some + (1 << 16)] = np.einsum("ij,ij->i", tile[r], stored[c]) >= cosine
        row, column = row[near], column[near]
        counts[at : at + TILE] = np.bincount(row, weights=copies[column], minlength=len(tile))
        bounds = np.searchsorted(row, np.arange(len(tile) + 1))
        for r, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            one = place[at + r]
            links += [(int(nodes[one]), int(nodes[other])) for other in groups.join(one, place[len(own) + column[a:b]])]
    return counts, links


def similar_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """Near-duplicate group of every vector: ``vec_id, n_links, component_id, kept``.

    Two vectors link when their cosine is at least ``cosine``; ``n_links``
    counts the other rows a row links with directly, ``component_id`` is the
    smallest id reachable by links and ``kept`` marks the row of that id.
    Vectors that are NULL, all zero or hold a NULL or non-finite component link
    with nothing, and missing components at the end count as 0. Rows without id
    take no part and have no component. One row for each row of ``vectors``;
    repeated rows are copies of each other.

    The index has a list for each of ``sqrt(n)`` vectors, 1,024 at most, and is
    fitted on 32 vectors a list.
    """
    spark, path = vectors.sparkSession, fresh_dir(vectors.sparkSession, "vectors")
    plain = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))
    usable = plain.filter(sound(F.col("vector")) & F.col("vec_id").isNotNull())
    usable.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")
    many, width = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not many:
        return plain.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))

    kind = "f4" if dict(distinct.dtypes)["vector"] == "array<float>" else "f8"
    lists = min(MOST_LISTS, math.isqrt(many))
    margin = math.sqrt(2 - 2 * cosine) * min(1.0, SPREAD / math.sqrt(width))

    def packed(v: np.ndarray) -> bytes:
        return np.pad(np.asarray(v, kind), (0, width - len(v))).tobytes()

    sample = distinct.orderBy(F.xxhash64("node")).limit(SAMPLE_PER_LIST * lists).select("vector").collect()
    model = ProductQuantizer.fit(unit_rows(pd.Series([packed(r[0]) for r in sample]), kind), lists)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), BLOCK):
                some = rows.iloc[at : at + BLOCK]
                raw = some["vector"].map(packed)
                units = unit_rows(raw, kind)
                nearest = squared_distances(units, model.coarse).argmin(1)
                codes, error = model.encode(units - model.coarse[nearest])
                visits = [np.flatnonzero(v) for v in model.visits(units, margin)]
                yield pd.DataFrame({
                    "node": some["node"], "copies": some["copies"], "raw": raw, "list": nearest,
                    "codes": [c.tobytes() for c in codes], "error": error, "visits": visits,
                })

    distinct.mapInPandas(index, INDEXED).write.parquet(f"{path}/index")
    members = spark.read.parquet(f"{path}/index").select("list", "node", "copies", "raw", "codes", "error")
    visitors = spark.read.parquet(f"{path}/index").select(F.explode("visits").alias("list"), "node", "raw")
    blocks = lambda df, name: df.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).alias(name))
    sizes = blocks(members, "m").join(blocks(visitors, "v"), "list")  # a row for each list
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).alias(n)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1)).alias(n)

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"node": [], "other": [], "found": []})
        counts, links = linked_in_list(left, right, model, cosine, kind)
        found = pd.DataFrame({"node": left["node"], "other": None, "found": counts})
        ties = pd.DataFrame(links, columns=["node", "other"]).assign(found=0)
        return pd.concat([found[found["found"] > 0].astype({"other": "Int64"}), ties.astype({"other": "Int64"})])

    (
        visitors.join(sizes, "list")
        .select("list", "node", "raw", own("v"), every("m"))
        .groupBy("list", "m", "v")
        .cogroup(members.join(sizes, "list").select(*members.columns, own("m"), every("v")).groupBy("list", "m", "v"))
        .applyInPandas(search, "node long, other long, found long")
        .write.parquet(f"{path}/links")
    )
    found = spark.read.parquet(f"{path}/links")
    ties = found.filter("other is not null")
    ends = ties.select("node").union(ties.select("other")).distinct()
    groups = connected_components(ends, ties, "node", "node", "other").select("node", F.col("component_id").alias("group"))
    classes = (
        distinct.join(found.groupBy("node").agg(F.sum("found").alias("found")), "node", "left")
        .join(groups, "node", "left")
        .select("vector", (F.col("copies") - 1 + F.coalesce("found", F.lit(0))).alias("n_links"), F.coalesce("group", "node").alias("class"))
    )
    rows = plain.withColumn("key", F.when(sound(F.col("vector")) & F.col("vec_id").isNotNull(), F.col("vector")))
    component = F.coalesce("class", "vec_id")
    return rows.join(classes, F.col("key") == classes["vector"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"),
    )


def vector_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding, at a cosine of 0.95."""
    return similar_vectors(read_table(spark, base_dir, "embeddings"))
