"""A Merkle manifest of a dataset, and proof for every row that it still belongs to it.

Rows are hashed into leaves; the leaves of each group form a tree, and the
groups' roots form a tree over all groups. Built levels are stored as rows that
name their parent and hold the digests beside them. A recursive SQL query then
climbs from every leaf to the root: each step appends the siblings of a node to
the leaf's proof and folds them into the digest that the row has now, so a
changed row arrives at another root.

Leaves of one run have the same siblings above them, so they climb in one row
that holds a folded digest for each of them. A node that many rows pass is
stored in several copies, and no task has to serve them all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.session import fresh_dir

FANOUT = 16
PASSING = 4_096  # rows that pass one copy of a node

NODES = "node string, copy long, parent string, parent_copies long, earlier string, later string"

CLIMB_SQL = """
WITH RECURSIVE climb AS (
  SELECT run, node, copy, '' AS proof, folded FROM {runs}
  UNION ALL
  SELECT c.run, n.parent, pmod(xxhash64(c.run), n.parent_copies), concat(c.proof, n.earlier, n.later),
         transform(c.folded, f -> sha2(concat(n.earlier, f, n.later), 256))
  FROM climb c JOIN {nodes} n ON c.node = n.node AND c.copy = n.copy
)
SELECT run, proof, folded FROM climb WHERE node = {root} LIMIT ALL
"""


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row's fields as text, each led by its length in bytes; NULL is ``-``."""
    texts = [f.cast("string") for f in fields]
    framed = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*framed), 256)


def _joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _numbered(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """Add each row's place ``pos`` in its ``tree`` by ``order``, and the tree's size ``n``; no tree is sorted in one task."""
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = _stored(ranged.withColumn("at", F.monotonically_increasing_id()), path).withColumn("part", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    before = F.sum("held").over(tree.orderBy("part")) - F.col("held")
    shares = (
        ranged.groupBy("tree", "part")
        .agg(F.count("*").alias("held"), F.min("at").alias("first"))
        .select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("held").over(tree).alias("n"))
    )
    return ranged.join(shares, ["tree", "part"]).withColumn("pos", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _raise(level: DataFrame, name: str, path: str, passing: int) -> tuple[list[DataFrame], DataFrame]:
    """Hash every tree of ``level`` up to its root: the linked nodes of each level below the roots, and the roots.

    ``level`` has ``tree, pos, n, node, digest, passing``: the number of runs
    below a node, which decides its copies.
    """
    copies = lambda runs: F.ceil(runs / passing)
    most = level.agg(F.max("n")).first()[0] or 0
    roots, nodes, height = [level.filter("n = 1")], [], 0
    while most > 1:
        height, most = height + 1, -(-most // FANOUT)
        child = F.struct("pos", "node", "digest", "passing")
        parents = (
            level.filter("n > 1")
            .groupBy("tree", F.floor(F.col("pos") / FANOUT).alias("pos"), F.ceil(F.col("n") / FANOUT).alias("n"))
            .agg(F.array_sort(F.collect_list(child)).alias("children"))
            .withColumn("node", F.concat_ws("/", F.lit(name), F.lit(height), "pos", "tree"))
            .withColumn("digest", F.sha2(_joined(F.col("children.digest")), 256))
            .withColumn("passing", F.aggregate("children.passing", F.lit(0).cast("long"), lambda a, x: a + x))
        )
        parents = _stored(parents, f"{path}/{name}-{height}")
        digests = F.col("children.digest")
        below = parents.select(
            F.col("node").alias("parent"), copies(F.col("passing")).alias("parent_copies"), digests.alias("digests"), F.posexplode("children").alias("k", "child")
        ).select(
            F.col("child.node").alias("node"),
            F.explode(F.sequence(F.lit(0).cast("long"), copies(F.col("child.passing")) - 1)).alias("copy"),
            "parent",
            "parent_copies",
            _joined(F.slice("digests", F.lit(1), F.col("k"))).alias("earlier"),
            _joined(F.slice("digests", F.col("k") + 2, F.lit(FANOUT))).alias("later"),
        )
        nodes.append(below)
        level = parents.drop("children")
        roots.append(level.filter("n = 1"))
    return nodes, reduce(DataFrame.unionByName, roots)


def prove_rows(rows: DataFrame, key: str, group: str, leaf: str, current: str, passing: int = PASSING) -> DataFrame:
    """One row for each of ``rows``: ``key, leaf, subroot, root, proof_sha256, folded_root, verified``.

    ``leaf`` is a row's digest when the manifest was made, ``current`` its digest
    now. Within each value of ``group`` the leaves ascend by ``key``, NULL
    first and equal keys by digest; while several nodes remain, every 16
    consecutive ones become the SHA-256 of their joined digests. The remaining
    ``subroot`` of each group, ordered by group with NULL first, give ``root``
    in the same way. ``proof_sha256`` covers the siblings on the way up,
    ``folded_root`` is what ``current`` and these siblings lead to, and
    ``verified`` tells whether it is the root. A NULL ``current`` stands for a
    row that has not changed. Equal rows are proved each on its own. Without
    rows there is no root, and the result is empty. Other columns are left out.
    At most ``passing`` runs of leaves climb through one copy of a node.
    """
    spark, path = rows.sparkSession, fresh_dir(rows.sparkSession, "manifest")
    # a prefix keeps the order and tells NULL from an empty name
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("leaf"), F.coalesce(current, leaf).alias("current"))
    leaves = _numbered(_stored(leaves, f"{path}/leaves"), ["key", "leaf"], f"{path}/ordered")

    hashed = lambda digests: F.when(F.col("n") == 1, digests[0]).otherwise(F.sha2(_joined(digests), 256))
    swapped = lambda leaf, k: hashed(F.concat(F.slice("leaves.leaf", F.lit(1), k), F.array(leaf["current"]), F.slice("leaves.leaf", k + 2, F.lit(FANOUT))))
    runs = (
        leaves.groupBy("tree", "n", F.floor(F.col("pos") / FANOUT).alias("pos"))
        .agg(F.array_sort(F.collect_list(F.struct("pos", "key", "leaf", "current"))).alias("leaves"))
        .withColumn("digest", hashed(F.col("leaves.leaf")))
        .withColumn("folded", F.transform("leaves", swapped))
        .withColumn("node", F.concat_ws("/", F.lit("run"), "pos", "tree"))
        .withColumn("n", F.ceil(F.col("n") / FANOUT))
    )
    runs = _stored(runs, f"{path}/runs")
    lower, subroots = _raise(runs.select("tree", "pos", "n", "node", "digest", F.lit(1).cast("long").alias("passing")), "group", path, passing)
    subroots = _stored(subroots.select("tree", "node", "digest", "passing"), f"{path}/subroots")
    groups = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node", "digest", "passing")
    upper, top = _raise(_numbered(groups, ["name"], f"{path}/groups").drop("name"), "top", path, passing)
    top = top.select("node", "digest").first()
    root_node, root = top or ("", "")

    linked = reduce(DataFrame.unionByName, [*lower, *upper, spark.createDataFrame([], NODES)])
    climbed = spark.sql(
        CLIMB_SQL,
        runs=runs.select(F.col("node").alias("run"), "node", F.lit(0).cast("long").alias("copy"), "folded"),
        nodes=_stored(linked, f"{path}/nodes"),
        root=root_node,
    )

    def proved(leaf: Column, k: Column) -> Column:
        siblings = F.concat(F.slice("leaves.leaf", F.lit(1), k), F.slice("leaves.leaf", k + 2, F.lit(FANOUT)))
        arrived = F.get("arrived", k)
        return F.struct(
            leaf["key"].alias(key),
            leaf["leaf"].alias("leaf"),
            F.col("subroot"),
            F.lit(root).alias("root"),
            F.sha2(F.concat(_joined(siblings), "proof"), 256).alias("proof_sha256"),
            arrived.alias("folded_root"),
            (arrived == root).alias("verified"),
        )

    return (
        runs.select("tree", "leaves", F.col("node").alias("run"))
        .join(climbed.withColumnRenamed("folded", "arrived"), "run")
        .join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
        .select(F.inline(F.transform("leaves", proved)))
    )
