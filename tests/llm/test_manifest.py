"""Manifest proofs against a tree built in plain Python."""

import hashlib

from pyspark.sql import functions as F

from larkspur.llm.manifest import prove_rows, row_digest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root, and for every node its siblings to the left and right on each level."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(r, min(r + 16, len(nodes))) for r in range(0, len(nodes), 16)]
        for run in runs:
            for j in run:
                for i in below[j]:
                    paths[i].append((nodes[run[0] : j], nodes[j + 1 : run[-1] + 1]))
        nodes, below = [digest(*[nodes[j] for j in run]) for run in runs], [sum((below[j] for j in run), []) for run in runs]
    return nodes[0], paths


def expected(rows):
    by_group = {}
    for group, key, leaf, current in rows:
        by_group.setdefault(group, []).append((key is not None, key or 0, leaf, current or leaf))
    names = sorted(by_group, key=lambda g: (g is not None, (g or "").encode()))
    trees = [(sorted(by_group[g]), tree([leaf for _, _, leaf, _ in sorted(by_group[g])])) for g in names]
    root, above = tree([subroot for _, (subroot, _) in trees])
    out = []
    for (leaves, (subroot, paths)), top in zip(trees, above):
        for (known, key, leaf, now), path in zip(leaves, paths):
            for left, right in path + top:
                now = digest(*left, now, *right)
            proof = digest(*[s for left, right in path + top for s in left + right])
            out.append((key if known else None, leaf, subroot, root, proof, now, now == root))
    return sorted(out, key=repr)


def check(spark, rows, **options):
    df = spark.createDataFrame([(*r, "x") for r in rows], "part string, id long, leaf string, current string, root string")
    found = prove_rows(df, "id", "part", "leaf", "current", **options)
    assert found.columns == ["id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    got = sorted(map(tuple, found.collect()), key=repr)
    assert got == expected(rows)
    return got


def test_changed_rows_reach_another_root(spark):
    sizes = {None: 3, "": 1, "a": 300, "b": 17, "é": 16, "z": 1} | {f"g{k}": 1 for k in range(14)}
    rows = [(g, k, digest(f"{g}{k}"), digest("new") if k % 7 == 3 else None) for g, n in sizes.items() for k in range(n)]
    rows += [("a", None, digest("no id"), None), ("b", 4, digest("b4"), None), ("b", 4, digest("other"), None)]
    for passing in (4_096, 2):  # with 2, most nodes are stored in several copies
        got = check(spark, rows, passing=passing)
    assert sum(not r[-1] for r in got) == sum(r[3] is not None for r in rows)


def test_one_row_is_its_own_root_and_no_rows_have_none(spark):
    leaf = digest("only")
    assert check(spark, [("a", 1, leaf, None)]) == [(1, leaf, leaf, leaf, digest(), leaf, True)]
    empty = spark.createDataFrame([], "part string, id long, leaf string, current string")
    assert prove_rows(empty, "id", "part", "leaf", "current").count() == 0


def test_fields_are_framed_by_their_length(spark):
    df = spark.createDataFrame([(7, "é:1", None), (None, "", "-")], "n int, a string, b string")
    got = [r[0] for r in df.select(row_digest(F.col("n"), F.col("a"), F.col("b"))).collect()]
    assert got == [digest("1:7", "4:é:1", "-"), digest("-", "0:", "1:-")]
