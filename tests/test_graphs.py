"""Hierarchy and graph jobs against recursive reference SQL, plus hand-built graphs."""

import pytest

from larkspur.operators import graphs
from larkspur.operators.graphs import connected_components, hierarchy_paths, hop_distance
from larkspur.plans import copurchase as cp
from larkspur.plans import staff as sf
from tests.compare import assert_same, data_dir, duck

CASES = [
    (sf.staff_hierarchy_paths, sf.STAFF_HIERARCHY_PATHS_SQL),
    (sf.staff_subtree_payroll, sf.STAFF_SUBTREE_PAYROLL_SQL),
    (sf.manager_direct_reports, sf.MANAGER_DIRECT_REPORTS_SQL),
    (sf.staff_level_summary, sf.STAFF_LEVEL_SUMMARY_SQL),
    (sf.staff_path_totals, sf.STAFF_PATH_TOTALS_SQL),
    (sf.lowest_common_manager, sf.LOWEST_COMMON_MANAGER_SQL),
    (cp.copurchase_components, cp.COPURCHASE_COMPONENTS_SQL),
    (cp.copurchase_hop_distance, cp.COPURCHASE_HOP_DISTANCE_SQL),
]


@pytest.mark.parametrize("sf_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, job, sql, sf_name):
    base = data_dir(sf_name)
    n = assert_same(job(spark, base), duck(base), sql)
    assert n > 0


def test_components_on_long_chain_and_islands(spark):
    # A path 0-1-...-199 (diameter 199), two triangles and isolated nodes.
    chain = [(i, i + 1) for i in range(199)]
    tri = [(300, 301), (301, 302), (302, 300), (400, 402), (402, 401), (401, 400)]
    edges = spark.createDataFrame(chain + tri, "a long, b long")
    nodes = spark.createDataFrame([(i,) for i in list(range(200)) + [300, 301, 302, 400, 401, 402, 900, 901]], "n long")
    got = {r.n: r.component_id for r in connected_components(nodes, edges, "n", "a", "b").collect()}
    want = {**{i: 0 for i in range(200)}, 300: 300, 301: 300, 302: 300, 400: 400, 401: 400, 402: 400, 900: 900, 901: 901}
    assert got == want


def test_hierarchy_skips_loops_and_dangling_managers(spark):
    rows = [(1, None), (2, 1), (3, 2), (4, 99), (5, 6), (6, 7), (7, 5), (8, None)]
    df = spark.createDataFrame(rows, "id long, parent long")
    got = {r.id: (r.root_id, r.depth, list(r.chain)) for r in hierarchy_paths(df, "id", "parent").collect()}
    assert got == {1: (1, 0, [1]), 2: (1, 1, [1, 2]), 3: (1, 2, [1, 2, 3]), 8: (8, 0, [8])}


def test_deep_chain_takes_few_rounds(spark, monkeypatch):
    cuts, cut = [], graphs._cut
    monkeypatch.setattr(graphs, "_cut", lambda df: cuts.append(1) or cut(df))
    deep = spark.range(1_000).selectExpr("id", "if(id = 0, null, id - 1) parent")
    bad = spark.createDataFrame([(2_000, 2_001), (2_001, 2_002), (2_002, 2_000), (2_003, 2_000), (3_000, 9_999)], "id long, parent long")
    got = hierarchy_paths(deep.union(bad), "id", "parent").selectExpr("id", "depth", "chain = sequence(0L, id) ok", "root_id").collect()
    assert sorted(map(tuple, got)) == [(k, k, True, 0) for k in range(1_000)]
    assert len(cuts) <= 12


def test_hops_unreachable_is_null(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (5, 6)], "a long, b long")
    nodes = spark.createDataFrame([(i,) for i in (1, 2, 3, 5, 6)], "n long")
    src = spark.createDataFrame([(1,), (42,)], "n long")
    got = {r.n: r.hops for r in hop_distance(nodes, edges, "n", "a", "b", src).collect()}
    assert got == {1: 0, 2: 1, 3: 2, 5: None, 6: None}


def test_hierarchy_with_repeated_id_still_ends(spark):
    # Made-up rows: id 1 is both a root and the child of its own child, a loop reachable from a root.
    df = spark.createDataFrame([(1, None), (2, 1), (1, 2), (3, 2)], "id int, parent int")
    got = sorted((r.id, r.depth) for r in hierarchy_paths(df, "id", "parent").collect())
    assert got == [(1, 0), (2, 1), (3, 2)]
