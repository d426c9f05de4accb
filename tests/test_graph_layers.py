"""Topological layers and lowest common ancestors against recursive DuckDB statements."""

import pytest
from pyspark.sql import functions as F

from larkspur.operators.graphs import (
    common_ancestor,
    conversion_rates,
    dependency_layers,
    grid_regions,
)
from larkspur.sources.tables import read_table
from tests.compare import assert_same, data_dir, duck

BASES = ["sf0.01", "odd"]

# Layer of a staff member = length of the longest prerequisite chain: depth below a top
# manager or below a manager missing from the table; members on or under the loop stay NULL.
LAYERS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT s.manager_id AS src, s.emp_id AS dst FROM staff s JOIN staff m ON m.emp_id = s.manager_id
), t(node, layer) AS (
  SELECT emp_id, 0 FROM staff WHERE emp_id NOT IN (SELECT dst FROM e)
  UNION ALL
  SELECT e.dst, t.layer + 1 FROM t JOIN e ON e.src = t.node
)
SELECT s.emp_id, max(t.layer) FROM (SELECT DISTINCT emp_id FROM staff) s LEFT JOIN t ON t.node = s.emp_id GROUP BY 1
"""

ANCESTOR_SQL = """
WITH RECURSIVE up(node, anc, depth_from_node) AS (
  SELECT emp_id, emp_id, 0 FROM staff
  UNION ALL
  SELECT up.node, s.manager_id, up.depth_from_node + 1 FROM up JOIN staff s ON s.emp_id = up.anc
  WHERE s.manager_id IS NOT NULL AND up.depth_from_node < 100
), rooted AS (
  SELECT DISTINCT node FROM up JOIN staff r ON r.emp_id = up.anc WHERE r.manager_id IS NULL
), d AS (
  SELECT node, anc, max(depth_from_node) OVER (PARTITION BY node) - depth_from_node AS depth
  FROM up WHERE node IN (SELECT node FROM rooted)
), p AS (
  SELECT emp_id AS a, emp_id + 7 AS b FROM staff
)
SELECT p.a, p.b, arg_max(x.anc, x.depth) FROM p
LEFT JOIN (SELECT d1.node AS a, d2.node AS b, d1.anc, d1.depth FROM d d1 JOIN d d2 ON d1.anc = d2.anc) x
  ON x.a = p.a AND x.b = p.b
GROUP BY 1, 2
"""


@pytest.mark.parametrize("base", BASES)
def test_dependency_layers(spark, base):
    b = data_dir(base)
    staff = read_table(spark, b, "staff")
    edges = staff.filter(F.col("manager_id").isNotNull()).select("manager_id", "emp_id")
    got = dependency_layers(staff, edges, "emp_id", "manager_id", "emp_id")
    assert_same(got.select("emp_id", "layer"), duck(b), LAYERS_SQL)


@pytest.mark.parametrize("base", BASES)
def test_common_ancestor(spark, base):
    b = data_dir(base)
    staff = read_table(spark, b, "staff")
    # Made-up pairs over the table's own ids: each member with the id seven above it.
    pairs = staff.select(F.col("emp_id").alias("a"), (F.col("emp_id") + 7).alias("b"))
    got = common_ancestor(staff, "emp_id", "manager_id", pairs, "a", "b")
    assert_same(got, duck(b), ANCESTOR_SQL)


def test_grid_regions_match_flood_fill(spark):
    # Made-up grid: cells active where a fixed arithmetic pattern says so, odd shapes included.
    width, height = 23, 17
    active = {(x, y) for x in range(width) for y in range(height) if (x * 7 + y * 3 + x * y) % 5 < 2}
    cells = spark.createDataFrame(sorted(active), "x int, y int")
    got = {(r["region_id"], r["area"], r["touches_border"]) for r in grid_regions(cells, "x", "y", width, height).collect()}
    seen, want = set(), set()
    for start in sorted(active, key=lambda c: (c[1], c[0])):
        if start in seen:
            continue
        stack, region = [start], []
        seen.add(start)
        while stack:
            cx, cy = stack.pop()
            region.append((cx, cy))
            for nb in ((cx + 1, cy), (cx - 1, cy), (cx, cy + 1), (cx, cy - 1)):
                if nb in active and nb not in seen:
                    seen.add(nb)
                    stack.append(nb)
        rid = min(cy * width + cx for cx, cy in region)
        border = any(cx in (0, width - 1) or cy in (0, height - 1) for cx, cy in region)
        want.add((rid, len(region), border))
    assert got == want


def test_conversion_rates_match_path_products(spark):
    # Made-up unit ratios: a chain, a branch and a separate island; one pair asks across islands.
    given = [("km", "m", 1000.0), ("m", "cm", 100.0), ("cm", "mm", 10.0), ("km", "mile", 0.621371),
             ("kg", "g", 1000.0)]
    rates = spark.createDataFrame(given, "src string, dst string, rate double")
    asks = [("km", "mm"), ("mm", "km"), ("mile", "cm"), ("g", "kg"), ("km", "g"), ("km", "km"), ("lb", "kg")]
    pairs = spark.createDataFrame(asks, "src string, dst string")
    got = {(r["src"], r["dst"]): r["rate"] for r in conversion_rates(rates, pairs, "src", "dst", "rate").collect()}
    want = {
        ("km", "mm"): 1e6, ("mm", "km"): 1e-6, ("mile", "cm"): 100000.0 / 0.621371, ("g", "kg"): 0.001,
        ("km", "g"): None, ("km", "km"): 1.0, ("lb", "kg"): None,
    }
    assert set(got) == set(want)
    for k, v in want.items():
        assert (got[k] is None) == (v is None), k
        if v is not None:
            assert abs(got[k] - v) <= 1e-9 * abs(v), k
