"""Co-purchase graph jobs: products are nodes, products in one order are linked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators.graphs import connected_components, hop_distance
from larkspur.plans.orders import baskets


def copurchase_graph(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Nodes (product_id) and distinct unordered edges (a < b) of the co-purchase graph."""
    b = baskets(spark, base_dir)
    nodes = b.select("product_id").distinct()
    edges = (
        b.select("order_id", F.col("product_id").alias("a"))
        .join(b.select("order_id", F.col("product_id").alias("b")), "order_id")
        .filter(F.col("a") < F.col("b"))
        .select("a", "b")
        .distinct()
    )
    return nodes, edges


def copurchase_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Component label (smallest product id), size, edge count and tree flag per product."""
    nodes, edges = copurchase_graph(spark, base_dir)
    labels = connected_components(nodes, edges, "product_id", "a", "b")
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    edge_counts = (
        edges.join(labels.withColumnRenamed("product_id", "a"), "a")
        .groupBy("component_id")
        .agg(F.count(F.lit(1)).alias("component_edges"))
    )
    return (
        labels.join(sizes, "component_id")
        .join(edge_counts, "component_id", "left")
        .select(
            "product_id",
            "component_id",
            "component_size",
            F.coalesce("component_edges", F.lit(0)).cast("long").alias("component_edges"),
        )
        .withColumn("is_tree", F.col("component_edges") == F.col("component_size") - 1)
    )


COPURCHASE_GRAPH_SQL = """
WITH RECURSIVE b AS (
  SELECT DISTINCT order_id, pid AS product_id FROM (
    SELECT order_id, unnest(any_value(items)).product_id AS pid FROM order_events GROUP BY order_id)
  WHERE pid IS NOT NULL
), nodes AS (SELECT DISTINCT product_id FROM b),
edges AS (SELECT DISTINCT x.product_id AS a, y.product_id AS b FROM b x JOIN b y
          ON x.order_id = y.order_id AND x.product_id < y.product_id),
adj AS (SELECT a, b FROM edges UNION SELECT b, a FROM edges),
reach(start, node) AS (
  SELECT product_id, product_id FROM nodes
  UNION
  SELECT r.start, adj.b FROM reach r JOIN adj ON adj.a = r.node
)
"""

COPURCHASE_COMPONENTS_SQL = COPURCHASE_GRAPH_SQL + """
, lab AS (SELECT start AS product_id, min(node) AS component_id FROM reach GROUP BY start),
sz AS (SELECT component_id, count(*) AS component_size FROM lab GROUP BY 1),
ec AS (SELECT l.component_id, count(*) AS component_edges FROM edges e JOIN lab l ON l.product_id = e.a GROUP BY 1)
SELECT l.product_id, l.component_id, sz.component_size, CAST(coalesce(ec.component_edges, 0) AS BIGINT) AS component_edges,
       coalesce(ec.component_edges, 0) = sz.component_size - 1 AS is_tree
FROM lab l JOIN sz USING (component_id) LEFT JOIN ec USING (component_id)
"""


def copurchase_hop_distance(spark: SparkSession, base_dir: str, sources: tuple[int, ...] = (1, 2)) -> DataFrame:
    """Fewest co-purchase hops from the source products to every product (NULL if unreachable)."""
    nodes, edges = copurchase_graph(spark, base_dir)
    src = spark.createDataFrame([(int(s),) for s in sources], "product_id bigint")
    return hop_distance(nodes, edges, "product_id", "a", "b", src)


COPURCHASE_HOP_DISTANCE_SQL = """
WITH RECURSIVE b AS (
  SELECT DISTINCT order_id, pid AS product_id FROM (
    SELECT order_id, unnest(any_value(items)).product_id AS pid FROM order_events GROUP BY order_id)
  WHERE pid IS NOT NULL
), nodes AS (SELECT DISTINCT product_id FROM b),
edges AS (SELECT DISTINCT x.product_id AS a, y.product_id AS b FROM b x JOIN b y
          ON x.order_id = y.order_id AND x.product_id < y.product_id),
adj AS (SELECT a, b FROM edges UNION SELECT b, a FROM edges),
bfs(node, hops) AS (
  SELECT product_id, 0 FROM nodes WHERE product_id IN (1, 2)
  UNION
  SELECT adj.b, bfs.hops + 1 FROM bfs JOIN adj ON adj.a = bfs.node WHERE bfs.hops < (SELECT count(*) FROM nodes)
)
SELECT n.product_id, CAST(min(bfs.hops) AS INTEGER) AS hops FROM nodes n LEFT JOIN bfs ON bfs.node = n.product_id
GROUP BY n.product_id
"""
