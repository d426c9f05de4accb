"""Iterative graph and hierarchy operators built from joins.

Every loop runs a bounded number of distributed rounds. Between rounds the
driver fetches only whether anything changed, and the working tables are
checkpointed to the session's checkpoint folder so lineage stays short and a
lost executor costs one round, not the whole history. A loop that has not
converged after ``max_rounds`` raises instead of returning a partial answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.operators.groups import with_group_columns
from larkspur.session import work_dir


class NoConvergence(RuntimeError):
    """Raised when an iterative operator exceeds its round limit."""


def _cut(df: DataFrame) -> DataFrame:
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def hierarchy_paths(df: DataFrame, id_col: str, parent_col: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every node below a root (NULL parent): ``root_id``, ``depth`` and ``chain`` from the root down to it.

    Each node holds a stretch of its chain and the ancestor above it. A round
    puts that ancestor's stretch in front, which doubles all stretches, so the
    rounds grow with the logarithm of the depth. Each round finishes some node
    while any can still be finished; what is left then runs in a loop. Nodes on
    or behind a loop or under a missing parent are left out. Of rows with the
    same id the one with the smallest parent counts, NULL first.
    """
    row = F.struct(F.col(parent_col).alias("up"), *carry)
    nodes = df.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("__id")).agg(F.min(row).alias("__row"))
    open_ends = _cut(nodes.select("__id", F.col("__row.up").alias("__up"), F.array("__id").alias("chain")))
    finished, rounds = open_ends.filter("__up is null"), [open_ends.filter("__up is null")]
    open_ends = open_ends.filter("__up is not null")
    while not rounds[-1].isEmpty():
        above = finished.unionByName(open_ends).select(F.col("__id").alias("__up"), F.col("__up").alias("__next"), F.col("chain").alias("__above"))
        longer = _cut(open_ends.join(above, "__up").select("__id", F.col("__next").alias("__up"), F.concat("__above", "chain").alias("chain")))
        rounds.append(longer.filter("__up is null"))
        finished, open_ends = finished.unionByName(rounds[-1]), longer.filter("__up is not null")
    return finished.join(nodes, "__id").select(
        F.col("__id").alias(id_col),
        *[F.col(f"__row.{c}").alias(c) for c in carry],
        F.col("chain")[0].alias("root_id"),
        (F.size("chain") - 1).alias("depth"),
        "chain",
    )


def connected_components(nodes: DataFrame, edges: DataFrame, node: str, src: str, dst: str, max_rounds: int = 200) -> DataFrame:
    """Label every node with the smallest node id of its component (isolated nodes label themselves).

    Alternates the large-star and small-star edge rewrites of Kiveris et al.
    (SoCC 2014) until every edge links a node to its component's minimum; that
    takes a logarithmic number of rounds, unlike label propagation, whose
    rounds grow with the graph's diameter.
    """
    e = (
        edges.select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v"))
        .filter(F.col("u") != F.col("v"))
        .distinct()
    )
    e = _cut(e)
    for _ in range(max_rounds):
        large = _large_star(e)
        small = _cut(_small_star(large))
        if _is_star_forest(small):
            e = small
            break
        e = small
    else:
        raise NoConvergence(f"components did not settle in {max_rounds} rounds")
    labels = e.select(F.col("u").alias(node), F.col("v").alias("component_id"))
    ids = nodes.select(F.col(node)).distinct()
    return ids.join(labels, node, "left").select(node, F.coalesce("component_id", F.col(node)).alias("component_id"))


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(e: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest of the node and its neighbours."""
    adj = _both_ways(e)
    m = adj.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        adj.filter(F.col("v") > F.col("u"))
        .join(m, "u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .filter(F.col("u") != F.col("v"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    m = e.groupBy("u").agg(F.min("v").alias("m"))
    linked = e.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = m.select("u", F.col("m").alias("v"))
    return (
        linked.unionByName(own)
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .filter(F.col("u") != F.col("v"))
        .distinct()
    )


def _is_star_forest(e: DataFrame) -> bool:
    """True when no node is both a leaf and a centre, and every leaf has one centre."""
    centres = e.select(F.col("v").alias("n")).distinct()
    leaves = e.select(F.col("u").alias("n")).distinct()
    if not centres.join(leaves, "n").isEmpty():
        return False
    return e.groupBy("u").count().filter(F.col("count") > 1).isEmpty()


def hop_distance(nodes: DataFrame, edges: DataFrame, node: str, src: str, dst: str, sources: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """Fewest hops from any source to every node (NULL if unreachable), by breadth-first frontier joins."""
    adj = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).unionByName(
        edges.select(F.col(dst).alias("a"), F.col(src).alias("b"))
    ).distinct()
    adj = _cut(adj)
    ids = nodes.select(node).distinct()
    frontier = _cut(sources.select(F.col(node).alias("a")).join(ids.withColumnRenamed(node, "a"), "a").distinct())
    seen = frontier.withColumn("hops", F.lit(0))
    for hops in range(1, max_rounds + 1):
        if frontier.isEmpty():
            return ids.join(seen.withColumnRenamed("a", node), node, "left").select(node, F.col("hops").cast("int"))
        nxt = frontier.join(adj, "a").select(F.col("b").alias("a")).distinct().join(seen.select("a"), "a", "left_anti")
        frontier = _cut(nxt)
        seen = _cut(seen.unionByName(frontier.withColumn("hops", F.lit(hops))))
    raise NoConvergence(f"search did not finish in {max_rounds} rounds")


def dependency_layers(nodes: DataFrame, edges: DataFrame, node: str, src: str, dst: str, max_rounds: int = 10_000) -> DataFrame:
    """Topological layer of every node: 0 without prerequisites, else one more than its latest prerequisite.

    Kahn's algorithm in rounds: each round follows only the out-edges of the
    nodes placed in the previous round and lowers their targets' count of
    unplaced prerequisites; targets reaching zero form the next layer. Edges
    from unknown nodes are ignored. Nodes on a cycle, or behind one, are never
    placed and get a NULL layer.
    """
    ids = nodes.select(F.col(node).alias("__n")).distinct()
    e = (
        edges.select(F.col(src).alias("__s"), F.col(dst).alias("__d"))
        .distinct()
        .join(ids.withColumnRenamed("__n", "__s"), "__s", "left_semi")
        .join(ids.withColumnRenamed("__n", "__d"), "__d", "left_semi")
    )
    e = _cut(e)
    waiting = _cut(e.groupBy("__d").agg(F.count(F.lit(1)).alias("__left")).withColumnRenamed("__d", "__n"))
    frontier = _cut(ids.join(waiting, "__n", "left_anti").withColumn("layer", F.lit(0)))
    placed = frontier
    for layer in range(1, max_rounds + 1):
        if frontier.isEmpty():
            return ids.join(placed, "__n", "left").withColumnRenamed("__n", node)
        hits = e.join(frontier.select(F.col("__n").alias("__s")), "__s").groupBy("__d").agg(
            F.count(F.lit(1)).alias("__hit")
        ).withColumnRenamed("__d", "__n")
        waiting = _cut(
            waiting.join(hits, "__n", "left").select(
                "__n", (F.col("__left") - F.coalesce(F.col("__hit"), F.lit(0))).alias("__left")
            )
        )
        frontier = _cut(waiting.filter(F.col("__left") == 0).select("__n", F.lit(layer).alias("layer")))
        waiting = _cut(waiting.filter(F.col("__left") > 0))
        placed = _cut(placed.unionByName(frontier))
    raise NoConvergence(f"more than {max_rounds} layers")


def ancestor_jumps(df: DataFrame, id_col: str, parent_col: str) -> tuple[DataFrame, int]:
    """For every node below a root its ``depth`` and ``jumps``: the ancestors 1, 2, 4 ... levels up, NULL beyond the root.

    Also returns how many jumps there are. Rows are read like those of
    ``hierarchy_paths``, but no chain is built.
    """
    nodes = df.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("node")).agg(F.min(F.struct(F.col(parent_col).alias("up"))).alias("r"))
    up = F.col("r.up")
    # steps: levels up to the ancestor, or to the root once that is passed
    state = _cut(nodes.select("node", up.alias("up"), F.when(up.isNull(), 0).otherwise(1).alias("steps"), F.array(up).alias("jumps")))
    count, settled = 1, -1
    while (rooted := state.filter("up is null").count()) > settled:
        settled, count = rooted, count + 1
        above = state.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"))
        moved = state.filter("up is not null").join(above, "up").select(
            "node", F.col("next").alias("up"), (F.col("steps") + F.col("more")).alias("steps"), F.concat("jumps", F.array("next")).alias("jumps")
        )
        still = state.filter("up is null").withColumn("jumps", F.concat("jumps", F.array(F.lit(None).cast(state.schema["up"].dataType))))
        state = _cut(moved.unionByName(still))
    return state.filter("up is null").select("node", F.col("steps").alias("depth"), "jumps"), count


def common_ancestor(df: DataFrame, id_col: str, parent_col: str, pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Lowest shared ancestor of each pair of nodes, a node being its own ancestor.

    The deeper node of a pair first jumps to the other's depth; then both jump
    as far as they stay apart, which ends right below the answer. All pairs
    take each jump together, in one join on a table of ancestors 2^k levels up.
    Pairs in different trees, or naming a node that no root reaches, get NULL.
    """
    jumps, count = ancestor_jumps(df, id_col, parent_col)
    lookup = lambda name: jumps.select(F.col("node").alias(name), F.col("depth").alias(f"{name}_depth"), F.col("jumps").alias(f"{name}_up"))
    asked = _cut(pairs.select(F.col(a).alias("__a"), F.col(b).alias("__b")).distinct())
    at = asked.join(lookup("x"), F.col("__a") == F.col("x")).join(lookup("y"), F.col("__b") == F.col("y"))
    deeper = F.col("x_depth") >= F.col("y_depth")
    at = at.select(
        "__a",
        "__b",
        F.when(deeper, F.col("x")).otherwise(F.col("y")).alias("x"),
        F.when(deeper, F.col("y")).otherwise(F.col("x")).alias("y"),
        F.abs(F.col("x_depth") - F.col("y_depth")).alias("ahead"),
    )
    for k in reversed(range(count)):
        jumping = F.shiftright("ahead", k).bitwiseAND(1) == 1
        at = at.join(lookup("x"), "x").select("__a", "__b", F.when(jumping, F.col("x_up")[k]).otherwise(F.col("x")).alias("x"), "y", "ahead")
    at = _cut(at)
    for k in reversed(range(count)):
        up_x, up_y = F.col("x_up")[k], F.col("y_up")[k]
        apart = up_x != up_y  # NULL beyond the root: no jump
        at = at.join(lookup("x"), "x").join(lookup("y"), "y").select(
            "__a", "__b", F.when(apart, up_x).otherwise(F.col("x")).alias("x"), F.when(apart, up_y).otherwise(F.col("y")).alias("y")
        )
    met = F.when(F.col("x") == F.col("y"), F.col("x")).when(F.col("x_up")[0] == F.col("y_up")[0], F.col("x_up")[0])
    found = at.join(lookup("x"), "x").join(lookup("y"), "y").select("__a", "__b", met.alias("ancestor"))
    return with_group_columns(pairs.select(a, b), asked.join(found, ["__a", "__b"], "left").toDF(a, b, "ancestor"), [a, b])


def grid_regions(cells: DataFrame, x: str, y: str, width: int, height: int) -> DataFrame:
    """Four-neighbour regions of active cells: region id, area and whether it touches the grid border.

    Neighbour edges come from equi-joins on shifted coordinates (right and
    down neighbours only, each edge once), and regions are the connected
    components of that graph; cell ids are ``y * width + x``. The grid spans
    ``0 <= x < width`` and ``0 <= y < height``.
    """
    c = cells.select(F.col(x).alias("__x"), F.col(y).alias("__y")).distinct().withColumn(
        "__id", F.col("__y").cast("long") * width + F.col("__x")
    )
    right = c.alias("a").join(
        c.alias("b"), (F.col("b.__x") == F.col("a.__x") + 1) & (F.col("b.__y") == F.col("a.__y"))
    ).select(F.col("a.__id").alias("s"), F.col("b.__id").alias("d"))
    down = c.alias("a").join(
        c.alias("b"), (F.col("b.__x") == F.col("a.__x")) & (F.col("b.__y") == F.col("a.__y") + 1)
    ).select(F.col("a.__id").alias("s"), F.col("b.__id").alias("d"))
    labels = connected_components(c.select("__id"), right.unionByName(down), "__id", "s", "d")
    edge = (F.col("__x") == 0) | (F.col("__y") == 0) | (F.col("__x") == width - 1) | (F.col("__y") == height - 1)
    return c.join(labels, "__id").groupBy(F.col("component_id").alias("region_id")).agg(
        F.count(F.lit(1)).alias("area"), F.max(edge).alias("touches_border")
    )


def conversion_rates(rates: DataFrame, pairs: DataFrame, frm: str, to: str, rate: str, max_rounds: int = 200) -> DataFrame:
    """Rate from ``frm`` to ``to`` for each pair, through chains of given ratios; NULL when unconnected.

    Each ratio also gives its inverse. From every source unit named in
    ``pairs`` a breadth-first walk multiplies ratios along the edges, one join
    per round, keeping the first rate found for each reached unit (ratios are
    assumed consistent, so any path gives the same rate). A unit converts to
    itself at 1 when it appears in any ratio.
    """
    e = rates.select(F.col(frm).alias("__a"), F.col(to).alias("__b"), F.col(rate).cast("double").alias("__r"))
    edges = _cut(
        e.unionByName(e.select(F.col("__b").alias("__a"), F.col("__a").alias("__b"), (1.0 / F.col("__r")).alias("__r")))
        .filter(F.col("__r").isNotNull())
    )
    units = edges.select(F.col("__a").alias("__u")).distinct()
    sources = pairs.select(F.col(frm).alias("__src")).distinct().join(
        units.withColumnRenamed("__u", "__src"), "__src", "left_semi"
    )
    frontier = _cut(sources.select("__src", F.col("__src").alias("__u"), F.lit(1.0).alias("__rate")))
    reached = frontier
    for _ in range(max_rounds):
        if frontier.isEmpty():
            break
        step = frontier.join(edges.withColumnRenamed("__a", "__u"), "__u").select(
            "__src", F.col("__b").alias("__u"), (F.col("__rate") * F.col("__r")).alias("__rate")
        )
        fresh = step.join(reached.select("__src", "__u"), ["__src", "__u"], "left_anti")
        fresh = fresh.groupBy("__src", "__u").agg(F.first("__rate").alias("__rate"))
        frontier = _cut(fresh)
        reached = _cut(reached.unionByName(frontier))
    else:
        raise NoConvergence(f"conversion chains longer than {max_rounds}")
    found = reached.select(F.col("__src").alias(frm), F.col("__u").alias(to), F.col("__rate").alias(rate))
    return pairs.select(frm, to).join(found, [frm, to], "left")
