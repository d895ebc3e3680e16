"""Graph traversals implemented as iterative joins.

The iteration count is logarithmic in the longest path and has no cap, so traversals always
complete. Each iteration is materialized, so query plans stay small and losing an executor
recomputes at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from funnelhouse.operators.joins import join_skewed
from funnelhouse.operators.merging import union_all
from funnelhouse.sources.scratch import materialize

# Pointers followed per forest iteration. With n hops, the distance covered grows (n + 1)-fold.
_HOPS_PER_PASS = 3


def find_forest_roots(edges: DataFrame) -> DataFrame:
    """Find each node's root from edges (`node`, `parent`), with at most one parent per node.

    Returns `node`, `root` and `depth` for every input `node`. Root and depth are null if the path
    enters a cycle. Uses pointer jumping: each node's pointer is replaced with its ancestor's.
    """
    pointers = edges.selectExpr(
        "node", "parent AS ancestor", "1L AS depth", "false AS at_root"
    )
    resolved: list[DataFrame] = []
    while True:
        ancestor_lookup = union_all([pointers, *resolved]).selectExpr(
            "node AS ancestor", "struct(ancestor, depth, at_root) AS onward"
        )
        for _ in range(_HOPS_PER_PASS):
            pointers = join_skewed(
                pointers, ancestor_lookup, ["ancestor"], "left"
            ).selectExpr(
                "node",
                "coalesce(onward.ancestor, ancestor) AS ancestor",
                "depth + coalesce(onward.depth, 0) AS depth",
                "coalesce(onward.at_root, true) AS at_root",
            )
        checkpoint = materialize(pointers)
        resolved.append(checkpoint.filter("at_root"))
        pointers = checkpoint.filter("NOT at_root")
        num_resolved, num_pending = checkpoint.selectExpr(
            "count_if(at_root)", "count_if(!at_root)"
        ).first()
        # The pending node nearest a root always resolves next, so no progress implies a cycle.
        if not num_resolved or not num_pending:
            roots = union_all(resolved).selectExpr("node", "ancestor AS root", "depth")
            return union_all([roots, pointers.select("node")])


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph (`a`, `b`) with their component's smallest node.

    Returns `node` and `component`, omitting the smallest node of each component. Each iteration
    links every node to its smallest neighbor, if smaller than itself, and contracts the resulting
    trees to their roots. This at least halves the number of connected nodes every two iterations.
    """
    edges = _canonicalize_edges(edges)
    contractions: list[DataFrame] = []
    while not edges.isEmpty():
        parents = edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("parent"))
        roots = find_forest_roots(parents).selectExpr("node", "root AS component")
        contractions.append(roots)
        edges = _relabel(edges, "a", roots).filter("a <> b")
        edges = _canonicalize_edges(_relabel(edges, "b", roots))

    if not contractions:
        return edges.selectExpr("a AS node", "b AS component")
    labels = contractions.pop()
    for contraction in reversed(contractions):
        labels = materialize(
            _relabel(contraction, "component", labels).unionByName(labels)
        )
    return labels


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges so that `a` > `b`, then deduplicate and materialize them."""
    oriented = edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS a", "least(a, b) AS b"
    )
    return materialize(oriented.distinct())


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its `component`, leaving unlabeled nodes unchanged."""
    label_lookup = labels.select(
        col("node").alias(column), col("component").alias("_label")
    )
    joined = join_skewed(df, label_lookup, [column], "left")
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Compute the transitive closure of edges (`node`, `parent`).

    Returns `node`, `ancestor` and the shortest path length as `steps`. Multiple parents and cycles
    are allowed, but a node is never its own ancestor. Each iteration extends the longest known
    shortest paths with all known paths, doubling the distance covered.
    """
    direct = edges.filter("node <> parent").selectExpr(
        "node", "parent AS ancestor", "1 AS steps"
    )
    paths = materialize(direct.distinct())
    max_steps = 1
    while not (frontier := paths.filter(col("steps") == max_steps)).isEmpty():
        suffixes = paths.selectExpr(
            "node AS via", "ancestor", f"steps + {max_steps} AS steps"
        )
        extended = join_skewed(
            frontier.selectExpr("node", "ancestor AS via"), suffixes, ["via"]
        )
        paths = materialize(
            paths.unionByName(extended.filter("node <> ancestor").drop("via"))
            .groupBy("node", "ancestor")
            .agg(F.min("steps").alias("steps"))
        )
        max_steps *= 2
    return paths
