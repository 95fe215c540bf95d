"""Connected components of a graph given as a table of edges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotach.joins import null_safe_join, salted_lookup
from isotach.workspace import checkpoint, spools


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for each ``node`` linked to another by an edge (``a``, ``b``).

    The label is one of the component's nodes. Uses randomised contraction (Boegeholz, Brand and
    Todor, 2020): each iteration reseeds the hash and merges every node into the lowest-hashing of
    itself and its neighbours, until no edges remain. Even a long path shrinks by a constant factor
    per iteration. Only an aggregation and joins are needed, so high-degree nodes do not overload a
    single task.
    """
    with spools() as materialise:
        contractions = []
        edges = materialise(_normalise_edges(edges))
        while max_nodes := 2 * edges.count():
            mapping = materialise(_select_representatives(edges, len(contractions)))
            contractions.append((mapping, max_nodes))
            contracted = _relabel(
                _relabel(edges, "a", mapping, max_nodes), "b", mapping, max_nodes
            )
            edges = materialise(_normalise_edges(contracted))

        labels, label_rows = edges.toDF("node", "component"), 0
        for mapping, max_nodes in reversed(contractions):
            labels, label_rows = (
                _relabel(mapping, "component", labels, label_rows),
                max_nodes,
            )
        return checkpoint(labels)


def label_components(
    members: DataFrame, node_col: str, edges: DataFrame, id_cols: Sequence[str]
) -> DataFrame:
    """Add each member's component ``size`` and the component's minimum ``id_cols`` as ``least``."""
    labelled = checkpoint(with_component(members, node_col, edges))
    component_stats = labelled.groupBy("component").agg(
        F.min(F.struct(*id_cols)).alias("least"), F.count("*").alias("size")
    )
    return salted_lookup(labelled, component_stats, ["component"], id_cols).drop(
        "component"
    )


def with_component(members: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add each member's ``component``; an isolated node forms its own component."""
    singletons = members.withColumn("component", F.col(node_col))
    return _relabel(singletons, "component", connected_components(edges))


def _normalise_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("order"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, label_rows: int | None = None
) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unmatched nodes unchanged."""
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    joined = null_safe_join(df, lookup, [column], "left", label_rows)
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")
