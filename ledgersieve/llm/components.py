"""Connected components, computed locally on arrays or distributed over an edge DataFrame."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least, lit

from ledgersieve.sources.storage import ScratchSpace


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of ``left`` and ``right`` pairwise and return each element's root, the minimum of its set."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return ``doc_id`` and ``root``, the smallest id in its component, for each node of a two-column edge list.

    Each iteration moves a node's edges to its smallest neighbour and applies pointer jumping, until every
    component is a star. This converges in a logarithmic number of iterations. High-degree nodes are only
    aggregated or joined against a staged table, so adaptive query execution can split skewed partitions.
    """
    edges = edges.select(
        greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
    )
    edges = scratch.stage(
        edges.filter("high > low").distinct().withColumn("moved", lit(True)), "links"
    )
    while edges.filter("moved").count():
        parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
        parents = scratch.stage(parents, "parents")
        joined = edges.join(
            parents.selectExpr("high AS low", "parent AS beyond"), "low", "left"
        ).join(parents, "high")
        src = expr("if(low = parent, high, parent)")
        dst = coalesce("beyond", "low")
        edges = joined.filter(src != dst).groupBy(
            greatest(src, dst).alias("high"), least(src, dst).alias("low")
        )
        edges = scratch.stage(
            edges.agg(expr("bool_or(low != parent OR beyond IS NOT NULL) AS moved")),
            "links",
        )
    members = edges.selectExpr("high AS doc_id", "low AS root")
    return members.union(members.select("root").distinct().select("root", "root"))
