"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, min_by, xxhash64

from matchlake.operators.sizing import max_group_rows
from matchlake.scratch import IterationCheckpoint, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of a graph given as a two-column edge list.

    Returns ``node`` and ``component``, where the label is an arbitrary node of the component.
    Self-loops and edges with a null endpoint are ignored.

    Each iteration merges every node into the neighbour with the lowest hash. That removes a
    constant fraction of the nodes regardless of topology, so even a long chain takes only a
    logarithmic number of iterations, and a high-degree node costs no more than a partial aggregate.
    Once the contracted graph's edge count fits in one task, union-find resolves the rest.
    """
    max_edges = max_group_rows(edges.sparkSession)
    checkpoint = IterationCheckpoint()
    links = checkpoint.advance(_deduplicate_edges(edges))
    mappings: list[DataFrame] = []
    while True:
        mappings.append(materialize(_find_min_neighbours(links, step=len(mappings))))
        links = checkpoint.advance(
            _deduplicate_edges(_contract_edges(links, mappings[-1]))
        )
        n_edges = links.count()
        if n_edges <= max_edges:
            break

    if n_edges:
        mappings.append(links.groupBy().applyInPandas(_union_find, mappings[-1].schema))
    labels = mappings.pop()
    for mapping in reversed(mappings):
        resolved_labels = labels.toDF("component", "merged")
        labels = mapping.join(resolved_labels, "component", "left").selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.toDF("a", "b").where("a <> b")
    return valid_edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _find_min_neighbours(links: DataFrame, step: int) -> DataFrame:
    candidates = links.selectExpr(
        "explode(array(a, b)) AS node",
        f"if(xxhash64({step}, a) <= xxhash64({step}, b), a, b) AS offer",
    )
    min_neighbour = min_by("offer", xxhash64(lit(step), "offer"))
    return candidates.groupBy("node").agg(min_neighbour.alias("component"))


def _contract_edges(links: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        links.join(mapping.toDF("a", "merged_a"), "a")
        .join(mapping.toDF("b", "merged_b"), "b")
        .select("merged_a", "merged_b")
    )


def _union_find(links: pd.DataFrame) -> pd.DataFrame:
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in zip(links["a"], links["b"]):
        parent[find_root(a)] = find_root(b)
    return pd.DataFrame(
        {"node": list(parent), "component": [find_root(node) for node in parent]}
    )
