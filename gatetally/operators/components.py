"""Connected components by randomised contraction.

Follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Label
propagation needs as many iterations as the graph's diameter. Merging every node into a randomly ranked
neighbour shrinks any graph by a constant fraction per iteration, so few iterations are needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatetally.storage import materialize


def connected_components(edges: DataFrame, staging_dir: str) -> DataFrame:
    """Return a ``component`` label for every ``node`` with an edge ``(left, right)`` to another node.

    The label is one of the component's nodes. Each iteration is materialized under ``staging_dir`` to
    truncate lineage, so losing an executor reruns only its own tasks. Joins read those tables directly,
    which lets adaptive query execution split the skewed partitions of high-degree nodes.
    """
    mappings: list[DataFrame] = []
    edges = edges.select("left", "right").filter(F.col("left") != F.col("right"))
    while not edges.isEmpty():
        # Use each ranking twice to collapse any star: the hub merges into the lowest-ranked node, then the rest do.
        mappings.append(
            materialize(
                _choose_representatives(edges, salt=len(mappings) // 2), staging_dir
            )
        )
        edges = materialize(_contract_edges(edges, mappings[-1]), staging_dir)

    labels = edges.toDF("node", "component").limit(0)
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.withColumnRenamed("node", "into"), "into", "left"
        ).select("node", F.coalesce("component", "into").alias("component"))
    return labels


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge ``(left, right)`` in both directions, as ``node`` and ``other``."""
    directed_edges = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("other"))
        for src, dst in (("left", "right"), ("right", "left"))
    ]
    return edges.select("*", F.inline(F.array(*directed_edges)))


def _choose_representatives(edges: DataFrame, salt: int) -> DataFrame:
    """Map each node to its representative (``into``): the lowest ranked of itself and its neighbours."""
    node_rank, other_rank = (
        F.xxhash64(name, F.lit(salt)) for name in ("node", "other")
    )
    candidate = F.when(node_rank < other_rank, F.col("node")).otherwise(F.col("other"))
    return (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min_by(candidate, F.least(node_rank, other_rank)).alias("into"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    endpoints = ["left_into", "right_into"]
    return (
        edges.join(mapping.toDF("left", "left_into"), "left")
        .join(mapping.toDF("right", "right_into"), "right")
        .filter(F.col("left_into") != F.col("right_into"))
        .select(
            F.least(*endpoints).alias("left"), F.greatest(*endpoints).alias("right")
        )
        .distinct()
    )
