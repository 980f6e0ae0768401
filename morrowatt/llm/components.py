"""Connected components by alternating star contractions (Kiveris et al., 2014).

Each iteration contracts the components within each partition of the edges, then applies pointer
jumping to link every node to its grandparent. Each iteration is materialized, so losing an
executor only recomputes one iteration.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrowatt.llm.joins import skew_join
from morrowatt.sources.scratch import materialize_with_metrics

EDGES_PER_TASK = 250_000


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each node to the smallest node in its component, given (`node`, `parent`) edges.

    The smallest node of each component is omitted from the result.
    """
    links, edge_metrics = materialize_with_metrics(links.select("node", "parent"))
    while True:
        partition_id = F.pmod(
            F.xxhash64("node"),
            F.lit(max(1, ceil(edge_metrics["size"] / links_per_task))),
        )
        grouped_edges = links.withColumn("share", partition_id).groupBy("share")
        stars, edge_metrics = materialize_with_metrics(
            grouped_edges.applyInArrow(_contract_to_stars, "node long, parent long")
        )
        endpoints = stars.union(stars.select("parent", F.lit(None)))
        nodes, node_metrics = materialize_with_metrics(
            endpoints.groupBy("node").agg(
                F.min("parent").alias("above"),
                F.count("parent").alias("parents"),
                F.count_if(F.col("parent").isNull()).alias("members"),
            ),
            unsettled="count_if(parents > 1 OR parents = 1 AND members > 0)",
        )
        if not node_metrics["unsettled"]:
            return stars
        star_centres = nodes.filter("members > 0").selectExpr(
            "node AS parent", "above", "members"
        )
        links = skew_join(stars, star_centres, "parent", by="node").selectExpr(
            "node", "coalesce(above, parent) AS parent"
        )


def _contract_to_stars(links: pa.Table) -> pa.Table:
    """Link every node directly to the smallest node reachable through the given edges."""
    endpoints = np.stack([links["node"].to_numpy(), links["parent"].to_numpy()])
    node_ids, endpoints = np.unique(endpoints, return_inverse=True)
    root = np.arange(len(node_ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    has_parent = root != np.arange(len(node_ids))
    return pa.table(
        {"node": node_ids[has_parent], "parent": node_ids[root[has_parent]]}
    )
