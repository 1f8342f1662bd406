"""Connected components of a graph of any diameter, computed by iterative edge contraction.

Each task merges the nodes connected within a bounded chunk of edges. A node that appears in several
chunks connects their roots, and those edges form the next, smaller graph. Roots are chosen by a
hash that is reseeded every iteration, so on average at least a quarter of the nodes are eliminated
each time. The edges of a high-degree node may span any number of chunks.
"""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweir.operators.skew import SaltedJoin
from clickweir.storage import materialize

# At the default Arrow batch size, a chunk holds up to a million edges.
BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node that has an edge to a different node.

    ``edges`` has the bigint columns ``node`` and ``other``. A component's id is one of its nodes.
    """
    label_stack = []
    for seed in count():
        contracted = _contract_edges(edges.where("node != other"), seed)
        label_stack.append(
            contracted.where("root = component").select("node", "component")
        )
        edges = contracted.where("root != component").selectExpr(
            "component as node", "root as other"
        )
        if edges.isEmpty():
            break
        edges = edges.distinct()
    labels = label_stack.pop()
    for fine_labels in reversed(label_stack):
        coarse_labels = labels.selectExpr("node as component", "component as merged")
        joined = SaltedJoin(fine_labels, ["component"]).join(coarse_labels, "left")
        labels = materialize(
            joined.selectExpr("node", "nvl(merged, component) as component")
        )
    return labels


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's ``root`` in every chunk it appears in, and the minimum as ``component``."""

    def find_chunk_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
            rows = pd.concat(chunk).to_numpy()
            endpoints = rows[:, :2].ravel()
            hashes = rows[:, 2:].ravel()
            nodes = pd.Index(endpoints[hashes.argsort(kind="stable")]).unique()
            pairs = nodes.get_indexer(endpoints).reshape(-1, 2)
            root = np.arange(len(nodes))
            while len(pairs):
                np.minimum.at(root, pairs.max(axis=1), pairs.min(axis=1))
                while (root != root[root]).any():
                    root = root[root]
                pairs = root[pairs]
                pairs = pairs[pairs[:, 0] != pairs[:, 1]]
            yield pd.DataFrame({"node": nodes, "root": nodes[root]})

    roots = (
        edges.hint("rebalance", "node")
        .sortWithinPartitions("node", "other")
        .selectExpr(
            "node", "other", f"xxhash64({seed}, node)", f"xxhash64({seed}, other)"
        )
        .mapInPandas(find_chunk_roots, "node bigint, root bigint")
    )
    min_root = F.min("root").over(Window.partitionBy("node"))
    return materialize(roots.withColumn("component", min_root).distinct())
