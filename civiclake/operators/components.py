"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.operators.skew import join_lookup
from civiclake.runtime import materialize

_BATCHES_PER_CHUNK = 20


def edges_by_shared_key(
    memberships: DataFrame, node_col: str, key_cols: Sequence[str]
) -> DataFrame:
    """Build edges (``a``, ``b``) connecting all nodes that share a key, as a star graph rather than all pairs.

    `memberships` is read several times, so it should be materialised.
    """
    memberships = memberships.select(F.col(node_col).alias("b"), *key_cols)
    hubs = memberships.groupBy(*key_cols).agg(
        F.min("b").alias("a"), F.max("b").alias("last")
    )
    shared_keys = hubs.filter(F.col("a") != F.col("last")).drop("last")
    return join_lookup(memberships, shared_keys, key_cols).select("a", "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node linked to another by the edges (``a``, ``b``).

    Each iteration contracts every node into the lowest-hash node reachable through its task's edges, which is at
    worst its lowest-hash neighbour. This shrinks the graph by a constant factor regardless of its shape, so even a
    long chain takes O(log n) iterations, and finished components drop out. Each iteration is materialised to
    truncate lineage. A component's id is one of its nodes.
    """
    mappings = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        representatives = materialize(_find_representatives(edges, seed=len(mappings)))
        mappings.append(representatives)
        contracted = edges
        for endpoint in ("a", "b"):
            endpoint_mapping = representatives.withColumnRenamed("node", endpoint)
            contracted = join_lookup(
                contracted, endpoint_mapping, [endpoint], keys_from=edges
            )
            contracted = contracted.withColumn(endpoint, F.col("component")).drop(
                "component"
            )
        edges = _normalize_edges(contracted)

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for representatives in reversed(mappings):
        final_labels = labels.select(
            F.col("node").alias("component"), F.col("component").alias("final")
        )
        joined = join_lookup(representatives, final_labels, ["component"], "left")
        labels = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def with_component(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column to a DataFrame of distinct nodes. An isolated node is its own component."""
    labelled = nodes.join(
        connected_components(edges).withColumnRenamed("node", node_col),
        node_col,
        "left",
    )
    return labelled.withColumn("component", F.coalesce("component", node_col))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    undirected = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(undirected.filter(F.col("a") != F.col("b")).distinct())


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    hashed = edges.select(
        "a",
        "b",
        *[F.xxhash64(F.lit(seed), col).alias(f"{col}_hash") for col in ("a", "b")],
    )
    candidates = hashed.mapInArrow(
        _find_local_representatives, f"node {node_type}, hash long, leader {node_type}"
    )
    return candidates.groupBy("node").agg(
        F.min(F.struct("hash", "leader"))["leader"].alias("component")
    )


def _find_local_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        endpoints = pa.concat_tables(
            edges.select([col, f"{col}_hash"]).rename_columns(["node", "hash"])
            for col in "ab"
        )
        nodes = (
            endpoints.group_by(["node", "hash"], use_threads=False)
            .aggregate([])
            .sort_by("hash")
        )
        a, b = pc.index_in(endpoints["node"], nodes["node"]).to_numpy().reshape(2, -1)
        # Union-find over nodes indexed in hash order: link each root to a lower one, then compress paths.
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        root_nodes = nodes.take(root)
        yield from pa.table(
            {
                "node": nodes["node"],
                "hash": root_nodes["hash"],
                "leader": root_nodes["node"],
            }
        ).to_batches()
