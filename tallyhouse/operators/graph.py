"""Connected components by iterative graph contraction.

In each iteration, every task computes the components of its own edge partition, and every node is merged into
the smallest node that any task connected it to. The resulting self-loops are dropped. Nodes are compared by a
hash that is salted per iteration, so convergence does not depend on how ids are assigned: the graph shrinks
by a constant factor per iteration on average (Boegeholz, Brand and Todor, "In-database connected component
analysis", 2020), and much faster when partitions contain whole neighbourhoods.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, xxhash64

from tallyhouse.operators.dedup import first_per_key
from tallyhouse.operators.groups import with_group_totals
from tallyhouse.session import ship_package, materialise

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, left: str, right: str, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` that has an edge to another node with its `component`: the smallest node id in it.

    Edges are counted and evenly repartitioned in each iteration, so a task holds at most about `edges_per_task`.
    """
    ship_package(edges.sparkSession)
    remaining = _deduplicate_edges(
        edges.select(col(left).alias("a"), col(right).alias("b"))
    )
    mappings = []
    while num_tasks := math.ceil(remaining.count() / edges_per_task):
        mapping = materialise(
            _contract_edges(remaining.repartition(num_tasks), salt=len(mappings))
        )
        mappings.append(mapping)
        if num_tasks == 1:
            break
        for endpoint in ("a", "b"):
            remaining = (
                remaining.join(mapping.toDF(endpoint, "into"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("into", endpoint)
            )
        remaining = _deduplicate_edges(remaining)

    # Later mappings are smaller, so composing them in reverse joins against the full graph only once.
    roots = mappings.pop() if mappings else remaining.toDF("node", "into")
    for mapping in reversed(mappings):
        joined = mapping.join(roots.toDF("into", "root"), "into", "left")
        roots = materialise(
            joined.select("node", coalesce("root", "into").alias("into"))
        )
    return materialise(
        with_group_totals(roots, ["into"], component=F.min("node")).select(
            "node", "component"
        )
    )


def compute_component_labels(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node in `range(num_nodes)` with the smallest node in its component, given edges (`src`, `dst`)."""
    root = np.arange(num_nodes)
    while len(src):
        # Union-find: link each edge's larger root to the smaller, compress paths, and drop edges within a component.
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
        src, dst = root[src], root[dst]
        src, dst = src[src != dst], dst[src != dst]
    return root


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate edges, and materialise the result so the plan does not grow each iteration.

    A checkpoint would retain the plan's size estimate, which the joins cube every iteration until planning stalls.
    """
    non_loop_edges = edges.filter(col("a") != col("b"))
    return materialise(
        non_loop_edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
    )


def _contract_edges(edges: DataFrame, salt: int) -> DataFrame:
    """Run one contraction step, mapping each `node` to its representative in column `into`."""
    node_type = edges.schema["a"].dataType.simpleString()
    prioritised = edges.withColumns(
        {
            f"priority_{endpoint}": xxhash64(lit(salt), endpoint)
            for endpoint in ("a", "b")
        }
    )
    candidates = prioritised.mapInArrow(
        _local_components, f"node {node_type}, into {node_type}"
    )
    return first_per_key(candidates, ["node"], [xxhash64(lit(salt), "into"), "into"])


def _local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        edges = pa.concat_batches(partition_batches)
        # Index the partition's nodes in priority order.
        endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
        priority = np.empty(len(endpoints.dictionary), np.int64)
        priority[endpoints.indices] = np.concatenate(
            [edges["priority_a"], edges["priority_b"]]
        )
        priority_order = np.argsort(priority)
        nodes = endpoints.dictionary.take(priority_order)
        src, dst = np.split(np.argsort(priority_order)[endpoints.indices], 2)
        yield pa.record_batch(
            {
                "node": nodes,
                "into": nodes.take(compute_component_labels(src, dst, len(nodes))),
            }
        )
