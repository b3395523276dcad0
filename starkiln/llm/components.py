"""Connected components of a graph with 64-bit node ids, where one component may contain most of the nodes.

Nodes are hash-partitioned, and each edge points from the larger node (child) to the smaller (parent). Each
iteration contracts edges within their child's partition, then shortcuts each edge to its parent's smallest
known ancestor. Neither step adds edges, and the iteration count is logarithmic in the length of the longest chain.
Within a partition, a component's nodes point to their local minimum, and only that node points outside the
partition, so no task receives all edges of a large component (Park et al., "Partition Aware Connected Component
Computation in Distributed Systems", 2016).
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull

from starkiln.llm.hashing import splitmix64
from starkiln.session import shuffle_partitions
from starkiln.sources.scratch import IterationCheckpointer

EDGES_PER_TASK = 1_000_000
ROUTED_EDGE = "child bigint, parent bigint, task int"
SHORTCUT_EDGE = "child bigint, parent bigint, root bigint, unsettled boolean"


def component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its connected component. Root nodes have no output row.

    Each input edge has two bigint columns, `child` and a smaller `parent`. Duplicate edges are allowed.
    """
    checkpointer = IterationCheckpointer(input_edges.sparkSession)
    edges = input_edges.select("child", "parent", col("parent").alias("root"))
    edges, stats = checkpointer.stage_and_measure(edges, "edges", unsettled=count("*"))
    tasks = max(
        shuffle_partitions(input_edges.sparkSession),
        stats["unsettled"] // EDGES_PER_TASK,
    )
    while stats["unsettled"]:
        edges, stats = checkpointer.stage_and_measure(
            _sweep(edges, tasks), "edges", unsettled=count_if("unsettled")
        )
        edges = edges.filter(isnotnull("child"))
    return edges.select(col("child").alias("node"), "root")


def find_local_roots(
    children: np.ndarray, parents: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes of these edges, and the smallest node connected to each."""
    nodes, endpoints = np.unique(
        np.concatenate([children, parents]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root_indices = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root_indices, endpoints.max(axis=0), endpoints.min(axis=0))
        root_indices = _compress_paths(root_indices)
        endpoints = root_indices[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[root_indices]


def _sweep(edges: DataFrame, tasks: int) -> DataFrame:
    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "task", pa.array(_hash_partition_ids(batch["child"].to_numpy(), tasks))
            )

    def contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for children, parents, task in _read_partition_arrays(batches):
            yield from _route_edges(
                *_contract_edges(children, parents, tasks), task[0], tasks
            )

    def shortcut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for children, parents, task, carried in _read_partition_arrays(batches):
            local_masks = (
                _hash_partition_ids(children, tasks) == task,
                _hash_partition_ids(parents, tasks) == task,
            )
            yield from _shortcut_edges(children, parents, carried, *local_masks)

    routed = edges.select("child", "parent").mapInArrow(route, ROUTED_EDGE)
    contracted = routed.repartitionById(tasks, "task").mapInArrow(
        contract, f"{ROUTED_EDGE}, carried boolean"
    )
    return contracted.repartitionById(tasks, "task").mapInArrow(shortcut, SHORTCUT_EDGE)


def _hash_partition_ids(nodes: np.ndarray, tasks: int) -> np.ndarray:
    return (splitmix64(nodes) % np.uint64(tasks)).astype(np.int32)


def _read_partition_arrays(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[list[np.ndarray]]:
    if all_batches := list(batches):
        yield [
            column.to_numpy() for column in pa.Table.from_batches(all_batches).columns
        ]


def _compress_paths(pointers: np.ndarray) -> np.ndarray:
    """Apply pointer jumping until every entry points directly to its root."""
    while not np.array_equal(grandparents := pointers[pointers], pointers):
        pointers = grandparents
    return pointers


def _contract_edges(
    children: np.ndarray, parents: np.ndarray, tasks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Contract the edges into two-level trees: node -> smallest connected node in its partition -> root."""
    nodes, roots = find_local_roots(children, parents)
    group_keys = np.searchsorted(nodes, roots) * tasks + _hash_partition_ids(
        nodes, tasks
    )
    _, first_indices, group_ids = np.unique(
        group_keys, return_index=True, return_inverse=True
    )
    local_minima = nodes[first_indices][group_ids]
    return (
        nodes[nodes != roots],
        np.where(nodes == local_minima, roots, local_minima)[nodes != roots],
    )


def _route_edges(
    children: np.ndarray, parents: np.ndarray, task: int, tasks: int
) -> Iterator[pa.RecordBatch]:
    """Route every edge to its child's partition, and mark exactly one copy as `carried` into the next iteration.

    The carried copy goes to the parent's partition only if this task owns the child. Other nodes can appear in every
    task, and their edges would skew a shared parent's partition before they are contracted.
    """
    child_partitions = _hash_partition_ids(children, tasks)
    parent_partitions = _hash_partition_ids(parents, tasks)
    send_to_parent = (child_partitions == task) & (parent_partitions != task)
    edges = {"child": children, "parent": parents}
    yield pa.record_batch(
        {**edges, "task": child_partitions, "carried": ~send_to_parent}
    )
    yield pa.record_batch(
        {**edges, "task": parent_partitions, "carried": send_to_parent}
    ).filter(send_to_parent)


def _shortcut_edges(
    children: np.ndarray,
    parents: np.ndarray,
    carried: np.ndarray,
    child_local: np.ndarray,
    parent_local: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield the carried edges with each parent's locally known `root`, followed by a convergence status row.

    An edge from another partition is redirected to that root. A local edge is unchanged, so it can follow its local
    minimum later. The graph has converged once no node has two parents and every cross-partition edge is confirmed
    to end at a root.
    """
    nodes, endpoints = np.unique(
        np.concatenate([children, parents]), return_inverse=True
    )
    children, parents = endpoints.reshape(2, -1)
    min_parent = np.arange(len(nodes))
    np.minimum.at(min_parent, children[child_local], parents[child_local])
    ancestors = _compress_paths(min_parent)[parents]
    unsettled = np.where(
        child_local, min_parent[children] != parents, ancestors != parents
    ) | (carried & ~parent_local)
    updated_edges = np.array(
        [children, np.where(child_local, parents, ancestors), ancestors]
    )
    columns = dict(
        zip(
            ("child", "parent", "root"),
            nodes[np.unique(updated_edges[:, carried], axis=1)],
        )
    )
    edges = pa.record_batch(
        {**columns, "unsettled": np.zeros(len(columns["child"]), bool)}
    )
    yield edges
    yield pa.RecordBatch.from_pylist(
        [{"unsettled": bool(unsettled.any())}], edges.schema
    )
