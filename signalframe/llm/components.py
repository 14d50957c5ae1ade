"""Distributed connected components for graphs of any size and topology."""

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from signalframe.operators.relational import aggregate
from signalframe.operators.skew import broadcast_if_small, lookup_join
from signalframe.sources.workspace import materialize

# Number of Arrow edge batches a task contracts at a time, to bound memory usage.
_BATCHES_PER_GROUP = 50


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by its minimum node. These root nodes get no row of their own.

    ``edges`` has two columns of the same numeric or string type. Self-loops, duplicate edges and edges with a null
    endpoint are ignored.

    Each iteration contracts a task's edges into stars, links each node's parents together and repoints every node to
    its grandparent (pointer jumping), until only stars remain. The edge count never grows, no task has to collect a
    node's neighbours, and each iteration is materialized to shared storage.
    """
    edges = edges.toDF("node", "parent").filter("node != parent").distinct()
    while True:
        star_edges = materialize(edges.mapInArrow(_contract_to_stars, edges.schema))
        parents = materialize(_find_min_parents(star_edges))
        if parents.filter("unsettled").isEmpty():
            return parents.selectExpr("node", "least AS component")
        grandparents = parents.selectExpr("node AS parent", "least AS grandparent")
        edges = (
            lookup_join(star_edges, grandparents, ["parent"], "node", "left")
            .join(broadcast_if_small(parents.drop("unsettled")), "node")
            .selectExpr(
                "IF(parent = least, node, least) AS node",
                "coalesce(grandparent, parent) AS parent",
            )
        )


def _find_min_parents(edges: DataFrame) -> DataFrame:
    """Return each child's minimum parent, marking it ``unsettled`` if it has multiple parents or its own children."""
    endpoints = edges.selectExpr(
        "stack(2, node, parent, parent, NULL) AS (node, parent)"
    )
    parent_aggs = {
        "least": "min(parent)",
        "unsettled": "min(parent) < max(parent) OR any(parent IS NULL)",
    }
    return aggregate(endpoints, ["node"], parent_aggs).filter("least IS NOT NULL")


def _contract_to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in batched(batches, _BATCHES_PER_GROUP):
        endpoints = pa.chunked_array(
            [batch[column] for column in ("node", "parent") for batch in group]
        )
        nodes = endpoints.unique().sort()
        left, right = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
        roots = np.arange(len(nodes))
        while not np.array_equal(roots[left], roots[right]):
            np.minimum.at(
                roots,
                np.maximum(roots[left], roots[right]),
                np.minimum(roots[left], roots[right]),
            )
            while not np.array_equal(roots[roots], roots):
                roots = roots[roots]
        children = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes.take(children), "parent": nodes.take(roots[children])}
        )
