"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.common import stored


def roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest index of each of n nodes' component, for edges between the indexes a and b."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        label = label[label]
        if (label[a] == label[b]).all() and (label[label] == label).all():
            return label


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of each batch by stars that connect the same nodes."""
    for batch in batches:
        ends = np.stack([np.asarray(c) for c in batch.columns])
        nodes, at = np.unique(ends, return_inverse=True)
        at = at.reshape(ends.shape)
        label = roots(at[0], at[1], len(nodes))
        off = np.flatnonzero(label != np.arange(len(nodes)))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[off]), pa.array(nodes[label[off]])], ["a", "b"])


def connected(edges: DataFrame) -> DataFrame:
    """Component of every node on an edge (a, b) of long ids: node, component (its smallest node).

    Each round hooks every node to its smallest neighbour, follows the hooks twice
    and contracts the edges, so even long chains take few rounds. Links stay in
    tables on the cluster; only their number comes back.
    """
    left = stored(edges.select("a", "b").mapInArrow(_forest, "a bigint, b bigint"), "edges")
    labels = None
    while left.count():
        both = left.unionAll(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = stored(
            both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("b")), "hooks"
        )
        for _ in range(2):
            up = hooks.select(F.col("a").alias("b"), F.col("b").alias("up"))
            hooks = stored(hooks.join(up, "b", "left").select("a", F.coalesce("up", "b").alias("b")), "hooks")
        if labels is None:
            labels = hooks.select(F.col("a").alias("node"), F.col("b").alias("component"))
        else:
            up = hooks.select(F.col("a").alias("component"), F.col("b").alias("up"))
            labels = stored(
                labels.join(up, "component", "left").select("node", F.coalesce("up", "component").alias("component")),
                "components",
            )
        heads = hooks.select("a", F.col("b").alias("head"))
        left = left.join(heads, "a").select(F.col("head").alias("x"), F.col("b").alias("a")).join(heads, "a")
        left = left.select(F.col("x").alias("a"), F.col("head").alias("b")).where("a <> b")
        left = stored(left.mapInArrow(_forest, "a bigint, b bigint").distinct(), "edges")
    return labels if labels is not None else left.select(F.col("a").alias("node"), F.col("b").alias("component"))
