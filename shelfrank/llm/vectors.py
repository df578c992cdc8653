"""Near-duplicate vectors by an exact join over subspaces.

Unit vectors at squared distance d are, in at least one of k equal blocks of their
coordinates, no farther apart than d / k. So each block of the rotated vectors gets
a range join of its own under that budget, on a grid over its first coordinates.
Only the block's coordinates, as 16-bit numbers, travel for it. Whole vectors follow
for those that found a partner, and verify every candidate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.common import broadcast_if_small, column, stored
from shelfrank.llm.components import connected, roots

BLOCKS = 8
# Coordinates of a block that the grid covers, and a cell's width in search radii.
GRID, WIDTH = 2, 4
# Whole vectors and sets of block coordinates that a task takes from one part of a cell.
TASK_ROWS, TASK_COORDINATES = 2000, 50_000
SCALE = 32_767


def _rotation(dimensions: int) -> np.ndarray:
    """A fixed rotation, which spreads every vector's length evenly over the blocks."""
    q, r = np.linalg.qr(np.random.default_rng(11).normal(size=(dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def _bounds(dimensions: int) -> list[tuple[int, int]]:
    edges = np.linspace(0, dimensions, min(BLOCKS, dimensions) + 1).astype(int).tolist()
    return list(zip(edges[:-1], edges[1:], strict=True))


def _budget(least: float, low: int, high: int, dimensions: int) -> float:
    """The share of the squared distance that falls to a block, with room for rounding."""
    return (2 - 2 * least) * (high - low) / dimensions + 1e-9


def _partners(x: np.ndarray, y: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Which points of x have one of y within the radius other than themselves, and the reverse.

    Columns 1 and up are coordinates, column 0 tells points apart. Large sets are halved at the
    median of one coordinate after the other; each half meets only what its radius reaches.
    """
    has_x, has_y = np.zeros(len(x), bool), np.zeros(len(y), bool)
    todo = [(np.arange(len(x)), np.arange(len(y)), 1, 0)]
    while todo:
        a, b, c, stale = todo.pop()
        if not len(a) or not len(b):
            continue
        if len(a) * len(b) > 250_000 and stale < x.shape[1] - 1:
            middle = np.median(x[a, c])
            low = x[a, c] <= middle
            halves = (a[low], b[y[b, c] <= middle + radius]), (a[~low], b[y[b, c] >= middle - radius])
            # A coordinate that parts nothing is passed over; when none does, the points are compared.
            useful = sum(len(p) * len(q) for p, q in halves) < 0.9 * len(a) * len(b)
            after = c % (x.shape[1] - 1) + 1
            todo += [(p, q, after, 0) for p, q in halves] if useful else [(a, b, after, stale + 1)]
            continue
        step = max(1, 1_000_000 // len(b))
        other = y[b, 1:]
        for k in range(0, len(a), step):
            own = x[a[k : k + step]]
            apart = (own[:, 1:] ** 2).sum(axis=1)[:, None] + (other**2).sum(axis=1) - 2 * own[:, 1:] @ other.T
            near = (apart <= radius * radius + 1e-12) & (own[:, :1] != y[b, 0])
            has_x[a[k : k + step]] |= near.any(axis=1)
            has_y[b] |= near.any(axis=0)
    return has_x, has_y


def near_vectors(
    vectors: DataFrame, *, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", least: float = 0.98
) -> DataFrame:
    """Link vectors of one label whose cosine, in double precision, is at least ``least``.

    Returns vec_id, n_links (other vectors linked directly) and component_id (smallest
    vec_id reachable by links, itself included). A null label, and a vector that is
    null, empty, zero or holds a null or non-finite component, links with nothing;
    vectors of different lengths don't link. Equal vectors are one node of the join and
    count as many links as there are copies. Ids must be whole numbers; each repeated
    row counts as one more vector.
    """
    if not 0 < least <= 1:
        raise ValueError("least must be above 0 and at most 1")
    raw = column(vectors, vector)
    kind = "float" if vectors.select(raw).dtypes[0][1] == "array<float>" else "double"
    rows = vectors.select(
        column(vectors, vec_id).cast("long").alias("vec_id"),
        column(vectors, label).alias("label"),
        raw.cast(f"array<{kind}>").alias("vector"),
    )
    sound = F.coalesce(
        F.col("label").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0),
        F.lit(False),
    )
    rows = rows.withColumn("vector", F.when(sound, F.transform("vector", lambda x: x + F.lit(0.0).cast(kind))))
    nodes = stored(
        rows.where("vector is not null")
        .groupBy("label", "vector")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        .withColumn("key", F.xxhash64("label", "vector")),
        "vectors",
    )
    found = stored(_cell_links(nodes, least), "vector-links")
    links = found.groupBy("a").agg(F.sum("n").alias("n")).withColumnRenamed("a", "node")
    component = connected(found.where("b is not null").select("a", "b"))
    named = stored(
        nodes.join(links, "node", "left").join(component, "node", "left").select(
            "label", "vector",
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        ),
        "vector-groups",
    )
    return rows.join(named, ["label", "vector"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )


def _cell_links(nodes: DataFrame, least: float) -> DataFrame:
    """Links of distinct vectors: rows (a, null, n) count links of a, rows (a, b, 0) connect."""
    schema = "cell bigint, home boolean, key bigint, block int, place binary"

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector's block coordinates go to its own cell of every block, and to those its search radius reaches."""
        for whole in batches:
            for k in range(0, whole.num_rows, 1000):
                batch = whole.slice(k, 1000)
                sizes = np.asarray(batch.column(1).value_lengths())
                for size in np.unique(sizes).tolist():
                    part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                    x = np.asarray(part.column(1).flatten()).astype(float).reshape(-1, size)
                    x = x / np.abs(x).max(axis=1, keepdims=True)
                    turned = x / np.linalg.norm(x, axis=1, keepdims=True) @ _rotation(size)
                    for block, (low, high) in enumerate(_bounds(size)):
                        radius = np.sqrt(_budget(least, low, high, size)) + 1e-12
                        places = np.rint(turned[:, low:high] * SCALE).astype("<i2")
                        places = pa.array([row.tobytes() for row in places], pa.binary())
                        own = turned[:, low : min(high, low + GRID)]
                        cells = np.floor(own / (WIDTH * radius)).astype(np.int64)
                        for corner in np.ndindex(*[3] * own.shape[1]):
                            step = np.array(corner) - 1
                            there = np.floor((own + step * radius) / (WIDTH * radius)).astype(np.int64)
                            # A step that stays in its cell repeats the cell of a smaller step.
                            rows = np.flatnonzero(((there != cells) | (step == 0)).all(axis=1))
                            key = np.asarray(part.column(2)) * 1_000_003 + size * BLOCKS + block
                            for c in range(own.shape[1]):
                                key = key * 1_000_003 + there[:, c]
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(key[rows]), pa.array(np.full(len(rows), not step.any())), part.column(0).take(pa.array(rows)), pa.array(np.full(len(rows), size * BLOCKS + block, np.int32)), places.take(pa.array(rows))],
                                ["cell", "home", "key", "block", "place"],
                            )

    def meet(group: pa.Table) -> pa.Table:
        """The rows of a cell with a partner within the block's budget, a cell's own vectors on one side of each pair."""
        size, block = divmod(group.column("block")[0].as_py(), BLOCKS)
        low, high = _bounds(size)[block]
        # Rounding moves each coordinate of a difference by up to one step of the scale.
        radius = np.sqrt(_budget(least, low, high, size)) + np.sqrt(high - low) / SCALE + 1e-9
        places = np.frombuffer(b"".join(group.column("place").to_pylist()), "<i2").reshape(-1, high - low) / SCALE
        _, number = np.unique(np.asarray(group.column("key")), return_inverse=True)
        x = np.column_stack([number, places])
        own = np.asarray(group.column("own"))
        asking = np.flatnonzero(np.asarray(group.column("home")) & (own == group.column("part")[0].as_py()))
        asked = np.flatnonzero(own == group.column("with")[0].as_py())
        one, two = _partners(x[asking], x[asked], radius)
        found = np.union1d(asking[one], asked[two])
        return group.select(["cell", "home", "key", "block"]).take(pa.array(found))

    def join(group: pa.Table) -> pa.Table:
        """Links between a cell's own vectors and all in it, counted in the first block that holds the pair."""
        node, home = np.asarray(group.column("node")), np.asarray(group.column("home"))
        copies, block = np.asarray(group.column("copies")), group.column("block")[0].as_py() % BLOCKS
        x = np.asarray(group.column("vector").combine_chunks().flatten()).astype(float).reshape(len(node), -1)
        x = x / np.abs(x).max(axis=1, keepdims=True)
        norms = np.linalg.norm(x, axis=1)
        turned = x / norms[:, None] @ _rotation(x.shape[1])
        count, pairs = np.zeros(len(node), np.int64), []
        own = np.asarray(group.column("own"))
        asking, asked = own == group.column("part")[0].as_py(), own == group.column("with")[0].as_py()
        for k in range(0, len(node), 500):
            mine = np.flatnonzero((home & asking)[k : k + 500]) + k
            linked = (x[mine] @ x.T) / (norms[mine, None] * norms) >= least
            linked &= (node[mine, None] != node) & asked
            a, b = np.nonzero(linked)
            first = np.ones(len(a), bool)
            for other, (low, high) in enumerate(_bounds(x.shape[1])[: block + 1]):
                for s in range(0, len(a), 500_000):
                    apart = turned[mine[a[s : s + 500_000]], low:high] - turned[b[s : s + 500_000], low:high]
                    close = (apart * apart).sum(axis=1) <= _budget(least, low, high, x.shape[1])
                    first[s : s + 500_000] &= close if other == block else ~close
            count[mine] += np.bincount(a[first], copies[b[first]], len(mine)).astype(np.int64)
            label = roots(mine[a], b, len(node))
            off = np.flatnonzero(label != np.arange(len(node)))
            pairs.append(np.stack([node[off], node[label[off]]]))
        some = np.flatnonzero(count)
        ends = np.concatenate(pairs, axis=1)
        return pa.table(
            {
                "a": pa.array(np.concatenate([node[some], ends[0]])),
                "b": pa.array(np.concatenate([np.zeros(len(some), np.int64), ends[1]]), mask=np.arange(len(some) + ends.shape[1]) < len(some)),
                "n": pa.array(np.concatenate([count[some], np.zeros(ends.shape[1], np.int64)])),
            }
        )

    dealt = nodes.select("key", "vector", F.xxhash64("label").alias("kind")).mapInArrow(deal, schema)
    close = _in_parts(dealt, ["cell"], "key", TASK_COORDINATES).groupBy("cell", "part", "with")
    close = stored(close.applyInArrow(meet, "cell bigint, home boolean, key bigint, block int").distinct(), "close-vectors")
    whole = broadcast_if_small(close).join(nodes, "key").drop("key")
    split = _in_parts(whole, ["label", "cell"], "node", TASK_ROWS)
    return split.groupBy("label", "cell", "part", "with").applyInArrow(join, "a bigint, b bigint, n bigint")


def _in_parts(dealt: DataFrame, cell: list[str], node: str, most: int) -> DataFrame:
    """Split crowded cells: each part holds some of the cell's own vectors and meets all others part by part."""
    crowded = broadcast_if_small(
        stored(
            dealt.groupBy(*cell).count().where(F.col("count") > most)
            .select(*cell, F.ceil(F.col("count") / most).cast("int").alias("parts")),
            "crowded-cells",
        )
    )
    parts = F.coalesce("parts", F.lit(1))
    split = dealt.join(crowded, cell, "left").withColumn("own", F.pmod(F.xxhash64(node), parts).cast("int"))
    every = F.sequence(F.lit(0), parts - 1)
    pairs = F.transform(every, lambda k: F.struct(F.col("own").alias("part"), k.alias("with")))
    visits = F.transform(every, lambda k: F.struct(k.alias("part"), F.col("own").alias("with")))
    both = F.when(F.col("home"), F.array_union(pairs, visits)).otherwise(visits)
    split = split.withColumn("pair", F.explode(both)).select("*", F.col("pair.part").alias("part"), F.col("pair.with").alias("with"))
    return split.drop("pair", "parts")
