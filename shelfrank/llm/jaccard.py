"""Near-duplicate texts by an exact metric-space join on word n-grams.

The Jaccard distance is a metric, and two texts without a common n-gram are at
distance 1. So pivots need to be compared only with texts that share a rare n-gram
with them. Among the texts holding such an n-gram, the one with the smallest key is
its pivot, and a pivot's region holds the texts of all its n-grams. A linked pair
always shares one of the rarest n-grams of either text and so meets in a region.

Within a region the distance to the pivot, by the triangle inequality, bounds what
can be linked: texts within the threshold of the pivot are linked through it, the
others are dealt into rings around it, and a ring meets only itself and the next
one. A ring too large for one task is split into blocks that meet pairwise, and a
block is joined exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.common import broadcast_if_small, column, stored
from shelfrank.llm.components import connected, roots
from shelfrank.llm.words import sums, text_slices, windows, words_of

# Counters that tell frequent n-grams from rare ones. They only order the n-grams:
# any order gives the same links, a good one keeps regions small.
COUNTERS = 1 << 21
BLOCK = 1000
# One n-gram in so many is looked at beyond the least number; linked texts then
# share that many, and texts that share but a passage drop out early.
MORE = 20


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed n-grams of each text, sorted, and where each text's begin.

    A text of fewer than ``size`` words has one n-gram, all its words.
    """
    words = words_of(texts, lower=True)
    hashes, starts = windows(words, size)
    owner = np.searchsorted(words.first, starts, side="right") - 1
    count = np.diff(words.first)
    short = np.flatnonzero((count > 0) & (count < size))
    whole = sums(words.hashes, words.first[short], words.first[short + 1])
    hashes, owner = np.concatenate([hashes, whole]), np.concatenate([owner, short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[: len(hashes)]
    return hashes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _keys(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One signed 64-bit key for each text's set: equal sets have equal keys."""
    return sums(hashes, first[:-1], first[1:]).view(np.int64)


def _counters(texts: DataFrame, size: int) -> np.ndarray:
    """How often each counter's n-grams occur: a fixed number of sums over the whole corpus."""
    cells = 256

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in text_slices(batch):
                total += np.bincount((shingle_sets(part.column(1), size)[0] % COUNTERS).astype(np.int64), minlength=COUNTERS)
        if total.any():
            rows = [x.tobytes() for x in np.minimum(total, 65_535).astype("<u2").reshape(cells, -1)]
            yield pa.RecordBatch.from_arrays([pa.array(range(cells), pa.int32()), pa.array(rows)], ["cell", "counts"])

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, "<u2").astype(np.int64) for x in group.column("counts").to_pylist())
        return pa.table({"cell": group.column("cell")[:1], "counts": [np.minimum(total, 2**31 - 1).astype("<i4").tobytes()]})

    schema = "cell int, counts binary"
    rows = texts.mapInArrow(count, schema).groupBy("cell").applyInArrow(add, schema).collect()
    out = np.zeros((cells, COUNTERS // cells), np.int32)
    for row in rows:
        out[row["cell"]] = np.frombuffer(row["counts"], "<i4")
    return out.reshape(-1)


def _links(ids: np.ndarray, sizes: np.ndarray, shared: np.ndarray, home: np.ndarray, least: Fraction) -> np.ndarray:
    """Edges that connect the linked texts of a block, given the pairs' common n-grams."""
    union = sizes[:, None] + sizes[None, :] - shared
    a, b = np.nonzero(np.triu(least.denominator * shared >= least.numerator * union, 1) & (home[:, None] | home[None, :]))
    label = roots(a, b, len(ids))
    off = np.flatnonzero(label != np.arange(len(ids)))
    return np.stack([ids[off], ids[label[off]]])


def _common(bits: list[bytes], rest: list[bytes]) -> np.ndarray:
    """Common n-grams of all pairs: those of the pivot as bits, the others as hashes."""
    width = max(map(len, bits))
    own = np.unpackbits(np.frombuffer(b"".join(x.ljust(width, b"\0") for x in bits), np.uint8).reshape(len(bits), -1), axis=1)
    out = np.zeros((len(bits), len(bits)), np.float32)
    lengths = np.array([len(x) // 8 for x in rest])
    owner = np.repeat(np.arange(len(rest)), lengths)
    _, at, count = np.unique(np.frombuffer(b"".join(rest), np.uint64), return_inverse=True, return_counts=True)
    many = count > 1
    place = np.cumsum(many) - 1
    keep = many[at]
    owner, at = owner[keep], place[at[keep]]
    order = np.argsort(at, kind="stable")
    owner, at = owner[order], at[order]
    step = max(1, 8_000_000 // len(bits))
    for k in range(0, own.shape[1], step):
        part = own[:, k : k + step].astype(np.float32)
        out += part @ part.T
    for k in range(0, int(many.sum()), step):
        low, high = np.searchsorted(at, [k, k + step])
        part = np.zeros((len(bits), min(step, int(many.sum()) - k)), np.float32)
        part[owner[low:high], at[low:high] - k] = 1
        out += part @ part.T
    return out.astype(np.int64)


def near_duplicates(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", size: int = 5, least: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Group texts whose sets of word n-grams have a Jaccard similarity of ``least`` or more.

    Returns doc_id, n_shingles (size of the set) and component_id (smallest doc_id
    reachable by links, itself included). Words are compared with A-Z lower-cased. A
    text of fewer than ``size`` words is one n-gram of all its words; a null text or
    one without words is linked with nothing. Equal texts are one node of the join,
    so copies cost no pairs. Ids must be whole numbers; rows repeating an id count once.
    """
    texts = docs.select(column(docs, doc_id).cast("long").alias("doc_id"), column(docs, text).cast("string").alias("text"))
    spark = docs.sparkSession
    counters = spark.sparkContext.broadcast(_counters(texts, size))  # always 8 MB
    # Linked texts share as many of their rarest n-grams as are looked at beyond this least number.
    more = lambda n: 1 + n // MORE
    keep = lambda n: n - -(-n * least.numerator // least.denominator) + more(n)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                hashes, first = shingle_sets(part.column(1), size)
                n = np.diff(first)
                keys = pa.array(_keys(hashes, first), mask=n == 0)
                yield pa.RecordBatch.from_arrays([part.column(0), keys, pa.array(n, pa.int64())], ["doc_id", "key", "n_shingles"])

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                hashes, first = shingle_sets(part.column(1), size)
                n = np.diff(first)
                keys = _keys(hashes, first)
                once = np.zeros(len(n), bool)
                once[np.unique(keys, return_index=True)[1]] = True
                owner = np.repeat(np.arange(len(n)), n)
                order = np.lexsort((hashes, counters.value[(hashes % COUNTERS).astype(np.int64)], owner))
                rank = np.arange(len(hashes)) - first[owner]
                chosen = (rank < keep(n)[owner]) & once[owner]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[order][chosen].view(np.int64)), pa.array(keys[owner[chosen]])], ["gram", "key"]
                )

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                hashes, first = shingle_sets(part.column(1), size)
                rows = [hashes[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(_keys(hashes, first)), pa.array(rows, pa.binary())], ["key", "grams"])

    ids = stored(texts.mapInArrow(keyed, "doc_id bigint, key bigint, n_shingles bigint"), "shingle-keys")
    classes = ids.where("key is not null").groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles")
    )
    grams = texts.mapInArrow(rarest, "gram bigint, key bigint")
    pivots = grams.groupBy("gram").agg(F.min("key").alias("pivot"), F.max("key").alias("last")).where("pivot < last")
    shared = stored(
        grams.join(stored(pivots.select("gram", "pivot"), "pivots"), "gram").groupBy("key", "pivot").agg(F.count("*").alias("n")),
        "shared-grams",
    )
    # The other text of a link may be smaller, down to the least similarity, and so look at fewer.
    enough = F.floor(F.col("n_shingles") * least.numerator / least.denominator / MORE)
    chosen = stored(
        shared.groupBy("key").agg(F.sum("n").alias("n")).join(classes, "key").where(F.col("n") > enough).select("key", "doc_id"),
        "region-texts",
    )
    around = shared.join(broadcast_if_small(chosen.select("key")), "key")
    heads = around.groupBy("pivot").agg(F.min("key").alias("head"), F.max("key").alias("last")).where("head < last")
    regions = stored(around.join(heads, "pivot").select(F.col("head").alias("pivot"), "key").distinct(), "regions")
    members = stored(
        texts.join(broadcast_if_small(chosen.select("doc_id")), "doc_id").mapInArrow(sets, "key bigint, grams binary"),
        "shingle-sets",
    )
    component = connected(stored(_region_links(regions, members, least), "region-links"))
    named = (
        classes.join(component.withColumnRenamed("node", "key"), "key", "left")
        .select("key", "doc_id", F.coalesce("component", "key").alias("component"))
    )
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = stored(named.join(smallest, "component").select("key", "component_id"), "shingle-groups")
    return ids.join(named, "key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _region_links(regions: DataFrame, members: DataFrame, least: Fraction) -> DataFrame:
    """Links (a, b) between keys that connect all linked texts of each region."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Distance to the pivot in rings as wide as the threshold, and the set relative to the pivot's."""
        for batch in (whole.slice(k, 500) for whole in batches for k in range(0, whole.num_rows, 500)):
            rings, bits, rest, sizes = [], [], [], []
            for own, pivot in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                x, p = np.frombuffer(own, np.uint64), np.frombuffer(pivot, np.uint64)
                at = np.minimum(np.searchsorted(p, x), len(p) - 1)
                inside = p[at] == x
                common, union = int(inside.sum()), len(x) + len(p) - int(inside.sum())
                # A ring holds distances in (ring x width, (ring + 1) x width]; exact in whole numbers.
                far, width = (union - common) * least.denominator, union * (least.denominator - least.numerator)
                rings.append(max(0, -(-far // width) - 1) if width else int(far > 0))
                flags = np.zeros(len(p), bool)
                flags[at[inside]] = True
                bits.append(np.packbits(flags).tobytes())
                rest.append(x[~inside].tobytes())
                sizes.append(len(x))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(rings, pa.int32()), pa.array(sizes, pa.int64()), pa.array(bits, pa.binary()), pa.array(rest, pa.binary())],
                ["pivot", "key", "ring", "size", "bits", "rest"],
            )

    def join(group: pa.Table) -> pa.Table:
        ids, at = np.unique(np.asarray(group.column("key")), return_index=True)
        group = group.take(pa.array(at))
        links = np.zeros((2, 0), np.int64)
        if len(ids) > 1:
            shared = _common(group.column("bits").to_pylist(), group.column("rest").to_pylist())
            outer = np.asarray(group.column("ring")) > 0
            links = _links(ids, np.asarray(group.column("size")), shared, outer, least)
        return pa.table({"a": links[0], "b": links[1]})

    # A pivot is linked with ring 0 and with no other ring, so it needs no place itself.
    regions = stored(regions.where("pivot <> key"), "region-members")
    heads = members.join(broadcast_if_small(stored(regions.select("pivot").distinct(), "heads")), F.col("key") == F.col("pivot"))
    heads = heads.select("pivot", F.col("grams").alias("pivot_grams"))
    placed = stored(
        members.join(broadcast_if_small(regions), "key").join(heads, "pivot").select("pivot", "key", "grams", "pivot_grams")
        .mapInArrow(place, "pivot bigint, key bigint, ring int, size bigint, bits binary, rest binary"),
        "rings",
    )
    near = placed.where("ring = 0").select(F.col("key").alias("a"), F.col("pivot").alias("b"))
    # Blocks of each ring; ring 0 is met only by ring 1, as its texts are linked already.
    blocks = placed.groupBy("pivot", "ring").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    outward = blocks.select("pivot", (F.col("ring") - 1).alias("ring"), F.col("blocks").alias("next"))
    inward = blocks.select("pivot", (F.col("ring") + 1).alias("ring"), F.col("blocks").alias("previous"))
    plan = stored(blocks.join(outward, ["pivot", "ring"], "left").join(inward, ["pivot", "ring"], "left"), "ring-blocks")
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    cell = lambda ring, one, two: F.struct(ring.alias("ring"), one.cast("int").alias("one"), two.cast("int").alias("two"))
    upto = lambda n: F.when(F.coalesce(n, F.lit(0)) > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    # Cell (2 r): blocks of ring r among themselves; cell (2 r + 1): ring r with ring r + 1.
    cells = F.concat(
        F.when(F.col("ring") > 0, F.transform(upto(F.col("blocks")), lambda k: cell(2 * F.col("ring"), F.least(k, own), F.greatest(k, own)))).otherwise(
            F.array().cast("array<struct<ring:int,one:int,two:int>>")
        ),
        F.transform(upto(F.col("next")), lambda k: cell(2 * F.col("ring") + 1, own, k)),
        F.transform(upto(F.col("previous")), lambda k: cell(2 * F.col("ring") - 1, k, own)),
    )
    dealt = placed.join(plan, ["pivot", "ring"]).withColumn("cell", F.explode(cells)).drop("blocks", "next", "previous")
    return near.unionAll(dealt.groupBy("pivot", "cell").applyInArrow(join, "a bigint, b bigint"))
