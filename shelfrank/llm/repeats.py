"""Removal of word sequences that occur more than once in a corpus.

Every text is cut into non-overlapping reference blocks, and every rolling window
of a block's length is a probe. A repeat of ``size`` words always holds ``run``
whole blocks of the one copy in a row; both copies agree on which of them has the
smallest hash, so only such blocks and probes need to meet. Hits then extend to
the exact repeats: each window of ``size`` words around a hit is looked up itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.common import column
from shelfrank.llm.words import Words, mix, text_slices, windows, words_of

BLOCK = 5
# What a row of the exchange is: a reference known to be hit, a reference, a
# probe, or a stretch of hits that its own slice has settled.
KNOWN, REFERENCE, PROBE, SETTLED = range(4)
# ``at`` holds a stretch's length in its high half, then the position and the kind.
ROWS = "{id}, key bigint, at bigint"


def _selected(words: Words, size: int) -> np.ndarray:
    """Word indexes of the blocks and probes to compare: the smallest of each run of adjoining ones."""
    run = (size - BLOCK + 1) // BLOCK
    hashes, starts = windows(words, BLOCK)
    at = np.zeros(len(words.hashes) + 1, np.uint64)
    at[starts] = hashes
    _, first = windows(words, run * BLOCK)
    best, low = np.zeros(len(first), np.int64), at[first]
    for k in range(1, run):
        other = at[first + k * BLOCK]
        best = np.where(other < low, k, best)
        low = np.minimum(low, other)
    return np.unique(first + best * BLOCK)


def _exchange_rows(
    ids: pa.Array, words: Words, keys: np.ndarray, at: np.ndarray, reference: np.ndarray, gap: int
) -> pa.RecordBatch:
    """Rows that ask other slices about word windows, and the hits already settled within this slice.

    Of a window that several texts of the slice share only one row goes out, so
    that a passage in any share of all texts gives one row per slice. Settled hits of
    a text that are at most ``gap`` words apart make up one stretch.
    """
    owner = np.searchsorted(words.first, at, side="right") - 1
    order = np.lexsort((~reference, keys))
    keys, at, owner, reference = keys[order], at[order], owner[order], reference[order]
    opens = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    references = np.zeros(0, np.int64)
    if len(keys):
        references = np.add.reduceat(reference, np.flatnonzero(opens), dtype=np.int64)[np.cumsum(opens) - 1]
    hit = references - reference >= 1
    out = ~hit | (opens & reference)
    kind = np.where(reference, np.where(hit, KNOWN, REFERENCE), PROBE)[out]
    done = np.sort(at[hit])
    text = np.searchsorted(words.first, done, side="right") - 1
    heads = np.append(True, (np.diff(done) > gap) | (text[1:] != text[:-1]))[: len(done)]
    tails = np.append(heads[1:], True)[: len(done)]
    place = lambda x, own: x - words.first[own]
    asked = (place(at[out], owner[out]) << 2) | kind
    settled = (done[tails] - done[heads] << 34) | (place(done[heads], text[heads]) << 2) | SETTLED
    in_order = np.argsort(at[out])  # rows of one text side by side shrink when compressed
    spread = mix(done[heads].astype(np.uint64) + keys[:1].sum())  # settled rows may go anywhere
    return pa.RecordBatch.from_arrays(
        [
            ids.take(pa.array(np.concatenate([owner[out][in_order], text[heads]]))),
            pa.array(np.concatenate([keys[out][in_order], spread]).view(np.int64)),
            pa.array(np.concatenate([asked[in_order], settled])),
        ],
        ["doc_id", "key", "at"],
    )


def _met(rows: DataFrame) -> DataFrame:
    """Per document, the windows that have a reference elsewhere, as stretches: doc_id, hits."""
    kind = F.col("at").bitwiseAND(3)
    references = F.sum(F.when(kind <= REFERENCE, 1).otherwise(0)).over(Window.partitionBy("key"))
    hit = (kind == SETTLED) | ((kind == PROBE) & (F.col("n") >= 1)) | ((kind == REFERENCE) & (F.col("n") >= 2))
    return rows.withColumn("n", references).where(hit).groupBy("doc_id").agg(F.collect_list("at").alias("hits"))


def _stretches(part: pa.RecordBatch, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last word index of every stretch of hits of a slice's texts."""
    hits = part.column(2)
    lengths = np.asarray(pc.fill_null(pc.list_value_length(hits), 0))
    at = np.asarray(hits.flatten()).astype(np.int64)
    low = ((at & 0x3FFFFFFFF) >> 2) + np.repeat(first[:-1], lengths)
    return low, low + (at >> 34)


def _map_texts(docs: DataFrame, make: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield make(part)

    return docs.mapInArrow(each, schema)


def remove_repeats(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", size: int = 35) -> DataFrame:
    """Remove each word covered by a window of ``size`` words that also starts anywhere else.

    Returns doc_id, n_words, n_removed and kept (the other words, joined by one
    space). Words are runs of anything but white space, compared unchanged; windows
    do not cross texts and are judged on the input. All copies of a repeat go, the
    first one too, and copies within one text count. A null or empty text has no
    words. Ids must be unique; a repeated row is a second copy under the same id.
    """
    if size < 2 * BLOCK - 1:
        raise ValueError(f"size must be at least {2 * BLOCK - 1}")
    texts = docs.select(column(docs, doc_id).alias("doc_id"), column(docs, text).cast("string").alias("text"))
    kind = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}"

    def blocks(part: pa.RecordBatch) -> pa.RecordBatch:
        words = words_of(part.column(1), lower=False)
        at = _selected(words, size)
        hashes, starts = windows(words, BLOCK)
        keys = hashes[np.searchsorted(starts, at)] >> np.uint64(16)  # a chance hit costs a lookup, no more
        place = at - words.first[np.searchsorted(words.first, at, side="right") - 1]
        return _exchange_rows(part.column(0), words, keys, at, place % BLOCK == 0, size - BLOCK + 1)

    def candidates(part: pa.RecordBatch) -> pa.RecordBatch:
        part = part.filter(part.column(2).is_valid())
        words = words_of(part.column(1), lower=False)
        low, high = _stretches(part, words.first)
        begin = words.first[np.searchsorted(words.first, low, side="right") - 1]
        close = _covered(np.maximum(low + BLOCK - size, begin), high + 1, len(words.hashes))
        hashes, starts = windows(words, size)
        near = close[starts]
        return _exchange_rows(part.column(0), words, hashes[near], starts[near], np.ones(near.sum(), bool), size)

    def kept(part: pa.RecordBatch) -> pa.RecordBatch:
        words = words_of(part.column(1), lower=False)
        low, high = _stretches(part, words.first)
        stay = ~_covered(low, high + size, len(words.hashes))
        left = []
        for a, b in zip(words.first[:-1], words.first[1:], strict=True):
            some = np.flatnonzero(stay[a:b]) + a
            spans = zip(words.starts[some].tolist(), words.stops[some].tolist(), strict=True)
            left.append(b" ".join([data[x:y] for x, y in spans]) if len(some) and (data := words.data.data) else b"")
        count = np.diff(words.first)
        removed = count - np.diff(np.append(0, np.cumsum(stay))[words.first])
        return pa.RecordBatch.from_arrays(
            [part.column(0), pa.array(count), pa.array(removed), pa.array(left, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept"],
        )

    # Both joins read one exchange of the texts, as they are parts of one plan and alike.
    hits = _met(_map_texts(texts, blocks, ROWS.format(id=kind)))
    repeats = _met(_map_texts(texts.join(hits, "doc_id", "left"), candidates, ROWS.format(id=kind)))
    return _map_texts(
        texts.join(repeats, "doc_id", "left"), kept, f"{kind}, n_words bigint, n_removed bigint, kept string"
    )


def _covered(low: np.ndarray, high: np.ndarray, n: int) -> np.ndarray:
    """Which of n words lie in any of the stretches [low, high)."""
    edges = np.bincount(low, minlength=n + 1) - np.bincount(high, minlength=n + 1)
    return np.cumsum(edges[:n]) > 0
