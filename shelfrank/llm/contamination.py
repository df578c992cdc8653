"""Benchmark items inside training texts, found by rare seeds and scored by alignment.

Seeds are pairs of words at most one word apart. Of each item only the pairs that are
rare in the corpus are looked up, yet enough of them that every copy scoring above the
limit keeps at least one. Around each seed found in a text the item is aligned with the
text by the Smith-Waterman method, word by word, so edited and paraphrased copies
score by what is left of them.

Why no copy is missed: an alignment of M equal words and E edits is worth M - E / 2
words. Between two edits or more lie at most E / 2 pairs of neighbouring equal words, so
a worth of w words leaves at least w - 1 pairs that are seeds, each with a first word of
its own. All but w - 2 of an item's first words therefore suffice, and the commonest go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.common import column
from shelfrank.llm.words import Words, mix, text_slices, words_of

# Bytes of benchmark text held by a task at once; more is searched for in further passes.
PASS_BYTES = 8_000_000
# An alignment is worth at least this many words, or the whole of a shorter item.
LEAST_WORDS = 5
MATCH, MISMATCH, GAP = 2, -1, -1
# Seeds and aligned cells worked on at once.
HITS, CELLS = 2_000_000, 400_000


def _pairs(words: Words, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word with the one ``step`` words on in its text, and the index of the first."""
    stop = np.repeat(words.first[1:], np.diff(words.first))
    starts = np.flatnonzero(np.arange(len(stop)) + step < stop)
    return mix(words.hashes[starts] * np.uint64(0x9E3779B97F4A7C15) + words.hashes[starts + step]), starts


class Seeds:
    """Hashes of the items' words and their rare seeds, sorted for lookup.

    ``counts`` gives how often the corpus holds each word of the items.
    """

    def __init__(self, words: Words, counts: np.ndarray, least: float):
        self.words, self.first = words.hashes, words.first
        length = np.diff(self.first)
        self.need = np.maximum(least * length, np.minimum(length, LEAST_WORDS))
        owner = np.repeat(np.arange(len(length)), length)
        after = np.zeros(len(counts) + 2, np.int64)
        after[: len(counts)] = counts
        left = self.first[1:][owner] - np.arange(len(owner)) - 1  # words of the item after this one
        # A pair is no commoner than its rarer word.
        cost = np.minimum(counts, np.where(left > 0, after[1:-1], 0) + np.where(left > 1, after[2:], 0))
        cost[left == 0] = np.iinfo(np.int64).max
        order = np.lexsort((cost, owner))
        place = np.arange(len(order)) - self.first[owner]
        rare = np.zeros(len(order), bool)
        rare[order] = place < (length - np.ceil(self.need - 1e-9) + 1)[owner]
        single = (length == 1)[owner]
        self.steps = (0, 1, 2) if single.any() else (1, 2)
        hashes, starts = zip(*(_pairs(words, step) for step in self.steps), strict=True)
        used = [rare[s] & (single[s] == (step == 0)) for step, s in zip(self.steps, starts, strict=True)]
        hashes = np.concatenate([h[u] for h, u in zip(hashes, used, strict=True)])
        starts = np.concatenate([s[u] for s, u in zip(starts, used, strict=True)])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.starts, self.items = hashes[order], starts[order], owner[starts[order]]
        self.some = np.zeros(1 << 20, bool)
        self.some[(self.hashes >> np.uint64(44)).astype(np.int64)] = True

    def find(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Word indexes of the texts, and seeds that stand there."""
        for step in self.steps:
            hashes, starts = _pairs(words, step)
            near = self.some[(hashes >> np.uint64(44)).astype(np.int64)]
            hashes, starts = hashes[near], starts[near]
            low = np.searchsorted(self.hashes, hashes, "left")
            count = np.searchsorted(self.hashes, hashes, "right") - low
            part = np.cumsum(count) // HITS
            for cut in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1):
                n = count[cut]
                yield np.repeat(starts[cut], n), np.repeat(low[cut] - (np.cumsum(n) - n), n) + np.arange(n.sum())


def align(items: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of each pair of rows of word hashes, and where it ends in the text.

    Words 0 and 1 pad the items and the texts and match nothing.
    """
    n, width = texts.shape
    steps = np.arange(width + 1) * -GAP
    above = np.zeros((n, width + 1), np.int32)
    best, stop = np.zeros(n, np.int32), np.zeros(n, np.int64)
    for i in range(items.shape[1]):
        step = np.where(texts == items[:, i : i + 1], MATCH, MISMATCH)
        row = np.maximum(above + GAP, 0)
        row[:, 1:] = np.maximum(row[:, 1:], above[:, :-1] + step)
        row = np.maximum.accumulate(row + steps, axis=1) - steps  # gaps along the text
        top = row.max(axis=1)
        stop = np.where(top > best, row.argmax(axis=1), stop)
        best = np.maximum(best, top)
        above = row
    return best, stop


def _matches(seeds: Seeds, words: Words) -> tuple[np.ndarray, ...]:
    """Text row, item row, score and end of each item's alignment, the best one per text and item."""
    length = np.diff(seeds.first)
    spots = [np.zeros((3, 0), np.int64)]
    for where, seed in seeds.find(words):
        text = np.searchsorted(words.first, where, side="right") - 1
        item = seeds.items[seed]
        # Where the item would begin in the text; seeds of one copy agree but for gaps.
        begin = where - (seeds.starts[seed] - seeds.first[item])
        spot = (begin - words.first[text]) // np.maximum(length[item] // 2, 1)
        spots.append(np.unique(np.stack([text, item, spot]), axis=1))
    found = np.unique(np.concatenate(spots, axis=1), axis=1)
    out = []
    size = length[found[1]]
    for bucket in np.unique(-(-size // 16)):
        rows = np.flatnonzero(-(-size // 16) == bucket)
        wide = int(bucket) * 16
        some = max(1, CELLS // (4 * wide))
        for k in range(0, len(rows), some):
            t, i, s = found[:, rows[k : k + some]]
            n = length[i]
            # A copy that scores enough has at most 1.2 n words put in or left out around its seed.
            start = words.first[t] + s * np.maximum(n // 2, 1) - n * 6 // 5 - 1
            stop = np.minimum(words.first[t + 1], start + 4 * n + 4)
            start = np.maximum(start, words.first[t])
            at = start[:, None] + np.arange(4 * wide)
            texts = np.where(at < stop[:, None], words.hashes[np.minimum(at, len(words.hashes) - 1)], np.uint64(1))
            at = seeds.first[i][:, None] + np.arange(wide)
            inside = np.arange(wide) < n[:, None]
            items = np.where(inside, seeds.words[np.minimum(at, len(seeds.words) - 1)], np.uint64(0))
            # No alignment is worth more than the item's words that the text holds here.
            row = mix(np.arange(1, len(n) + 1, dtype=np.uint64))[:, None]
            near = np.isin(items ^ row, texts ^ row).sum(axis=1) >= seeds.need[i] - 1e-9
            t, i, n, start = t[near], i[near], n[near], start[near]
            best, stop = align(items[near], texts[near])
            good = best >= MATCH * seeds.need[i] - 1e-9
            out.append(np.stack([t, i, best / (MATCH * n), start - words.first[t] + stop])[:, good])
    if not out:
        return tuple(np.zeros((4, 0)))
    t, i, score, stop = np.concatenate(out, axis=1)
    order = np.lexsort((stop, -score, i, t))
    t, i, score, stop = t[order], i[order], score[order], stop[order]
    new = np.append(True, (t[1:] != t[:-1]) | (i[1:] != i[:-1]))[: len(t)]
    return t[new], i[new], score[new], stop[new]


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    least: float = 0.4,
) -> DataFrame:
    """Benchmark items in texts: doc_id, item_id, score and end_word, a row per text and item.

    The score is that of the best alignment over that of the whole item: 1 for an
    exact copy. All pairs are found whose score reaches ``least`` and whose alignment is
    worth at least five exact words; items of fewer words must be there as a whole.
    ``end_word`` is the number of words up to the alignment's end. Words are compared
    with A-Z lower-cased. Null and wordless items are in no text; null and empty texts
    hold nothing. Equal items are each reported. A repeated row of texts is searched
    again. ``least`` must be at least 0.4.
    """
    if least < 0.4:
        raise ValueError("least must be at least 0.4: the search around a seed is as wide as such copies need")
    texts = docs.select(column(docs, doc_id).alias("doc_id"), column(docs, text).cast("string").alias("text"))
    items = benchmark.select(column(benchmark, item_id).alias("item_id"), column(benchmark, item_text).cast("string").alias("text"))
    kinds = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()}"
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, -(-size // PASS_BYTES))
    found = None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k) if passes > 1 else items
        rows = _one_pass(texts, part.toArrow(), f"{kinds}, score double, end_word bigint", least)
        found = rows if found is None else found.unionAll(rows)
    return found


def _word_counts(texts: DataFrame, wanted: np.ndarray) -> np.ndarray:
    """How often all texts together hold each of the words with the given sorted hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted) + 1, np.int64)
        for batch in batches:
            for part in text_slices(batch, 0):
                hashes = words_of(part.column(0), lower=True).hashes
                at = np.searchsorted(wanted, hashes)
                held = np.append(wanted, np.uint64(0))[at] == hashes
                total += np.bincount(at[held], minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["word", "n"])

    rows = texts.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(wanted) + 1, np.int64)
    counts[rows.column("word").to_numpy()] = rows.column("n").to_numpy()
    return counts[: len(wanted)]


def _one_pass(texts: DataFrame, items: pa.Table, schema: str, least: float) -> DataFrame:
    ids = items.column("item_id").combine_chunks()
    words = words_of(pa.concat_arrays(items.column("text").chunks or [pa.array([], pa.string())]), lower=True)
    known, at = np.unique(words.hashes, return_inverse=True)
    seeds = Seeds(words, _word_counts(texts, known)[at], least)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                t, i, score, stop = _matches(seeds, words_of(part.column(1), lower=True))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(t.astype(np.int64))), ids.take(pa.array(i.astype(np.int64))), pa.array(score), pa.array(stop.astype(np.int64))],
                    ["doc_id", "item_id", "score", "end_word"],
                )

    return texts.mapInArrow(search, schema)
