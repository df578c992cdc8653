"""Byte-level BPE encoding and decoding in numpy batches.

Texts are cut by the vocabulary's split pattern. The distinct pieces of a batch
are laid out as rows of padded matrices, one matrix per length bucket. In each
round every row merges its leftmost pair of minimum rank; pairs are looked up in
a hash table, and rows without a pair left are taken out of the matrix.
"""

from __future__ import annotations

import base64
import heapq
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfrank.llm.common import column
from shelfrank.llm.words import text_slices

# How this family of vocabularies splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_RANK = np.int32(2**31 - 1)
# Longer pieces (unbroken runs without spaces) merge on a heap, in n log n steps.
LONGEST_ROW = 128
CACHED_PIECES = 100_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a ``.tiktoken`` file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairCodec:
    """Encodes pieces to token ids, and ids back to bytes, for one rank table."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {
            (ranks[left], ranks[right]): rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if (left := token[:cut]) in ranks and (right := token[cut:]) in ranks
        }
        self.bits = max(4, (8 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.merged = np.full(1 << self.bits, NO_RANK, np.int32)
        keys = np.array([a << 32 | b for a, b in pairs], np.int64).reshape(-1)
        values = np.array(list(pairs.values()), np.int32)
        slots = self._slots(keys)
        while len(keys):  # linear probing: of those that want a free slot, the last one stored has it
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]
            won = self.keys[slots] == keys
            self.merged[slots[won]] = values[won]
            keys, values, slots = keys[~won], values[~won], (slots[~won] + 1) & ((1 << self.bits) - 1)
        tokens = sorted(ranks.items(), key=lambda item: item[1])
        size = tokens[-1][1] + 1
        self.lengths = np.zeros(size, np.int64)
        self.lengths[[rank for _, rank in tokens]] = [len(token) for token, _ in tokens]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(token for token, _ in tokens), np.uint8)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the tokens that adjacent ids would merge into; NO_RANK where none (or an id is -1)."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64) & 0xFFFFFFFF
        slots = self._slots(keys)
        out = np.where(self.keys[slots] == keys, self.merged[slots], NO_RANK)
        open_ = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] != -1))
        keys, slots = keys.ravel()[open_], slots.ravel()[open_]
        flat = out.reshape(-1)
        while len(open_):
            slots = (slots + 1) & ((1 << self.bits) - 1)
            there = self.keys[slots]
            hit = there == keys
            flat[open_[hit]] = self.merged[slots[hit]]
            more = ~hit & (there != -1)
            open_, keys, slots = open_[more], keys[more], slots[more]
        return flat.reshape(out.shape)

    def encode_pieces(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Token ids of each piece; a piece that is itself a token is that one id."""
        out: list = [None] * len(pieces)
        buckets: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if (rank := self.ranks.get(piece)) is not None:
                out[i] = np.array([rank], np.int32)
            elif len(piece) > LONGEST_ROW:
                out[i] = self._encode_long(piece)
            else:
                buckets.setdefault(-(-len(piece) // 4) * 4, []).append(i)
        for width, rows in buckets.items():
            for k in range(0, len(rows), 20_000):
                self._encode_rows(width, rows[k : k + 20_000], pieces, out)
        return out

    def _encode_rows(self, width: int, rows: list[int], pieces: list[bytes], out: list) -> None:
        raw = np.frombuffer(b"".join(pieces[i].ljust(width, b"\0") for i in rows), np.uint8).reshape(-1, width)
        lengths = np.array([len(pieces[i]) for i in rows])
        ids = np.where(np.arange(width) < lengths[:, None], self.single[raw], -1).astype(np.int32)
        where = np.array(rows)
        ranks = self.pair_ranks(ids[:, :-1], ids[:, 1:])
        while len(ids):
            best = ranks.argmin(axis=1)
            low = ranks[np.arange(len(ids)), best]
            done = low == NO_RANK
            if done.any():
                for i, row, n in zip(where[done], ids[done], lengths[done], strict=True):
                    out[i] = row[:n].copy()
                ids, ranks, where, lengths = ids[~done], ranks[~done], where[~done], lengths[~done]
                best, low = best[~done], low[~done]
                if not len(ids):
                    break
            every = np.arange(len(ids))
            last = np.full((len(ids), 1), -1, np.int32)
            shifted = np.concatenate([ids[:, 1:], last], axis=1)
            ids = np.where(np.arange(ids.shape[1]) > best[:, None], shifted, ids)
            ids[every, best] = low
            shifted = np.concatenate([ranks[:, 1:], np.full((len(ids), 1), NO_RANK, np.int32)], axis=1)
            ranks = np.where(np.arange(ranks.shape[1]) > best[:, None], shifted, ranks)
            lengths = lengths - 1
            after = np.minimum(best + 1, ids.shape[1] - 1)
            right = np.where(after > best, ids[every, after], -1)
            fits = best < ranks.shape[1]
            ranks[every[fits], best[fits]] = self.pair_ranks(ids[every, best], right)[fits]
            before = np.maximum(best - 1, 0)
            left = np.where(best > 0, self.pair_ranks(ids[every, before], ids[every, best]), ranks[every, before])
            ranks[every, before] = left

    def _encode_long(self, piece: bytes) -> np.ndarray:
        ids = self.single[np.frombuffer(piece, np.uint8)]
        heap = [(int(r), i) for i, r in enumerate(self.pair_ranks(ids[:-1], ids[1:])) if r != NO_RANK]
        heapq.heapify(heap)
        ids, n = ids.tolist(), len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        pair = {i: r for r, i in heap}
        ends = np.arange(1, n + 1).tolist()

        def rank_at(i: int) -> None:
            pair.pop(i, None)
            if after[i] < n and (r := self.ranks.get(piece[i : ends[after[i]]])) is not None:
                pair[i] = r
                heapq.heappush(heap, (r, i))

        while heap:
            rank, i = heapq.heappop(heap)
            if pair.get(i) != rank:
                continue
            gone = after[i]
            ids[i], ends[i], after[i] = rank, ends[gone], after[gone]
            if after[i] < n:
                before[after[i]] = i
            pair.pop(gone, None)
            rank_at(i)
            if before[i] >= 0:
                rank_at(before[i])
        kept, i = [], 0
        while i < n:
            kept.append(ids[i])
            i = after[i]
        return np.array(kept, np.int32)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """Bytes of a sequence of ids, as one uint8 array."""
        lengths = self.lengths[ids]
        shift = self.starts[ids] - (np.cumsum(lengths) - lengths)
        return self.bytes[np.repeat(shift, lengths) + np.arange(lengths.sum())]


def _codecs(spark: SparkSession, path: str):
    """A function giving a worker its codec, built once from ranks read by the driver."""
    shared = spark.sparkContext.broadcast(read_ranks(path))  # bounded by the vocabulary's file
    built: list[BytePairCodec] = []

    def codec() -> BytePairCodec:
        if not built:
            built.append(BytePairCodec(shared.value))
        return built[0]

    return codec


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    pattern: str = SPLIT_PATTERN,
    decode: bool = False,
) -> DataFrame:
    """Encode whole texts: doc_id, n_tokens (long), ids (binary, little-endian unsigned 32-bit integers).

    Each match of ``pattern`` is encoded by itself and no special tokens are made.
    A null or empty text has no tokens. Every row gives one row, repeated ones too.
    With ``decode`` the same workers also return ``decoded``, the bytes behind the ids.
    """
    codec = _codecs(docs.sparkSession, ranks_path)
    rows = docs.select(column(docs, doc_id).alias("doc_id"), column(docs, text).cast("string").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        split, cache = regex.compile(pattern).findall, {}
        tokens: list[np.ndarray] = []
        for batch in batches:
            for part in text_slices(batch):
                texts = part.column(1).to_pylist()
                pieces = [split(t) if t else [] for t in texts]
                if len(cache) > CACHED_PIECES:
                    cache, tokens = {}, []
                new = list({p for p in itertools.chain.from_iterable(pieces)} - cache.keys())
                tokens += codec().encode_pieces([p.encode() for p in new])
                cache.update(zip(new, range(len(cache), len(tokens)), strict=True))
                sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
                starts = np.cumsum(sizes) - sizes
                flat = np.concatenate([*tokens, np.zeros(0, np.int32)]).astype("<u4")
                counts, ids = [], []
                for own in pieces:
                    at = np.fromiter(map(cache.__getitem__, own), np.int64, len(own))
                    n = sizes[at]
                    total = int(n.sum())
                    ids.append(flat[np.repeat(starts[at] - (np.cumsum(n) - n), n) + np.arange(total)].tobytes())
                    counts.append(total)
                columns = [part.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.binary())]
                if decode:
                    columns.append(pa.array([codec().decode(np.frombuffer(x, "<u4")).tobytes() for x in ids], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids", "decoded"][: len(columns)])

    return rows.mapInArrow(encode, f"doc_id {id_type}, n_tokens bigint, ids binary" + ", decoded binary" * decode)


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes behind ``ids``, to the rows of ``encode_texts``; null ids decode to null."""
    codec = _codecs(encoded.sparkSession, ranks_path)
    schema = encoded.select("doc_id", "n_tokens", "ids").schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 2):
                texts = [
                    None if x is None else codec().decode(np.frombuffer(x, "<u4")).tobytes()
                    for x in part.column(2).to_pylist()
                ]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(texts, pa.binary())], ["doc_id", "n_tokens", "ids", "decoded"]
                )

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(decode, schema.add("decoded", "binary"))


def default_ranks() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
