"""Alignment of the token sequences that two tokenizers make of the same texts.

Tokens of both sides that cover common bytes belong together. Every token points to
the token of the other side that holds its last byte, which is the farthest-right one
it overlaps; doubling these pointers leads each token to the last token of its group,
where both sides end. A group thus ends wherever both tokenizers end a token.

Neither tokenizer has tokens that reach from a word into the space behind it. A text
can therefore be cut before such spaces, and each distinct stretch of a block of texts
is encoded and aligned once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.common import column, stored
from shelfrank.llm.words import text_slices

# Bytes of text whose stretches are encoded once and whose id pairs are looked up together.
BLOCK_BYTES = 6_000_000
# Stretches that are encoded in one call.
STRETCHES = 20_000
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable ones stand for themselves."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Side:
    """One tokenizer: encodes texts to ids, and knows the bytes of each id."""

    def __init__(self, tokens: list[bytes], encode):
        self.encode = encode
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        shift = self.starts[ids] - (np.cumsum(lengths) - lengths)
        return self.data[np.repeat(shift, lengths) + np.arange(lengths.sum())].tobytes()


def byte_level_side(file: bytes) -> Side:
    """A byte-level BPE tokenizer, from the bytes of its JSON file. Special tokens in a text are plain text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already fill the cores
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(file)
    tokenizer.encode_special_tokens = True
    letters = byte_letters()
    entries = sorted(tokenizer.get_vocab().items(), key=lambda item: item[1])
    tokens = [b""] * (entries[-1][1] + 1)
    for entry, i in entries:
        tokens[i] = bytes(letters[c] for c in entry)

    def encode(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    return Side(tokens, encode)


def piece_side(file: bytes) -> Side:
    """A SentencePiece tokenizer, from the bytes of its model. It puts a space before a text by itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    tokens = [
        bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
    ]
    return Side(tokens, lambda texts: model.encode([t[1:] for t in texts], num_threads=1))


class Encoded(NamedTuple):
    """Tokens of some stretches in a row: ids, and the byte offset behind each token."""

    a_ids: np.ndarray
    a_ends: np.ndarray
    b_ids: np.ndarray
    b_ends: np.ndarray


def encode_both(a: Side, b: Side, stretches: list[str]) -> tuple[Encoded, list[int]]:
    """Encode stretches that each start with a space; the second result names those that do not survive.

    Stretches are joined for speed, as no token crosses from one to the next; one that ends in white
    space ends its text, since it would join the space behind it. Where a side's tokens do not have
    the bytes of the text, halves are tried until single stretches are left; those have no tokens.
    """
    texts, at = [], 0
    for k, one in enumerate(stretches, 1):
        if one[-1].isspace() or k == len(stretches):
            texts.append("".join(stretches[at:k]))
            at = k
    ids = [np.array(list(chain.from_iterable(side.encode(texts))), np.int64) for side in (a, b)]
    whole = "".join(texts).encode()
    if all(side.decode(own) == whole for side, own in zip((a, b), ids, strict=True)):
        ends = [np.cumsum(side.lengths[own]) for side, own in zip((a, b), ids, strict=True)]
        return Encoded(ids[0], ends[0], ids[1], ends[1]), []
    if len(stretches) == 1:
        return Encoded(*[np.zeros(0, np.int64)] * 4), [0]
    half = len(stretches) // 2
    (left, lost), (right, more) = encode_both(a, b, stretches[:half]), encode_both(a, b, stretches[half:])
    end = left.a_ends[-1] if len(left.a_ends) else 0
    joined = [np.concatenate(pair) for pair in zip(left, right._replace(a_ends=right.a_ends + end, b_ends=right.b_ends + end), strict=True)]
    return Encoded(*joined), lost + [half + k for k in more]


def group_tokens(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the group of each token on both sides, by pointer jumping."""
    n, own = len(a_ends), np.arange(len(b_ends))
    to_b = np.searchsorted(b_ends, a_ends)
    to_a = np.searchsorted(a_ends, b_ends)
    # A token of the second side that ends where one of the first does is its group's last and points to itself.
    follow = np.concatenate([n + to_b, np.where(a_ends[to_a] > b_ends, to_a, n + own)])
    while not np.array_equal(further := follow[follow], follow):
        follow = further
    number = np.cumsum(follow[n:] == n + own) - 1
    return number[follow[:n] - n], number[follow[n:] - n]


def _distinct(*keys: np.ndarray, times: np.ndarray | None = None) -> list[np.ndarray]:
    """Distinct rows of key columns in ascending order, and the sum of ``times`` (1 each) over their repeats."""
    order = np.lexsort(keys[::-1])
    ordered = [k[order] for k in keys]
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in ordered], axis=0)
    first = np.flatnonzero(new)
    times = np.ones(len(order), np.int64) if times is None else times[order]
    return [*(k[first] for k in ordered), np.add.reduceat(times, first) if len(first) else times]


def _spread(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The indexes first, first + 1, ... of stretches of n elements each, in a row."""
    return np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())


class Alignments(NamedTuple):
    """What the alignment says of each distinct stretch."""

    counts: np.ndarray  # a row of COUNTS for each stretch
    names: list[str]  # its groups as text
    lost: np.ndarray  # whether its tokens do not have its bytes
    links: tuple[np.ndarray, np.ndarray, np.ndarray]  # stretch, id pair, links between the two ids


def align(a: Side, b: Side, stretches: list[str]) -> Alignments:
    """Encode distinct stretches with both tokenizers and group their tokens."""
    counts = np.zeros((len(stretches), len(COUNTS)), np.int64)
    lost = np.zeros(len(stretches), bool)
    names = [""] * len(stretches)
    links = []
    for at in range(0, len(stretches), STRETCHES):
        some = stretches[at : at + STRETCHES]
        found, gone = encode_both(a, b, some)
        lost[[at + k for k in gone]] = True
        if not len(found.a_ids):
            continue
        sizes = np.array([len(s.encode()) for s in some])
        sizes[gone] = 0
        a_group, b_group = group_tokens(found.a_ends, found.b_ends)
        last = np.flatnonzero(np.diff(b_group, append=-1))
        owner = at + np.searchsorted(np.cumsum(sizes), found.b_ends[last])  # a group's stretch
        n_a, n_b = np.bincount(a_group), np.bincount(b_group)
        for k, values in enumerate((n_a, n_b, np.ones_like(n_a), n_a * n_b)):
            np.add.at(counts[:, k], owner, values)
        a_text, b_text = (list(map(str, ids.tolist())) for ids in (found.a_ids, found.b_ids))
        a_at, b_at = (np.append(0, np.cumsum(n)).tolist() for n in (n_a, n_b))
        groups = [
            ",".join(a_text[i:j]) + "|" + ",".join(b_text[k:m])
            for i, j, k, m in zip(a_at[:-1], a_at[1:], b_at[:-1], b_at[1:], strict=True)
        ]
        cut = np.searchsorted(owner, np.arange(at, at + len(some) + 1)).tolist()
        names[at : at + len(some)] = [";".join(groups[i:j]) for i, j in zip(cut[:-1], cut[1:], strict=True)]
        # Pairs of distinct ids only: a long group of few ids has few of them, whatever its length.
        a_of, a_id, a_times = _distinct(a_group, found.a_ids)
        b_of, b_id, b_times = _distinct(b_group, found.b_ids)
        first, partners = np.searchsorted(b_of, a_of), np.bincount(b_of, minlength=len(n_a))[a_of]
        b_row = _spread(first, partners)
        a_row = np.repeat(np.arange(len(a_of)), partners)
        pair = a_id[a_row] << 32 | b_id[b_row]
        links.append(_distinct(owner[a_of[a_row]], pair, times=a_times[a_row] * b_times[b_row]))
    merged = [np.concatenate(parts) for parts in zip(*links, strict=True)] if links else [np.zeros(0, np.int64)] * 3
    return Alignments(counts, names, lost, tuple(merged))


def _lists(values: np.ndarray | pa.Array) -> pa.Array:
    """One list that holds all values."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _block(a: Side, b: Side, part: pa.RecordBatch, digest: bool) -> list[pa.Array]:
    """Align the texts of a block: all columns of BLOCK but the block's number."""
    cut = re.compile(r"(?<=\S)(?= )").split  # \S is a character that neither tokenizer takes for white space
    seen: dict[str, int] = {}
    codes = [
        np.array([seen.setdefault(s, len(seen)) for s in cut(" " + t.as_py())] if t.as_py() else [], np.int32)
        for t in part.column(1)
    ]
    found = align(a, b, list(seen))
    n = np.array([len(c) for c in codes])
    flat, doc = np.concatenate([*codes, np.zeros(0, np.int32)]), np.repeat(np.arange(len(n), dtype=np.int32), n)
    bad = np.bincount(doc, found.lost[flat], len(n)) > 0
    names = []
    for own, lost in zip(codes, bad.tolist(), strict=True):
        name = "" if lost else ";".join(map(found.names.__getitem__, own.tolist()))
        names.append(sha256(name.encode()).hexdigest() if digest and name else name)
    del codes
    flat, doc = flat[~bad[doc]], doc[~bad[doc]]
    counts = [np.bincount(doc, found.counts[flat, k], len(n)).astype(np.int64) for k in range(len(COUNTS))]
    doc, stretch, times = _distinct(doc, flat)
    owner, pair, links = found.links
    first = np.searchsorted(owner, np.arange(len(seen) + 1))
    size = np.diff(first)[stretch]
    row = _spread(first[:-1][stretch], size)
    pairs, at = np.unique(pair, return_inverse=True)
    doc, at, times = _distinct(np.repeat(doc, size), at[row], times=np.repeat(times, size) * links[row])
    ends = np.searchsorted(doc, np.arange(1, len(n) + 1))
    docs = np.bincount(at, minlength=len(pairs))
    values = [part.column(0), *counts, pa.array(names, pa.string()), ends, at.astype(np.int32), times, pairs, docs]
    return [_lists(v) for v in values]


def align_tokens(
    docs: DataFrame,
    byte_level_file: str,
    piece_file: str,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    digest: bool = False,
) -> DataFrame:
    """Align the tokens of a byte-level BPE tokenizer (a) and a SentencePiece one (b) over whole texts.

    A space is put before each text. Tokens are linked when they are in the same group. The frequency
    of a pair of ids is the number of texts that link them. Returns one row per row: doc_id, n_a, n_b
    (tokens), n_groups, n_links, n_best (links of an a id with one of its most frequent partners),
    count_sum (frequencies summed over the links) and groups, the ids in order as ``a1,a2|b1;a3|b2``.
    With ``digest`` the groups column has their SHA-256, as alignments take several times the space
    of the texts. Null and empty texts, and texts whose bytes one of the tokenizers does not keep,
    have zeros and no groups. Repeated rows count as texts of their own; other columns are ignored.
    """
    spark = docs.sparkSession
    with open(byte_level_file, "rb") as one, open(piece_file, "rb") as two:
        files = spark.sparkContext.broadcast((one.read(), two.read()))  # bounded by the vocabularies
    rows = docs.select(column(docs, doc_id).alias("doc_id"), column(docs, text).cast("string").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    kinds = {"doc_id": id_type} | dict.fromkeys(COUNTS, "bigint") | {"groups": "string", "ends": "bigint", "at": "int"}
    kinds |= {"times": "bigint", "pair": "bigint", "docs": "bigint"}

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a = b = None
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_slices(batch, 1, BLOCK_BYTES):
                a, b = (a, b) if a else (byte_level_side(files.value[0]), piece_side(files.value[1]))
                yield pa.RecordBatch.from_arrays([pa.array([number]), *_block(a, b, part, digest)], ["block", *kinds])
                number += 1

    listed = ", ".join(f"{name} array<{kind}>" for name, kind in kinds.items())
    # A task then holds one block at a time, however many one task wrote.
    table = stored(rows.mapInArrow(blocks, f"block bigint, {listed}"), "aligned-tokens", rows_per_file=1)
    pairs = table.select("block", F.posexplode(F.arrays_zip("pair", "docs")).alias("spot", "p")).select("block", "spot", "p.*")
    # An id has at most as many partners as the other vocabulary has entries.
    partners = Window.partitionBy(F.shiftright("pair", 32))
    counts = pairs.groupBy("pair").agg(F.sum("docs").alias("n")).withColumn("best", F.col("n") == F.max("n").over(partners))
    looked_up = pairs.join(counts, "pair").groupBy("block").agg(F.collect_list(F.struct("spot", "n", "best")).alias("found"))
    return table.drop("pair", "docs").join(looked_up, "block", "left").mapInArrow(
        _finish, f"doc_id {id_type}, {', '.join(f'{c} bigint' for c in COUNTS)}, groups string, n_best bigint, count_sum bigint"
    )


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn blocks back into one row per text, with the frequencies of its links."""
    for batch in batches:
        for k in range(len(batch)):
            block = {name: batch.column(name)[k].values for name in batch.schema.names[1:]}
            ends, at, times = (np.asarray(block[c]) for c in ("ends", "at", "times"))
            sums = [np.zeros(len(at) + 1, np.int64) for _ in range(2)]
            if len(at):
                spot, n, best = (np.asarray(f) for f in block["found"].flatten())
                by_spot = np.zeros((2, len(spot)), np.int64)
                by_spot[:, spot] = best, n
                np.cumsum(by_spot[:, at] * times, axis=1, out=(whole := np.zeros((2, len(at)), np.int64)))
                sums = [np.append(0, w) for w in whole]
            starts = np.append(0, ends[:-1])
            columns = [block[c] for c in ("doc_id", *COUNTS, "groups")]
            columns += [pa.array(s[ends] - s[starts]) for s in sums]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *COUNTS, "groups", "n_best", "count_sum"])


def default_files() -> tuple[str, str]:
    """The 50k byte-level and the 32k SentencePiece vocabulary in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
