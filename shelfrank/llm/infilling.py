"""Fill-in-the-middle examples, cut from texts kept in seekable compressed frames.

A text is stored as zstandard frames of whole lines, each readable by itself, with
the lines and characters up to each frame's end. An example moves a text's middle to
its end: only the frames that hold a cut are decompressed, all others are passed on
as they are. So a corpus is framed once and cut anew for every training epoch, and
no step but the reading of an example touches a whole text.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.llm.common import column
from shelfrank.llm.words import text_slices

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
FRAME_BYTES = 1 << 16
# Rows that are turned into Python objects at a time.
ROWS_AT_ONCE = 500
FRAMES = "array<struct<lines: bigint, chars: bigint, data: binary>>"
FRAME_LIST = pa.list_(pa.struct([("lines", pa.int64()), ("chars", pa.int64()), ("data", pa.binary())]))


def _id_type(rows: DataFrame) -> str:
    return rows.schema["doc_id"].dataType.simpleString()


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(k, ROWS_AT_ONCE) for k in range(0, len(batch), ROWS_AT_ONCE))


def _line_ends(raw: bytes) -> np.ndarray:
    """Offsets behind each line: behind every line feed, and at the end of a last line without one."""
    ends = np.flatnonzero(np.frombuffer(raw, np.uint8) == 0x0A) + 1
    return ends if not raw or raw.endswith(b"\n") else np.append(ends, len(raw))


def _characters(raw: bytes) -> int:
    """Code points of a stretch of UTF-8."""
    return int(np.count_nonzero(np.frombuffer(raw, np.uint8) & 0xC0 != 0x80))


def _frames(raw: bytes, size: int, pack) -> list[tuple[int, int, bytes]]:
    """Frames of whole lines, ``size`` bytes each or one longer line, with the counts up to their ends."""
    ends = _line_ends(raw)
    out, line, start, chars = [], 0, 0, 0
    while line < len(ends):
        line = max(line + 1, int(np.searchsorted(ends, start + size, "right")))
        part = raw[start : ends[line - 1]]
        start, chars = int(ends[line - 1]), chars + _characters(part)
        out.append((line, chars, pack(part)))
    return out


def frame_texts(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", frame_bytes: int = FRAME_BYTES
) -> DataFrame:
    """Store texts as frames: doc_id, n (lines), marked (whether a marker stands in the text), frames.

    A line ends behind its line feed. A null or empty text has no lines and no frames.
    Every row gives one row, repeated ones too; other columns are ignored.
    """
    rows = docs.select(column(docs, doc_id).alias("doc_id"), column(docs, text).cast("string").cast("binary").alias("text"))
    schema = f"doc_id {_id_type(rows)}, n bigint, marked boolean, frames {FRAMES}"
    marks = [m.encode() for m in MARKERS]

    def frame(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor().compress
        for batch in batches:
            for part in text_slices(batch):
                texts = [t or b"" for t in part.column(1).to_pylist()]
                found = [_frames(t, frame_bytes, pack) for t in texts]
                frames = [[{"lines": n, "chars": c, "data": d} for n, c, d in own] for own in found]
                columns = [
                    part.column(0),
                    pa.array([own[-1][0] if own else 0 for own in found], pa.int64()),
                    pa.array([any(m in t for m in marks) for t in texts]),
                    pa.array(frames, FRAME_LIST),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "marked", "frames"])

    return rows.mapInArrow(frame, schema)


def _stretches(frames: list[dict], cuts: tuple[int, ...]) -> list[tuple[int, list[bytes]]]:
    """Characters and frames of the lines between each two cuts. Frames that a cut parts are packed anew."""
    ends = [f["lines"] for f in frames]
    opened: dict[int, tuple[bytes, np.ndarray]] = {}
    out = []
    for start, stop in pairwise(cuts):
        chars, parts = 0, []
        k = bisect_right(ends, start)
        while start < stop:
            first, before = (frames[k - 1]["lines"], frames[k - 1]["chars"]) if k else (0, 0)
            last = min(stop, ends[k])
            if first == start and last == ends[k]:
                chars += frames[k]["chars"] - before
                parts.append(frames[k]["data"])
            else:
                if k not in opened:
                    raw = zstandard.decompress(frames[k]["data"])
                    opened[k] = raw, np.append(0, _line_ends(raw))
                raw, at = opened[k]
                piece = raw[at[start - first] : at[last - first]]
                chars += _characters(piece)
                parts.append(zstandard.compress(piece))
            start, k = last, k + 1
        out.append((chars, parts))
    return out


def fill_in_middle(framed: DataFrame, *, seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """Turn framed texts into examples: doc_id, n, form, prefix_chars, middle_chars, frames.

    Two cuts between lines, drawn from the seed and the id, part a text into prefix,
    middle and suffix. ``percent`` of the texts are cut; of these, ``suffix_first``
    percent have the form ``spm`` (suffix, prefix, middle) and the others ``psm``.
    Empty texts, texts that hold a marker and texts not drawn stay as they are: form
    ``plain``, without counts. The frames decompress in order to the example's text.
    Rows with the same id, and all rows without one, are drawn alike.
    """
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    rows = framed.select("doc_id", "n", "marked", "frames", F.sha2(key, 256).alias("draw"))
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "frames"]
    types = (_id_type(rows), "bigint", "string", "bigint", "bigint", "array<binary>")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix_mark, suffix_mark, middle_mark = (zstandard.compress(m.encode()) for m in MARKERS)
        for part in _parts(batches):
            made = []
            for n, marked, frames, draw in zip(*(c.to_pylist() for c in part.columns[1:]), strict=True):
                one, two, kept, form = (int(draw[k : k + 8], 16) for k in (0, 8, 16, 24))
                if not n or marked or kept % 100 >= percent:
                    made.append(("plain", None, None, [f["data"] for f in frames]))
                    continue
                low, high = sorted((one % (n + 1), two % (n + 1)))
                (before, prefix), (within, middle), (_, suffix) = _stretches(frames, (0, low, high, n))
                if form % 100 < suffix_first:
                    order = [suffix_mark, *suffix, prefix_mark, *prefix, middle_mark, *middle]
                else:
                    order = [prefix_mark, *prefix, suffix_mark, *suffix, middle_mark, *middle]
                made.append(("spm" if form % 100 < suffix_first else "psm", before, within, order))
            forms, before, within, frames = zip(*made, strict=True)
            columns = [pa.array(forms), pa.array(before, pa.int64()), pa.array(within, pa.int64())]
            columns = [part.column(0), part.column(1), *columns, pa.array(frames, pa.list_(pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, names)

    return rows.mapInArrow(cut, ", ".join(map(" ".join, zip(names, types, strict=True))))


def _sections(frames: list[bytes]) -> Iterator[tuple[bytes | None, bytes]]:
    """The stretches of an example, frame by frame, each with the marker that it follows."""
    marker = re.compile("|".join(map(re.escape, MARKERS)).encode())
    carried = max(map(len, MARKERS)) - 1  # a marker may begin in one frame and end in the next
    now, rest = None, b""
    for frame in frames:
        rest += zstandard.decompress(frame)
        while found := marker.search(rest):
            yield now, rest[: found.start()]
            now, rest = found[0], rest[found.end() :]
        yield now, rest[:-carried]
        rest = rest[-carried:]
    yield now, rest


def restored(frames: list[bytes], form: str) -> Iterator[bytes]:
    """The original text behind an example, stretch by stretch, from its frames and form alone."""
    if form == "plain":
        yield from map(zstandard.decompress, frames)
        return
    suffix = SUFFIX.encode()  # both forms have the prefix before the middle
    yield from (part for mark, part in _sections(frames) if mark != suffix)
    yield from (part for mark, part in _sections(frames) if mark == suffix)


def _read(examples: DataFrame, names: list[str], read) -> DataFrame:
    """The examples with text columns that ``read`` makes of their frames and form, in place of the frames."""
    rows = examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "frames")
    schema = StructType(rows.schema.fields[:-1])
    for name in names:
        schema = schema.add(name, "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            made = [read(f, form) for form, f in zip(part.column(2).to_pylist(), part.column(5).to_pylist(), strict=True)]
            columns = [pa.array(c, pa.string()) for c in zip(*made, strict=True)]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *columns], schema.names)

    return rows.mapInArrow(run, schema)


def example_texts(examples: DataFrame) -> DataFrame:
    """The examples with their whole texts, ready for training, in place of the frames."""
    return _read(examples, ["text"], lambda frames, _: (b"".join(map(zstandard.decompress, frames)).decode(),))


def example_digests(examples: DataFrame) -> DataFrame:
    """The examples with the SHA-256 of their text and of the original, which is rebuilt from the example.

    Frames are read one after the other, so memory does not grow with a text's length.
    """

    def digest(parts: Iterator[bytes]) -> str:
        state = sha256()
        for part in parts:
            state.update(part)
        return state.hexdigest()

    def both(frames: list[bytes], form: str) -> tuple[str, str]:
        return digest(map(zstandard.decompress, frames)), digest(restored(frames, form))

    return _read(examples, ["output_sha256", "restored_sha256"], both)
