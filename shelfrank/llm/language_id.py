"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over the byte embeddings of a fixed-length
window; the maximum of each filter over the window feeds a softmax. The network
is trained in numpy on labelled texts. A text is the mean of all its windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.common import column
from shelfrank.llm.words import text_slices

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
EMBEDDING = 8
UNKNOWN = "und"


class ByteNetwork:
    """Weights of the network, its training and its use; all arrays are float32."""

    def __init__(self, languages: list[str], seed: int = 1):
        rng = np.random.default_rng(seed)
        self.languages = languages
        draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        widest = max(WIDTHS)
        # One matrix holds the filters of all widths; rows past a filter's width stay zero.
        self.mask = np.zeros((widest * EMBEDDING, FILTERS * len(WIDTHS)), np.float32)
        for k, width in enumerate(WIDTHS):
            self.mask[: width * EMBEDDING, k * FILTERS : (k + 1) * FILTERS] = 1
        self.weights = {
            "embedding": draw(256, EMBEDDING, scale=0.5),
            "filters": draw(*self.mask.shape, scale=0.3) * self.mask,
            "bias": np.zeros(self.mask.shape[1], np.float32),
            "out": draw(self.mask.shape[1], len(languages), scale=0.2),
            "out_bias": np.zeros(len(languages), np.float32),
        }

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """(windows, positions, widest x embedding): the embedded bytes under the filters at each position."""
        flat = self.weights["embedding"][windows].reshape(len(windows), -1)
        return np.lib.stride_tricks.sliding_window_view(flat, self.mask.shape[0], axis=1)[:, ::EMBEDDING]

    def _pooled(self, patches: np.ndarray) -> np.ndarray:
        n, positions, width = patches.shape
        return (patches.reshape(-1, width) @ self.weights["filters"]).reshape(n, positions, -1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Softmax over the languages for each row of WINDOW bytes."""
        out = np.empty((len(windows), len(self.languages)), np.float32)
        for k in range(0, len(windows), 256):
            seen = self._pooled(self._patches(windows[k : k + 256])).max(axis=1) + self.weights["bias"]
            out[k : k + 256] = self._softmax(np.maximum(seen, 0))
        return out

    def _softmax(self, hidden: np.ndarray) -> np.ndarray:
        x = hidden @ self.weights["out"] + self.weights["out_bias"]
        x = np.exp(x - x.max(axis=1, keepdims=True))
        return x / x.sum(axis=1, keepdims=True)

    def train(self, windows: np.ndarray, labels: np.ndarray, steps: int = 800, batch: int = 64) -> ByteNetwork:
        """Adam on the cross entropy; gradients run through each filter's maximum only."""
        rng = np.random.default_rng(2)
        moments = {k: [np.zeros_like(w), np.zeros_like(w)] for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(windows), batch)
            seen = self._pooled(patches := self._patches(windows[rows]))
            best = seen.argmax(axis=1)
            top = np.take_along_axis(seen, best[:, None], axis=1)[:, 0] + self.weights["bias"]
            hidden = np.maximum(top, 0)
            error = self._softmax(hidden)
            error[np.arange(batch), labels[rows]] -= 1
            error /= batch
            back = (error @ self.weights["out"].T) * (top > 0)
            under = patches[np.arange(batch)[:, None], best]  # batch, filters, widest x embedding
            to_bytes = (back[:, :, None] * self.weights["filters"].T).reshape(-1, max(WIDTHS), EMBEDDING)
            embedding = np.zeros_like(self.weights["embedding"])
            reached = windows[rows][np.arange(batch)[:, None, None], best[:, :, None] + np.arange(max(WIDTHS))]
            np.add.at(embedding, reached.reshape(-1), to_bytes.reshape(-1, EMBEDDING))
            gradients = {
                "embedding": embedding,
                "filters": np.einsum("nf,nfp->pf", back, under) * self.mask,
                "bias": back.sum(axis=0),
                "out": hidden.T @ error,
                "out_bias": error.sum(axis=0),
            }
            for k, g in gradients.items():
                first, second = moments[k]
                first += 0.1 * (g - first)
                second += 0.001 * (g * g - second)
                self.weights[k] -= 0.01 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        return self


def _windows(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of WINDOW bytes that cover each text, spaces behind its end; and each text's first row."""
    rows = np.maximum(-(-(stops - starts) // WINDOW), 1)
    first = np.cumsum(rows) - rows
    at = np.repeat(starts - first * WINDOW, rows) + np.arange(rows.sum()) * WINDOW
    spots = at[:, None] + np.arange(WINDOW)
    inside = spots < np.repeat(stops, rows)[:, None]
    padded = np.append(data, np.uint8(0x20))
    return padded[np.where(inside, spots, len(data))], first


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = pa.compute.fill_null(texts, "")
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    at = np.frombuffer(texts.buffers()[1], wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0] : at[-1]], at - at[0]


def train_languages(
    labelled: DataFrame, *, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = 600
) -> ByteNetwork | None:
    """Train on about ``per_language`` texts of each language, chosen by a hash of their id.

    Of each text four windows are learned from, spread over its whole length. Rows
    without a label or without a letter teach nothing; with none left there is no network.
    """
    rows = labelled.select(
        column(labelled, doc_id).alias("doc_id"),
        column(labelled, text).alias("text"),
        column(labelled, lang).cast("string").alias("lang"),
    ).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}  # one row per language
    if not counts:
        return None
    shares = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))])
    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000)
    step = F.greatest(F.lit(0), F.length("text") - WINDOW) / 3
    parts = F.array(*[F.col("text").substr((step * k + 1).cast("int"), F.lit(WINDOW)) for k in range(4)])
    sample = chosen.select("lang", F.explode(parts).alias("text")).toArrow()
    languages = sorted(counts)
    data, at = _bytes(pa.concat_arrays(sample.column("text").chunks))
    windows, first = _windows(data, at[:-1], at[1:])
    order = {k: i for i, k in enumerate(languages)}
    labels = np.array([order[k] for k in sample.column("lang").to_pylist()])
    # Letters of several bytes can lengthen a part beyond one window; its first row is enough.
    return ByteNetwork(languages).train(windows[first], labels)


def predicted_language(text: Column, network: ByteNetwork | None) -> Column:
    """The language of a text column: a struct of lang_pred and score.

    The score is the winner's mean probability over all windows of the text. A null
    text, a text without letters and any text without a network is ``und`` with
    score 0. Equal probabilities go to the language first in order.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for whole in columns:
            named = np.full(len(whole), UNKNOWN, object)
            scores = np.zeros(len(whole))
            done = 0
            for part in text_slices(pa.RecordBatch.from_arrays([whole], ["text"]), 0) if network else ():
                texts = part.column(0)
                some = np.flatnonzero(np.asarray(texts.is_valid()))
                if len(some):
                    data, at = _bytes(texts)
                    windows, first = _windows(data, at[some], at[some + 1])
                    sums = np.add.reduceat(network.probabilities(windows), first, axis=0, dtype=np.float64)
                    means = sums / np.diff(np.append(first, len(windows)))[:, None]
                    named[some + done] = np.array(network.languages, object)[means.argmax(axis=1)]
                    scores[some + done] = np.clip(means.max(axis=1), 0, 1)
                done += len(texts)
            yield pa.StructArray.from_arrays([pa.array(named, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    text = text.cast("string")
    # Declared non-deterministic so that a filter on the result does not run the network a second time.
    return predict.asNondeterministic()(F.when(text.rlike(r"\p{L}"), text))


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` equal parts, by the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold
