"""A log-bilinear language model, trained by noise-contrastive estimation.

The most frequent tokens have vectors of their own. All others fall into classes by
their last two bytes; the model predicts the class, and a token's share of its class
follows from the corpus counts. The vectors of the last two tokens, scaled coordinate
by coordinate, add up to a prediction, and its products with all output vectors give
normalised probabilities.

Every task trains a copy of the model on its part of the corpus and the copies are
averaged, so learning covers all texts and nothing but sums reaches one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.common import column, stored
from shelfrank.llm.words import Words, text_slices, words_of

END = np.uint64(1)  # stands for the end of a text among the word hashes
HEAD, CLASSES, SIZE, CONTEXT = 512, 64, 24, 2
NOISE, BATCH, RATE = 64, 2048, 0.05
# Tokens whose counts every task holds, about 1 MB; the counts of all others are joined.
FREQUENT = 65_536
CELLS = 8


class Vocabulary(NamedTuple):
    """Counts that scoring needs at hand; hashes are sorted."""

    frequent: np.ndarray
    counts: np.ndarray
    place: np.ndarray  # position of each frequent token among the model's outputs, -1 if it has none
    class_tokens: np.ndarray  # tokens and distinct tokens of each class, but for those of the head
    class_words: np.ndarray
    tokens: int
    words: int

    def outputs(self) -> np.ndarray:
        """Probability of each of the model's outputs, head first, then the classes."""
        head = np.zeros(HEAD)
        head[self.place[self.place >= 0]] = self.counts[self.place >= 0]
        all_ = np.concatenate([head, self.class_tokens]) + 0.5
        return all_ / all_.sum()


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes of all texts with their ends, each token's class, and where the texts begin."""
    first = words.first + np.arange(len(words.first))
    hashes = np.full(len(words.hashes) + len(words.first) - 1, END)
    spots = np.ones(len(hashes), bool)
    spots[first[1:] - 1] = False
    hashes[spots] = words.hashes
    lower = words.data | np.where((words.data >= 65) & (words.data <= 90), 32, 0).astype(np.uint8)
    last = lower[words.stops - 1].astype(np.int64)
    before = np.where(words.stops - words.starts > 1, lower[np.maximum(words.stops - 2, 0)], 0).astype(np.int64)
    classes = np.zeros(len(hashes), np.int64)
    classes[spots] = (last * 31 + before * 1009) % 8191 % CLASSES
    return hashes, classes, first


def _look_up(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Index of each hash in a sorted table, or -1."""
    if not len(table):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(table, hashes), len(table) - 1)
    return np.where(table[at] == hashes, at, -1)


def _outputs(words: Words, known: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each token's output, its index among the frequent tokens, its two predecessors' outputs, and the texts' begins."""
    hashes, classes, first = _tokens(words)
    at = _look_up(known.frequent, hashes)
    own = known.place[at] if len(known.place) else at
    output = np.where((at >= 0) & (own >= 0), own, HEAD + classes)
    context = np.full((len(output), CONTEXT), HEAD + CLASSES)  # what stands before a text
    place = np.arange(len(output)) - np.repeat(first[:-1], np.diff(first))
    for k in range(CONTEXT):
        has = np.flatnonzero(place > k)
        context[has, k] = output[has - k - 1]
    return output, at, context, first


def _start(known: Vocabulary) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(5)
    n = HEAD + CLASSES
    return {
        "inputs": rng.normal(0, 0.1, (n + 1, SIZE)).astype(np.float32),
        "outputs": rng.normal(0, 0.1, (n, SIZE)).astype(np.float32),
        "scales": np.ones((CONTEXT, SIZE), np.float32),
        "bias": np.log(known.outputs()).astype(np.float32),
    }


def _flat(model: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([w.reshape(-1) for w in model.values()])


def _add_rows(n: int, rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum rows of values by their row number."""
    at = (rows[:, None] * SIZE + np.arange(SIZE)).reshape(-1)
    return np.bincount(at, values.reshape(-1), n * SIZE).reshape(n, SIZE).astype(np.float32)


def _learn(model: dict, past: dict, noise: np.ndarray, rng, output: np.ndarray, context: np.ndarray) -> None:
    """One noise-contrastive step: tell the tokens that follow from tokens drawn by frequency."""
    drawn = np.minimum(np.searchsorted(np.cumsum(noise), rng.random(NOISE)), len(noise) - 1)
    inputs = [model["inputs"][context[:, k]] for k in range(CONTEXT)]
    guess = sum(x * s for x, s in zip(inputs, model["scales"], strict=True))
    log_noise = np.log(NOISE * noise).astype(np.float32)
    true = (guess * model["outputs"][output]).sum(axis=1) + model["bias"][output] - log_noise[output]
    false = guess @ model["outputs"][drawn].T + model["bias"][drawn] - log_noise[drawn]
    up = 1 / (1 + np.exp(np.clip(true, -30, 30)))
    down = -1 / (1 + np.exp(-np.clip(false, -30, 30)))
    back = up[:, None] * model["outputs"][output] + down @ model["outputs"][drawn]
    n = len(noise)
    steps = {
        "inputs": sum(_add_rows(n + 1, context[:, k], back * model["scales"][k]) for k in range(CONTEXT)),
        "outputs": _add_rows(n, output, up[:, None] * guess) + _add_rows(n, drawn, down.T @ guess),
        "scales": np.stack([(back * x).sum(axis=0) for x in inputs]),
        "bias": (np.bincount(output, up, n) + np.bincount(drawn, down.sum(axis=0), n)).astype(np.float32),
    }
    for name, step in steps.items():
        past[name] += step * step
        model[name] += RATE * step / np.sqrt(past[name] + 1)


def count_tokens(texts: DataFrame) -> DataFrame:
    """Corpus counts: word (hash), n and class of every distinct token of the texts, ends included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                hashes, classes, _ = _tokens(words_of(part.column(1), lower=True))
                found, at, n = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(n), pa.array(classes[at].astype(np.int32))], ["word", "n", "class"]
                )

    rows = texts.mapInArrow(count, "word bigint, n bigint, class int")
    return stored(rows.groupBy("word").agg(F.sum("n").alias("n"), F.min("class").alias("class")), "token-counts")


def read_vocabulary(counts: DataFrame) -> Vocabulary:
    """The frequent tokens' counts and the sums over all others: a fixed number of rows."""
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()
    sums = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    tokens, words = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in sums:
        tokens[row["class"]], words[row["class"]] = row["n"], row["words"]
    all_tokens, all_words = int(tokens.sum()), int(words.sum())
    head = top[:HEAD]
    np.subtract.at(tokens, head["class"].to_numpy(), head["n"].to_numpy())
    np.subtract.at(words, head["class"].to_numpy(), 1)
    hashes = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    place = np.where(order < HEAD, order, -1)
    return Vocabulary(hashes[order], top["n"].to_numpy(float)[order], place, tokens, words, all_tokens, all_words)


def train(texts: DataFrame, known: Vocabulary) -> dict[str, np.ndarray]:
    """Train on all texts: the mean of the tasks' models, weighted by their tokens."""
    shared = texts.sparkSession.sparkContext.broadcast(tuple(known))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Vocabulary(*shared.value)
        model, noise, rng = _start(known), known.outputs(), np.random.default_rng(3)
        past, seen = {k: np.zeros_like(w) for k, w in model.items()}, 0
        for batch in batches:
            for part in text_slices(batch):
                output, _, context, _ = _outputs(words_of(part.column(1), lower=True), known)
                order = rng.permutation(len(output))
                for k in range(0, len(order), BATCH):
                    rows = order[k : k + BATCH]
                    _learn(model, past, noise, rng, output[rows], context[rows])
                seen += len(output)
        if seen:
            cells = [x.tobytes() for x in np.array_split(_flat(model).astype(float) * seen, CELLS)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(CELLS), pa.int32()), pa.array([seen] * CELLS, pa.int64()), pa.array(cells)], ["cell", "seen", "sums"]
            )

    def add(one: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x) for x in one.column("sums").to_pylist())
        return pa.table({"cell": one.column("cell")[:1], "seen": [sum(one.column("seen").to_pylist())], "sums": [total.tobytes()]})

    schema = "cell int, seen bigint, sums binary"
    rows = sorted(texts.mapInArrow(learn, schema).groupBy("cell").applyInArrow(add, schema).collect())
    model = _start(known)
    if rows:
        flat = np.concatenate([np.frombuffer(r["sums"]) / r["seen"] for r in rows]).astype(np.float32)
        ends = np.cumsum([w.size for w in model.values()])[:-1]
        model = {k: x.reshape(w.shape) for (k, w), x in zip(model.items(), np.split(flat, ends), strict=True)}
    return model


def log_probabilities(model: dict[str, np.ndarray], context: np.ndarray, output: np.ndarray) -> np.ndarray:
    """log10 of the normalised probability of each output after its context; equal contexts are worked out once."""
    n = HEAD + CLASSES + 1
    code = context[:, 0] * n + context[:, 1]
    codes, at = np.unique(code, return_inverse=True)
    order = np.argsort(at, kind="stable")
    ends = np.searchsorted(at[order], np.arange(len(codes) + 1))
    out = np.empty(len(output))
    for k in range(0, len(codes), 2048):
        some = codes[k : k + 2048]
        guess = model["inputs"][some // n] * model["scales"][0] + model["inputs"][some % n] * model["scales"][1]
        x = guess @ model["outputs"].T + model["bias"]
        x -= x.max(axis=1, keepdims=True)
        x -= np.log(np.exp(x).sum(axis=1, keepdims=True))
        rows = order[ends[k] : ends[min(k + 2048, len(codes))]]
        out[rows] = x[at[rows] - k, output[rows]]
    return out / np.log(10)


def score_texts(docs: DataFrame, training: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text of ``docs`` by a model of the texts of ``training``.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability by counts alone, one added to each) and score (by
    the model). Tokens are words with A-Z lower-cased, then one end. A null or empty
    text is an end alone. Without training texts all outputs are equally likely. Ids
    must be unique; the rare tokens of rows repeating an id are added up.
    """
    texts, learned = (
        x.select(column(x, doc_id).alias("doc_id"), column(x, text).cast("string").alias("text")) for x in (docs, training)
    )
    counts = count_tokens(learned)
    known = read_vocabulary(counts)
    shared = docs.sparkSession.sparkContext.broadcast((tuple(known), train(learned, known)))
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, model = Vocabulary(*shared.value[0]), shared.value[1]
        logs = np.log10(np.append(known.counts, 0) + 1)
        inside = np.log10(known.class_tokens + known.class_words + 1)
        for batch in batches:
            for part in text_slices(batch):
                output, at, context, first = _outputs(words_of(part.column(1), lower=True), known)
                token = log_probabilities(model, context, output)
                rest = output >= HEAD
                token[rest] += logs[at[rest]] - inside[output[rest] - HEAD]
                add = lambda x: np.add.reduceat(x, first[:-1]) if len(first) > 1 else x[:0]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(first)), pa.array(add((at >= 0).astype(np.int64))), pa.array(add(logs[at])), pa.array(add(token))],
                    ["doc_id", "n_tokens", "frequent", "logs", "model"],
                )

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = shared.value[0][0]
        for batch in batches:
            for part in text_slices(batch):
                hashes, _, first = _tokens(words_of(part.column(1), lower=True))
                some = np.flatnonzero(_look_up(frequent, hashes) < 0)
                owner = np.searchsorted(first, some, side="right") - 1
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(owner)), pa.array(hashes[some].view(np.int64))], ["doc_id", "word"])

    scored = texts.mapInArrow(score, f"doc_id {id_type}, n_tokens bigint, frequent bigint, logs double, model double")
    joined = (
        texts.mapInArrow(rare, f"doc_id {id_type}, word bigint")
        .join(counts.select("word", F.log10(F.col("n") + 1).alias("log")), "word")
        .groupBy("doc_id")
        .agg(F.count("*").alias("rare"), F.sum("log").alias("rare_logs"))
    )
    total = float(np.log10(known.tokens + known.words + 1))
    logs = F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(joined, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("frequent") + F.coalesce("rare", F.lit(0))).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + logs - F.col("n_tokens") * total).alias("base_score"),
        (F.col("model") + logs).alias("score"),
    )
