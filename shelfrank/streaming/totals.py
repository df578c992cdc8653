"""Running totals over a stream, exact and restart-safe, with no unbounded state.

Each micro-batch is aggregated on its keys and the partial result is written
under ``batch=<id>`` of a delta folder, replacing any earlier attempt of the
same batch: a replayed batch after a failure rewrites the same rows, so
nothing is counted twice, and the checkpoint makes a restart resume after the
last committed batch. Reading sums the partials per key. Lines count however
late they arrive, since no watermark ever closes a key.

So that reads do not grow with the number of micro-batches, ``compact``
folds all partials up to a batch into one summed table
(``compacted/through=<id>``); readers then take the newest compacted table
plus the batches after it. Nothing is deleted: superseded batch folders stay
until their owner removes them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfrank.sinks import filesystem as fsys


def partial_writer(deltas_dir: str, keys: Sequence[str | Column], aggs: Sequence[Column]) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that stores one batch's partial aggregates idempotently."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.groupBy(*keys)
            .agg(*aggs)
            .write.mode("overwrite")
            .parquet(f"{deltas_dir}/batch={batch_id}")
        )

    return write


def run_partials(stream: DataFrame, deltas_dir: str, checkpoint_dir: str, keys, aggs, once: bool = True) -> StreamingQuery:
    """Start the stream writing per-batch partial aggregates to ``deltas_dir``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(partial_writer(deltas_dir, keys, aggs))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def _batches(spark: SparkSession, deltas_dir: str) -> list[int]:
    """Committed batches: folders whose write finished (a batch being written is skipped)."""
    ids = sorted(int(n[6:]) for n in fsys.list_names(spark, deltas_dir) if n.startswith("batch=") and n[6:].isdigit())
    return [b for b in ids if fsys.exists(spark, f"{deltas_dir}/batch={b}/_SUCCESS")]


def _latest_compaction(spark: SparkSession, deltas_dir: str) -> int | None:
    done = [int(n[8:]) for n in fsys.list_names(spark, f"{deltas_dir}/compacted")
            if n.startswith("through=") and fsys.exists(spark, f"{deltas_dir}/compacted/{n}/_SUCCESS")]
    return max(done) if done else None


def _open_folders(spark: SparkSession, deltas_dir: str) -> tuple[int | None, list[str]]:
    """The last committed batch, and the folders still to be summed: the newest
    compacted table, if any, and every batch written after it."""
    through = _latest_compaction(spark, deltas_dir)
    batches = _batches(spark, deltas_dir)
    folders = [f"{deltas_dir}/batch={b}" for b in batches if through is None or b > through]
    if through is not None:
        folders.append(f"{deltas_dir}/compacted/through={through}")
    return max([*batches, *([] if through is None else [through])], default=None), folders


def read_partials(spark: SparkSession, deltas_dir: str, schema: StructType) -> DataFrame:
    """The stored partials still to be summed, in one scan."""
    _, folders = _open_folders(spark, deltas_dir)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def compact(spark: SparkSession, deltas_dir: str, schema: StructType, keys: Sequence[str], merges: Sequence[Column]) -> int | None:
    """Fold the partials written so far into one summed table; returns the last batch folded.

    ``merges`` re-aggregate the partial columns (sums of sums, maxima of maxima)
    under their own names. Safe to run while the stream runs: only batches that
    exist when it starts are folded, and readers switch to the new table only
    once it is complete.
    """
    through, folders = _open_folders(spark, deltas_dir)
    if len(folders) > 1:
        partials = spark.read.schema(schema).parquet(*folders)
        partials.groupBy(*keys).agg(*merges).write.mode("overwrite").parquet(f"{deltas_dir}/compacted/through={through}")
    return through
