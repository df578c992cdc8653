"""From raw documents to token ids: the corpus operators in a row.

Each stage works on all documents that its predecessor kept, written as Parquet in
the cluster's shared folder and read again. All stages but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm import boilerplate, bpe, contamination, jaccard, language_id
from shelfrank.llm.common import broadcast_if_small, free_name, stored


# Texts handed to a Python worker at once. Spark's default counts rows, which is tens of megabytes of long
# texts in the executor and again in the worker; workers keep what they once took through all stages.
BATCH_BYTES = "4m"


def _bound_batches(spark: SparkSession) -> None:
    """Bound the session's batches for Python workers by their bytes."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def _without(docs: DataFrame, dropped: DataFrame, label: str) -> DataFrame:
    """The documents but for those with the ids in ``dropped``."""
    return docs.join(broadcast_if_small(stored(dropped.select("doc_id").distinct(), label)), "doc_id", "left_anti").select(
        docs.columns
    )


def _one_row_each(docs: DataFrame) -> DataFrame:
    """The documents with a single row of each id, the smallest of those that repeat it."""
    ids = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n_rows"))
    repeated = stored(ids.where("n_rows > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return docs
    rows = docs.join(broadcast_if_small(repeated), "doc_id", "left_semi").select(docs.columns)
    single = rows.groupBy("doc_id").agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*")
    return _without(docs, repeated, "repeated-documents").unionByName(single)


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts in no language, such as null ones and those without letters; fill in missing labels."""
    _bound_batches(spark)
    network = language_id.train_languages(docs)
    name = free_name(docs, "language")
    predicted = F.col(f"{name}.lang_pred")
    found = docs.withColumn(name, language_id.predicted_language(F.col("text"), network)).where(
        (predicted != language_id.UNKNOWN) | F.col("text").rlike(r"\p{L}")
    )
    known = F.when(predicted != language_id.UNKNOWN, predicted)
    return found.withColumn("lang", F.coalesce("lang", known)).select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut each source's boilerplate lines out of its documents."""
    return boilerplate.drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, in one row if rows repeat."""
    _bound_batches(spark)
    docs = _one_row_each(docs)
    groups = jaccard.near_duplicates(docs)
    return _without(docs, groups.where("doc_id <> component_id"), "near-duplicates")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, exact or edited."""
    _bound_batches(spark)
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return _without(docs, contamination.find_benchmark_text(docs, benchmark), "benchmark-text")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, with the text that they decode to."""
    _bound_batches(spark)
    return bpe.encode_texts(docs, bpe.default_ranks(), decode=True).select(
        "doc_id", "n_tokens", "ids", F.col("decoded").cast("string").alias("text")
    )


STAGES = [
    ("language", identify_language),
    ("boilerplate", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_text", drop_benchmark_text),
    ("token_ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
