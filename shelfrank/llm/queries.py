"""The corpus operators applied to the whole tables of one folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm import (
    alignment,
    boilerplate,
    bpe,
    contamination,
    credentials,
    infilling,
    jaccard,
    language_id,
    language_model,
    page_text,
    repeats,
    url_rules,
    vectors,
)
from shelfrank.llm.common import read_columns

SITE_RULES = (
    url_rules.site_rule("allow", "org", "/"),
    url_rules.site_rule("block", "example.org", "/es/"),
    url_rules.site_rule("allow", "com", "/fr/"),
    url_rules.site_rule("block", "example.org", "/en/1"),
    url_rules.site_rule("block", "com", "/de/"),
)


def site_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its source's boilerplate lines, and how many went."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "source", "text")
    return boilerplate.drop_boilerplate(docs, keep_copies=False)


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the bytes they decode to."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    ranks = bpe.default_ranks()
    return bpe.decode_ids(bpe.encode_texts(docs, ranks), ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_rules.judge_urls(read_columns(spark, tables_dir, "pages", "page_id", "url"), SITE_RULES)


def credential_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, all spans with their verdicts, and how many look live."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "source", "text")
    spans = credentials.find_credentials(docs)

    def listed(array: Column) -> Column:
        one = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))
        return F.array_join(F.transform(array, one), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return spans.select(
        "doc_id",
        *[number(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "loose")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["verdict"] == "live")).cast("long").alias("n_live"),
        F.array_join("spans.verdict", ",").alias("verdicts"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the rest are held out."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text", "lang")
    held_out = language_id.in_fold(F.col("doc_id"), 4, 2)
    network = language_id.train_languages(docs.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), language_id.predicted_language(F.col("text"), network).alias("language")
    ).select("doc_id", "held_out", "language.*")


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 35 words and more that the corpus repeats."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    return repeats.remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document: texts linked by four fifths of their five-word sequences."""
    return jaccard.near_duplicates(read_columns(spark, tables_dir, "documents", "doc_id", "text"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, exact or edited, with the alignment's score."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    return contamination.find_benchmark_text(docs, read_columns(spark, tables_dir, "benchmark", "item_id", "text"))


def near_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding among those of its label, at a cosine of 0.98."""
    rows = read_columns(spark, tables_dir, "embeddings", "vec_id", "embedding", "label")
    return vectors.near_vectors(rows).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them; the rest are held out."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    held_out = language_id.in_fold(F.col("doc_id"), 7, 2)
    scores = language_model.score_texts(docs, docs.where(~held_out))
    return scores.withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def token_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its links are."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    found = alignment.align_tokens(docs, *alignment.default_files(), digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, without menus, adverts and all else around it."""
    pages = read_columns(spark, tables_dir, "pages", "page_id", "url", "html")
    model = page_text.train_pages(pages)
    found = pages.select("page_id", "url", page_text.main_text(F.col("html"), model).alias("found"))
    return found.select("page_id", "url", "found.text", F.length("found.text").cast("long").alias("n_chars"), "found.score")


def infilling_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: its form, with digests of its text and of the rebuilt original."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    return infilling.example_digests(infilling.fill_in_middle(infilling.frame_texts(docs)))
