"""One ``(spark, root) -> DataFrame`` entry point per operation over the text tables in ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ehr_harmonize.llm import backoff_scores, bpe, decontamination, exact_duplicates as exact
from ehr_harmonize.llm import fill_in_middle as fim, line_dedup
from ehr_harmonize.llm import near_duplicates as near, near_vectors, repeated_passages, toxicity, url_filter

# Spanish pages and the first English ones of one site are blocked within an allowed domain.
URL_RULES = [
    url_filter.Rule.parse("allow", "org/"),
    url_filter.Rule.parse("block", "example.org/es/"),
    url_filter.Rule.parse("block", "example.org/en/1"),
    url_filter.Rule.parse("allow", "com/fr/"),
    url_filter.Rule.parse("block", "com/de/"),
]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document and decode it again; digests of the ids and of the decoded text."""
    vocabulary = bpe.vocabulary_path()
    documents = _table(spark, root, "documents").select("doc_id", "text")
    encoded = bpe.encode(documents, vocabulary).drop("text")
    return bpe.decode(encoded, vocabulary).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def filter_urls(spark: SparkSession, root: str) -> DataFrame:
    """The verdict of the allow and block rules on every page's address."""
    pages = _table(spark, root, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).drop("url")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the document that stands for all texts equal to its own."""
    return exact.exact_duplicates(_table(spark, root, "documents"))


def drop_common_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines counted and dropped in each document, and a digest of the text that is left."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    return line_dedup.drop_common_lines(documents).select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def grade_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    model = toxicity.fit(documents, _table(spark, root, "labels"), grade="toxic")
    return toxicity.grade_severity(documents, model).drop("text")


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark passages that every document holds."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_passages(documents, _table(spark, root, "benchmark"))
    return found.select("doc_id", (F.size("leaks") > 0).alias("contaminated"), "leaks")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near.near_duplicates(_table(spark, root, "documents")).drop("document")


def cut_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words counted and removed in each document, and a digest of the words that are left."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    return repeated_passages.cut_repeated_passages(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def score_wording(spark: SparkSession, root: str) -> DataFrame:
    """How usual every document's wording is among the other documents."""
    return backoff_scores.backoff_scores(_table(spark, root, "documents"))


def link_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links of every embedding vector with similar ones, and the group that they connect it to."""
    return near_vectors.near_vectors(_table(spark, root, "embeddings").select("vec_id", "embedding"))


def fill_in_middle(spark: SparkSession, root: str) -> DataFrame:
    """Where every document is cut for fill-in-the-middle training; digests of the result and of the text."""
    return fim.fill_in_middle(_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fim.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
