"""From raw documents to tokens: a pipeline of five stages over a table of documents.

``run`` applies the stages in order. Each reads what the one before it has written as Parquet, so a
lost executor costs the work of one stage at most. Columns other than ``doc_id`` and ``text`` go through
unchanged whatever their names; only the last stage replaces those called ``token_ids`` and ``n_tokens``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ehr_harmonize.llm import bpe, decontamination, line_dedup, near_duplicates, toxicity
from ehr_harmonize.session import shared_dir


def _apply(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What the operator leaves of ``docs``, with their columns only.

    The other columns have neutral names meanwhile, so none is taken for one that the operator adds.
    """
    names = [n if n in ("doc_id", "text") else f"input_{i}" for i, n in enumerate(docs.columns)]
    return operator(docs.toDF(*names)).select(*names).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely toxic than not go. The labels in ``sf_dir`` teach the model."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.fit(docs, labels, grade="toxic")
    return _apply(docs, lambda d: toxicity.grade_severity(d, model).filter("NOT toxic"))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines found in ten documents or more go from all of them."""
    return _apply(docs, line_dedup.drop_common_lines)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return _apply(docs, near_duplicates.drop_near_duplicates)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark in ``sf_dir`` go."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _apply(docs, lambda d: decontamination.find_benchmark_passages(d, benchmark).filter("size(leaks) = 0"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents with their token ids."""
    return bpe.encode(docs, bpe.vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_common_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the encoded ones."""
    folder = shared_dir(spark, "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
