"""Texts that are the same but for white space, found by merging sorted runs of digests.

Each input partition yields a run: one row per digest with its size and the best row so far. In
each round groups of runs meet and are merged into one, so a text that fills a third of the table
arrives anywhere as one row per run and never as a crowd.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ehr_harmonize.session import store

WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_white_space(text: Column) -> Column:
    return F.translate(text, WHITE_SPACE, "")


def _merge_runs(runs: DataFrame, fan_in: int) -> DataFrame:
    """One round: ``fan_in`` neighbouring runs become one, sorted by digest."""
    return (runs.groupBy("digest", "n_bytes", F.floor(F.col("run") / fan_in).alias("run"))
            .agg(F.min("best").alias("best"), F.sum("n").alias("n")))


def exact_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text",
                     fan_in: int = 16) -> DataFrame:
    """For every row: ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are identical without white space; a NULL text is an empty one. Of
    equal texts the row with the most characters stays, then the one with the smallest key (NULL
    last), then one of the repeated rows. ``text_sha256`` is the digest of the text without white
    space. Two texts count as equal only if the lengths agree as well as the digests.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    bare = without_white_space(whole)
    rows = store(documents.select(
        F.col(key).alias("key"), F.length(whole).alias("n_chars"), F.sha2(bare, 256).alias("digest"),
        F.octet_length(bare).alias("n_bytes"), F.spark_partition_id().alias("run"),
        F.monotonically_increasing_id().alias("row")))
    best = F.struct(-F.col("n_chars"), F.col("key").isNull(), "key", "row")
    merged = rows.select("digest", "n_bytes", "run", best.alias("best"), F.lit(1).alias("n"))
    runs = (rows.agg(F.max("run")).first()[0] or 0) + 1
    while True:
        merged = _merge_runs(merged, fan_in)
        runs = -(-runs // fan_in)
        if runs == 1:
            break
    groups = merged.select("digest", "n_bytes", F.col("best.key").alias("keep_id"),
                           F.col("best.row").alias("keep_row"), F.col("n").alias("group_size"))
    return rows.join(groups, ["digest", "n_bytes"]).select(
        F.col("key").alias(key), "keep_id", "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"), F.col("digest").alias("text_sha256"))
