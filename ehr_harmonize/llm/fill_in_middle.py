"""Texts rearranged for fill-in-the-middle training: the model sees both ends and writes the middle.

A text of n code points is cut in two places. Both cuts, the order of the parts and whether a text is
rearranged at all follow from a hash of its key, so a rerun gives the same result. One regular
expression per row with two counted, possessive groups captures prefix, middle and suffix at once, and
the replacement puts them in their new order. All of it runs inside Spark, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK = 4096


def code_points(text: Column) -> Column:
    """Number of code points, counted in blocks and then singly, so long texts take little memory."""
    blocks = F.regexp_count(text, F.lit(f"(?s).{{{BLOCK}}}+"))
    rest = F.substring(text, blocks * BLOCK + 1, F.lit(BLOCK))
    return (blocks.cast("long") * BLOCK + F.regexp_count(rest, F.lit("(?s)."))).cast("long")


def _draws(key: Column, seed: str) -> list[Column]:
    """Four unsigned 32-bit numbers from the SHA-256 digest of seed and key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(documents: DataFrame, key: str = "doc_id", text: str = "text", seed: str = "1",
                   rearranged_percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """One row per document: its key and ``n``, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    ``n`` counts code points. ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``: texts that are empty or NULL, hold one of the three markers, or are among
    those that stay as they are; ``output`` is then the text, with NULL lengths. Repeated rows have
    equal results, and so have rows whose key is NULL and whose texts are equal. No row is lost.
    """
    cut_a, cut_b, stays, order = _draws(F.col("_key"), seed)
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains("_text", F.lit(marker))
    rows = documents.select(F.col(f"`{key}`").alias("_key"),
                            F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("_text"))
    rows = rows.withColumn("n", code_points(F.col("_text")))
    cuts = [cut % (F.col("n") + 1) for cut in (cut_a, cut_b)]
    rows = rows.select(
        "_key", "_text", "n", F.least(*cuts).alias("_first"), F.greatest(*cuts).alias("_second"),
        F.when((F.col("n") == 0) | marked | (stays % 100 >= rearranged_percent), "plain")
        .when(order % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"))
    middle = F.col("_second") - F.col("_first")
    pattern = F.format_string(r"(?s)\A(.{%d}+)(.{%d}+)(.*+)\z", F.col("_first"), middle)
    arranged = F.when(F.col("form") == "spm", f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2").otherwise(
        f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2")
    plain = F.col("form") == "plain"
    return rows.select(
        F.col("_key").alias(key), "n", "form", F.when(~plain, F.col("_first")).alias("prefix_chars"),
        F.when(~plain, middle).alias("middle_chars"),
        F.when(plain, F.col("_text")).otherwise(F.regexp_replace("_text", pattern, arranged))
        .alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The original text of an ``output``. No text between the markers holds one of them."""
    def ordered(*markers: str) -> Column:
        return F.lit(r"(?s)\A" + "".join(f"{m}(.*?)" for m in markers[:-1]) + markers[-1] + r"(.*+)\z")

    return (F.when(form == "psm", F.regexp_replace(output, ordered(PREFIX, SUFFIX, MIDDLE), F.lit("$1$3$2")))
            .when(form == "spm", F.regexp_replace(output, ordered(SUFFIX, PREFIX, MIDDLE), F.lit("$2$3$1")))
            .otherwise(output))
