"""Chat pairs for preference training.

The turns that a chosen and a rejected conversation share from the start are the prompt and are
rendered once. What follows are the two completions, in which only the assistant's turns count for
the loss. A pair is one row; only very long conversations are cut into several, so that no row and
no task has to hold one as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ehr_harmonize.session import store

# Characters in a row of a very long pair, not counting its last turn.
CHUNK_CHARS = 1 << 22


def render(role: Column, text: Column) -> Column:
    return F.concat(F.lit("<|"), role, F.lit("|>\n"), text, F.lit("\n"))


def _place(*columns: str) -> Column:
    """What turns are ordered by; those without a number come after the others."""
    return F.struct(F.col("turn").isNull().alias("unnumbered"), *columns)


def _turns(conversations: DataFrame, key: str, chosen: bool) -> DataFrame:
    role = F.coalesce("role", F.lit("user"))
    return conversations.dropna(subset=[key]).select(
        F.col(key).alias("pair"), "turn", (role == "assistant").alias("answer"),
        render(role, F.coalesce("text", F.lit(""))).alias("rendered"),
        F.lit(chosen).alias("chosen"), F.lit(not chosen).alias("rejected"))


def preference_turns(chosen: DataFrame, rejected: DataFrame, key: str = "conv_id",
                     together: bool = False) -> DataFrame:
    """Rendered turns of each pair: ``part`` (prompt, chosen or rejected), ``turn``, ``rendered``
    and ``trained``, which says whether the turn counts for the loss.

    Both inputs have ``turn``, ``role`` and ``text``; conversations with the same ``key`` are a
    pair. Different turns with the same number follow each other in the order of ``rendered``, that
    is by role and text; rows that repeat a turn as a whole count once. The prompt ends before the
    first turn that differs or is missing on one side; if there is none, all turns are prompt. A NULL
    role is the user's, a NULL text is empty, turns without a number follow the others; rows without key
    are left out. A conversation without a partner has no prompt. ``together`` keeps each pair in one partition, which saves
    shuffles if none is very long.
    """
    said = _turns(chosen, key, True).union(_turns(rejected, key, False))
    if together:
        said = said.repartition("pair")
    both = said.groupBy("pair", "turn", "answer", "rendered").agg(
        F.max("chosen").alias("chosen"), F.max("rejected").alias("rejected"))
    place = _place("turn", "rendered")
    split = both.groupBy("pair").agg(
        F.min(F.when(~(F.col("chosen") & F.col("rejected")), place)).alias("differs"))
    shared = F.col("differs").isNull() | (place < F.col("differs"))
    sides = F.array(*(F.when(F.col(s), F.lit(s)) for s in ("chosen", "rejected")))
    return (both.join(split, "pair")
            .select("pair", F.explode(F.when(shared, F.array(F.lit("prompt"))).otherwise(sides))
                    .alias("part"), "turn", "rendered", "answer").filter("part IS NOT NULL")
            .select(F.col("pair").alias(key), "part", "turn", "rendered",
                    ((F.col("part") != "prompt") & F.col("answer")).alias("trained")))


def assemble(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row for each pair and ``chunk``: ``prompt``, ``chosen``, ``rejected`` and the masks of the
    latter two.

    A mask lists the lengths of the completion's turns in characters and whether each is trained.
    Turns without a ``chunk`` belong to the first.
    """
    if "chunk" not in turns.columns:
        turns = turns.withColumn("chunk", F.lit(0).cast("long"))
    said = _place("turn", "rendered", "trained")
    parts = [F.sort_array(F.collect_list(F.when(F.col("part") == p, said))).alias(p)
             for p in ("prompt", "chosen", "rejected")]

    def mask(name: str) -> Column:
        return F.transform(name, lambda t: F.struct(F.length(t.rendered).alias("n_chars"),
                                                    t.trained.alias("trained")))

    return turns.groupBy(key, "chunk").agg(*parts).select(
        key, "chunk",
        *(F.array_join(F.col(p).rendered, "").alias(p) for p in ("prompt", "chosen", "rejected")),
        mask("chosen").alias("chosen_mask"), mask("rejected").alias("rejected_mask"))


def _chunks(turns: DataFrame, key: str, size: int) -> DataFrame:
    """Number the chunks of each pair from 0, so that one holds ``size`` characters and a turn at most.

    The turns are sorted over all partitions; each adds up its own lengths and those of the
    partitions before it. A turn counts as ``size`` at most, so no number is left out.
    """
    order = [F.col("turn").asc_nulls_last(), "rendered", "part"]
    placed = store(turns.repartitionByRange(key, *order).withColumns({
        "piece": F.spark_partition_id(), "n_chars": F.least(F.length("rendered"), F.lit(size))}))
    before = Window.partitionBy(key).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = placed.groupBy(key, "piece").agg(F.sum("n_chars").alias("n")).select(
        key, "piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy(key, "piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("n_chars").over(inside), F.lit(0))
    return placed.join(pieces, [key, "piece"]).withColumn("chunk", F.floor(start / size))


def preference_pairs(chosen: DataFrame, rejected: DataFrame, key: str = "conv_id",
                     chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """The pairs of :func:`preference_turns` as rows of :func:`assemble`.

    A pair with more than ``chunk_chars`` characters of text has several rows, numbered by ``chunk``.
    Joined in that order, their prompts, completions and masks are those of the whole pair.
    """
    sizes = [side.select(key, F.length("text").alias("n")) for side in (chosen, rejected)]
    long = store(sizes[0].union(sizes[1]).groupBy(key).agg(F.sum("n").alias("n"))
                 .filter(F.col("n") > chunk_chars).dropna(subset=[key]).select(key))
    if long.isEmpty():
        return assemble(preference_turns(chosen, rejected, key, together=True), key)
    usual = preference_turns(*(side.join(long, key, "left_anti") for side in (chosen, rejected)), key,
                             together=True)
    others = preference_turns(*(side.join(long, key, "left_semi") for side in (chosen, rejected)), key)
    return assemble(usual, key).union(assemble(_chunks(others, key, chunk_chars), key))
