"""Near copies of documents, found with probability MinHash.

A document is a weighted set of shingles (five words in a row). Each shingle's arrivals form a
Poisson process whose rate is its weight, and every arrival falls into a random register; a
register keeps the first one. Two documents agree in a register with the probability Jaccard
similarity of their shingles. Arrivals come in order of time, so a shingle is done once its next
one is later than all that the registers hold.

Documents are linked by their sets of shingles, in which a line counts once however often it is
repeated. So a document with repeated shingles has a second sketch in which all weigh the same; for the
others both are equal. Registers of such sketches agree with just the similarity that links are
judged by.

Documents that agree in all registers of a band meet in a bucket. No bucket is expanded into all
its pairs: members are first compared with the most central document in it, the one that meets
the most others. In a large group of copies this is the original, which links the rest. Buckets
whose members are still in different groups go on for as many rounds as it takes, so every pair that
meets in a bucket is compared or already in one group. Two documents that meet in several buckets are
compared in one of them only. Most texts in a crowded bucket resemble each other, but not enough. A
second, longer sketch of one bit per register tells them apart within the join, so only pairs close to
the threshold or above it are ever put together with their shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ehr_harmonize.llm import _text
from ehr_harmonize.session import store

SHINGLE_WORDS = 5
BANDS, ROWS = 20, 5
PIVOTS, GROWTH = 1, 8
# Members that one is compared with on average, up to which a round compares all that are left.
FEW = 1000
# A second sketch of 1024 registers, of which one bit each is kept.
SIGNS = [f"signs_{i}" for i in range(16)]


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all shingles, the row of each, and a hash of each row's whole word sequence.

    A text of fewer than five words is one shingle; a text without words has none.
    """
    words, offsets = _text.word_hashes(*_text.utf8(column))
    starts, rows = _text.windows(offsets, SHINGLE_WORDS)
    counts = np.diff(offsets)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    starts = np.append(starts, offsets[short])
    ends = np.append(starts[: len(rows)] + SHINGLE_WORDS, offsets[short + 1])
    return (_text.range_hashes(words, starts, ends), np.append(rows, short),
            _text.range_hashes(words, offsets[:-1], offsets[1:]))


def distinct(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's different hashes in order, their rows, and how often each occurs."""
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    first = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1]))[
        : len(hashes)])
    return hashes[first], rows[first], np.diff(np.append(first, len(hashes)))


def signatures(items: np.ndarray, rows: np.ndarray, weights: np.ndarray, n_rows: int,
               registers: int = BANDS * ROWS) -> np.ndarray:
    """For each row and register, 32 bits of the item that arrives first."""
    state = np.full((n_rows, registers), np.iinfo(np.uint64).max, np.uint64)
    time, draw = np.zeros(len(items)), items
    while len(items):
        draw = _text.mix(draw + np.uint64(0x9E3779B97F4A7C15))
        uniform = ((draw >> np.uint64(12)) + np.uint64(1)) * 2.0 ** -52
        time = time - np.log(uniform) / weights
        register = (_text.mix(draw) % np.uint64(registers)).astype(np.int64)
        arrival = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
        np.minimum.at(state.reshape(-1), rows * registers + register,
                      arrival | (items & np.uint64(0xFFFFFFFF)))
        latest = (state.max(1) >> np.uint64(32)).astype(np.uint32).view(np.float32)
        going = ~(time > latest[rows])  # an empty register is not a number, and never too early
        items, rows, weights = items[going], rows[going], weights[going]
        time, draw = time[going], draw[going]
    return (state & np.uint64(0xFFFFFFFF)).astype(np.uint64)


def _bands(state: np.ndarray) -> np.ndarray:
    """A hash for each band of each row's registers."""
    values = state.reshape(-1, ROWS) + np.uint64(1) << np.uint64(8)
    values[:, 0] += np.tile(np.arange(BANDS, dtype=np.uint64), len(state))
    starts = np.arange(len(values)) * ROWS
    return _text.range_hashes(values.reshape(-1), starts, starts + ROWS)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in _text.pieces(batches, "text", 2 << 20):
        hashes, rows, whole = shingles(piece.column("text"))
        items, rows, counts = distinct(hashes, rows)
        filled = np.unique(rows)
        bands = _bands(signatures(items, rows, np.ones(len(items)), piece.num_rows)[filled])
        repeating = np.unique(rows[counts > 1])
        again = np.isin(rows, repeating)
        weighted = signatures(items[again], np.searchsorted(repeating, rows[again]),
                              1 + np.log(counts[again]), len(repeating))
        bands, owners, _ = distinct(np.append(bands, _bands(weighted)),
                                    np.repeat(np.append(filled, repeating), BANDS))
        sizes = np.bincount(owners, minlength=piece.num_rows)
        lists = pa.ListArray.from_arrays(
            pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(bands.view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [piece.column("row"), piece.column("key"), piece.column("document"),
             pa.array(whole.view(np.int64)), lists],
            names=["row", "key", "document", "node", "bands"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The set of shingles of each text, and ``SIGNS``: bits that near copies mostly have in common."""
    for piece in _text.pieces(batches, "text"):
        items, rows, _ = distinct(*shingles(piece.column("text"))[:2])
        cuts = np.searchsorted(rows, np.arange(piece.num_rows + 1))
        # The upper halves of sorted hashes are sorted as well.
        packed = (items >> np.uint64(32)).astype(np.uint32)
        sets = [np.unique(packed[a:b]).tobytes() for a, b in zip(cuts, cuts[1:])]
        registers = signatures(items, rows, np.ones(len(items)), piece.num_rows, 64 * len(SIGNS))
        bits = np.packbits((_text.mix(registers) & np.uint64(1)).astype(bool), axis=1).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [piece.column("node"), pa.array(sets, pa.binary()), *map(pa.array, bits.T.copy())],
            names=["node", "shingles", *SIGNS])


def _similar(threshold: float):
    """Keep the pairs whose shingle sets have at least the Jaccard similarity ``threshold``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = (np.frombuffer(s.as_buffer(), np.uint32) for s in (a, b))
                both = np.sort(np.concatenate([x, y]), kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(shared >= threshold * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes of the links ``a``, ``b``.

    Each round takes the smallest label among the neighbours and then that label's own label, so
    the number of rounds grows with the logarithm of the longest path.
    """
    edges = store(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = store(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
                   .select("node", F.least("node", "m").alias("component")))
    while True:
        near = (edges.join(labels, edges.b == labels.node)
                .groupBy("a").agg(F.min("component").alias("near")))
        closer = (labels.join(near, labels.node == near.a)
                  .select("node", F.col("component").alias("old"),
                          F.least("component", "near").alias("component")))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        moved = store(closer.join(jump, "component", "left").select(
            "node", "old", F.least("component", F.coalesce("next", "component")).alias("component")))
        labels = moved.select("node", "component")
        if moved.filter("old != component").isEmpty():
            return labels


def _members(sketches: DataFrame) -> DataFrame:
    """Every bucket of several different texts, a row per member, with all buckets that this one is in
    and how many others it meets there.
    """
    nodes = sketches.filter(F.size("bands") > 0).groupBy("node").agg(F.first("bands").alias("bands"))
    buckets = store(nodes.select("node", F.explode("bands").alias("bucket")))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    members = store(buckets.join(shared, "bucket"))
    met = members.groupBy("node").agg(F.sum("n").alias("met"), F.collect_list("bucket").alias("buckets"))
    return members.join(met, "node").select("bucket", "node", "met", "buckets")


def _unsettled(members: DataFrame, components: DataFrame) -> DataFrame:
    """The members of buckets that hold more than one component, with their component's size there."""
    labelled = members.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    sizes = labelled.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("bucket").agg(F.count("*").alias("parts")).filter("parts > 1")
    return labelled.join(sizes.join(mixed.select("bucket"), "bucket"), ["bucket", "component"])


def _may_be_near(threshold: float) -> Column:
    """Whether ``SIGNS`` and ``pivot_*`` differ no more than in texts whose similarity is ``threshold``.

    Two texts differ in a bit if they differ in its register, every second time. Four standard deviations:
    one pair in 30,000 just at the threshold is missed, and none well above it.
    """
    n, share = 64 * len(SIGNS), (1 - threshold) / 2
    differ = sum(F.bit_count(F.col(s).bitwiseXOR(F.col(f"pivot_{s}"))) for s in SIGNS)
    return differ <= n * share + 4 * math.sqrt(n * share * (1 - share))


def _components(texts: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """``node`` and ``component`` of all texts that have a near copy with other words.

    A round compares some pivots of each bucket with all members in other components. After that a
    pivot has nothing left to be compared with there and leaves the bucket. Each round takes eight times
    as many pivots as the last, and the smallest components provide them first. Once few comparisons are
    left for each member, one round makes them all.
    """
    members = store(_members(sketches))
    signs = ", ".join(f"{s} long" for s in SIGNS)
    one_each = sketches.groupBy("node").agg(F.min("document").alias("document"))
    wanted = one_each.join(members.select("node").distinct(), "node", "left_semi")
    sets = store(texts.select("document", "text").join(wanted, "document")
                 .mapInArrow(_shingle_sets, f"node long, shingles binary, {signs}").dropDuplicates(["node"]))
    members = members.join(sets.select("node", *SIGNS), "node")
    set_a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    set_b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    links = components = None
    members = members.withColumns({"component": F.col("node"), "n": F.lit(1).cast("long")})
    n_pivots, last = PIVOTS, False
    traits = ["buckets", *SIGNS]
    while True:
        if last:
            pivots = members.select("bucket", F.col("node").alias("pivot"), F.col("component").alias("other"),
                                    *[F.col(t).alias(f"pivot_{t}") for t in traits])
        else:
            salt = F.pmod(F.xxhash64("node", "bucket"), F.lit(n_pivots))
            top = F.max(F.struct(-F.col("n"), "met", "node", "component", *traits)).alias("top")
            pivots = store(members.groupBy("bucket", salt.alias("salt")).agg(top).select(
                "bucket", F.col("top.node").alias("pivot"), F.col("top.component").alias("other"),
                *[F.col(f"top.{t}").alias(f"pivot_{t}") for t in traits]))
        once = F.array_min(F.array_intersect("buckets", "pivot_buckets")) == F.col("bucket")
        pairs = (members.join(pivots, "bucket").filter("component != other")
                 .filter("node < pivot" if last else "true").filter(_may_be_near(threshold)).filter(once)
                 .select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")))
        # Two pivots of one bucket meet twice.
        found = store((pairs if last else pairs.distinct()).join(set_a, "a").join(set_b, "b")
                      .mapInArrow(_similar(threshold), "a long, b long"))
        if components is None or not found.isEmpty():
            links = found if links is None else links.union(found)
            components = connected(links)
        if last:
            return components
        done = pivots.select("bucket", F.col("pivot").alias("node"))
        members = members.drop("component", "n").join(done, ["bucket", "node"], "left_anti")
        members = store(_unsettled(members, components))
        sizes = members.groupBy("bucket").agg(F.count("*").alias("n"))
        left = sizes.agg(F.sum(F.col("n") * F.col("n")) / F.sum("n")).first()[0]
        if left is None:
            return components
        last = left <= FEW
        n_pivots *= GROWTH


def _identity(key: str, text: str) -> Column:
    return F.xxhash64(F.col(key), F.coalesce(F.col(text), F.lit("")))


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text",
                    threshold: float = 0.8) -> DataFrame:
    """For every row the group it belongs to: ``group_id``, ``group_size`` and ``kept``.

    Texts are linked if their sets of five-word shingles have a Jaccard similarity of at least
    ``threshold``; a group holds all that links connect, and texts with the same words. Of each
    group the row with the smallest key stays (NULL last); ``group_id`` is that key. Texts without
    words, NULL included, are nobody's copies. ``document`` is a hash of key and text, by which
    :func:`drop_near_duplicates` finds the rows again.
    """
    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
                             _identity(key, text).alias("document"),
                             F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = dict(texts.dtypes)["key"]
    sketches = store(texts.mapInArrow(
        _sketch, f"row long, key {kind}, document long, node long, bands array<long>"))
    components = _components(texts, sketches, threshold)
    rows = (sketches.join(components, "node", "left")
            .select("row", "key", "document", F.size("bands").alias("n"),
                    F.coalesce("component", "node").alias("component")))
    rows = rows.select("row", "key", "document", "component",
                       F.when(F.col("n") == 0, F.col("row")).alias("alone"))
    # Stored, so that the join shuffles both sides and can spread a large group over several tasks.
    groups = store(rows.groupBy("component", "alone").agg(
        F.min(F.struct(F.col("key").isNull().alias("none"), "key", "row")).alias("best"),
        F.count("*").alias("group_size")))
    same = (rows.component == groups.component) & rows.alone.eqNullSafe(groups.alone)
    return rows.join(groups, same).select(
        rows.key.alias(key), F.col("best.key").alias("group_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "document")


@_text.plain_names
def drop_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text",
                         threshold: float = 0.8) -> DataFrame:
    """The documents without near copies: one row of each group, with all its columns.

    Every row without words stays, also if it repeats another one.
    """
    kept = near_duplicates(documents, key, text, threshold).filter("kept").select(
        F.col("document").alias("_document"))
    wordless = ~F.coalesce(F.col(text), F.lit("")).rlike(r"[^ \t\n\x0B\f\r]")
    return (documents.withColumns({"_document": _identity(key, text),
                                   "_alone": F.when(wordless, F.monotonically_increasing_id())})
            .join(kept, "_document", "left_semi").dropDuplicates(["_document", "_alone"])
            .drop("_document", "_alone"))
