"""Embedding vectors linked by cosine similarity, found with the signs of random projections.

Which side of a random hyperplane two vectors lie on agrees the more often the smaller the angle
between them. Each of several tables puts the vectors that agree on a number of hyperplanes into one
bucket. The numbers of hyperplanes and tables follow from the number of vectors, so that buckets stay
small and a pair just at the threshold is found with the same probability in a table of any size. 256
more signs estimate the angle of vectors that meet, so that nearly all others are ruled out early.

Groups of near copies are not expanded into pairs. Vectors within half the angle of a common centre
form a cell, and all vectors in a cell are linked. Cells that meet in a bucket are compared by
their centres: the angle between these and the radius of both cells mostly tell whether all of
their members are linked or none. Only where they do not, members are compared one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ehr_harmonize.llm.near_duplicates import connected
from ehr_harmonize.session import store

SIGNS = ["signs_0", "signs_1", "signs_2", "signs_3"]
# Angles computed in double precision may be off by this much.
SLACK = 1e-7


def tables_for(n_vectors: int, threshold: float, recall: float, bucket: int = 8) -> tuple[int, int]:
    """Hyperplanes per table and number of tables, so that a bucket has about ``bucket`` vectors.

    A pair with cosine ``threshold`` meets in at least one table with probability ``recall``.
    """
    bits = min(max(math.ceil(math.log2(max(n_vectors, 1) / bucket)), 4), 62)
    meets = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - meets))


def _matrix(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists in a row, each list scaled to length one, and their offsets."""
    offsets = column.offsets.to_numpy().astype(np.int64)
    values = column.values.to_numpy(zero_copy_only=False)[offsets[0]: offsets[-1]]
    offsets = offsets - offsets[0]
    rows = np.repeat(np.arange(len(column)), np.diff(offsets))
    values = values / np.maximum.reduceat(np.abs(values), offsets[:-1])[rows]
    return values / np.sqrt(np.add.reduceat(values * values, offsets[:-1]))[rows], offsets


def _sketch(bits: int, tables: int):
    """The bucket of each vector in every table, and 256 more signs."""
    planes: dict[int, np.ndarray] = {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values, offsets = _matrix(batch.column("vector"))
            width = np.diff(offsets)
            buckets = np.zeros((batch.num_rows, tables), np.int64)
            signs = np.zeros((batch.num_rows, len(SIGNS)), np.int64)
            for n in np.unique(width):
                if n not in planes:
                    planes[n] = np.random.default_rng(int(n)).standard_normal(
                        (int(n), tables * bits + 64 * len(SIGNS)))
                rows = np.flatnonzero(width == n)
                step = max((1 << 22) // planes[n].shape[1], 1)
                for part in (rows[i: i + step] for i in range(0, len(rows), step)):
                    side = values[offsets[part][:, None] + np.arange(n)] @ planes[n] > 0
                    codes = side[:, : tables * bits].reshape(len(part), tables, bits)
                    buckets[part] = codes @ (np.int64(1) << np.arange(bits, dtype=np.int64))
                    packed = np.packbits(side[:, tables * bits:], axis=1)
                    signs[part] = packed.view(np.int64)
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * tables), pa.array(buckets.reshape(-1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array(width), lists, *map(pa.array, signs.T.copy())],
                names=["node", "width", "codes", *SIGNS])

    return run


def _angles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``vector_a`` and ``vector_b`` by their cosine and the angle between them."""
    for batch in batches:
        if batch.num_rows:
            (a, offsets), (b, _) = _matrix(batch.column("vector_a")), _matrix(batch.column("vector_b"))
            cosine = np.add.reduceat(a * b, offsets[:-1])
            angle = np.arccos(np.clip(cosine, -1, 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(cosine), pa.array(angle)],
                names=["a", "b", "cosine", "angle"])


def _compare(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``a``, ``b``, ``cosine`` and ``angle`` for pairs ``a``, ``b`` of nodes."""
    for side in "ab":
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("vector").alias(f"vector_{side}")), side)
    return pairs.mapInArrow(_angles, "a long, b long, cosine double, angle double")


def _may_be_within(angle: Column) -> Column:
    """Whether the signs of ``SIGNS`` and ``other_*`` differ no more than vectors at ``angle`` ever do.

    Five standard deviations: one such pair in three million is missed.
    """
    differ = sum(F.bit_count(F.col(s).bitwiseXOR(F.col(f"other_{s}"))) for s in SIGNS)
    share = F.least(angle / math.pi, F.lit(1.0))
    n = 64 * len(SIGNS)
    return differ <= n * share + 5 * F.sqrt(n * share * (1 - share)) + 1


def _others(df: DataFrame, *columns: str) -> DataFrame:
    return df.select("bucket", *[F.col(c).alias(f"other_{c}") for c in [*columns, *SIGNS]])


def _cells(sketches: DataFrame, nodes: DataFrame, limit: float) -> DataFrame:
    """For every node the centre of its ``cell`` and the ``angle`` to it, at most half of ``limit``."""
    placed = sketches.select("node", F.explode("buckets").alias("bucket"), *SIGNS)
    first = placed.groupBy("bucket").agg(F.min(F.struct("node", *SIGNS)).alias("first"), F.count("*").alias("n"))
    centres = _others(first.filter("n > 1").select("bucket", "first.*"), "node")
    pairs = (placed.join(centres, "bucket").filter("node != other_node")
             .filter(_may_be_within(F.lit(limit / 2)))
             .select(F.col("node").alias("a"), F.col("other_node").alias("b")).distinct())
    near = (_compare(pairs, nodes).filter(F.col("angle") <= limit / 2 - SLACK)
            .groupBy("a").agg(F.min(F.struct("b", "angle")).alias("centre")))
    # The first of a group has no centre before it and is the centre of its own cell.
    return sketches.select("node").join(near, sketches.node == near.a, "left").select(
        "node", F.coalesce("centre.b", "node").alias("cell"),
        F.coalesce("centre.angle", F.lit(0.0)).alias("angle"))


def _links(nodes: DataFrame, threshold: float, recall: float) -> tuple[DataFrame, DataFrame]:
    """``node`` and ``n_links`` (rows linked with it), and ``node`` and ``component`` of the linked ones."""
    limit = math.acos(threshold)
    bits, tables = tables_for(nodes.count(), threshold, recall)
    sketched = nodes.select("node", "vector").mapInArrow(
        _sketch(bits, tables), "node long, width long, codes array<long>, "
        + ", ".join(f"{s} long" for s in SIGNS))
    sketches = store(sketched.select(
        "node", F.transform("codes", lambda code, table: F.xxhash64("width", table, code)).alias("buckets"),
        *SIGNS))
    members = store(_cells(sketches, nodes, limit).join(nodes.select("node", "copies"), "node"))
    cells = store(members.groupBy("cell").agg(F.sum("copies").alias("copies"), F.max("angle").alias("radius"))
                  .join(sketches.select(F.col("node").alias("cell"), *SIGNS), "cell"))
    placed = (sketches.select("node", "buckets").join(members.select("node", "cell"), "node")
              .select("cell", F.explode("buckets").alias("bucket")).distinct()
              .join(cells.drop("copies"), "cell"))
    pairs = (placed.join(_others(placed, "cell", "radius"), "bucket").filter("cell < other_cell")
             .filter(_may_be_within(F.col("radius") + F.col("other_radius") + limit))
             .select(F.col("cell").alias("a"), F.col("other_cell").alias("b")).distinct())
    compared = _compare(pairs, nodes)
    for side in "ab":
        compared = compared.join(cells.select(F.col("cell").alias(side), F.col("copies").alias(f"copies_{side}"),
                                              F.col("radius").alias(f"radius_{side}")), side)
    spread = F.col("radius_a") + F.col("radius_b") + SLACK
    met = store(compared.filter(F.col("angle") <= limit + spread).withColumn(
        "all", F.col("angle") <= limit - spread))
    whole = met.filter("all")
    by_cell = (whole.select(F.col("a").alias("cell"), F.col("copies_b").alias("n"))
               .union(whole.select("b", "copies_a")).groupBy("cell").agg(F.sum("n").alias("n_cells")))
    single = met.filter("NOT all").select(F.col("a").alias("cell_a"), F.col("b").alias("cell_b"))
    for side in "ab":
        single = single.join(members.select(F.col("cell").alias(f"cell_{side}"), F.col("node").alias(side)),
                             f"cell_{side}")
    linked = store(_compare(single.select("a", "b"), nodes).filter(F.col("cosine") >= threshold).select("a", "b"))
    both = linked.union(linked.select("b", "a"))
    by_node = (both.join(nodes.select(F.col("node").alias("b"), "copies"), "b")
               .groupBy(F.col("a").alias("node")).agg(F.sum("copies").alias("n_single")))
    n_links = (members.join(cells.select("cell", F.col("copies").alias("n_cell")), "cell")
               .join(by_cell, "cell", "left").join(by_node, "node", "left")
               .select("node", (F.col("n_cell") - 1 + F.coalesce("n_cells", F.lit(0))
                                + F.coalesce("n_single", F.lit(0))).alias("n_links")))
    # Centres stand for their cells: whatever is linked with one member is connected with all.
    components = connected(members.select(F.col("node").alias("a"), F.col("cell").alias("b"))
                           .union(whole.select("a", "b")).union(linked))
    return n_links, components


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                 threshold: float = 0.9, recall: float = 0.99) -> DataFrame:
    """For every row ``key``, ``n_links``, ``component_id`` and ``kept``.

    Rows are linked if the cosine of their vectors, in double precision, is at least ``threshold``
    (above 0); a pair just at the threshold is found with probability ``recall``, closer ones more surely.
    ``n_links`` counts other rows, equal ones included. ``component_id`` is the smallest key that links
    lead to, the row's own included, and ``kept`` tells whether that is its own. Vectors that are
    NULL, empty or zero, or hold NULL or non-finite values, link with nothing; nor do vectors of
    different lengths. NULL keys come after all others. An empty table has an empty result.
    """
    values = F.transform(F.col(f"`{vector}`"), lambda x: x.cast("double") + F.lit(0.0))
    sound = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(
        values, lambda x: x != 0)
    rows = vectors.select(F.col(f"`{key}`").alias("key"), F.when(sound, values).alias("vector")).withColumn(
        "node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    nodes = store(rows.filter("node IS NOT NULL").groupBy("node").agg(
        F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("key").alias("first_key")))
    n_links, components = _links(nodes, threshold, recall)
    grouped = nodes.select("node", "first_key").join(n_links, "node").join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    smallest = grouped.groupBy("component").agg(F.min("first_key").alias("component_id"))
    found = store(grouped.join(smallest, "component").select("node", "n_links", "component_id"))
    return rows.select("key", "node").join(found, "node", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("node").isNull(), F.col("key")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col(f"`{key}`").eqNullSafe(F.col("component_id")))
