"""Global row numbers and person batches without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task. Instead the rows are
range-partitioned and sorted (``orderBy``), tagged with ``monotonically_increasing_id`` (partition
index in the high bits, position in the low bits) and checkpointed so that the tags are fixed even
if executors are lost and stages rerun. One count per partition, a running sum over those few
rows and a broadcast join of that partition-sized table turn the tags into 1-based ordinals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ehr_harmonize.session import ensure_checkpoint_dir

_TAG = "_ord_tag"
_PART = "_ord_part"
_OFFSET = "_ord_offset"


def global_ordinal(df: DataFrame, order: Sequence[Column | str], name: str = "ordinal",
                   checkpoint: bool = True) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` across the whole table.

    ``order`` must be a total order (unique keys) for positions to be reproducible.
    """
    ordered = df.orderBy(*order).withColumn(_TAG, F.monotonically_increasing_id())
    if checkpoint:
        ensure_checkpoint_dir(df.sparkSession)
        ordered = ordered.checkpoint(eager=True)
    ordered = ordered.withColumn(_PART, F.shiftright(F.col(_TAG), 33))
    # One row per partition: its size bound is the partition count, so broadcasting it is safe.
    counts = ordered.groupBy(_PART).agg(F.count(F.lit(1)).alias("_ord_n"))
    offsets = counts.select(
        _PART,
        F.coalesce(F.sum("_ord_n").over(
            Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).cast("long").alias(_OFFSET))
    local = F.col(_TAG) - F.shiftleft(F.col(_PART), 33)
    return (ordered.join(F.broadcast(offsets), _PART, "inner")
            .withColumn(name, (F.col(_OFFSET) + local + 1).cast("long"))
            .drop(_TAG, _PART, _OFFSET))


def assign_batches(ids: DataFrame, key: str, size: int, name: str = "batch") -> DataFrame:
    """Cut the distinct ``key`` values, in ascending order, into numbered batches of ``size``.

    Returns (key, batch) with batch = floor((position - 1) / size), from 0.
    """
    if size < 1:
        raise ValueError("batch size must be at least 1")
    distinct = ids.select(key).filter(F.col(key).isNotNull()).distinct()
    numbered = global_ordinal(distinct, [F.col(key).asc()], "_position")
    return numbered.select(
        key, F.floor((F.col("_position") - 1) / F.lit(size)).cast("long").alias(name))
