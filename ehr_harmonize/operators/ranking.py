"""Per-person ranks and positions that stay parallel when one person has very many rows.

A plain ``row_number().over(partitionBy(person))`` sends every row of a person to one task. Here
the work is split in two levels:

* Rows are partitioned by (person, date). The position inside a date comes from a window over that
  partition, so a person's rows spread over as many tasks as the person has dates.
* The same partitioning feeds a count per (person, date). A small window over these groups (at most
  one row per person and calendar day) gives the dense rank of the date and the number of the
  person's rows on earlier dates.

The row number within the person is the earlier count plus the position inside the date. The
rows themselves are shuffled once, by (person, date). The counts are aggregated map-side from a
second, column-pruned read of the input, so only partial counts (one row per group and map task)
cross the network. Column pruning makes the two reads differ, so Spark cannot reuse one for the
other: an input built by joins that shuffle is stored first (``stored=True``) and both reads
scan the stored copy instead of repeating those shuffles. The small group table is
shuffled by person for its window and back by (person, date) to meet the rows, which keep their
partitioning. NULL dates form their own group, ordered first or last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ehr_harmonize.session import materialize

_IS_NULL = "_rk_null"
_VALUE = "_rk_value"
_WITHIN = "_rk_within"
_COUNT = "_rk_n"


def _sentinel(df: DataFrame, key: str) -> Column:
    """A non-NULL stand-in of the key's own type; the NULL flag keeps groups exact."""
    dtype = df.schema[key].dataType.simpleString()
    if dtype == "date":
        return F.lit("1970-01-01").cast("date")
    if dtype.startswith("timestamp"):
        return F.lit("1970-01-01 00:00:00").cast(dtype)
    if dtype == "string":
        return F.lit("")
    return F.lit(0).cast(dtype)


def rank_within(df: DataFrame, by: Sequence[str], key: str, order: Sequence[Column] = (),
                nulls_first: bool = True, dense: str | None = None, row: str | None = None,
                within: str | None = None, stored: bool = False) -> DataFrame:
    """Add ranks of ``key`` inside each ``by`` group.

    * ``dense``  - dense rank (from 1) of ``key`` within ``by``.
    * ``row``    - row number (from 1) within ``by`` ordered by ``key`` then ``order``.
    * ``within`` - row number (from 1) within (``by``, ``key``) ordered by ``order``.

    ``order`` should make rows unique if deterministic positions are wanted. ``stored`` first
    checkpoints ``df`` (running its plan once, now), for inputs that are costly to compute.
    """
    by = list(by)
    if stored:
        df = materialize(df)
    keyed = df.withColumn(_IS_NULL, F.col(key).isNull()).withColumn(
        _VALUE, F.coalesce(F.col(key), _sentinel(df, key)))
    group_cols = [*by, _IS_NULL, _VALUE]
    inner = Window.partitionBy(*group_cols).orderBy(*(list(order) or [F.lit(1)]))
    # Input that a join has already dealt by person would otherwise stay that way for the window.
    rows = keyed.repartition(*group_cols).withColumn(_WITHIN, F.row_number().over(inner).cast("long"))

    null_order = F.col(_IS_NULL).desc() if nulls_first else F.col(_IS_NULL).asc()
    outer = Window.partitionBy(*by).orderBy(null_order, F.col(_VALUE).asc())
    groups = keyed.groupBy(*group_cols).agg(F.count(F.lit(1)).alias(_COUNT))
    groups = groups.select(
        *group_cols,
        F.row_number().over(outer).cast("long").alias("_rk_dense"),
        F.coalesce(
            F.sum(_COUNT).over(outer.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).cast("long").alias("_rk_before"))

    out = rows.join(groups, group_cols, "inner")
    if dense:
        out = out.withColumn(dense, F.col("_rk_dense"))
    if row:
        out = out.withColumn(row, F.col("_rk_before") + F.col(_WITHIN))
    if within:
        out = out.withColumn(within, F.col(_WITHIN))
    return out.drop(_IS_NULL, _VALUE, _WITHIN, "_rk_dense", "_rk_before")

