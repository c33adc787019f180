"""Comparing two releases of the same tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ids and indexes that shift when other rows of the same person come or go.
SHIFTING = ("dnx_hesin_id", "dnx_hesin_oper_id", "ins_index", "arr_index")


def table_diff(old: DataFrame, new: DataFrame, ignore: Collection[str] = SHIFTING) -> DataFrame:
    """Rows added and removed per person: (eid, n_added, n_removed).

    Repeats count, and NULL equals NULL. Old rows count -1 and new ones +1; one aggregation over the
    compared columns leaves what does not cancel out, so neither table is joined with the other.
    """
    columns = [c for c in new.columns if c not in ignore]
    signed = new.select(*columns, F.lit(1).alias("_sign")).union(old.select(*columns, F.lit(-1)))
    left = signed.groupBy(*columns).agg(F.sum("_sign").alias("_n")).filter("_n != 0")
    return left.groupBy("eid").agg(F.sum(F.greatest("_n", F.lit(0))).alias("n_added"),
                                   F.sum(F.greatest(-F.col("_n"), F.lit(0))).alias("n_removed"))


def release_diff(old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`table_diff` of every table in both releases, with its ``name``."""
    return reduce(DataFrame.union, [
        table_diff(old[name], new[name]).select(F.lit(name).alias("name"), "eid", "n_added", "n_removed")
        for name in new if name in old])
