"""Ordered lookups: reduce a lookup with repeated keys to one row per key by its file position.

Lookup files are ordered and their first (or last) matching line wins. Spark keeps no row order,
so every lookup carries an explicit position and is reduced with ``min_by``/``max_by`` before it
is joined; the join then never adds rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_by_position(lookup: DataFrame, key: Column, value: Column, position: str,
                      keep: str = "first", key_name: str = "key",
                      value_name: str = "value") -> DataFrame:
    """One row per ``key``: the ``value`` of its first (or last) line by ``position``."""
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    pick = F.min_by if keep == "first" else F.max_by
    return (lookup.select(key.alias(key_name), value.alias("_lk_value"), F.col(position))
            .filter(F.col(key_name).isNotNull())
            .groupBy(key_name)
            .agg(pick("_lk_value", position).alias(value_name)))
