"""Scanning the record tables: one Parquet dataset per table under a root folder."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ehr_harmonize import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` and cast it to the declared schema.

    Only declared columns are selected, so the Parquet scan reads just those; filters applied later
    are pushed into the scan by the optimizer.
    """
    schema = schema or schemas.INPUTS[name]
    df = spark.read.parquet(table_path(root, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Cdm(Mapping[str, DataFrame]):
    """Lazily scanned tables of one dataset, addressed by name like a dict.

    A table is listed and scanned only when a pipeline first asks for it. ``overrides`` replaces a
    table by a DataFrame (a stream, a merged update or a hand-made fixture).
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 overrides: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._tables: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.root is None or name not in schemas.INPUTS:
                raise KeyError(name)
            self._tables[name] = scan_table(self.spark, self.root, name)
        return self._tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(schemas.INPUTS if self.root is not None else self._tables)

    def __len__(self) -> int:
        return len(list(iter(self)))

    def with_tables(self, **tables: DataFrame) -> "Cdm":
        """A copy whose named tables are replaced."""
        return Cdm(self.spark, self.root, {**self._tables, **tables})


def load_cdm(spark: SparkSession, root: str) -> Cdm:
    return Cdm(spark, root)
