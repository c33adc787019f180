"""Delimited files: headed CSV extracts, tab-separated lookups, gzip inputs and shard sets.

Readers always take a declared schema, so codes stay exact text (no numeric inference that drops
leading zeros or digits) and an all-``NA`` column keeps its type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType

NA = "NA"


def _reader(spark: SparkSession, schema: StructType | None, sep: str = ",", header: bool = True,
            multi_line: bool = True):
    reader = spark.read.schema(schema) if schema else spark.read
    return (reader
            .option("header", header)
            .option("sep", sep)
            .option("nullValue", NA)
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", multi_line)
            .option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False))


def read_csv(spark: SparkSession, path: str, schema: StructType, sep: str = ",",
             multi_line: bool = True) -> DataFrame:
    """Headed CSV with ``NA`` as NULL, typed by ``schema`` (columns matched by position).

    A cell may hold line breaks, so each file is read by one task. ``multi_line=False`` is for files
    without such cells: several tasks share a large one.
    """
    return _reader(spark, schema, sep, multi_line=multi_line).csv(path)


def read_csv_by_header(spark: SparkSession, path: str, types: dict[str, DataType], sep: str = ",",
                       multi_line: bool = True) -> DataFrame:
    """Headed CSV whose layout only its header tells; columns not named in ``types`` are text."""
    names = _reader(spark, None, sep, multi_line=False).option("mode", "PERMISSIVE").csv(path).columns
    schema = StructType([StructField(n, types.get(n, StringType())) for n in names])
    return read_csv(spark, path, schema, sep, multi_line)


def read_csv_gz(spark: SparkSession, path: str, schema: StructType,
                partitions: int | None = None) -> DataFrame:
    """Gzip-compressed headed CSV (codec chosen by the file suffix).

    Gzip cannot be split, so one task reads each file; ``partitions`` spreads the rows afterwards.
    """
    df = read_csv(spark, path, schema)
    return df.repartition(partitions) if partitions else df


def read_shards(spark: SparkSession, folder: str, pattern: str, schema: StructType,
                sep: str = ",", multi_line: bool = True) -> DataFrame:
    """All headed CSV files in ``folder`` whose names match the glob ``pattern``, as one table."""
    return _reader(spark, schema, sep, multi_line=multi_line).option("pathGlobFilter", pattern).csv(folder)


def read_lookup(spark: SparkSession, path: str, names: list[str], sep: str = "\t",
                position: str = "ord") -> DataFrame:
    """A delimited lookup file with a header row of any names, named by column position.

    Fields may be quoted (holding separators, quotes or line breaks). ``position`` is the 1-based
    position of each data row in its file. Multi-line parsing reads each file whole, in one task
    and in file order, so row ids taken right after the scan follow the file; lookups are small.
    """
    fields = [StructField(n, StringType()) for n in names]
    schema = StructType(fields)
    df = _reader(spark, schema, sep).csv(path)
    df = df.select("*", F.col("_metadata.file_path").alias("_file"),
                   F.monotonically_increasing_id().alias("_line"))
    pos = F.row_number().over(Window.partitionBy("_file").orderBy("_line")).cast(LongType())
    return df.select(pos.alias(position), *names)


def merge_shards(spark: SparkSession, folder: str, pattern: str, schema: StructType,
                 out: str) -> DataFrame:
    """Consolidate the CSV shards in ``folder`` matching ``pattern`` into one CSV table at
    ``out`` and return it as read back. Other files in the folder are ignored."""
    from ehr_harmonize.sources.sinks import write_csv
    write_csv(read_shards(spark, folder, pattern, schema), out)
    return read_csv(spark, out, schema)
