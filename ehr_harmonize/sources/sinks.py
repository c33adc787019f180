"""Writers: headed CSV extracts, numbered CSV, dated snapshots and restartable person batches."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ehr_harmonize.operators.ordinals import assign_batches, global_ordinal
from ehr_harmonize.session import materialize
from ehr_harmonize.sources.files import NA

ROW_NUMBER_HEADER = ""
# Readers skip names that begin with an underscore.
BATCH_SIZE = "_batch_size"


def _writer(df: DataFrame, mode: str = "overwrite", sep: str = ","):
    # The CSV writer trims spaces by default; both trims are turned off so text survives exactly.
    return (df.write.mode(mode)
            .option("header", True)
            .option("sep", sep)
            .option("nullValue", NA)
            .option("quote", '"')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False))


def write_csv(df: DataFrame, path: str, order_by: Sequence[Column | str] | None = None,
              single_file: bool = False, mode: str = "overwrite",
              compression: str | None = None, sep: str = ",", header: bool = True) -> str:
    """Write CSV, headed unless ``header`` is False, NULL as ``NA``. ``order_by`` sorts across files
    (range-partitioned); ``single_file`` writes one file, which funnels the rows through one task - for small
    extracts only."""
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    if single_file:
        out = out.coalesce(1)
    w = _writer(out, mode, sep).option("header", header)
    if compression:
        w = w.option("compression", compression)
    w.csv(path)
    return path


def number_rows(df: DataFrame, order_by: Sequence[Column | str],
                name: str = "row_number") -> DataFrame:
    """Prefix a 1-based row number in ``order_by`` order, computed without a single-task window."""
    numbered = global_ordinal(df, order_by, name)
    return numbered.select(name, *df.columns)


def write_csv_numbered(df: DataFrame, path: str, order_by: Sequence[Column | str],
                       name: str = "row_number", header: str = ROW_NUMBER_HEADER) -> DataFrame:
    """Write CSV with a leading 1-based row number column (headed ``header``) in output order.

    The numbered rows are already in global order: partition ``i`` of the stored, range-sorted
    table holds the ``i``-th range and the number is added without a shuffle. Writing them as
    they are keeps partition ``i`` in part file ``i``, so the files read in name order give rows
    in number order with no second sort of the table. Returns the numbered rows (with the number
    column called ``name``).
    """
    numbered = number_rows(df, order_by, name)
    write_csv(numbered.withColumnRenamed(name, header), path)
    return numbered


def snapshot_path(root: str, name: str, run_date: dt.date | None = None) -> str:
    """``<root>/<yyyyMMdd>/<name>`` for the run date (today by default)."""
    run_date = run_date or dt.date.today()
    return f"{root.rstrip('/')}/{run_date:%Y%m%d}/{name}"


def export_snapshot(df: DataFrame, root: str, name: str,
                    run_date: dt.date | None = None) -> str:
    """Write ``df`` as CSV under a dated folder. A same-day rerun replaces it; other days stay."""
    path = snapshot_path(root, name, run_date)
    write_csv(df, path, mode="overwrite")
    return path


def export_batches(df: DataFrame, path: str, key: str, size: int = 1000, from_batch: int = 0,
                   batches: DataFrame | None = None, name: str = "batch",
                   spread: Sequence[str] = ()) -> DataFrame:
    """Write one CSV output per batch of persons (``<path>/batch=<n>``), restartable.

    Batches cut the distinct ``key`` values in ascending order (or come from ``batches``, a
    (key, batch) table). All batches ``>= from_batch`` are replaced, those that have no rows any
    more included; earlier batches are left as they were. Rows are
    range-partitioned by (batch, key, *spread) before writing, so each task writes few batch
    folders and a person with very many rows is split over tasks by the ``spread`` columns.
    The batch size is stored beside the batches, for :func:`first_batch`.
    Returns the written rows with their batch number, read from the copy stored before writing so
    the pipeline behind ``df`` runs once.
    """
    batches = batches if batches is not None else assign_batches(df, key, size, name)
    rows = materialize(df.join(batches, key, "inner").filter(F.col(name) >= from_batch))
    (_writer(rows.repartitionByRange(name, key, *spread), "overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(name)
     .csv(path))
    current = rows.select(name).distinct()
    for (batch,) in _stored_batches(rows, path, name, from_batch).join(current, name, "left_anti").collect():
        _writer(rows.drop(name).limit(0)).csv(f"{path}/{name}={batch}")
    # Last, so that a run that fails before leaves the old size and the next one starts over.
    df.sparkSession.range(1).select(F.lit(size).alias("size")).write.mode("overwrite").json(f"{path}/{BATCH_SIZE}")
    return rows


def first_batch(spark: SparkSession, path: str, size: int, from_batch: int) -> int:
    """The batch to restart an export from: ``from_batch``, or 0 if the batches under ``path`` have another size.

    Batches of different sizes hold different persons, so mixing them would repeat or lose some.
    """
    try:
        stored = spark.read.schema("size long").json(f"{path}/{BATCH_SIZE}").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return from_batch
    return from_batch if stored and stored.size == size else 0


def _stored_batches(like: DataFrame, path: str, name: str, from_batch: int) -> DataFrame:
    """Numbers of the batches with rows under ``path``, from ``from_batch`` on."""
    try:
        stored = like.sparkSession.read.option("header", True).schema(like.schema).csv(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return like.select(name).limit(0)
    return stored.filter(F.col(name) >= from_batch).select(name).distinct()
