"""Jobs that export the target tables: dated releases, snapshots, numbered and batched CSV."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ehr_harmonize import schemas
from ehr_harmonize.jobs._common import open_dataset, output_dir
from ehr_harmonize.jobs.reports import extract_tables
from ehr_harmonize.operators.ordinals import assign_batches
from ehr_harmonize.plans import clinical, reports
from ehr_harmonize.sources.files import read_csv
from ehr_harmonize.sources.sinks import (
    export_batches, export_snapshot, first_batch, write_csv, write_csv_numbered,
)

DIAG_KEYS = ["eid", "ins_index", "arr_index", "icd10_code"]


def extract_release(spark: SparkSession, root: str, run_date: dt.date | None = None,
                    release_root: str | None = None) -> DataFrame:
    """Write the seven target tables as CSV under ``<release_root>/<yyyyMMdd>/<name>`` and
    return their shapes, counted from the written files.

    The two diagnosis tables share one computation of the visit-linked candidate rows
    (:func:`extract_tables`).

    A rerun on the same day replaces that day's tables; other days' folders are not touched.
    """
    cdm, members = open_dataset(spark, root)
    release_root = release_root or output_dir(spark, root, "releases")
    tables = extract_tables(cdm, members)
    written = {}
    for name, df in tables.items():
        path = export_snapshot(df, release_root, name, run_date)
        written[name] = read_csv(spark, path, df.schema)
    return reports.table_shapes(written)


def snapshot_export(spark: SparkSession, root: str, snapshot_root: str | None = None,
                    run_date: dt.date | None = None) -> DataFrame:
    """Write the episode table under ``<snapshot_root>/<yyyyMMdd>/hesin`` and read it back."""
    cdm, members = open_dataset(spark, root)
    snapshot_root = snapshot_root or output_dir(spark, root, "snapshots")
    path = export_snapshot(clinical.hesin(cdm, members), snapshot_root, "hesin", run_date)
    return read_csv(spark, path, schemas.HESIN)


def export_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the episode table as headed CSV (NULL as NA) and read it back with its schema."""
    cdm, members = open_dataset(spark, root)
    path = write_csv(clinical.hesin(cdm, members), output_dir(spark, root, "hesin_round_trip"))
    return read_csv(spark, path, schemas.HESIN)


def numbered_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Number the cancer diagnosis table 1..n in (eid, ins_index, arr_index) order and write it
    as CSV with the number leading; returns the number with the key columns and code."""
    cdm, members = open_dataset(spark, root)
    diag = clinical.hesin_diag(cdm, members, "cancer")
    numbered = write_csv_numbered(diag, output_dir(spark, root, "hesin_diag_cancer_numbered"),
                                  ["eid", "ins_index", "arr_index"], header="row_number")
    return numbered.select("row_number", *DIAG_KEYS)


def _remaining(members: DataFrame, size: int, from_batch: int) -> tuple[DataFrame, DataFrame]:
    """The cohort's (eid, batch) table, and the members of the batches still to do."""
    batches = assign_batches(members, "person_id", size)
    left = batches.filter(F.col("batch") >= from_batch).select("person_id")
    return (batches.withColumnRenamed("person_id", "eid"),
            members.join(left, "person_id", "left_semi") if from_batch else members)


def _export_diagnoses(spark: SparkSession, root: str, size: int, from_batch: int,
                      path: str | None) -> DataFrame:
    cdm, members = open_dataset(spark, root)
    path = path or output_dir(spark, root, "hesin_diag_non_cancer_batches")
    from_batch = first_batch(spark, path, size, from_batch)
    batches, remaining = _remaining(members, size, from_batch)
    return export_batches(clinical.hesin_diag(cdm, remaining, "non_cancer"), path, "eid",
                          size, from_batch, batches=batches, spread=["ins_index", "arr_index"])


def diag_restart_from_person(spark: SparkSession, root: str, start: int = 0, size: int = 1000,
                             path: str | None = None) -> DataFrame:
    """Resume the batched non-cancer diagnosis export from person id ``start``.

    The batch that holds this person and all later ones are computed again and replaced in the
    same output, so nobody is there twice; earlier persons are not read. If the output was made with
    another batch size, all of it is made anew. Returns the rows from
    ``start`` on, which equal those of a full run, since indexes are per person.
    """
    _, members = open_dataset(spark, root)
    before = members.filter(F.col("person_id") < start).select("person_id").distinct().count()
    return _export_diagnoses(spark, root, size, before // size, path).filter(
        F.col("eid") >= start).select(*DIAG_KEYS)


def diag_batched_export(spark: SparkSession, root: str, size: int = 1000, from_batch: int = 0,
                        path: str | None = None) -> DataFrame:
    """Export the non-cancer diagnosis table in cohort person batches, restartable by batch.

    The files hold all its columns; the keys, the code and the batch are returned.
    """
    return _export_diagnoses(spark, root, size, from_batch, path).select(*DIAG_KEYS, "batch")


def gp_clinical_batched_export(spark: SparkSession, root: str, size: int = 1000,
                               from_batch: int = 0, path: str | None = None) -> DataFrame:
    """Export the GP clinical table in cohort person batches, restartable by batch."""
    cdm, members = open_dataset(spark, root)
    path = path or output_dir(spark, root, "gp_clinical_batches")
    from_batch = first_batch(spark, path, size, from_batch)
    batches, remaining = _remaining(members, size, from_batch)
    rows = export_batches(clinical.gp_clinical(cdm, remaining), path, "eid", size,
                          from_batch, batches=batches, spread=["event_date", "read_3"])
    return rows.select("eid", "data_provider", "event_date", "read_2", "read_3", "batch")
