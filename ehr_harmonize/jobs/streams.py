"""Jobs that run the pipelines over record tables read as streams, and return the final result.

Each run has an output folder and checkpoint of its own and reads its table from the start. To go on
where an earlier run stopped, pass the same ``folder`` to both: files that have been consumed are not
read again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ehr_harmonize.jobs._common import open_dataset, output_dir
from ehr_harmonize.plans.cohort import array_cohort
from ehr_harmonize.sources.cdm import load_cdm
from ehr_harmonize.streaming import pipelines


# Keeps a micro-batch of a large table to a moderate size.
FILES_PER_TRIGGER = 64


def _folder(spark: SparkSession, root: str, name: str, folder: str | None) -> str:
    return folder or output_dir(spark, root, "streams", name, uuid.uuid4().hex)


def _paths(spark: SparkSession, root: str, name: str, folder: str | None) -> tuple[str, str]:
    base = _folder(spark, root, name, folder)
    return f"{base}/table", f"{base}/_checkpoint"


def survey_conditions_stream(spark: SparkSession, root: str,
                             folder: str | None = None) -> DataFrame:
    """Current self-reported conditions from the survey table read as a stream."""
    table, checkpoint = _paths(spark, root, "survey_conditions", folder)
    answers = pipelines.stream_table(spark, root, "ds_survey", max_files_per_trigger=FILES_PER_TRIGGER)
    return pipelines.survey_conditions_stream(spark, answers, table, checkpoint)


def survey_coding_stream(spark: SparkSession, root: str,
                         folder: str | None = None) -> DataFrame:
    """Survey answers coded to illness codes as they stream in."""
    table, checkpoint = _paths(spark, root, "survey_coding", folder)
    answers = pipelines.stream_table(spark, root, "ds_survey", max_files_per_trigger=FILES_PER_TRIGGER)
    return pipelines.survey_coding_stream(load_cdm(spark, root), answers, table, checkpoint)


def gp_clinical_stream(spark: SparkSession, root: str,
                       folder: str | None = None) -> DataFrame:
    """The GP clinical table built from condition records read as a stream."""
    cdm, members = open_dataset(spark, root)
    table, checkpoint = _paths(spark, root, "gp_clinical", folder)
    conditions = pipelines.stream_table(spark, root, "condition_occurrence",
                                        max_files_per_trigger=FILES_PER_TRIGGER)
    return pipelines.gp_clinical_stream(cdm, conditions, members, table, checkpoint)


def death_stream(spark: SparkSession, root: str,
                 folder: str | None = None) -> DataFrame:
    """The death table built from death records read as a stream, re-ranked on late records."""
    cdm, members = open_dataset(spark, root)
    base = _folder(spark, root, "death", folder)
    deaths = pipelines.stream_table(spark, root, "death", max_files_per_trigger=FILES_PER_TRIGGER)
    return pipelines.death_stream(cdm, deaths, array_cohort(cdm, members), f"{base}/table",
                                  f"{base}/history", f"{base}/_checkpoint")


def operations_stream(spark: SparkSession, root: str,
                      folder: str | None = None) -> DataFrame:
    """The operations table built from procedure records read as a stream, re-ranked per
    person as late procedures arrive."""
    cdm, members = open_dataset(spark, root)
    base = _folder(spark, root, "operations", folder)
    procedures = pipelines.stream_table(spark, root, "procedure_occurrence",
                                        max_files_per_trigger=FILES_PER_TRIGGER)
    return pipelines.operations_stream(cdm, procedures, members, f"{base}/table",
                                       f"{base}/history", f"{base}/_checkpoint")
