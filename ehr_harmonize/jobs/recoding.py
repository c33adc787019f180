"""Jobs for the SNOMED to CTV3 recoding of the GP clinical table and its crosswalk reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ehr_harmonize import schemas
from ehr_harmonize.jobs._common import open_dataset, output_dir
from ehr_harmonize.plans import clinical, recode
from ehr_harmonize.session import materialize
from ehr_harmonize.sources.cdm import load_cdm
from ehr_harmonize.sources.files import read_csv_gz
from ehr_harmonize.sources.sinks import write_csv


def _gp_and_crosswalk(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    cdm, members = open_dataset(spark, root)
    return clinical.gp_clinical(cdm, members), cdm["ctv3_crosswalk"]


def gp_clinical_ctv3(spark: SparkSession, root: str) -> DataFrame:
    """GP clinical recoded to CTV3 (last crosswalk target per code), written as CSV."""
    gp, xw = _gp_and_crosswalk(spark, root)
    df = recode.gp_clinical_ctv3(gp, xw, keep="last")
    write_csv(df, output_dir(spark, root, "gp_clinical_CTV3"))
    return df


def gp_clinical_ctv3_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """GP clinical recoded to CTV3 with each code's first crosswalk target."""
    gp, xw = _gp_and_crosswalk(spark, root)
    return recode.gp_clinical_ctv3(gp, xw, keep="first")


def gp_clinical_ctv3_blocked(spark: SparkSession, root: str) -> DataFrame:
    """The historical recoding: one row per code per block of 1,000 mapped persons."""
    gp, xw = _gp_and_crosswalk(spark, root)
    return recode.gp_clinical_ctv3(gp, xw, keep="last", block_size=1000)


def ctv3_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Every CTV3 code that each GP event could be recoded to, for review of ambiguous codes."""
    gp, xw = _gp_and_crosswalk(spark, root)
    return recode.crosswalk_candidates(gp, xw)


def ctv3_from_broader(spark: SparkSession, root: str) -> DataFrame:
    """CTV3 codes for GP codes without a target, from the nearest broader concept that has one."""
    cdm, members = open_dataset(spark, root)
    return recode.codes_from_broader(clinical.gp_clinical(cdm, members), cdm["ctv3_crosswalk"], cdm["concept"],
                                     cdm["concept_relationship"])


def recode_gp_file(spark: SparkSession, path: str, crosswalk: DataFrame, out: str) -> DataFrame:
    """Recode a GP clinical CSV file (gzip-compressed or not), whoever it covers, and write it to ``out``.

    Only the file and the crosswalk are read; no cohort applies. Codes are read as text, so none
    loses a digit. Returns the recoded rows.
    """
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Dealt by value, rows keep the order they have in the file, so they compress better than dealt in turn.
    gp = read_csv_gz(spark, path, schemas.GP_CLINICAL).repartition(partitions, "eid", "event_date", "read_3")
    recoded = materialize(recode.gp_clinical_ctv3(gp, crosswalk))
    write_csv(recoded, out)
    return recoded


def crosswalk_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct crosswalk pairs at the position of their first line."""
    return recode.crosswalk_pairs(load_cdm(spark, root)["ctv3_crosswalk"])


def crosswalk_target(spark: SparkSession, root: str) -> DataFrame:
    """The chosen CTV3 target of each SNOMED code, with its number of distinct targets."""
    return recode.crosswalk_target(load_cdm(spark, root)["ctv3_crosswalk"])


def crosswalk_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """SNOMED codes with more than one distinct CTV3 target."""
    return recode.crosswalk_conflicts(load_cdm(spark, root)["ctv3_crosswalk"])


def gp_unmapped_persons(spark: SparkSession, root: str) -> DataFrame:
    """All GP rows of persons with no code the crosswalk can map."""
    gp, xw = _gp_and_crosswalk(spark, root)
    return recode.unmapped_persons(gp, xw)


def gp_code_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per SNOMED code of the GP table: frequency, persons, dates and whether it maps."""
    gp, xw = _gp_and_crosswalk(spark, root)
    return recode.code_coverage(gp, xw)


def gp_events_per_person(spark: SparkSession, root: str) -> DataFrame:
    """Per person of the recoded GP table: rows, distinct CTV3 codes and date span."""
    gp, xw = _gp_and_crosswalk(spark, root)
    return recode.events_per_person(recode.gp_clinical_ctv3(gp, xw))
