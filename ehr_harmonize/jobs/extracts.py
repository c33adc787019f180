"""Jobs that extract the clinical target tables from a dataset root.

Each job takes ``(spark, root)``, where ``root`` holds one Parquet dataset per record table, and
returns the result as a DataFrame. Extract jobs also write their CSV export (NULL as ``NA``) under
the session's shared folder, as the target layout is consumed as CSV. The table is computed once:
the export and the returned DataFrame both read the stored copy (numbered exports read the
numbered copy that the global row number needs anyway).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ehr_harmonize.jobs._common import open_dataset, output_dir
from ehr_harmonize.plans import clinical, events
from ehr_harmonize.plans import cohort as cohort_plans
from ehr_harmonize.plans.cohort import array_cohort
from ehr_harmonize.session import materialize
from ehr_harmonize.sources.cdm import load_cdm
from ehr_harmonize.sources.sinks import write_csv, write_csv_numbered


def cohort_members(spark: SparkSession, root: str) -> DataFrame:
    """Persons of the study cohort."""
    _, members = open_dataset(spark, root)
    return members


def array_cohort_members(spark: SparkSession, root: str) -> DataFrame:
    """Cohort members who also have genotype array data (the death table's cohort)."""
    cdm, members = open_dataset(spark, root)
    return array_cohort(cdm, members)


def cohort_attrition(spark: SparkSession, root: str) -> DataFrame:
    """Persons left after each cohort criterion and how many each one removes."""
    return cohort_plans.cohort_attrition(load_cdm(spark, root))


def person_extract(spark: SparkSession, root: str) -> DataFrame:
    """The person table of the cohort, written as CSV."""
    cdm, members = open_dataset(spark, root)
    df = materialize(clinical.person_table(cdm, members))
    write_csv(df, output_dir(spark, root, "person"))
    return df


def gp_clinical_extract(spark: SparkSession, root: str) -> DataFrame:
    """The GP clinical table (conditions as mapped SNOMED codes), written as CSV."""
    cdm, members = open_dataset(spark, root)
    df = materialize(clinical.gp_clinical(cdm, members))
    write_csv(df, output_dir(spark, root, "gp_clinical"))
    return df


def gp_drug(cdm: Mapping[str, DataFrame], path: str) -> DataFrame:
    """The GP drug table of the cohort (drug records as dm+d codes), written as CSV to ``path``."""
    df = materialize(clinical.gp_drugs(cdm, cohort_plans.cohort(cdm)))
    write_csv(df, path)
    return df


def hesin_episodes(spark: SparkSession, root: str) -> DataFrame:
    """The hospital episode table, written as CSV."""
    cdm, members = open_dataset(spark, root)
    df = materialize(clinical.hesin(cdm, members))
    write_csv(df, output_dir(spark, root, "hesin"))
    return df


def hesin_diag_cancer(spark: SparkSession, root: str) -> DataFrame:
    """The cancer diagnosis table, written as CSV with a leading row number."""
    cdm, members = open_dataset(spark, root)
    df = clinical.hesin_diag(cdm, members, "cancer")
    numbered = write_csv_numbered(df, output_dir(spark, root, "hesin_diag_cancer"),
                                  ["eid", "ins_index", "arr_index"])
    return numbered.select(*df.columns)


def hesin_diag_non_cancer(spark: SparkSession, root: str) -> DataFrame:
    """The non-cancer diagnosis table (codes starting neither C nor D0), written as CSV."""
    cdm, members = open_dataset(spark, root)
    df = materialize(clinical.hesin_diag(cdm, members, "non_cancer"))
    write_csv(df, output_dir(spark, root, "hesin_diag_non_cancer"))
    return df


def hesin_diag_all_codes(spark: SparkSession, root: str) -> DataFrame:
    """The non-cancer job as historically written: its filter keeps every code."""
    cdm, members = open_dataset(spark, root)
    return clinical.hesin_diag(cdm, members, "non_cancer", exclude_cancer=False)


def hesin_oper(spark: SparkSession, root: str) -> DataFrame:
    """The operations table, written as CSV."""
    cdm, members = open_dataset(spark, root)
    df = materialize(clinical.hesin_oper(cdm, members))
    write_csv(df, output_dir(spark, root, "hesin_oper"))
    return df


def death_cause(spark: SparkSession, root: str) -> DataFrame:
    """The ICD-10 codes of the deaths in the death table, written as CSV."""
    cdm, members = open_dataset(spark, root)
    df = materialize(clinical.death_causes(cdm, array_cohort(cdm, members)))
    write_csv(df, output_dir(spark, root, "death_cause"))
    return df


def death_extract(spark: SparkSession, root: str) -> DataFrame:
    """The death table of array-genotyped cohort members, written as numbered CSV."""
    cdm, members = open_dataset(spark, root)
    df = clinical.death_table(cdm, array_cohort(cdm, members))
    numbered = write_csv_numbered(
        df, output_dir(spark, root, "death"),
        [F.col("eid"), F.col("ins_index"), F.col("death_date"),
         F.col("source").asc_nulls_first(), F.col("d_source").asc_nulls_first()])
    return numbered.select(*df.columns)


def health_events(spark: SparkSession, root: str) -> DataFrame:
    """All coded, dated health events of the cohort in one long table, written as CSV."""
    cdm, members = open_dataset(spark, root)
    df = materialize(events.health_events(cdm, members))
    write_csv(df, output_dir(spark, root, "health_events"))
    return df
