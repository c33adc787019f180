"""Jobs that store a target table and then merge a source update into it.

Each job takes the initial source rows and the update as DataFrames, stores the initial target
table under ``store`` (by default the session's shared folder), applies the update by recomputing
only the persons it touches, and returns the stored table afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ehr_harmonize.jobs._common import open_dataset, output_dir
from ehr_harmonize.plans import clinical, incremental, recode
from ehr_harmonize.plans.cohort import cohort


def hesin_upsert(spark: SparkSession, root: str, initial_visits: DataFrame,
                 update_visits: DataFrame, store: str | None = None) -> DataFrame:
    """Store the episode table of ``initial_visits``, then merge ``update_visits`` by visit id
    (an update replaces, a new id inserts) and renumber the affected persons."""
    cdm, members = open_dataset(spark, root)
    store = store or output_dir(spark, root, "stored", "hesin")
    source, table = f"{store}/visits", f"{store}/hesin"

    def rebuild(visits: DataFrame) -> DataFrame:
        return clinical.hesin(cdm.with_tables(visit_occurrence=visits), members)

    incremental.write_bucketed(initial_visits, source, "person_id")
    incremental.write_bucketed(rebuild(initial_visits), table, "eid")
    return incremental.upsert_source(spark, source, update_visits, "visit_occurrence_id",
                                     "person_id", rebuild, table, "eid")


def person_extract_upsert(spark: SparkSession, root: str, initial_person: DataFrame,
                          update_person: DataFrame, store: str | None = None) -> DataFrame:
    """Store the person table of ``initial_person``, then merge corrected and new person rows
    by person id (update wins); cohort membership is re-evaluated for them."""
    cdm, _ = open_dataset(spark, root)
    store = store or output_dir(spark, root, "stored", "person")
    source, table = f"{store}/source", f"{store}/person"

    def rebuild(people: DataFrame) -> DataFrame:
        view = cdm.with_tables(person=people)
        return clinical.person_table(view, cohort(view))

    incremental.write_bucketed(initial_person, source, "person_id")
    incremental.write_bucketed(rebuild(initial_person), table, "person_id")
    return incremental.upsert_source(spark, source, update_person, "person_id", "person_id",
                                     rebuild, table, "person_id")


def gp_clinical_ctv3_incremental(spark: SparkSession, root: str,
                                 initial_conditions: DataFrame, new_conditions: DataFrame,
                                 store: str | None = None) -> DataFrame:
    """Store the CTV3-recoded GP table of ``initial_conditions``, then add ``new_conditions``:
    persons present in them get all their rows recomputed from their full history."""
    cdm, members = open_dataset(spark, root)
    store = store or output_dir(spark, root, "stored", "gp_clinical_ctv3")
    source, table = f"{store}/conditions", f"{store}/gp_clinical_ctv3"
    crosswalk = cdm["ctv3_crosswalk"]

    def rebuild(conditions: DataFrame) -> DataFrame:
        gp = clinical.gp_clinical(cdm.with_tables(condition_occurrence=conditions), members)
        return recode.gp_clinical_ctv3(gp, crosswalk)

    incremental.write_bucketed(initial_conditions, source, "person_id")
    incremental.write_bucketed(rebuild(initial_conditions), table, "eid")
    return incremental.upsert_source(spark, source, new_conditions, "condition_occurrence_id",
                                     "person_id", rebuild, table, "eid")
