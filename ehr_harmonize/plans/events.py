"""One long table of coded health events, the common start of analyses over all target tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ehr_harmonize.operators.joins import map_vocabulary, restrict_to_cohort
from ehr_harmonize.plans import clinical, recode, survey
from ehr_harmonize.plans.cohort import array_cohort


def health_events(cdm: Mapping[str, DataFrame], members: DataFrame) -> DataFrame:
    """The distinct (eid, source, code, event_date) of the cohort over records, deaths and survey.

    Codes are those of the target tables: ICD-10 for hospital diagnoses, causes of death and self-reported
    cancers, CTV3 for GP events, OPCS4 for operations, and the illness coding, or the term where that has
    no code, for illnesses. The rows are taken before they are ranked, as no index is needed. Events
    without a date stay.
    """
    answers = survey.SurveyTables.from_cdm(cdm)
    deaths = restrict_to_cohort(cdm["death"], array_cohort(cdm, members))
    gp = recode.gp_clinical_ctv3(clinical.gp_clinical(cdm, members), cdm["ctv3_crosswalk"], stored=False)

    def told(rows: DataFrame) -> DataFrame:
        return restrict_to_cohort(rows, members, "eid")

    sources = {
        "hospital": (clinical.diagnosis_candidates(cdm, members, "all"), "eid", "icd10_code", "visit_start_date"),
        "gp": (gp, "eid", "read_3", "event_date"),
        "operation": (clinical.operation_rows(cdm, members), "eid", "oper4", "procedure_date"),
        "death": (map_vocabulary(deaths, clinical.icd10_map(cdm), "cause_concept_id"), "person_id", "code", "death_date"),
        "illness": (told(answers.illness), "eid", "code", "date"),
        "cancer": (told(answers.cancer), "eid", "icd10", "date"),
    }
    return reduce(DataFrame.union, [
        rows.filter(F.col(code).isNotNull()).select(
            F.col(person).alias("eid"), F.lit(source).alias("source"), F.col(code).alias("code"),
            F.col(date).alias("event_date"))
        for source, (rows, person, code, date) in sources.items()]).distinct()
