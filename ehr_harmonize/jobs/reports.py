"""Report jobs over the extracted tables: counts, profiles and data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ehr_harmonize.jobs._common import open_dataset
from ehr_harmonize.operators.ordinals import assign_batches
from ehr_harmonize.plans import clinical, reports, survey
from ehr_harmonize.session import materialize, store
from ehr_harmonize.sources.cdm import load_cdm


def _hesin(spark: SparkSession, root: str) -> DataFrame:
    cdm, members = open_dataset(spark, root)
    return clinical.hesin(cdm, members)


def _episode_rows(spark: SparkSession, root: str) -> DataFrame:
    cdm, members = open_dataset(spark, root)
    return clinical.episode_rows(cdm, members)


def _candidates(spark: SparkSession, root: str, which: str) -> DataFrame:
    cdm, members = open_dataset(spark, root)
    return clinical.diagnosis_candidates(cdm, members, which)


def person_batches(spark: SparkSession, root: str, size: int = 1000) -> DataFrame:
    """Cohort person ids cut, in ascending order, into numbered batches of ``size``."""
    _, members = open_dataset(spark, root)
    return assign_batches(members, "person_id", size)


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first six hospital episodes in person and index order; only their persons are ranked."""
    cdm, members = open_dataset(spark, root)
    first = reports.first_persons(clinical.episode_rows(cdm, members))
    return reports.preview(clinical.hesin(cdm, first), ["eid", "ins_index"])


def condition_icd10_map(spark: SparkSession, root: str) -> DataFrame:
    """Condition concepts used by the cohort with the ICD-10 codes they are mapped from."""
    cdm, members = open_dataset(spark, root)
    return reports.condition_icd10_map(cdm, members)


def unmapped_condition_concepts(spark: SparkSession, root: str) -> DataFrame:
    """Cohort condition concepts that the GP extraction drops (no SNOMED condition code)."""
    cdm, members = open_dataset(spark, root)
    return reports.unmapped_condition_concepts(cdm, members)


def visit_linkage_quality(spark: SparkSession, root: str) -> DataFrame:
    """Cohort condition and procedure rows counted by how they link to a visit."""
    cdm, members = open_dataset(spark, root)
    return reports.visit_linkage_quality(cdm, members)


def record_copies(spark: SparkSession, root: str) -> DataFrame:
    """Cohort condition and procedure records that repeat as copies, and the rows they add."""
    cdm, members = open_dataset(spark, root)
    return reports.record_copies(cdm, members)


def hesin_index_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Episodes whose index differs from the rank in their id (same-day visits)."""
    return reports.hesin_index_mismatch(_hesin(spark, root))


def same_day_visit_groups(spark: SparkSession, root: str) -> DataFrame:
    """Episode ids shared by two or more same-day visits."""
    return reports.same_day_visit_groups(_hesin(spark, root))


def length_of_stay_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Length-of-stay summary per admission year."""
    return reports.length_of_stay_by_year(_episode_rows(spark, root))


def approx_stay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of the stay per admission year."""
    return reports.stay_quantiles(_episode_rows(spark, root))


def operations_per_code(spark: SparkSession, root: str) -> DataFrame:
    """In-visit operations per OPCS4 code."""
    cdm, members = open_dataset(spark, root)
    return reports.operations_per_code(clinical.operation_rows(cdm, members))


def diagnosis_code_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and persons per ICD-10 code over all visit-linked cohort diagnoses."""
    return reports.diagnosis_code_counts(_candidates(spark, root, "all"))


def top_diagnosis_codes(spark: SparkSession, root: str) -> DataFrame:
    """The twenty ICD-10 codes diagnosed in the most cohort members."""
    return reports.top_diagnosis_codes(
        reports.diagnosis_code_counts(_candidates(spark, root, "all")))


def approx_persons_per_code(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct persons per ICD-10 code, for large extracts."""
    return reports.approx_persons_per_code(_candidates(spark, root, "all"))


def first_cancer_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    """Each cohort member's first hospital cancer diagnosis date and codes."""
    return reports.first_cancer_diagnosis(_candidates(spark, root, "cancer"))


def death_after_cancer(spark: SparkSession, root: str) -> DataFrame:
    """Days from first hospital cancer diagnosis to recorded death."""
    from ehr_harmonize.plans.cohort import array_cohort
    cdm, members = open_dataset(spark, root)
    first = reports.first_cancer_diagnosis(clinical.diagnosis_candidates(cdm, members, "cancer"))
    deaths = clinical.death_rows(cdm, array_cohort(cdm, members))
    return reports.death_after_cancer(first, deaths)


def cohort_profile(spark: SparkSession, root: str) -> DataFrame:
    """Cohort members by recorded sex and birth decade."""
    cdm, members = open_dataset(spark, root)
    return reports.cohort_profile(clinical.person_table(cdm, members))


def death_type_report(spark: SparkSession, root: str) -> DataFrame:
    """Death rows per death type with its mapped source concepts."""
    return reports.death_type_report(load_cdm(spark, root))


def survey_respondents_outside_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Respondents who leave the joined illness table because they are not cohort members."""
    cdm, members = open_dataset(spark, root)
    answers = survey.current_conditions(cdm["ds_survey"])
    return reports.respondents_outside_cohort(answers, cdm["person"], members)


def dictionary_duplicate_meanings(spark: SparkSession, root: str) -> DataFrame:
    """Illness-coding meanings that carry more than one code."""
    return reports.dictionary_duplicate_meanings(load_cdm(spark, root)["dc6_coding"])


def synonym_shadowed_terms(spark: SparkSession, root: str) -> DataFrame:
    """Synonym lines that never take effect, and cancer synonyms with a non-cancer code."""
    cdm = load_cdm(spark, root)
    return reports.synonym_shadowed_terms(cdm["dc6_coding"], cdm["term_map"])


def cancer_dates_from_survey(spark: SparkSession, root: str) -> DataFrame:
    """Per respondent: self-reported cancer codes and the dates the wide table assigns."""
    tables = survey.SurveyTables.from_cdm(load_cdm(spark, root))
    return reports.cancer_dates_summary(tables.cancer)


def cancer_term_misses(spark: SparkSession, root: str) -> DataFrame:
    """Self-reported cancer terms the cancer code list does not cover."""
    tables = survey.SurveyTables.from_cdm(load_cdm(spark, root))
    return reports.cancer_term_misses(tables.cancer)


def illness_code_counts(spark: SparkSession, root: str) -> DataFrame:
    """Self-reported non-cancer illness codes and unresolved texts across respondents."""
    cdm = load_cdm(spark, root)
    tables = survey.SurveyTables.from_cdm(cdm)
    return reports.illness_code_counts(tables.illness, cdm["dc6_coding"], cdm["term_map"])


def self_report_cancer_concordance(spark: SparkSession, root: str) -> DataFrame:
    """Self-reported cancers against hospital cancer diagnoses by ICD-10 category."""
    cdm, members = open_dataset(spark, root)
    tables = survey.SurveyTables.from_cdm(cdm)
    diag = clinical.diagnosis_candidates(cdm, members, "cancer")
    return reports.self_report_cancer_concordance(tables.cancer, diag)


def table_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of the seven extracted target tables."""
    from ehr_harmonize.plans.cohort import array_cohort
    cdm, members = open_dataset(spark, root)
    return reports.table_shapes(unranked_tables(cdm, members, array_cohort(cdm, members)),
                                clinical.TARGET_COLUMNS)


def unranked_tables(cdm, members, array_members) -> dict[str, DataFrame]:
    """The rows of the seven target tables without their ranks, for jobs that only count them."""
    candidates = materialize(clinical.diagnosis_candidates(cdm, members, "all"))
    cancer = clinical.is_cancer_code()
    return {
        "person_extract": clinical.person_table(cdm, members),
        "gp_clinical_extract": clinical.gp_clinical(cdm, members),
        "hesin_episodes": clinical.episode_rows(cdm, members),
        "hesin_diag_cancer": candidates.filter(cancer),
        "hesin_diag_non_cancer": candidates.filter(~cancer),
        "hesin_oper": clinical.operation_rows(cdm, members),
        "death_extract": clinical.death_rows(cdm, array_members),
    }


def extract_tables(cdm, members, array_members=None) -> dict[str, DataFrame]:
    """The seven target tables of one extraction, by query name.

    The death table is for ``array_members``, by default the members with genotype array data.

    Both diagnosis tables come from one stored computation of the visit-linked candidates, so
    the condition table and its joins are read once for the two. The cohort, which every table is
    restricted to, and its visits, which three tables start from, are stored and so selected once.
    The code maps are stored for their size: Spark takes a join to be as large as its sides multiplied,
    and would shuffle all conditions by concept to meet maps that are small enough to be sent to them.
    """
    from ehr_harmonize.plans.cohort import array_cohort
    members = materialize(members)
    if array_members is None:
        array_members = array_cohort(cdm, members)
    visits = store(clinical.cohort_visits(cdm, members))
    icd10 = store(clinical.icd10_map(cdm).select("concept_id_1", "concept_code"))
    snomed = store(clinical.snomed_condition_map(cdm).select("concept_id_1", "concept_code"))
    candidates = materialize(clinical.diagnosis_candidates(cdm, members, "all", visits=visits, mapping=icd10))
    cancer, non_cancer = clinical.split_diagnoses(candidates)
    return {
        "person_extract": clinical.person_table(cdm, members),
        "gp_clinical_extract": clinical.gp_clinical(cdm, members, mapping=snomed),
        "hesin_episodes": clinical.hesin(cdm, members, visits=visits),
        "hesin_diag_cancer": cancer,
        "hesin_diag_non_cancer": non_cancer,
        "hesin_oper": clinical.hesin_oper(cdm, members, visits=visits),
        "death_extract": clinical.death_table(cdm, array_members),
    }


def cohort_data_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort member: how many rows each extracted table and the survey hold."""
    from ehr_harmonize.plans.cohort import array_cohort
    cdm, members = open_dataset(spark, root)
    tables = unranked_tables(cdm, members, array_cohort(cdm, members))
    answers = survey.current_conditions(cdm["ds_survey"])
    return reports.cohort_data_coverage(members, tables, answers)
