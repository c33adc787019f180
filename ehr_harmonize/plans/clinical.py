"""The clinical target tables: person, GP clinical, hospital episodes, diagnoses, operations, deaths.

Each function takes the record tables (``cdm``, a mapping of name to DataFrame) and a cohort of
``person_id`` and returns a lazy DataFrame in the target layout. The cohort is applied first, by
semi-join, so vocabulary joins and windows only see cohort rows. Windows are per person and use
:func:`rank_within`, which spreads a person with very many rows over many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ehr_harmonize import schemas
from ehr_harmonize.functions.scalar import composite_id, days_between, null_of, starts_with_any
from ehr_harmonize.operators.joins import (
    link_visits, lookup_concept, map_vocabulary, restrict_to_cohort, vocabulary_map,
)
from ehr_harmonize.operators.ranking import rank_within

# ICD-10 codes that count as cancer: malignant neoplasms (C) and in-situ neoplasms (D0).
CANCER_PREFIXES = ("C", "D0")


def person_table(cdm: Mapping[str, DataFrame], members: DataFrame) -> DataFrame:
    """Demographics of each cohort member's person row; sexes as concept names (NULL if unknown)."""
    people = restrict_to_cohort(cdm["person"], members)
    people = lookup_concept(people, cdm["concept"], "gender_concept_id", {"sex": "concept_name"})
    people = lookup_concept(people, cdm["concept"], "sex_at_birth_concept_id",
                            {"genetic_sex": "concept_name"})
    return people.select(
        F.col("person_id"),
        null_of("long").alias("age_at_assessment_centre"),
        F.col("sex"),
        F.col("month_of_birth").alias("birth_month"),
        F.col("year_of_birth").alias("birth_year"),
        F.col("genetic_sex"),
        null_of("double").alias("missingness"))


def snomed_condition_map(cdm: Mapping[str, DataFrame]) -> DataFrame:
    """'Mapped from' edges to SNOMED condition concepts that carry a code."""
    return vocabulary_map(cdm["concept_relationship"], cdm["concept"], vocabulary="SNOMED",
                          domain="Condition")


def icd10_map(cdm: Mapping[str, DataFrame]) -> DataFrame:
    """'Mapped from' edges to ICD10CM concepts that carry a code (domain not tested)."""
    return vocabulary_map(cdm["concept_relationship"], cdm["concept"], vocabulary="ICD10CM")


def gp_clinical(cdm: Mapping[str, DataFrame], members: DataFrame,
                mapping: DataFrame | None = None) -> DataFrame:
    """Every cohort condition, with or without a visit, once per mapped SNOMED condition code.

    Unmapped conditions give no row; repeated conditions and several mappings repeat rows.
    ``mapping`` is a stored :func:`snomed_condition_map`.
    """
    conds = restrict_to_cohort(cdm["condition_occurrence"], members).select(
        "person_id", "condition_concept_id", "condition_start_date")
    if mapping is None:
        mapping = snomed_condition_map(cdm)
    mapped = map_vocabulary(conds, mapping, "condition_concept_id", code="read_3")
    return mapped.select(
        F.col("person_id").alias("eid"),
        null_of("string").alias("data_provider"),
        F.col("condition_start_date").alias("event_date"),
        null_of("string").alias("read_2"),
        F.col("read_3"))


def gp_drugs(cdm: Mapping[str, DataFrame], members: DataFrame) -> DataFrame:
    """Every cohort drug record, once per dm+d code that its concept is mapped from.

    A record without such a code stays, with NULL ``dmd_code``, and so does one whose concept has no name.
    """
    drugs = restrict_to_cohort(cdm["drug_exposure"], members)
    mapping = vocabulary_map(cdm["concept_relationship"], cdm["concept"], vocabulary="dm+d", require_code=False)
    coded = map_vocabulary(drugs, mapping, "drug_concept_id", how="left", code="dmd_code")
    named = lookup_concept(coded, cdm["concept"], "drug_concept_id", {"drug_name": "concept_name"})
    return named.select(
        F.col("person_id").alias("eid"),
        null_of("string").alias("data_provider"),
        F.col("drug_exposure_start_date").alias("issue_date"),
        null_of("string").alias("read_2"),
        null_of("string").alias("bnf_code"),
        "dmd_code", "drug_name", F.col("quantity").cast("int").alias("quantity"))


def cohort_visits(cdm: Mapping[str, DataFrame], members: DataFrame) -> DataFrame:
    """The cohort's visits, from which episodes, diagnoses and operations start.

    A caller that makes several of these tables can store the visits once and pass them on as
    ``visits``; otherwise each table selects them itself.
    """
    return restrict_to_cohort(cdm["visit_occurrence"], members)


def episode_rows(cdm: Mapping[str, DataFrame], members: DataFrame,
                 visits: DataFrame | None = None) -> DataFrame:
    """One unranked row per cohort visit: (eid, visit_occurrence_id, epistart, epiend, speldur)."""
    if visits is None:
        visits = cohort_visits(cdm, members)
    return visits.select(
        F.col("person_id").alias("eid"), "visit_occurrence_id",
        F.col("visit_start_date").alias("epistart"), F.col("visit_end_date").alias("epiend"),
        days_between("visit_end_date", "visit_start_date").alias("speldur"))


def hesin(cdm: Mapping[str, DataFrame], members: DataFrame,
          visits: DataFrame | None = None) -> DataFrame:
    """One episode per cohort visit of any type.

    ``ins_index`` numbers a person's visits by start date (visit id breaks ties) while the number
    in ``dnx_hesin_id`` is the dense rank of the start date, so same-day visits share an id.
    """
    ranked = rank_within(episode_rows(cdm, members, visits), ["eid"], "epistart",
                         order=[F.col("visit_occurrence_id").asc()], dense="_day", row="ins_index")
    return ranked.select(
        composite_id("eid", "_day").alias("dnx_hesin_id"),
        F.col("eid"),
        F.col("ins_index"),
        F.col("epistart"),
        F.col("epiend"),
        F.col("epistart").alias("admidate"),
        F.col("epiend").alias("disdate"),
        F.col("speldur"),
        null_of("long").alias("epidur"))


def diagnosis_candidates(cdm: Mapping[str, DataFrame], members: DataFrame,
                         which: str = "cancer", visits: DataFrame | None = None,
                         mapping: DataFrame | None = None) -> DataFrame:
    """Visit-linked cohort conditions, once per mapped ICD-10 code, filtered by code class.

    ``which`` is ``"cancer"`` (codes starting C or D0), ``"non_cancer"`` (all others) or ``"all"``.
    The code filter runs before the visit join so the shuffle carries only surviving rows.
    ``mapping`` is a stored :func:`icd10_map`.
    Returns (eid, visit_start_date, condition_start_date, icd10_code).
    """
    if mapping is None:
        mapping = icd10_map(cdm)
    is_cancer = starts_with_any("concept_code", CANCER_PREFIXES)
    if which == "cancer":
        mapping = mapping.filter(is_cancer)
    elif which == "non_cancer":
        mapping = mapping.filter(~is_cancer)
    elif which != "all":
        raise ValueError("which must be 'cancer', 'non_cancer' or 'all'")
    conds = restrict_to_cohort(cdm["condition_occurrence"], members).filter(
        F.col("visit_occurrence_id").isNotNull()).select(
        "person_id", "visit_occurrence_id", "condition_concept_id", "condition_start_date")
    coded = map_vocabulary(conds, mapping, "condition_concept_id", code="icd10_code")
    if visits is None:
        visits = cohort_visits(cdm, members)
    linked = link_visits(coded, visits)
    return linked.select(F.col("person_id").alias("eid"), "visit_start_date",
                         "condition_start_date", "icd10_code")


def hesin_diag(cdm: Mapping[str, DataFrame], members: DataFrame, which: str = "cancer",
               exclude_cancer: bool = True, stored: bool = True) -> DataFrame:
    """Diagnosis table for one code class, ranked after the code filter.

    ``ins_index`` is the dense rank of the visit start date among the person's result rows and
    ``arr_index`` the position within that start date by condition date (code breaks ties).
    ``exclude_cancer=False`` with ``which="non_cancer"`` gives the historical filter that keeps
    every code. ``stored`` (see :func:`rank_diagnoses`) runs the candidate joins once, now;
    ``stored=False`` keeps the whole plan lazy, for inspection.
    """
    if which == "non_cancer" and not exclude_cancer:
        which = "all"
    return rank_diagnoses(diagnosis_candidates(cdm, members, which), stored=stored)


def is_cancer_code(code: str = "icd10_code") -> Column:
    return starts_with_any(code, CANCER_PREFIXES)


def split_diagnoses(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cancer and the non-cancer table from one set of candidates of every code class.

    For a whole release the candidates are computed (and stored) once, so the condition table and
    its vocabulary and visit joins are read once for both tables; each class is ranked on its own.
    """
    cancer = is_cancer_code()
    return (rank_diagnoses(candidates.filter(cancer), stored=False),
            rank_diagnoses(candidates.filter(~cancer), stored=False))


def rank_diagnoses(cand: DataFrame, stored: bool = True) -> DataFrame:
    """The diagnosis layout of candidate rows (eid, visit_start_date, condition_start_date,
    icd10_code), ranked among themselves.

    The candidates come from three joins that shuffle the condition rows at scale, so they are
    stored before ranking (both levels of the ranking read them); pass ``stored=False`` for
    candidates that are already stored.
    """
    ranked = rank_within(cand, ["eid"], "visit_start_date",
                         order=[F.col("condition_start_date").asc_nulls_first(),
                                F.col("icd10_code").asc()],
                         dense="ins_index", within="arr_index", stored=stored)
    return ranked.select(
        "eid", "ins_index", "arr_index",
        null_of("long").alias("level"),
        null_of("string").alias("diag_icd9"),
        null_of("string").alias("diag_icd9_nb"),
        F.col("icd10_code"),
        null_of("string").alias("diag_icd10_nb"))


def operation_rows(cdm: Mapping[str, DataFrame], members: DataFrame,
                   visits: DataFrame | None = None) -> DataFrame:
    """Cohort procedures dated inside their own visit, unranked, with OPCS4 code and days around it.

    A procedure whose concept is not an OPCS4 procedure keeps its row with NULL ``oper4``.
    """
    procs = restrict_to_cohort(cdm["procedure_occurrence"], members).select(
        "person_id", "visit_occurrence_id", "procedure_concept_id", "procedure_date")
    if visits is None:
        visits = cohort_visits(cdm, members)
    inside = (F.col("procedure_date") >= F.col("visit_start_date")) & (
        F.col("procedure_date") <= F.col("visit_end_date"))
    linked = link_visits(procs, visits, within=inside)
    coded = lookup_concept(linked, cdm["concept"], "procedure_concept_id",
                           {"oper4": "concept_code"}, vocabulary="OPCS4", domain="Procedure")
    return coded.select(
        F.col("person_id").alias("eid"), "visit_start_date", "visit_end_date", "procedure_date",
        "oper4", days_between("procedure_date", "visit_start_date").alias("preopdur"),
        days_between("visit_end_date", "procedure_date").alias("posopdur"))


def hesin_oper(cdm: Mapping[str, DataFrame], members: DataFrame,
               stored: bool = True, visits: DataFrame | None = None) -> DataFrame:
    """The operations table: :func:`operation_rows`, ranked by visit and position in the visit.

    The rows are stored before ranking, as the visit and vocabulary joins shuffle the procedures at
    scale (``stored=False`` keeps the plan lazy).
    """
    ranked = rank_within(operation_rows(cdm, members, visits), ["eid"], "visit_start_date",
                         order=[F.col("procedure_date").asc(),
                                F.col("oper4").asc_nulls_first(),
                                F.col("visit_end_date").asc()],
                         dense="ins_index", within="arr_index", stored=stored)
    hesin_id = composite_id("eid", "ins_index")
    return ranked.select(
        composite_id("eid", "ins_index", "arr_index").alias("dnx_hesin_oper_id"),
        hesin_id.alias("dnx_hesin_id"),
        F.col("eid"),
        F.col("ins_index"),
        F.col("preopdur"),
        F.col("arr_index"),
        null_of("long").alias("level"),
        F.col("procedure_date").alias("opdate"),
        null_of("string").alias("oper3"),
        null_of("string").alias("oper3_nb"),
        F.col("oper4"),
        null_of("string").alias("oper4_nb"),
        F.col("posopdur"))


def death_source_map(cdm: Mapping[str, DataFrame]) -> DataFrame:
    """'Mapped from' edges of any concept, with the target's name and code when it is known."""
    return vocabulary_map(cdm["concept_relationship"], cdm["concept"], require_code=False,
                          keep_unknown=True)


def death_rows(cdm: Mapping[str, DataFrame], array_members: DataFrame) -> DataFrame:
    """Unranked deaths of the given members, once per mapped source of the type (or once if none)."""
    deaths = restrict_to_cohort(cdm["death"], array_members)
    sources = death_source_map(cdm)
    side = sources.select(F.col("concept_id_1").alias("_type"),
                          F.col("concept_name").alias("source"),
                          F.col("concept_code").alias("d_source"))
    joined = deaths.join(side, F.col("death_type_concept_id") == F.col("_type"), "left")
    return joined.select(F.col("person_id").alias("eid"), "source", "d_source", "death_date")


def death_table(cdm: Mapping[str, DataFrame], array_members: DataFrame) -> DataFrame:
    """:func:`death_rows` with ``ins_index``, the dense rank of the person's death date, NULL last."""
    ranked = rank_within(death_rows(cdm, array_members), ["eid"], "death_date",
                         nulls_first=False, dense="ins_index")
    return ranked.select("eid", "ins_index", "source", "d_source", "death_date")


def death_causes(cdm: Mapping[str, DataFrame], array_members: DataFrame) -> DataFrame:
    """ICD-10 codes of each recorded death, numbered like the deaths in :func:`death_table`.

    Dates are ranked over all deaths of a person, also those without a coded cause, so
    ``ins_index`` is the same in both tables. Copies and second records of a date add no repeats.
    Both rankings are over distinct values of one person, and therefore small.
    """
    deaths = restrict_to_cohort(cdm["death"], array_members).select(
        F.col("person_id").alias("eid"), "death_date", "cause_concept_id")
    by_date = Window.partitionBy("eid").orderBy(F.col("death_date").asc_nulls_last())
    dates = deaths.select("eid", "death_date").distinct().select(
        F.col("eid").alias("_eid"), F.col("death_date").alias("_date"),
        F.row_number().over(by_date).cast("long").alias("ins_index"))
    coded = map_vocabulary(deaths, icd10_map(cdm), "cause_concept_id", code="cause_icd10").drop(
        "cause_concept_id").distinct()
    ranked = coded.join(dates, (F.col("eid") == F.col("_eid")) & F.col("death_date").eqNullSafe(F.col("_date")))
    by_code = Window.partitionBy("eid", "ins_index").orderBy("cause_icd10")
    return ranked.select("eid", "ins_index", F.row_number().over(by_code).cast("long").alias("arr_index"),
                         null_of("long").alias("level"), "cause_icd10")


TARGET_COLUMNS = {
    "person_extract": schemas.PERSON_OUT,
    "gp_clinical_extract": schemas.GP_CLINICAL,
    "hesin_episodes": schemas.HESIN,
    "hesin_diag_cancer": schemas.HESIN_DIAG,
    "hesin_diag_non_cancer": schemas.HESIN_DIAG,
    "hesin_oper": schemas.HESIN_OPER,
    "death_extract": schemas.DEATH_OUT,
}
