"""Whole releases into a chosen folder, for a chosen cohort, and their comparison."""

from __future__ import annotations

import os
import tempfile

from conftest import assert_same_rows, dataset, rows_of
from fixtures import CONCEPTS, D, MAPPED_FROM, VISITS, cdm_of
from ehr_harmonize.jobs._common import open_dataset
from ehr_harmonize.jobs.reports import extract_tables
from ehr_harmonize.plans import clinical
from ehr_harmonize.plans.cohort import array_cohort, cohort
from ehr_harmonize.plans.releases import table_diff

DIAGNOSES = ["hesin_diag_cancer", "hesin_diag_non_cancer"]


def counts(df) -> dict:
    return {r.name: (r.n_rows, r.n_persons) for r in df.collect()}


def test_repeated_rows_count_and_null_equals_null(spark):
    schema = "eid long, ins_index long, code string"
    old = spark.createDataFrame([(1, 1, "a"), (1, 2, "a"), (1, 3, None), (2, 1, "b"), (3, 1, "c")], schema)
    new = spark.createDataFrame([(1, 1, "a"), (1, 2, None), (2, 1, "b"), (2, 2, "b"), (2, 3, "B"), (3, 9, "c")], schema)
    assert sorted(map(tuple, table_diff(old, new).collect())) == [(1, 0, 1), (2, 2, 0)]


def readers_of(table: str, tables: dict) -> set[str]:
    """Names of the tables whose plans scan the record table ``table``."""
    return {name for name, df in tables.items() if any(f"/{table}.parquet" in f for f in df.inputFiles())}


def test_extraction_selects_the_cohort_and_its_visits_once(spark):
    cdm, members = open_dataset(spark, dataset("sf0.001"))
    tables = extract_tables(cdm, members, array_cohort(cdm, members))
    # Only the death table has a cohort of its own.
    assert readers_of("cb_search_person", tables) == {"death_extract"}
    assert not readers_of("visit_occurrence", tables)


def test_death_cohort_is_taken_from_the_stored_members(spark):
    cdm, members = open_dataset(spark, dataset("sf0.001"))
    tables = extract_tables(cdm, members)
    assert readers_of("person", tables) == {"person_extract"}
    assert_same_rows(tables["death_extract"],
                     rows_of(clinical.death_table(cdm, array_cohort(cdm, members)).collect()))


def test_extraction_sends_the_code_maps_to_the_conditions(spark):
    """Stored maps have a known size; the conditions need not be shuffled by concept to meet them."""
    cdm, members = open_dataset(spark, dataset("sf0.001"))
    tables = extract_tables(cdm, members, array_cohort(cdm, members))
    assert readers_of("concept_relationship", tables) == {"death_extract"}
    plan = tables["gp_clinical_extract"]._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin [condition_concept_id" in plan and "hashpartitioning(condition_concept_id" not in plan


def test_extracted_tables_equal_those_made_alone(spark):
    """Also with repeated rows, NULL ids and dates, and records of persons outside the cohort."""
    cdm = cdm_of(
        spark,
        person=[(1, 2, 2, 5, 1950, 38003564, 8527)] * 2 + [(2, 2, 2, 5, 1950, 38003564, 8527),
                                                          (None, 2, 2, 5, 1950, 38003564, 8527)],
        cb_search_person=[(1, 1, 1), (1, 1, 1), (2, 0, 1), (None, 1, 1)],
        concept=CONCEPTS, concept_relationship=MAPPED_FROM,
        visit_occurrence=VISITS + VISITS[:1] + [(13, 2, D(2020, 1, 1), D(2020, 1, 3)), (14, None, D(2020, 1, 1), None),
                                                (None, 1, D(2020, 5, 1), D(2020, 5, 2)), (15, 1, None, None)],
        condition_occurrence=[(i, person, visit, concept, D(2020, 1, 2)) for i, (person, concept, visit) in enumerate(
            [(1, 100, 10), (1, 100, 10), (1, 102, 12), (1, 101, None), (1, None, 10), (2, 100, 13), (None, 100, 14)])],
        procedure_occurrence=[(i, person, visit, concept, D(2020, 1, 2)) for i, (person, concept, visit) in enumerate(
            [(1, 400, 10), (1, 400, 10), (1, 401, 10), (1, None, 11), (2, 400, 13), (None, 400, 14)])])
    members = cohort(cdm)
    tables = extract_tables(cdm, members, array_cohort(cdm, members))
    alone = {
        "person_extract": clinical.person_table(cdm, members),
        "gp_clinical_extract": clinical.gp_clinical(cdm, members),
        "hesin_episodes": clinical.hesin(cdm, members),
        "hesin_diag_cancer": clinical.hesin_diag(cdm, members, "cancer"),
        "hesin_diag_non_cancer": clinical.hesin_diag(cdm, members, "non_cancer"),
        "hesin_oper": clinical.hesin_oper(cdm, members),
    }
    for name, table in alone.items():
        assert_same_rows(tables[name], rows_of(table.collect()))
    assert tables["hesin_episodes"].count() == 6 and tables["hesin_oper"].count() == 6
