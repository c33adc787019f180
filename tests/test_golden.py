"""Hand-worked cases of the pipelines on made-up rows."""

from __future__ import annotations

import datetime as dt

from fixtures import (
    CONCEPTS, DICTIONARY, MAPPED_FROM, TERM_MAP, TS, VISITS, D, answer, cdm_of, frame,
)
from ehr_harmonize.plans import clinical, survey
from ehr_harmonize.plans.cohort import cohort


def test_episodes_ids_indexes_and_stay(spark):
    cdm = cdm_of(spark, visit_occurrence=VISITS)
    got = {(r.dnx_hesin_id, r.ins_index, r.speldur)
           for r in clinical.hesin(cdm, cohort(cdm)).collect()}
    assert got == {("1-1", 1, 2), ("1-1", 2, None), ("1-2", 3, 0)}


def _diag_cdm(spark):
    conditions = [
        (1, 1, 10, 100, D(2020, 1, 1)),
        (2, 1, 10, 101, D(2020, 1, 2)),
        (3, 1, 12, 102, D(2020, 3, 1)),
        (4, 1, None, 103, D(2020, 5, 1)),
    ]
    return cdm_of(spark, visit_occurrence=VISITS, condition_occurrence=conditions,
                  concept=CONCEPTS, concept_relationship=MAPPED_FROM)


def _diag(cdm, which, exclude=True):
    df = clinical.hesin_diag(cdm, cohort(cdm), which, exclude_cancer=exclude)
    return sorted((r.ins_index, r.arr_index, r.icd10_code) for r in df.collect())


def test_diagnoses_split_by_code_class(spark):
    cdm = _diag_cdm(spark)
    assert _diag(cdm, "cancer") == [(1, 1, "C50.9"), (1, 2, "D05.1")]
    assert _diag(cdm, "non_cancer") == [(1, 1, "E11.9"), (1, 2, "D12.6")]
    assert _diag(cdm, "non_cancer", exclude=False) == [
        (1, 1, "E11.9"), (1, 2, "D12.6"), (2, 1, "C50.9"), (2, 2, "D05.1")]


def test_cancer_and_non_cancer_partition_all_codes(spark):
    cdm = _diag_cdm(spark)
    def codes(which):
        return sorted(r.icd10_code for r in
                      clinical.diagnosis_candidates(cdm, cohort(cdm), which).collect())

    assert sorted(codes("cancer") + codes("non_cancer")) == codes("all")


def test_operations_inside_their_visit(spark):
    procedures = [
        (1, 1, 10, 400, D(2020, 1, 1)),
        (2, 1, 10, 401, D(2020, 1, 3)),
        (3, 1, 10, 400, D(2020, 1, 4)),
        (4, 1, 11, 400, D(2020, 1, 1)),
        (5, 1, 12, 400, D(2020, 3, 1)),
    ]
    cdm = cdm_of(spark, visit_occurrence=VISITS, procedure_occurrence=procedures,
                 concept=CONCEPTS)
    got = sorted((r.dnx_hesin_oper_id, r.preopdur, r.oper4, r.posopdur)
                 for r in clinical.hesin_oper(cdm, cohort(cdm)).collect())
    assert got == [("1-1-1", 0, "K40", 2), ("1-1-2", 2, None, 0), ("1-2-1", 0, "K40", 0)]


def _gp_case(spark):
    d1, d2 = D(2020, 1, 1), D(2020, 2, 1)
    crosswalk = spark.createDataFrame(
        [(1, "XA", "100"), (2, "XB", "100"), (3, "XC", "200"), (4, "XA", "100")],
        "line_no long, ctv3_conceptid string, sct_conceptid string")
    gp = spark.createDataFrame(
        [(1, None, d1, None, "100"), (1, None, d2, None, "100"), (1, None, d2, None, "999"),
         (2, None, d1, None, "100"), (3, None, d1, None, "998"), (3, None, d1, None, "999"),
         (3, None, d2, None, "999")],
        "eid long, data_provider string, event_date date, read_2 string, read_3 string")
    return gp, crosswalk, d1, d2


def _survey_tables(spark):
    y = 2021
    answers = [
        answer(1, "shell cancer", TS(y, 1, 5, 10, 0)),
        answer(1, "Chalk Lung", TS(y, 2, 1, 9, 0)),
        answer(1, "river cough", TS(y, 2, 1, 9, 1)),
        answer(1, "tail cancer/fin cancer", TS(y, 2, 1, 9, 2)),
        answer(1, "moon fever", TS(y, 3, 1, 8, 0)),
        answer(2, "wing cancer", TS(y, 4, 1, 8, 0)),
        answer(2, "amber sleep", TS(y, 4, 2, 8, 0)),
        answer(2, "moon cancer", TS(y, 4, 3, 8, 0)),
        answer(2, "grey mood", TS(y, 4, 4, 8, 0), reply="No"),
    ]
    return survey.SurveyTables(frame(spark, "ds_survey", answers),
                               frame(spark, "dc6_coding", DICTIONARY),
                               frame(spark, "term_map", TERM_MAP))


def test_min_data_wide_table(spark):
    wide = survey.min_data(_survey_tables(spark))
    cols = wide.columns
    assert cols[:2] == ["eid", "53-0.0"]
    assert [c for c in cols if c.startswith("20002-")] == [f"20002-0.{k}" for k in range(1, 6)]
    assert [c for c in cols if c.startswith("40006-")] == ["40006-0.1", "40006-0.2"]
    rows = {r["eid"]: r.asDict() for r in wide.collect()}
    p1, p2 = rows[1], rows[2]
    y = 2021
    assert p1["53-0.0"] == D(y, 1, 5)
    assert [p1[f"20002-0.{k}"] for k in range(1, 6)] == ["7000", "7002", "moon fever", None, None]
    assert [p1[f"20008-0.{k}"] for k in range(1, 4)] == [D(y, 2, 1), D(y, 2, 1), D(y, 3, 1)]
    assert [p1["40006-0.1"], p1["40006-0.2"]] == ["C991", "C992"]
    assert [p1["40005-0.1"], p1["40005-0.2"]] == [D(y, 1, 5), D(y, 1, 5)]
    assert p2["53-0.0"] == D(y, 4, 1)
    assert [p2[f"20002-0.{k}"] for k in range(1, 4)] == ["7005", "7003", None]
    assert [p2[f"20008-0.{k}"] for k in range(1, 3)] == [D(y, 4, 1), D(y, 4, 2)]
    assert [p2["40006-0.1"], p2["40005-0.1"], p2["40006-0.2"]] == [None, None, None]


def test_survey_term_sources(spark):
    tables = _survey_tables(spark)
    got = {r.term: (r.source, r.value) for r in survey.term_resolution(tables.coded).collect()}
    assert got["chalk lung"] == ("dictionary", "7000")
    assert got["river cough"] == ("synonym", "7002")
    assert got["amber sleep"] == ("dictionary", "7003")
    assert got["moon fever"] == ("text", "moon fever")
    assert "grey mood" not in got


def test_condition_cut_from_question(spark):
    rows = [
        answer(1, "for pain?", TS(2021, 1, 1)),
        (1, "Personal and Family Health History", "No prefix here currently", "Yes",
         dt.datetime(2021, 1, 2)),
        (1, "personal and family health history", "currently for x", "Yes", None),
    ]
    got = sorted(r.condition for r in survey.current_conditions(
        frame(spark, "ds_survey", rows)).collect())
    assert got == ["No prefix here currently", "pain"]
