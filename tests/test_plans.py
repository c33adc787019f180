"""Physical plans stay inside Spark: no Python UDF, no cartesian product, pruned scans, and no
single-partition window over event rows."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from conftest import dataset
from ehr_harmonize.jobs import reports
from ehr_harmonize.jobs._common import open_dataset
from ehr_harmonize.plans import clinical, survey


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "1000")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_persons_are_spread_before_their_rows_are_ranked(spark):
    """With shuffle joins the cohort join deals visits by person; the window must not reuse that."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        plan = _plan(clinical.hesin(*open_dataset(spark, dataset("sf0.001"))))
    finally:
        spark.conf.set(key, before)
    window = plan.index("Window [row_number() windowspecdefinition(eid")
    join = plan.index("LeftSemi", window)
    assert "hashpartitioning(eid" in plan[window:join] and "_rk_value" in plan[window:join]
    assert "REPARTITION_BY_COL" in plan[window:join]


def test_counting_reports_rank_nothing(spark):
    for job in (reports.length_of_stay_by_year, reports.approx_stay_quantiles,
                reports.operations_per_code, reports.table_shapes, reports.cohort_data_coverage,
                reports.death_after_cancer):
        assert "_rk_" not in _plan(job(spark, dataset("sf0.001"))), job.__name__


def test_survey_filter_reaches_the_scan(spark):
    cdm, _ = open_dataset(spark, dataset("sf0.001"))
    plan = _plan(survey.current_conditions(cdm["ds_survey"]))
    assert "PushedFilters: [IsNotNull(survey), IsNotNull(question), IsNotNull(answer), " \
           "EqualTo(survey,Personal" in plan
    assert "ReadSchema: struct<person_id:bigint,survey:string,question:string,answer:string," \
           "survey_datetime:timestamp_ntz>" in plan


def test_wide_table_equals_long_forms(spark):
    """The wide table, built by one aggregation per respondent, holds exactly the entries of the
    long forms, which are ranked per person independently (odd tables: NULL times, repeats)."""
    tables = survey.SurveyTables.from_cdm(open_dataset(spark, dataset("odd"))[0])
    wide = {r["eid"]: r.asDict() for r in survey.min_data(tables).collect()}
    answers = {r["eid"]: r["n"] for r in tables.answers.groupBy("eid").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    first = {r["eid"]: r["first_date"] for r in tables.first_dates.collect()}
    illness, cancer = {}, {}
    for r in tables.illness.collect():
        illness.setdefault(r["eid"], {})[r["k"]] = (r["code"], r["date"])
    for r in tables.cancer.collect():
        cancer.setdefault(r["eid"], {})[r["k"]] = (r["icd10"], r["date"])
    width = max(answers.values())
    cancer_width = max([1] + [k for entries in cancer.values() for k in entries])
    assert set(wide) == set(answers)
    for eid, row in wide.items():
        expected = {"eid": eid, "53-0.0": first[eid]}
        for k in range(1, width + 1):
            code, date = illness.get(eid, {}).get(k, (None, None))
            expected[f"20002-0.{k}"], expected[f"20008-0.{k}"] = code, date
        for k in range(1, cancer_width + 1):
            code, date = cancer.get(eid, {}).get(k, (None, None))
            expected[f"40006-0.{k}"], expected[f"40005-0.{k}"] = code, date
        assert row == expected, eid


def test_split_diagnoses_equal_separate_tables(spark):
    cdm, members = open_dataset(spark, dataset("odd"))
    candidates = clinical.diagnosis_candidates(cdm, members, "all")
    cancer, non_cancer = clinical.split_diagnoses(candidates)
    for got, which in ((cancer, "cancer"), (non_cancer, "non_cancer")):
        expected = clinical.hesin_diag(cdm, members, which)
        assert got.count() == expected.count() > 0
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_cohort_attrition_ends_at_the_cohorts(spark):
    from ehr_harmonize.plans.cohort import array_cohort, cohort, cohort_attrition
    cdm, members = open_dataset(spark, dataset("odd"))
    steps = [tuple(r) for r in cohort_attrition(cdm).orderBy("step_no").collect()]
    assert [s[0] for s in steps] == [1, 2, 3, 4, 5]
    assert steps[3][2] == cohort(cdm).count()
    assert steps[4][2] == array_cohort(cdm, members).count()
    assert steps[0][2] == cdm["person"].select("person_id").distinct().count()
    assert all(prev[2] - cur[2] == cur[3] for prev, cur in zip(steps, steps[1:]))


def test_coded_fields_equal_slotted_answers(spark):
    tables = survey.SurveyTables.from_cdm(open_dataset(spark, dataset("odd"))[0])
    wide = {r["eid"]: r.asDict() for r in survey.coded_fields(tables.coded).collect()}
    slots = {}
    for r in tables.coded.select("eid", "slot", "value").collect():
        slots.setdefault(r["eid"], {})[r["slot"]] = r["value"]
    width = max(k for entries in slots.values() for k in entries)
    assert set(wide) == set(slots)
    for eid, row in wide.items():
        assert row == {"eid": eid, **{f"20002-0.{k}": slots[eid].get(k)
                                      for k in range(1, width + 1)}}, eid


def test_min_data_with_person_keeps_each_cohort_member_once(spark):
    cdm, members = open_dataset(spark, dataset("odd"))
    tables = survey.SurveyTables.from_cdm(cdm)
    person = clinical.person_table(cdm, members)
    got = survey.min_data_with_person(tables, person)
    wide = {r["eid"]: r.asDict() for r in survey.min_data(tables).collect()}
    people = {r["person_id"]: r.asDict() for r in person.collect()}
    fields = [c for c in got.columns if c not in person.columns and c != "eid"]
    assert got.columns == ["eid", *[c for c in person.columns if c != "person_id"], *fields]
    rows = got.collect()
    assert sorted(r["eid"] for r in rows) == sorted(people)
    for r in rows:
        row = r.asDict()
        demo = {k: v for k, v in people[row["eid"]].items() if k != "person_id"}
        assert {k: row[k] for k in demo} == demo
        survey_part = wide.get(row["eid"], {})
        assert {f: row[f] for f in fields} == {f: survey_part.get(f) for f in fields}
