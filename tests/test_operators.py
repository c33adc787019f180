"""Operators agree with their plain single-window definitions and keep results whole."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import dataset
from ehr_harmonize.operators.ordinals import assign_batches, global_ordinal
from ehr_harmonize.operators.ranking import rank_within
from ehr_harmonize.plans import clinical
from ehr_harmonize.plans.cohort import cohort
from ehr_harmonize.sources.cdm import load_cdm


def _rows(spark):
    d = dt.date
    # Made-up rows: a prolific person, NULL dates, ties on the date, a second person.
    data = [(1, d(2020, 1, 1), i) for i in range(30)] + [
        (1, None, 100), (1, None, 101), (1, d(2019, 5, 5), 102), (1, d(2021, 1, 1), 103),
        (2, d(2020, 1, 1), 200), (2, None, 201)]
    return spark.createDataFrame(data, "p long, day date, id long")


def test_rank_within_matches_plain_windows(spark):
    df = _rows(spark)
    for nulls_first in (True, False):
        order = F.col("day").asc_nulls_first() if nulls_first else F.col("day").asc_nulls_last()
        plain = df.select(
            "id",
            F.dense_rank().over(Window.partitionBy("p").orderBy(order)).alias("dense"),
            F.row_number().over(Window.partitionBy("p").orderBy(order, "id")).alias("row"),
            F.row_number().over(Window.partitionBy("p", "day").orderBy("id")).alias("within"))
        expected = sorted(tuple(r) for r in plain.collect())
        for stored in (False, True):
            ours = rank_within(df.repartition(5), ["p"], "day", order=[F.col("id")],
                               nulls_first=nulls_first, dense="dense", row="row",
                               within="within", stored=stored)
            got = sorted(tuple(r) for r in ours.select("id", "dense", "row", "within").collect())
            assert got == expected, stored


def test_global_ordinal_is_a_permutation_in_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(13)
    numbered = global_ordinal(df, ["k"], "n").collect()
    assert sorted((r.k, r.n) for r in numbered) == [(k, k + 1) for k in range(5000)]


def test_batches_cut_sorted_ids(spark):
    ids = spark.createDataFrame([(i,) for i in [50, 10, 40, 20, 30, 20]], "person_id long")
    got = sorted((r.person_id, r.batch) for r in assign_batches(ids, "person_id", 2).collect())
    assert got == [(10, 0), (20, 0), (30, 1), (40, 1), (50, 2)]


def test_episodes_do_not_change_under_repartition(spark):
    cdm = load_cdm(spark, dataset("odd"))
    members = cohort(cdm)
    base = sorted(tuple(r) for r in clinical.hesin(cdm, members).collect())
    shuffled = cdm.with_tables(visit_occurrence=cdm["visit_occurrence"].repartition(7))
    assert sorted(tuple(r) for r in clinical.hesin(shuffled, members).collect()) == base


def test_operation_ids_are_unique_and_days_add_up(spark):
    cdm = load_cdm(spark, dataset("sf0.001"))
    oper = clinical.hesin_oper(cdm, cohort(cdm))
    assert oper.count() == oper.select("dnx_hesin_oper_id").distinct().count()
    assert oper.filter((F.col("preopdur") < 0) | (F.col("posopdur") < 0)).count() == 0
