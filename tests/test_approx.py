"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import dataset
from ehr_harmonize.jobs import reports


def test_approx_persons_within_five_percent(spark):
    root = dataset("sf0.001")
    approx = {r.icd10_code: r.approx_persons
              for r in reports.approx_persons_per_code(spark, root).collect()}
    exact = {r.icd10_code: r.n_persons
             for r in reports.diagnosis_code_counts(spark, root).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[c] - exact[c]) <= 0.05 * exact[c] for c in exact)


def test_stay_quantiles_within_rank_error(spark):
    root = dataset("odd")
    hesin = reports._hesin(spark, root).filter(F.col("speldur").isNotNull())
    stays = {}
    for r in hesin.select(F.year("epistart").alias("y"), "speldur").collect():
        stays.setdefault(r.y, []).append(r.speldur)
    for r in reports.approx_stay_quantiles(spark, root).collect():
        values = sorted(stays[r.year])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
