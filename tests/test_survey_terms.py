"""Wide survey files, suggested codes, counts along the coding's tree and first reports, on made-up rows."""

from __future__ import annotations

import os
import tempfile

import pytest
from fixtures import D, cdm_of, frame
from ehr_harmonize.plans import onset, survey
from ehr_harmonize.plans.cohort import cohort
from ehr_harmonize.sources.files import read_csv

# Made-up illness lines: a chain of nine below each other, and a heading with two lines.
CHAIN = [(i, f"c{i}", f"kind {i}", i, i - 1, "Y") for i in range(1, 10)]
LINES = CHAIN + [(10, "-1", "heading", 20, 0, "N"), (11, "x", "left knee pain", 21, 20, "Y"),
                 (12, "y", "pain in the knee", 22, 20, "Y"), (13, "z", "knee", 23, 99, "N")]


def test_large_csv_without_line_breaks_in_cells_is_read_by_several_tasks(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="ehr-large-"), "in.csv")
    with open(path, "w") as fh:
        fh.write("n,text\n" + "".join(f"{i},{'x' * 90}\n" for i in range(60_000)))
    schema = frame(spark, "person", []).select("person_id").schema.add("text", "string")
    whole = read_csv(spark, path, schema)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1 << 20)
    try:
        split = read_csv(spark, path, schema, multi_line=False)
        assert (whole.rdd.getNumPartitions(), split.rdd.getNumPartitions() > 3) == (1, True)
        assert split.distinct().count() == 60_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("copies", [1, 3])
def test_first_reports_do_not_depend_on_copies_or_case(spark, copies):
    concepts = [(300, "a", "c50.9", "ICD10CM", "x"), (301, "b", "C50.1", "ICD10CM", "x"), (302, "c", "E11", "ICD10CM", "x")]
    edges = [(100, 300, "Mapped from"), (101, 301, "Mapped from"), (102, 302, "Mapped from")]
    first, later = D(2019, 1, 1), D(2020, 1, 1)
    conditions = [(1, 1, None, 100, later), (2, 1, None, 101, first), (3, 2, None, 101, first)] * copies
    cdm = cdm_of(spark, concept=concepts, concept_relationship=edges, condition_occurrence=conditions,
                 death=[(1, first, 5, 100), (1, None, 5, 102)] * copies)
    cancers = spark.createDataFrame([(1, "C509", later), (1, "D05", None)] * copies, "eid long, icd10 string, date date")
    got = onset.first_occurrences(onset.disease_reports(cdm, cohort(cdm), cancers)).collect()
    assert sorted(map(tuple, got)) == [(1, "C50", first, ["death", "record"], 2), (1, "D05", None, [], 0),
                                       (1, "E11", None, [], 0)]
