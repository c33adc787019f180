"""Reruns, restarts and updates leave what a fresh run would: nothing stale, nobody twice."""

from __future__ import annotations

import os
import tempfile

from conftest import dataset
from pyspark.sql import functions as F

from ehr_harmonize import schemas
from ehr_harmonize.jobs import extracts, files, streams
from ehr_harmonize.plans import incremental
from ehr_harmonize.sources.files import read_csv
from ehr_harmonize.sources.sinks import export_batches


def _fresh(name="out"):
    return os.path.join(tempfile.mkdtemp(prefix="ehr-reruns-"), name)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_streams_read_tables_of_several_files(spark):
    root = dataset("sf0.001")
    parts = _fresh("sf0.001")
    for name in os.listdir(root):
        df = spark.read.parquet(os.path.join(root, name))
        df.repartition(3).write.parquet(os.path.join(parts, name))
    expected = _rows(extracts.gp_clinical_extract(spark, root))
    assert expected
    assert _rows(streams.gp_clinical_stream(spark, root)) == expected
    assert _rows(streams.gp_clinical_stream(spark, parts)) == expected
    assert _rows(streams.death_stream(spark, parts)) == _rows(extracts.death_extract(spark, root))


def test_a_person_who_leaves_and_a_row_that_moves(spark):
    schema = "id long, person long, v string"
    source, table = _fresh("source"), _fresh("table")

    def rebuild(rows):
        return rows.filter("v != 'out'").groupBy(F.col("person").alias("eid")).agg(F.count("*").alias("n"))

    first = spark.createDataFrame([(1, 1, "a"), (2, 2, "a"), (3, 3, "a")], schema)
    incremental.write_bucketed(first, source, "person")
    incremental.write_bucketed(rebuild(first), table, "eid")
    update = spark.createDataFrame([(1, 1, "out"), (2, 3, "a")], schema)
    got = incremental.upsert_source(spark, source, update, "id", "person", rebuild, table, "eid")
    assert _rows(got) == [(3, 2)]
    stored = incremental.read_bucketed(spark, source).select("id", "person", "v")
    assert _rows(stored) == [(1, 1, "out"), (2, 3, "a"), (3, 3, "a")]


def test_batches_without_rows_are_emptied(spark):
    path = _fresh()
    df = spark.createDataFrame([(i, "r") for i in range(10)], "eid long, v string")
    export_batches(df, path, "eid", size=3)
    export_batches(df.filter("eid < 5"), path, "eid", size=3, from_batch=1)
    assert _rows(read_csv(spark, path, df.schema).select("eid", "v")) == [(i, "r") for i in range(5)]


def test_restart_from_a_person_repeats_nobody(spark):
    root, path = dataset("sf0.001"), _fresh()
    full = _rows(files.diag_restart_from_person(spark, root, size=20, path=path))
    people = sorted({r[0] for r in full})
    start = people[len(people) // 2]
    rest = _rows(files.diag_restart_from_person(spark, root, start, size=20, path=path))
    assert rest == [r for r in full if r[0] >= start]
    stored = read_csv(spark, path, schemas.HESIN_DIAG)
    assert _rows(stored.select(*files.DIAG_KEYS)) == full


def test_restart_with_another_batch_size_repeats_nobody(spark):
    root, path = dataset("sf0.001"), _fresh()
    full = _rows(files.diag_batched_export(spark, root, size=40, path=path).drop("batch"))
    files.diag_batched_export(spark, root, size=10, from_batch=3, path=path)
    stored = read_csv(spark, path, schemas.HESIN_DIAG)
    assert _rows(stored.select(*files.DIAG_KEYS)) == full
    people = sorted({r[0] for r in full})
    rest = files.diag_restart_from_person(spark, root, people[-5], size=25, path=path)
    assert {r[0] for r in _rows(rest)} == set(people[-5:])
    assert _rows(read_csv(spark, path, schemas.HESIN_DIAG).select(*files.DIAG_KEYS)) == full
