"""Round trips of the file sources and sinks, each in a fresh folder."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import tempfile

from pyspark.sql import functions as F

from ehr_harmonize import schemas
from ehr_harmonize.sources.files import read_csv, read_csv_gz, read_lookup, read_shards
from ehr_harmonize.sources.sinks import (
    export_batches, export_snapshot, number_rows, write_csv, write_csv_numbered,
)


def _fresh():
    return tempfile.mkdtemp(prefix="ehr-files-")


def test_tsv_lookup_with_quoted_tabs_quotes_and_na(spark):
    folder = _fresh()
    path = os.path.join(folder, "synonyms.tsv")
    # Made-up lookup lines: a quoted tab, quotes inside a field, an NA cell.
    with open(path, "w") as fh:
        fh.write("Condition\tDC6 meaning\tDC6 code\n")
        fh.write('river cough\t"damp\tcough"\t7002\n')
        fh.write('odd "quoted" term\t"say ""hi"""\t79999\n')
        fh.write("shell cancer\tshell cancer\tNA\n")
    got = [tuple(r) for r in read_lookup(spark, path, ["condition", "meaning", "code"])
           .orderBy("ord").collect()]
    assert got == [(1, "river cough", "damp\tcough", "7002"),
                   (2, 'odd "quoted" term', 'say "hi"', "79999"),
                   (3, "shell cancer", "shell cancer", None)]


def test_gzip_csv_keeps_long_codes_and_typed_nulls(spark):
    folder = _fresh()
    path = os.path.join(folder, "gp_clinical.csv.gz")
    # Made-up GP rows with 18-digit and zero-led codes and all-NA columns.
    with gzip.open(path, "wt") as fh:
        fh.write("eid,data_provider,event_date,read_2,read_3\n")
        fh.write("1000000,NA,2012-04-15,NA,900000000000000123\n")
        fh.write("1000001,NA,2012-04-16,NA,0012345\n")
    df = read_csv_gz(spark, path, schemas.GP_CLINICAL, partitions=4)
    assert df.schema == schemas.GP_CLINICAL
    got = sorted(tuple(r) for r in df.collect())
    assert got == [(1000000, None, dt.date(2012, 4, 15), None, "900000000000000123"),
                   (1000001, None, dt.date(2012, 4, 16), None, "0012345")]


def test_csv_round_trip_keeps_spaces_nulls_and_types(spark):
    rows = [(" lead", 1, dt.date(2020, 1, 1)), ("trail ", None, None), ("", 3, None)]
    df = spark.createDataFrame(rows, "s string, n long, d date")
    path = write_csv(df, os.path.join(_fresh(), "out"))
    back = read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_shards_merge_by_pattern_past_nine(spark):
    folder = _fresh()
    for b in range(12):
        with open(os.path.join(folder, f"oper_{b}.csv"), "w") as fh:
            fh.write("id,batch\n")
            fh.write(f"{b * 10},{b}\n{b * 10 + 1},{b}\n")
    # Made-up decoy output in the same folder.
    with open(os.path.join(folder, "operations_summary.csv"), "w") as fh:
        fh.write("id,batch\n999,99\n")
    df = read_shards(spark, folder, "oper_*.csv", spark.createDataFrame([], "id long, batch long")
                     .schema)
    assert df.count() == 24
    assert df.filter(F.col("id") == 999).count() == 0


def test_numbered_rows_follow_the_order(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "k long, v string")
    got = [tuple(r) for r in number_rows(df, ["k"]).orderBy("row_number").collect()]
    assert got == [(1, 1, "a"), (2, 2, "b"), (3, 3, "c")]
    out = os.path.join(_fresh(), "numbered")
    write_csv_numbered(df, out, ["k"])
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out))
                   if f.endswith(".csv"))
    assert text.splitlines()[0].startswith('"",k,v') or text.splitlines()[0].startswith(",k,v")


def test_numbered_files_in_name_order_hold_rows_in_number_order(spark):
    n = 5000
    keys = spark.range(n).select(((F.col("id") * 7919) % n).alias("k"),
                                 F.col("id").cast("string").alias("v")).repartition(7)
    out = os.path.join(_fresh(), "numbered_many")
    # Keep the sort's partitions apart so the order across several part files is exercised.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        write_csv_numbered(keys, out, ["k"])
    finally:
        spark.conf.set(key, before)
    parts = [f for f in sorted(os.listdir(out)) if f.endswith(".csv")]
    assert len(parts) > 1
    rows = []
    for f in parts:
        lines = open(os.path.join(out, f)).read().splitlines()
        rows.extend(tuple(int(x) for x in line.split(",")[:2]) for line in lines[1:])
    assert rows == [(i + 1, i) for i in range(n)]


def test_snapshot_rerun_replaces_same_day_and_keeps_others(spark):
    root = _fresh()
    df = spark.createDataFrame([(1,), (2,)], "x long")
    day1, day2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    export_snapshot(df, root, "t", day1)
    export_snapshot(df, root, "t", day2)
    export_snapshot(df, root, "t", day2)
    schema = df.schema
    assert read_csv(spark, os.path.join(root, "20240101", "t"), schema).count() == 2
    assert read_csv(spark, os.path.join(root, "20240102", "t"), schema).count() == 2


def test_batch_export_restart_keeps_earlier_batches(spark):
    path = os.path.join(_fresh(), "batches")
    df = spark.createDataFrame([(i, f"r{i}") for i in range(1, 11)], "eid long, v string")
    export_batches(df, path, "eid", size=3)
    first = {b: os.listdir(os.path.join(path, f"batch={b}")) for b in range(4)}
    export_batches(df, path, "eid", size=3, from_batch=2)
    assert os.listdir(os.path.join(path, "batch=0")) == first[0]
    assert os.listdir(os.path.join(path, "batch=1")) == first[1]
    back = read_csv(spark, path, spark.createDataFrame([], "eid long, v string").schema)
    assert back.count() == 10
