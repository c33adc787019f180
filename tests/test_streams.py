"""Streamed pipelines: a restart after new files arrive neither loses nor repeats rows."""

from __future__ import annotations

import os
import shutil
import tempfile

from conftest import dataset
from ehr_harmonize.plans import clinical, survey
from ehr_harmonize.plans.cohort import array_cohort, cohort
from ehr_harmonize.sources.cdm import load_cdm
from ehr_harmonize.streaming import pipelines


def _split_table(spark, root, name, column, folder):
    """Write the table as two Parquet files, rows before and after the median of ``column``."""
    df = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
    cut = sorted(r[0] for r in df.select(column).dropna().collect())[df.count() // 2]
    early, late = df.filter(df[column] < cut), df.filter(~(df[column] < cut) | df[column].isNull())
    staged = tempfile.mkdtemp(prefix="ehr-stream-stage-")
    for i, part in enumerate([early, late]):
        part.coalesce(1).write.parquet(os.path.join(staged, str(i)))
    files = []
    for i in range(2):
        src = [f for f in os.listdir(os.path.join(staged, str(i))) if f.endswith(".parquet")][0]
        files.append((os.path.join(staged, str(i), src), os.path.join(folder, f"{name}_{i}.parquet")))
    return files


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_gp_stream_restart(spark):
    root = dataset("sf0.001")
    cdm = load_cdm(spark, root)
    members = cohort(cdm)
    inbox, out = tempfile.mkdtemp(prefix="ehr-inbox-"), tempfile.mkdtemp(prefix="ehr-out-")
    files = _split_table(spark, root, "condition_occurrence", "condition_start_date", inbox)
    table, checkpoint = os.path.join(out, "table"), os.path.join(out, "ckpt")
    shutil.copyfile(*files[0])
    stream = pipelines.stream_table(spark, inbox, "condition_occurrence",
                                    pattern="condition_occurrence_*.parquet")
    first = pipelines.gp_clinical_stream(cdm, stream, members, table, checkpoint).count()
    shutil.copyfile(*files[1])
    stream = pipelines.stream_table(spark, inbox, "condition_occurrence",
                                    pattern="condition_occurrence_*.parquet")
    final = pipelines.gp_clinical_stream(cdm, stream, members, table, checkpoint)
    expected = clinical.gp_clinical(cdm, members)
    assert 0 < first < expected.count()
    assert _rows(final) == _rows(expected)


def test_death_stream_reranks_late_records(spark):
    root = dataset("odd")
    cdm = load_cdm(spark, root)
    arrays = array_cohort(cdm, cohort(cdm))
    inbox, out = tempfile.mkdtemp(prefix="ehr-inbox-"), tempfile.mkdtemp(prefix="ehr-out-")
    files = _split_table(spark, root, "death", "death_date", inbox)
    paths = [os.path.join(out, p) for p in ("table", "history", "ckpt")]
    for f in files:
        shutil.copyfile(*f)
        stream = pipelines.stream_table(spark, inbox, "death", pattern="death_*.parquet",
                                        max_files_per_trigger=1)
        result = pipelines.death_stream(cdm, stream, arrays, *paths, buckets=8)
    assert _rows(result) == _rows(clinical.death_table(cdm, arrays))


def test_operations_stream_reranks_late_procedures(spark):
    root = dataset("odd")
    cdm = load_cdm(spark, root)
    members = cohort(cdm)
    inbox, out = tempfile.mkdtemp(prefix="ehr-inbox-"), tempfile.mkdtemp(prefix="ehr-out-")
    files = _split_table(spark, root, "procedure_occurrence", "procedure_date", inbox)
    paths = [os.path.join(out, p) for p in ("table", "history", "ckpt")]
    expected = clinical.hesin_oper(cdm, members)
    for i, f in enumerate(files):
        shutil.copyfile(*f)
        stream = pipelines.stream_table(spark, inbox, "procedure_occurrence",
                                        pattern="procedure_occurrence_*.parquet",
                                        max_files_per_trigger=1)
        result = pipelines.operations_stream(cdm, stream, members, *paths, buckets=8)
        if i == 0:
            assert 0 < result.count() < expected.count()
    assert _rows(result) == _rows(expected)


def test_survey_stream_matches_batch(spark):
    root = dataset("odd")
    cdm = load_cdm(spark, root)
    out = tempfile.mkdtemp(prefix="ehr-out-")
    stream = pipelines.stream_table(spark, root, "ds_survey")
    got = pipelines.survey_conditions_stream(spark, stream, os.path.join(out, "t"),
                                             os.path.join(out, "c"))
    expected = survey.survey_conditions(survey.current_conditions(cdm["ds_survey"]))
    assert _rows(got) == _rows(expected.drop("time_index"))
