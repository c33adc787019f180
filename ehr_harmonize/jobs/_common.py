"""Shared pieces of the job entry points: the dataset, its cohort and output folders."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession

from ehr_harmonize.plans.cohort import cohort
from ehr_harmonize.session import shared_dir
from ehr_harmonize.sources.cdm import Cdm, load_cdm


def dataset_tag(root: str) -> str:
    """A folder-safe name for a dataset root, so outputs of different datasets never collide."""
    root = root.rstrip("/")
    last = re.sub(r"[^A-Za-z0-9._-]", "_", root.rsplit("/", 1)[-1] or "dataset")
    return f"{last}-{hashlib.sha256(root.encode()).hexdigest()[:12]}"


def output_dir(spark: SparkSession, root: str, *parts: str) -> str:
    """Where a job writes its exports for a dataset: under the session's shared folder."""
    return shared_dir(spark, "exports", dataset_tag(root), *parts)


def open_dataset(spark: SparkSession, root: str) -> tuple[Cdm, DataFrame]:
    cdm = load_cdm(spark, root)
    return cdm, cohort(cdm)
