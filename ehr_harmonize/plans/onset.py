"""When each disease was first reported, over all sources that record one."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ehr_harmonize.operators.joins import map_vocabulary, restrict_to_cohort
from ehr_harmonize.plans.clinical import icd10_map

SOURCES = ("death", "record", "self_report")


def disease_reports(cdm: Mapping[str, DataFrame], members: DataFrame, cancers: DataFrame) -> DataFrame:
    """Reports of a disease: (eid, category, date, source), repeats included.

    Condition records and causes of death count once per ICD-10 code they are mapped from, self-reported
    ``cancers`` (eid, icd10, date) by their code. ``category`` is its first three characters.
    """
    mapping = icd10_map(cdm)

    def recorded(table: str, concept: str, date: str, source: str) -> DataFrame:
        rows = restrict_to_cohort(cdm[table], members).select("person_id", concept, F.col(date).alias("date"))
        return map_vocabulary(rows, mapping, concept).select("person_id", "code", "date", F.lit(source).alias("source"))

    told = restrict_to_cohort(cancers.filter("icd10 IS NOT NULL").withColumnRenamed("eid", "person_id"), members)
    reports = (recorded("condition_occurrence", "condition_concept_id", "condition_start_date", "record")
               .union(recorded("death", "cause_concept_id", "death_date", "death"))
               .union(told.select("person_id", "icd10", "date", F.lit("self_report"))))
    return reports.select(F.col("person_id").alias("eid"), F.upper(F.substring("code", 1, 3)).alias("category"),
                          "date", "source")


def first_occurrences(reports: DataFrame) -> DataFrame:
    """Per person and category: the first date, the sources that report it, and the number of dates.

    Reports are first reduced to one row per date with a flag for each source, before any shuffle, so
    repeated records cost nothing and a person with very many of them is no bottleneck.
    """
    flags = [F.max(F.col("source") == s).alias(s) for s in SOURCES]
    dates = reports.groupBy("eid", "category", "date").agg(*flags)
    named = F.filter(F.array(*[F.when(F.col(s), F.lit(s)) for s in SOURCES]), lambda s: s.isNotNull())
    first = F.min(F.when(F.col("date").isNotNull(), F.struct("date", named.alias("sources"))))
    return dates.groupBy("eid", "category").agg(first.alias("_first"), F.count("date").alias("n_dates")).select(
        "eid", "category", F.col("_first.date").alias("first_date"),
        F.coalesce("_first.sources", F.array().cast("array<string>")).alias("first_sources"), "n_dates")
