"""The study cohort: persons of the required ethnicity and races who have health-record data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cohort criteria of the study: one ethnicity concept and four race concepts.
ETHNICITIES = (38003564,)
RACES = (8527, 8516, 2000000008, 8515)


def cohort(cdm: Mapping[str, DataFrame], ethnicities: Sequence[int] = ETHNICITIES,
           races: Sequence[int] = RACES, flags: Mapping[str, int] | None = None) -> DataFrame:
    """Distinct ``person_id`` meeting the demographic criteria and every availability flag.

    ``flags`` defaults to ``{"has_ehr_data": 1}``; a NULL flag fails. Each flag is one semi-join,
    so repeated flag rows neither add nor remove persons.
    """
    flags = {"has_ehr_data": 1} if flags is None else flags
    members = cdm["person"].filter(
        F.col("ethnicity_concept_id").isin(list(ethnicities))
        & F.col("race_concept_id").isin(list(races))).select("person_id")
    availability = cdm["cb_search_person"]
    for flag, value in flags.items():
        with_flag = availability.filter(F.col(flag) == value).select("person_id")
        members = members.join(with_flag, "person_id", "left_semi")
    return members.distinct()


def array_cohort(cdm: Mapping[str, DataFrame], members: DataFrame) -> DataFrame:
    """Cohort members who also have genotype array data (``has_array_data = 1``)."""
    with_array = cdm["cb_search_person"].filter(F.col("has_array_data") == 1).select("person_id")
    return members.join(with_array, "person_id", "left_semi")


def cohort_attrition(cdm: Mapping[str, DataFrame], ethnicities: Sequence[int] = ETHNICITIES,
                     races: Sequence[int] = RACES) -> DataFrame:
    """Persons left after each cohort criterion, applied cumulatively, and how many it removes.

    Steps: all persons, the ethnicity, the races, ``has_ehr_data = 1`` (the study cohort) and
    ``has_array_data = 1`` (the death table's cohort). Returns (step_no, step, n_persons,
    n_removed). Each person table row and availability row is reduced to one row per person
    first (a person passes a step if any of their rows does), then one aggregation counts all
    steps at once, so the persons are read once and never gathered in one task.
    """
    ethnicity_ok = F.col("ethnicity_concept_id").isin(list(ethnicities))
    race_ok = F.col("race_concept_id").isin(list(races))
    people = cdm["person"].groupBy("person_id").agg(
        F.max(F.coalesce(ethnicity_ok, F.lit(False))).alias("_eth"),
        F.max(F.coalesce(ethnicity_ok & race_ok, F.lit(False))).alias("_demo"))
    flags = cdm["cb_search_person"].groupBy("person_id").agg(
        F.max(F.coalesce(F.col("has_ehr_data") == 1, F.lit(False))).alias("_ehr"),
        F.max(F.coalesce(F.col("has_array_data") == 1, F.lit(False))).alias("_array"))
    joined = people.join(flags, "person_id", "left").select(
        "_eth", "_demo",
        (F.col("_demo") & F.coalesce(F.col("_ehr"), F.lit(False))).alias("_cohort"),
        (F.col("_demo") & F.coalesce(F.col("_ehr") & F.col("_array"), F.lit(False)))
        .alias("_arrays"))

    def passing(flag: str):
        return F.count(F.when(F.col(flag), 1)).cast("long")

    counts = joined.agg(F.count(F.lit(1)).cast("long").alias("n1"), passing("_eth").alias("n2"),
                        passing("_demo").alias("n3"), passing("_cohort").alias("n4"),
                        passing("_arrays").alias("n5"))
    steps = ["all persons", "ethnicity", "race", "has_ehr_data", "has_array_data"]
    rows = [F.struct(F.lit(i + 1).alias("step_no"), F.lit(name).alias("step"),
                     F.col(f"n{i + 1}").alias("n_persons"),
                     (F.col(f"n{i}") - F.col(f"n{i + 1}") if i else F.lit(0).cast("long"))
                     .alias("n_removed"))
            for i, name in enumerate(steps)]
    return counts.select(F.inline(F.array(*rows)))
