"""Small hand-made record tables for golden cases. All persons, codes and answers are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ehr_harmonize import schemas
from ehr_harmonize.sources.cdm import Cdm

D = dt.date
TS = dt.datetime


def frame(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.INPUTS[name])


def cdm_of(spark: SparkSession, **tables: list[tuple]) -> Cdm:
    """A dataset of the given tables; person 1 is a cohort member unless ``person`` is given."""
    defaults = {
        "person": [(1, 2, 2, 5, 1950, 38003564, 8527)],
        "cb_search_person": [(1, 1, 1)],
    }
    merged = {**defaults, **tables}
    for name in schemas.INPUTS:
        merged.setdefault(name, [])
    return Cdm(spark, None, {name: frame(spark, name, rows) for name, rows in merged.items()})


# Vocabulary for the diagnosis and operation cases: condition concepts 100-103 are mapped from
# ICD10CM concepts 300-303; procedure concept 400 is an OPCS4 procedure, 401 is not.
CONCEPTS = [
    (300, "diabetes", "E11.9", "ICD10CM", "Condition"),
    (301, "polyp", "D12.6", "ICD10CM", "Condition"),
    (302, "breast", "C50.9", "ICD10CM", "Condition"),
    (303, "in situ", "D05.1", "ICD10CM", "Condition"),
    (400, "op", "K40", "OPCS4", "Procedure"),
    (401, "other op", "99213", "CPT4", "Procedure"),
]
MAPPED_FROM = [
    (100, 300, "Mapped from"),
    (101, 301, "Mapped from"),
    (102, 302, "Mapped from"),
    (102, 303, "Mapped from"),
    (103, 300, "Mapped from"),
]
VISITS = [
    (10, 1, D(2020, 1, 1), D(2020, 1, 3)),
    (11, 1, D(2020, 1, 1), None),
    (12, 1, D(2020, 3, 1), D(2020, 3, 1)),
]

# Survey lookups: dictionary lines, then synonym and cancer lines of the term list.
DICTIONARY = [
    (1, "7000", "Chalk Lung", 1, 0, "Y"),
    (2, "7001", "grey mood", 2, 0, "Y"),
    (3, "7003", "amber sleep", 3, 0, "Y"),
    (4, "-1", "snapped horn", 4, 0, "N"),
    (5, "7004", "amber sleep", 5, 0, "Y"),
]
TERM_MAP = [
    ("synonym", 1, "grey mood", "grey mood", "79999"),
    ("synonym", 2, "river cough", "damp river cough", "7002"),
    ("synonym", 3, "shell cancer", "shell cancer", None),
    ("synonym", 4, "tail cancer/fin cancer", "fin cancer", None),
    ("synonym", 5, "wing cancer", "wing lump", "7005"),
    ("synonym", 6, "roof trouble (non-cancer)", "roof problem", "7006"),
    ("synonym", 7, "marlow's disease", "marlows", "7007"),
    ("synonym", 8, "Fern Cancer", "fern cancer", None),
    ("cancer", 1, "shell cancer", None, "C991"),
    ("cancer", 2, "tail cancer/fin cancer", None, "C992"),
    ("cancer", 3, "tail cancer/fin cancer", None, "C993"),
    ("cancer", 4, "wing cancer", None, "C994"),
    ("cancer", 5, "Fern Cancer", None, "C995"),
]
HISTORY = "Personal and Family Health History"


def answer(person: int, term: str, when: dt.datetime, reply: str = "Condition - Yes") -> tuple:
    question = f"Are you currently prescribed medications and/or receiving treatment for {term}?"
    return (person, HISTORY, question, reply, when)
