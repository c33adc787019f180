"""Self-reported conditions: from survey answers to coded illness and cancer fields.

The pipeline stays long - one row per respondent and answer slot - until the last step:

1. :func:`current_conditions` keeps affirmative answers about current conditions and cuts the
   condition out of the question.
2. :func:`number_answers` numbers each respondent's answers by time (the slot ``k`` of the
   ``20002-0.k`` fields).
3. :func:`code_answers` codes each lower-cased term by the illness dictionary, else by a synonym,
   else keeps the text.
4. :func:`illness_entries` and :func:`cancer_entries` split the coded answers into the non-cancer
   illnesses (fields 20002/20008) and the cancers (fields 40006/40005), numbered 1..m in slot
   order (packed left).
5. :func:`min_data` builds the wide per-respondent table from one aggregation of the coded
   answers per respondent (:func:`respondent_blocks`), which holds the same entries as the long
   forms, and spreads it into columns.

The three lookups are caller-supplied tables with an explicit position (line number). Each is
reduced to one row per term before joining, so matching never adds rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ehr_harmonize.functions import fields as fld
from ehr_harmonize.functions.scalar import (
    contains_ci, date_of, lower_term, question_condition, time_of,
)
from ehr_harmonize.operators.lookups import first_by_position
from ehr_harmonize.operators.ranking import rank_within
from ehr_harmonize.operators.reshape import (
    array_fields, collect_by_index, deal_rows, max_width, quote_name, width_guard,
)
from ehr_harmonize.session import materialize

HEALTH_HISTORY = "Personal and Family Health History"
CANCER_WORD = "cancer"


# ---- answers -------------------------------------------------------------------------------------

def current_conditions(ds_survey: DataFrame, survey: str = HEALTH_HISTORY,
                       question_has: str = "currently", answer_has: str = "Yes") -> DataFrame:
    """Affirmative answers about current conditions (case-sensitive tests; repeats stay).

    Returns (eid, condition, survey_datetime, survey_date, survey_time).
    """
    answers = ds_survey.filter(
        (F.col("survey") == survey) & F.col("question").contains(question_has)
        & F.col("answer").contains(answer_has))
    return answers.select(
        F.col("person_id").alias("eid"),
        question_condition("question").alias("condition"),
        F.col("survey_datetime"),
        date_of("survey_datetime").alias("survey_date"),
        time_of("survey_datetime").alias("survey_time"))


def survey_conditions(answers: DataFrame) -> DataFrame:
    """Add ``date_index`` (0-based dense rank of the date per person, NULL for a NULL date) and
    ``time_index`` (1-based position within the person's date, by time)."""
    ranked = rank_within(answers, ["eid"], "survey_date",
                         order=[F.col("survey_datetime").asc(), F.col("condition").asc()],
                         nulls_first=False, dense="_date_rank", within="time_index")
    return ranked.select(
        "eid", "condition", "survey_datetime", "survey_date", "survey_time",
        F.when(F.col("survey_date").isNotNull(), F.col("_date_rank") - 1)
        .cast("long").alias("date_index"),
        F.col("time_index"))


def in_slot_order(answers: DataFrame, name: str) -> DataFrame:
    """Add ``name``: 1..n per respondent by answer time, NULL times first (condition breaks
    ties) - the order of the ``20002-0.k`` slots. Answers are grouped by calendar date first, so
    a prolific respondent spreads over many tasks."""
    return rank_within(answers, ["eid"], "survey_date",
                       order=[F.col("survey_datetime").asc_nulls_first(),
                              F.col("condition").asc_nulls_first()],
                       nulls_first=True, row=name)


def number_answers(answers: DataFrame) -> DataFrame:
    """Add ``slot``, the answer's position in slot order."""
    return in_slot_order(answers, "slot")


def first_survey_date(answers: DataFrame) -> DataFrame:
    """Field 53-0.0 per respondent: the date of the first answer, NULL if that time is NULL.

    A NULL time sorts first, so any NULL time makes the first date NULL; an aggregation, so no
    respondent is ever gathered in one place.
    """
    return answers.groupBy("eid").agg(
        F.when(F.count(F.lit(1)) > F.count("survey_datetime"), F.lit(None).cast("date"))
        .otherwise(F.min("survey_date")).alias("first_date"))


# ---- lookups -------------------------------------------------------------------------------------

def dictionary_terms(dictionary: DataFrame) -> DataFrame:
    """Illness dictionary reduced to (term, code): the first line's coding per lower-cased
    meaning. Headings (coding -1) match like any other line."""
    return first_by_position(dictionary, lower_term("meaning"), F.col("coding"), "line_no",
                             key_name="term", value_name="code")


def synonym_terms(term_map: DataFrame) -> DataFrame:
    """Synonyms with a code, reduced to (term, code) by first line per lower-cased term."""
    syn = term_map.filter((F.col("list") == "synonym") & F.col("code").isNotNull())
    return first_by_position(syn, lower_term("term"), F.col("code"), "line_no",
                             key_name="term", value_name="code")


def cancer_terms(term_map: DataFrame) -> DataFrame:
    """Cancer list reduced to (term, code): the first line per lower-cased term."""
    lst = term_map.filter(F.col("list") == "cancer")
    return first_by_position(lst, lower_term("term"), F.col("code"), "line_no",
                             key_name="term", value_name="code")


def code_answers(answers: DataFrame, dictionary: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Add ``term`` (lower-cased condition), ``value`` and ``source``.

    ``value`` is the dictionary code, else the synonym code, else the term itself; ``source``
    says which ('dictionary', 'synonym', 'text'). ``dictionary`` and ``synonyms`` are reduced
    (term, code) tables. Both joins are left lookups on a key that is unique on the lookup side.
    """
    d = dictionary.select(F.col("term").alias("_d_term"), F.col("code").alias("_d_code"))
    s = synonyms.select(F.col("term").alias("_s_term"), F.col("code").alias("_s_code"))
    with_term = answers.withColumn("term", lower_term("condition"))
    joined = (with_term.join(d, F.col("term") == F.col("_d_term"), "left")
              .join(s, F.col("term") == F.col("_s_term"), "left"))
    source = (F.when(F.col("_d_code").isNotNull(), F.lit("dictionary"))
              .when(F.col("_s_code").isNotNull(), F.lit("synonym"))
              .otherwise(F.lit("text")))
    return joined.withColumn("value", F.coalesce("_d_code", "_s_code", "term")).withColumn(
        "source", source).drop("_d_term", "_d_code", "_s_term", "_s_code")


def survey_term_codes(ds_survey: DataFrame, dictionary: DataFrame,
                      term_map: DataFrame) -> DataFrame:
    """Coded answers in long form: (eid, slot, survey_date, value)."""
    coded = code_answers(number_answers(current_conditions(ds_survey)),
                         dictionary_terms(dictionary), synonym_terms(term_map))
    return coded.select("eid", "slot", "survey_date", "value")


# ---- illness and cancer entries ------------------------------------------------------------------

def is_cancer_value(value: str = "value"):
    return contains_ci(value, CANCER_WORD)


def illness_answers(coded: DataFrame) -> DataFrame:
    """The coded answers that are no cancers."""
    return coded.filter(F.col("value").isNotNull() & ~is_cancer_value())


def illness_entries(coded: DataFrame) -> DataFrame:
    """Non-cancer entries packed left: (eid, k, code, date).

    Values that are NULL or mention cancer are removed; the rest are numbered 1..m in slot
    order, keeping their answer dates. ``coded`` needs no slot numbers: numbering the kept
    answers directly in slot order is the same as renumbering their slots, and ranks the answers
    once instead of twice.
    """
    ranked = in_slot_order(illness_answers(coded), "k")
    return ranked.select("eid", "k", F.col("value").alias("code"),
                         F.col("survey_date").alias("date"))


def cancer_entries(coded: DataFrame, cancer_codes: DataFrame,
                   first_dates: DataFrame) -> DataFrame:
    """Cancer entries as ICD-10 codes: (eid, k, icd10, date, value).

    Values mentioning cancer are numbered 1..m in slot order (``coded`` needs no slot numbers).
    ``icd10`` is the code of the first cancer-list line for the value (NULL on a miss, entry
    kept); ``date`` is the respondent's first survey date when the code starts with C, else NULL.
    ``value`` is the coded answer.
    """
    cancers = coded.filter(is_cancer_value())
    ranked = in_slot_order(cancers, "k")
    lk = cancer_codes.select(F.col("term").alias("_c_term"), F.col("code").alias("icd10"))
    coded_c = ranked.join(lk, F.col("value") == F.col("_c_term"), "left")
    dated = coded_c.join(first_dates, "eid", "left")
    return dated.select(
        "eid", "k", "icd10",
        F.when(F.coalesce(F.col("icd10").startswith("C"), F.lit(False)), F.col("first_date"))
        .alias("date"), "value")


class SurveyTables:
    """The long-form survey results of one dataset, built once and shared by the outputs."""

    def __init__(self, ds_survey: DataFrame, dictionary: DataFrame, term_map: DataFrame):
        terms, synonyms = dictionary_terms(dictionary), synonym_terms(term_map)
        self.cancer_codes = cancer_terms(term_map)
        self.answers = current_conditions(ds_survey)
        self.slotted = number_answers(self.answers)
        self.coded = code_answers(self.slotted, terms, synonyms)
        self.unslotted = code_answers(self.answers, terms, synonyms)
        self.first_dates = first_survey_date(self.answers)
        self.illness = illness_entries(self.unslotted)
        self.cancer = cancer_entries(self.unslotted, self.cancer_codes, self.first_dates)

    @classmethod
    def from_cdm(cls, cdm: Mapping[str, DataFrame]) -> "SurveyTables":
        return cls(cdm["ds_survey"], cdm["dc6_coding"], cdm["term_map"])

    @cached_property
    def stored_blocks(self) -> DataFrame:
        """The rows of :func:`respondent_blocks`, stored once for all wide tables."""
        return materialize(respondent_blocks(self))


# ---- wide layout ---------------------------------------------------------------------------------

def coded_fields(coded: DataFrame, width: int | None = None) -> DataFrame:
    """Coded answers spread to ``eid, 20002-0.1 .. 20002-0.W`` by slot (no removal).

    One aggregation per respondent collects the values in slot order as a flat array, so each
    wide column is a plain ``get``; when W is measured, the arrays are checkpointed first and dealt
    over enough tasks for the wide rows.
    """
    grouped = collect_by_index(coded, "eid", "slot", ["value"], "_answers").select(
        "eid", F.transform("_answers", lambda a: a["value"]).alias("answers"))
    if width is None:
        grouped = materialize(grouped)
        width = max_width(grouped.select(F.size("answers").alias("n")), "n")
        grouped = deal_rows(grouped)
    return grouped.selectExpr(width_guard("eid", "answers", width),
                              *array_fields("answers", None, fld.ILLNESS_CODE, width))


def respondent_blocks(tables: SurveyTables) -> DataFrame:
    """One row per respondent from a single aggregation over the coded answers.

    Each answer carries its code and, when it mentions cancer, the cancer list's ICD-10 code (a
    left lookup on the long rows, against a list reduced to one row per term). ``sort_array``
    over (date, time, condition, ...) structs puts a respondent's answers in slot order with
    NULLs first; array filters then split them into the illness entries and the cancer entries,
    each packed left. Only one shuffle, by ``eid``, carries the answers. Returns (eid,
    first_date, n_answers, illness_codes, illness_dates, cancer_dates, cancer_codes): flat
    arrays, so spreading reads each wide column with a plain ``get``.
    """
    lk = tables.cancer_codes.select(F.col("term").alias("_c_term"), F.col("code").alias("icd10"))
    answers = tables.unslotted.join(
        lk, (F.col("value") == F.col("_c_term")) & is_cancer_value(), "left")
    entry = F.struct("survey_date", "survey_datetime", "condition", "value", "icd10")
    grouped = answers.groupBy("eid").agg(F.sort_array(F.collect_list(entry)).alias("_answers"))
    # The first answer's date; NULL when a NULL time sorts first, i.e. when any time is NULL.
    with_first = grouped.withColumn("first_date", F.get("_answers", 0)["survey_date"])
    kept = F.filter("_answers",
                    lambda a: a["value"].isNotNull() & ~contains_ci(a["value"], CANCER_WORD))
    cancers = F.filter("_answers", lambda a: contains_ci(a["value"], CANCER_WORD))

    def cancer_date(a):
        return F.when(F.coalesce(a["icd10"].startswith("C"), F.lit(False)), F.col("first_date"))

    return with_first.select(
        "eid", "first_date", F.size("_answers").alias("n_answers"),
        F.transform(kept, lambda a: a["value"]).alias("illness_codes"),
        F.transform(kept, lambda a: a["survey_date"]).alias("illness_dates"),
        F.transform(cancers, cancer_date).alias("cancer_dates"),
        F.transform(cancers, lambda a: a["icd10"]).alias("cancer_codes"))


def _measured_blocks(tables: SurveyTables, width: int | None,
                     cancer_width: int | None) -> tuple[DataFrame, int, int]:
    """The per-respondent blocks with the widths of the wide table.

    W defaults to the largest number of answers of any respondent (the width before removal)
    and C to the largest number of cancer entries (at least 1). Measuring them needs a pass over
    the blocks, so the blocks are checkpointed first and the pipeline behind them runs once.
    """
    measured = width is None or cancer_width is None
    blocks = tables.stored_blocks if measured else respondent_blocks(tables)
    if measured:
        w, c = blocks.agg(F.max("n_answers"), F.max(F.size("cancer_codes"))).first()
        width = width or max(1, int(w or 0))
        cancer_width = cancer_width or max(1, int(c or 0))
    return blocks, width, cancer_width


def _spread_blocks(blocks: DataFrame, width: int, cancer_width: int,
                   leading: tuple[str, ...] = ()) -> DataFrame:
    return blocks.selectExpr(
        width_guard("eid", "illness_codes", width),
        *[quote_name(c) for c in leading],
        f"first_date AS {quote_name(fld.FIRST_SURVEY_DATE)}",
        *array_fields("illness_codes", None, fld.ILLNESS_CODE, width),
        *array_fields("illness_dates", None, fld.ILLNESS_DATE, width),
        *array_fields("cancer_dates", None, fld.CANCER_DATE, cancer_width),
        *array_fields("cancer_codes", None, fld.CANCER_CODE, cancer_width))


def min_data(tables: SurveyTables, width: int | None = None,
             cancer_width: int | None = None) -> DataFrame:
    """The wide per-respondent table, one row per respondent:

    ``eid, 53-0.0, 20002-0.1..W, 20008-0.1..W, 40005-0.1..C, 40006-0.1..C``.

    W is the largest number of answers of any respondent (the width before removal) and C the
    largest number of cancer entries (at least 1); both are measured when not given.
    Respondents without illnesses or cancers keep NULL cells.
    """
    measured = width is None or cancer_width is None
    blocks, width, cancer_width = _measured_blocks(tables, width, cancer_width)
    return _spread_blocks(deal_rows(blocks) if measured else blocks, width, cancer_width)


def min_data_with_person(tables: SurveyTables, person: DataFrame, width: int | None = None,
                         cancer_width: int | None = None) -> DataFrame:
    """Demographics of every cohort member followed by the wide survey fields (NULL if none).

    Widths are those of :func:`min_data`. The person rows are joined to the compact
    per-respondent blocks and spread afterwards, so the join moves arrays, not thousands of
    columns. When widths are measured, the joined rows are stored too.
    """
    measured = width is None or cancer_width is None
    blocks, width, cancer_width = _measured_blocks(tables, width, cancer_width)
    people = person.withColumnRenamed("person_id", "eid")
    joined = people.join(blocks, "eid", "left")
    if measured:
        joined = deal_rows(materialize(joined))
    leading = tuple(c for c in people.columns if c != "eid")
    return _spread_blocks(joined, width, cancer_width, leading)


def term_resolution(coded: DataFrame) -> DataFrame:
    """Per distinct lower-cased term: how it was coded, its value, answers and persons."""
    return coded.groupBy("term", "source", "value").agg(
        F.count(F.lit(1)).cast("long").alias("n_answers"),
        F.countDistinct("eid").cast("long").alias("n_persons"))
