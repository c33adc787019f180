"""Reports over the extracts and lookups: counts, profiles and data-quality checks.

Reports aggregate before they join wherever the result is per code or per type, so the join
works on one row per key instead of on the event rows, and a hot key is combined map-side.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ehr_harmonize.functions.scalar import contains_ci, lower_term, starts_with_any
from ehr_harmonize.operators.joins import MAPPED_FROM, restrict_to_cohort
from ehr_harmonize.plans.clinical import CANCER_PREFIXES, icd10_map, snomed_condition_map


def _n(name: str = "n_rows"):
    return F.count(F.lit(1)).cast("long").alias(name)


def _persons(col: str = "eid", name: str = "n_persons"):
    return F.countDistinct(col).cast("long").alias(name)


# ---- vocabulary coverage -------------------------------------------------------------------------

def condition_icd10_map(cdm: Mapping[str, DataFrame], members: DataFrame) -> DataFrame:
    """Per (condition concept, mapped ICD-10 code): the cohort condition rows with that concept."""
    conds = restrict_to_cohort(cdm["condition_occurrence"], members)
    per_concept = conds.groupBy("condition_concept_id").agg(_n())
    codes = icd10_map(cdm).select(F.col("concept_id_1").alias("condition_concept_id"),
                                  F.col("concept_code").alias("icd10_code")).distinct()
    return per_concept.join(codes, "condition_concept_id", "inner").select(
        "condition_concept_id", "icd10_code", "n_rows")


def unmapped_condition_concepts(cdm: Mapping[str, DataFrame], members: DataFrame) -> DataFrame:
    """Condition concepts of cohort rows with no SNOMED condition code: rows and persons."""
    conds = restrict_to_cohort(cdm["condition_occurrence"], members)
    mapped = snomed_condition_map(cdm).select(
        F.col("concept_id_1").alias("condition_concept_id")).distinct()
    per_concept = conds.groupBy("condition_concept_id").agg(_n(), _persons("person_id"))
    return per_concept.join(mapped, "condition_concept_id", "left_anti")


def visit_linkage_quality(cdm: Mapping[str, DataFrame], members: DataFrame) -> DataFrame:
    """Counts of cohort condition and procedure rows by how they link to a visit."""
    visits = cdm["visit_occurrence"].select(
        F.col("visit_occurrence_id").alias("_vid"), F.col("person_id").alias("_vperson"),
        "visit_start_date", "visit_end_date")
    events = restrict_to_cohort(cdm["condition_occurrence"], members).select(
        F.lit("condition").alias("source"), "person_id", "visit_occurrence_id",
        F.col("condition_start_date").alias("event_date")).unionByName(
        restrict_to_cohort(cdm["procedure_occurrence"], members).select(
            F.lit("procedure").alias("source"), "person_id", "visit_occurrence_id",
            F.col("procedure_date").alias("event_date")))
    linked = events.join(visits, F.col("visit_occurrence_id") == F.col("_vid"), "left")
    inside = ((F.col("event_date") >= F.col("visit_start_date"))
              & (F.col("event_date") <= F.col("visit_end_date")))
    status = (F.when(F.col("visit_occurrence_id").isNull(), "no_visit")
              .when(F.col("_vid").isNull(), "unknown_visit")
              .when(F.col("_vperson") != F.col("person_id"), "other_person")
              .when(F.coalesce(inside, F.lit(False)), "inside")
              .otherwise("outside"))
    return linked.groupBy("source", status.alias("status")).agg(_n())


def death_type_report(cdm: Mapping[str, DataFrame]) -> DataFrame:
    """Per death type: death rows and persons, mapped source concepts, whether it is known."""
    per_type = cdm["death"].groupBy("death_type_concept_id").agg(_n(), _persons("person_id"))
    sources = (cdm["concept_relationship"].filter(F.col("relationship_id") == MAPPED_FROM)
               .groupBy(F.col("concept_id_1").alias("death_type_concept_id"))
               .agg(F.countDistinct("concept_id_2").cast("long").alias("n_sources")))
    known = cdm["concept"].select(F.col("concept_id").alias("_known")).distinct()
    out = (per_type.join(sources, "death_type_concept_id", "left")
           .join(known, F.col("death_type_concept_id") == F.col("_known"), "left"))
    return out.select("death_type_concept_id", "n_rows", "n_persons",
                      F.coalesce("n_sources", F.lit(0)).cast("long").alias("n_sources"),
                      F.col("_known").isNotNull().alias("known"))


# Record tables whose rows may repeat a record id as exact copies, with that id column.
RECORD_IDS = {"condition_occurrence": "condition_occurrence_id",
              "procedure_occurrence": "procedure_occurrence_id"}


def record_copies(cdm: Mapping[str, DataFrame], members: DataFrame) -> DataFrame:
    """Per record table, over cohort rows: records (distinct ids), rows, ids repeated and the
    extra rows that copies add. The extracts keep copies as separate rows, so ``n_extra_rows``
    is how far their row counts exceed the events.

    Rows are counted per id first (combined map-side, so a much-copied id stays cheap), then
    summed. Returns (source_table, n_records, n_rows, n_repeated_ids, n_extra_rows).
    """
    parts = []
    for table, id_col in RECORD_IDS.items():
        per_id = restrict_to_cohort(cdm[table], members).groupBy(id_col).agg(_n("_copies"))
        parts.append(per_id.agg(
            F.lit(table).alias("source_table"),
            F.count(F.lit(1)).cast("long").alias("n_records"),
            F.sum("_copies").cast("long").alias("n_rows"),
            F.count(F.when(F.col("_copies") > 1, 1)).cast("long").alias("n_repeated_ids"),
            F.sum(F.col("_copies") - 1).cast("long").alias("n_extra_rows")))
    return reduce(DataFrame.unionByName, parts)


# ---- hospital tables -----------------------------------------------------------------------------

def hesin_index_mismatch(hesin: DataFrame) -> DataFrame:
    """Episodes whose row-number index differs from the dense rank inside their id."""
    rank_in_id = F.substring_index("dnx_hesin_id", "-", -1).cast("long")
    return hesin.filter(F.col("ins_index") != rank_in_id).select(
        "dnx_hesin_id", "eid", "ins_index", "epistart")


def same_day_visit_groups(hesin: DataFrame) -> DataFrame:
    """Episode ids held by two or more visits (same person, same start date)."""
    return (hesin.groupBy("eid", "dnx_hesin_id", "epistart").agg(_n("n_visits"))
            .filter(F.col("n_visits") >= 2))


def length_of_stay_by_year(episodes: DataFrame) -> DataFrame:
    """Per admission year: episodes, episodes with an end, mean and max stay, same-day stays."""
    return episodes.groupBy(F.year("epistart").alias("year")).agg(
        _n("episodes"),
        F.count("speldur").cast("long").alias("with_end"),
        F.avg("speldur").cast("double").alias("mean_speldur"),
        F.max("speldur").cast("long").alias("max_speldur"),
        F.count(F.when(F.col("speldur") == 0, 1)).cast("long").alias("same_day"))


def stay_quantiles(hesin: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per admission year, approximate median and 90th percentile of the stay (rank error at
    most 1/accuracy of the year's episodes)."""
    q = F.percentile_approx("speldur", [0.5, 0.9], accuracy)
    return (hesin.filter(F.col("speldur").isNotNull())
            .groupBy(F.year("epistart").alias("year")).agg(q.alias("_q"))
            .select("year", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90")))


def operations_per_code(oper: DataFrame) -> DataFrame:
    """Per OPCS4 code (NULL its own group): operations, persons, day-of-admission count and mean
    days after the operation."""
    return oper.groupBy("oper4").agg(
        _n("n_ops"), _persons(),
        F.count(F.when(F.col("preopdur") == 0, 1)).cast("long").alias("day_of_admission"),
        F.avg("posopdur").cast("double").alias("mean_posopdur"))


def diagnosis_code_counts(candidates: DataFrame) -> DataFrame:
    """Per ICD-10 code of the visit-linked diagnoses: rows, persons and whether it is a cancer."""
    return candidates.groupBy("icd10_code").agg(_n(), _persons()).withColumn(
        "cancer", starts_with_any("icd10_code", CANCER_PREFIXES))


def approx_persons_per_code(candidates: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per ICD-10 code, an estimate of distinct persons (HyperLogLog++, relative sd ``rsd``)."""
    return candidates.groupBy("icd10_code").agg(
        F.approx_count_distinct("eid", rsd).cast("double").alias("approx_persons"))


def top_diagnosis_codes(counts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` codes with most persons (ties by code), ranked 1..n. A distributed top-k."""
    top = counts.orderBy(F.col("n_persons").desc(), F.col("icd10_code").asc()).limit(n)
    # At most n rows remain, so one small window numbers them.
    rank = F.row_number().over(Window.orderBy(F.col("n_persons").desc(),
                                              F.col("icd10_code").asc()))
    return top.select(rank.cast("long").alias("rank"), "icd10_code", "n_persons")


def first_cancer_diagnosis(cancer_candidates: DataFrame) -> DataFrame:
    """Per person: earliest visit start with a cancer code, the distinct codes of that date
    (sorted) and all cancer rows."""
    per_day = cancer_candidates.groupBy("eid", "visit_start_date").agg(
        _n("_n"), F.array_sort(F.collect_set("icd10_code")).alias("_codes"))
    return per_day.groupBy("eid").agg(
        F.min("visit_start_date").alias("first_date"),
        F.min_by("_codes", "visit_start_date").alias("codes"),
        F.sum("_n").cast("long").alias("n_rows"))


def death_after_cancer(first_cancer: DataFrame, deaths: DataFrame) -> DataFrame:
    """First hospital cancer diagnosis and earliest recorded death of the same person."""
    first_death = (deaths.filter(F.col("death_date").isNotNull()).groupBy("eid")
                   .agg(F.min("death_date").alias("death_date")))
    return first_cancer.join(first_death, "eid", "inner").select(
        "eid", "first_date", "death_date",
        F.datediff("death_date", "first_date").cast("long").alias("days"))


# ---- cohort and survey ---------------------------------------------------------------------------

def cohort_profile(person: DataFrame) -> DataFrame:
    """Cohort members by recorded sex and birth decade, with genetic-sex coverage and mismatch."""
    decade = (F.floor(F.col("birth_year") / 10) * 10).cast("int")
    mismatch = (F.col("sex").isNotNull() & F.col("genetic_sex").isNotNull()
                & (F.lower("sex") != F.lower("genetic_sex")))
    return person.groupBy("sex", decade.alias("decade")).agg(
        _n("members"),
        F.count("genetic_sex").cast("long").alias("with_genetic_sex"),
        F.count(F.when(mismatch, 1)).cast("long").alias("sex_mismatch"))


def respondents_outside_cohort(answers: DataFrame, person: DataFrame,
                               members: DataFrame) -> DataFrame:
    """Respondents with current-condition answers who are not cohort members."""
    respondents = answers.select(F.col("eid").alias("person_id")).distinct()
    outside = respondents.join(members, "person_id", "left_anti")
    known = person.select(F.col("person_id").alias("_p")).distinct()
    return outside.join(known, F.col("person_id") == F.col("_p"), "left").select(
        "person_id", F.col("_p").isNotNull().alias("in_person"))


def dictionary_duplicate_meanings(dictionary: DataFrame) -> DataFrame:
    """Lower-cased meanings on two or more dictionary lines: codes in line order, the first wins."""
    grouped = dictionary.groupBy(lower_term("meaning").alias("meaning")).agg(
        F.sort_array(F.collect_list(F.struct("line_no", "coding"))).alias("_lines"))
    return grouped.filter(F.size("_lines") >= 2).select(
        "meaning", F.transform("_lines", lambda x: x["coding"]).alias("codes"),
        F.col("_lines")[0]["coding"].alias("chosen"))


def synonym_shadowed_terms(dictionary: DataFrame, term_map: DataFrame) -> DataFrame:
    """Synonym lines the dictionary already matches, and cancer synonyms with a non-cancer code."""
    meanings = dictionary.select(lower_term("meaning").alias("_meaning")).distinct()
    syn = term_map.filter(F.col("list") == "synonym")
    flagged = syn.join(meanings, lower_term("term") == F.col("_meaning"), "left").select(
        F.col("line_no").cast("long").alias("line_no"), "term",
        F.col("_meaning").isNotNull().alias("shadowed"),
        (contains_ci("term", "cancer") & F.col("code").isNotNull()).alias("cancer_coded"))
    return flagged.filter(F.col("shadowed") | F.col("cancer_coded"))


def cancer_dates_summary(cancer: DataFrame) -> DataFrame:
    """Per respondent: cancer entries, coded and dated counts, and the codes in entry order."""
    return cancer.groupBy("eid").agg(
        _n("n_cancers"),
        F.count("icd10").cast("long").alias("n_coded"),
        F.count("date").cast("long").alias("n_dated"),
        F.transform(F.sort_array(F.collect_list(F.struct("k", "icd10"))),
                    lambda x: x["icd10"]).alias("codes"))


def cancer_term_misses(cancer: DataFrame) -> DataFrame:
    """Cancer values the cancer list does not cover: entries and persons."""
    return cancer.filter(F.col("icd10").isNull()).groupBy("value").agg(
        _n("n_entries"), _persons())


def illness_code_counts(illness: DataFrame, dictionary: DataFrame,
                        term_map: DataFrame) -> DataFrame:
    """Per illness value: entries, persons and whether it is a dictionary or synonym code."""
    known = dictionary.select(F.col("coding").alias("_code")).unionByName(
        term_map.filter((F.col("list") == "synonym") & F.col("code").isNotNull())
        .select(F.col("code").alias("_code"))).distinct()
    counts = illness.groupBy("code").agg(_n("n_entries"), _persons())
    return counts.join(known, F.col("code") == F.col("_code"), "left").select(
        "code", "n_entries", "n_persons", F.col("_code").isNotNull().alias("coded"))


def self_report_cancer_concordance(cancer: DataFrame, cancer_diag: DataFrame) -> DataFrame:
    """Self-reported versus hospital cancer ICD-10 categories (first three characters)."""
    reported = (cancer.filter(F.col("icd10").isNotNull()).groupBy("eid")
                .agg(F.array_sort(F.collect_set(F.substring("icd10", 1, 3))).alias("reported")))
    recorded = (cancer_diag.groupBy("eid")
                .agg(F.array_sort(F.collect_set(F.substring("icd10_code", 1, 3)))
                     .alias("recorded")))
    joined = reported.join(recorded, "eid", "left")
    rec = F.coalesce(F.col("recorded"), F.array().cast("array<string>"))
    return joined.select("eid", "reported", rec.alias("recorded"),
                         F.coalesce(F.arrays_overlap("reported", rec), F.lit(False))
                         .alias("matched"))


def table_shapes(tables: Mapping[str, DataFrame],
                 layouts: Mapping[str, StructType] | None = None) -> DataFrame:
    """Row and column counts of each named table, as one lazy union of counts.

    Where ``layouts`` names a table its columns are counted there, so unranked rows will do.
    """
    layouts = layouts or {}
    shapes = [df.agg(_n()).select(F.lit(name).alias("name"), "n_rows",
                                  F.lit(len(layouts.get(name, df.schema))).cast("long").alias("n_cols"))
              for name, df in tables.items()]
    return reduce(DataFrame.unionByName, shapes)


def first_persons(episodes: DataFrame, n: int = 6) -> DataFrame:
    """The ``n`` smallest person ids with an episode; they hold the first ``n`` episodes."""
    return (episodes.select(F.col("eid").alias("person_id")).distinct()
            .orderBy("person_id").limit(n))


def preview(df: DataFrame, keys: list[str], n: int = 6) -> DataFrame:
    """The first ``n`` rows in ``keys`` order (a distributed top-k)."""
    return df.orderBy(*keys).limit(n)


def cohort_data_coverage(members: DataFrame, tables: Mapping[str, DataFrame],
                         answers: DataFrame) -> DataFrame:
    """Per cohort member: rows in each extracted table and current-condition answers.

    Each table is counted per person first (a partial aggregation), then the counts are joined
    onto the cohort, so no event row is joined.
    """
    counts = {
        "n_gp": (tables["gp_clinical_extract"], "eid"),
        "n_episodes": (tables["hesin_episodes"], "eid"),
        "n_cancer_diagnoses": (tables["hesin_diag_cancer"], "eid"),
        "n_other_diagnoses": (tables["hesin_diag_non_cancer"], "eid"),
        "n_operations": (tables["hesin_oper"], "eid"),
        "n_deaths": (tables["death_extract"], "eid"),
        "n_answers": (answers, "eid"),
    }
    out = members.select("person_id")
    for name, (df, key) in counts.items():
        per_person = df.groupBy(F.col(key).alias("person_id")).agg(_n(name))
        out = out.join(per_person, "person_id", "left")
    return out.select("person_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                     for c in counts])
