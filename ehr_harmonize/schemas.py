"""Declared schemas of the input tables, the lookups and the target tables.

Inputs list only the columns the pipelines read, so a scan prunes every other column. Codes are
always text: numeric parsing loses leading zeros and digits of long SNOMED ids.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType, DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "long": LongType(), "int": IntegerType(), "double": DoubleType(), "string": StringType(),
    "date": DateType(), "timestamp_ntz": TimestampNTZType(),
}


def _schema(spec: str) -> StructType:
    """A nullable schema from ``"name type, name type"`` with the simple types above."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

# ---- inputs (OMOP-style record tables and their vocabulary) -------------------------------------

PERSON = _schema(
    "person_id long, gender_concept_id long, sex_at_birth_concept_id long, month_of_birth int, "
    "year_of_birth int, ethnicity_concept_id long, race_concept_id long")
CB_SEARCH_PERSON = _schema(
    "person_id long, has_ehr_data int, has_array_data int")
VISIT_OCCURRENCE = _schema(
    "visit_occurrence_id long, person_id long, visit_start_date date, visit_end_date date")
CONDITION_OCCURRENCE = _schema(
    "condition_occurrence_id long, person_id long, visit_occurrence_id long, "
    "condition_concept_id long, condition_start_date date")
PROCEDURE_OCCURRENCE = _schema(
    "procedure_occurrence_id long, person_id long, visit_occurrence_id long, "
    "procedure_concept_id long, procedure_date date")
DRUG_EXPOSURE = _schema(
    "person_id long, drug_concept_id long, drug_exposure_start_date date, quantity int")
DEATH = _schema(
    "person_id long, death_date date, death_type_concept_id long, cause_concept_id long")
DS_SURVEY = _schema(
    "person_id long, survey string, question string, answer string, survey_datetime timestamp_ntz")
CONCEPT = _schema(
    "concept_id long, concept_name string, concept_code string, vocabulary_id string, "
    "domain_id string")
CONCEPT_RELATIONSHIP = _schema(
    "concept_id_1 long, concept_id_2 long, relationship_id string")

# ---- lookups supplied by the caller ---------------------------------------------------------------

CTV3_CROSSWALK = _schema("line_no long, ctv3_conceptid string, sct_conceptid string")
DC6_CODING = _schema(
    "line_no long, coding string, meaning string, node_id long, parent_id long, selectable string")
TERM_MAP = _schema("list string, line_no long, term string, meaning string, code string")

INPUTS: dict[str, StructType] = {
    "person": PERSON,
    "cb_search_person": CB_SEARCH_PERSON,
    "visit_occurrence": VISIT_OCCURRENCE,
    "condition_occurrence": CONDITION_OCCURRENCE,
    "procedure_occurrence": PROCEDURE_OCCURRENCE,
    "drug_exposure": DRUG_EXPOSURE,
    "death": DEATH,
    "ds_survey": DS_SURVEY,
    "concept": CONCEPT,
    "concept_relationship": CONCEPT_RELATIONSHIP,
    "ctv3_crosswalk": CTV3_CROSSWALK,
    "dc6_coding": DC6_CODING,
    "term_map": TERM_MAP,
}

# ---- target tables --------------------------------------------------------------------------------

PERSON_OUT = _schema(
    "person_id long, age_at_assessment_centre long, sex string, birth_month int, birth_year int, "
    "genetic_sex string, missingness double")
GP_CLINICAL = _schema(
    "eid long, data_provider string, event_date date, read_2 string, read_3 string")
HESIN = _schema(
    "dnx_hesin_id string, eid long, ins_index long, epistart date, epiend date, admidate date, "
    "disdate date, speldur long, epidur long")
HESIN_DIAG = _schema(
    "eid long, ins_index long, arr_index long, level long, diag_icd9 string, diag_icd9_nb string, "
    "icd10_code string, diag_icd10_nb string")
HESIN_OPER = _schema(
    "dnx_hesin_oper_id string, dnx_hesin_id string, eid long, ins_index long, preopdur long, "
    "arr_index long, level long, opdate date, oper3 string, oper3_nb string, oper4 string, "
    "oper4_nb string, posopdur long")
DEATH_OUT = _schema(
    "eid long, ins_index long, source string, d_source string, death_date date")
DEATH_CAUSE = _schema("eid long, ins_index long, arr_index long, level long, cause_icd10 string")
SURVEY_CONDITIONS = _schema(
    "eid long, condition string, survey_datetime timestamp_ntz, survey_date date, "
    "survey_time string, date_index long, time_index long")

TARGETS: dict[str, StructType] = {
    "person": PERSON_OUT,
    "gp_clinical": GP_CLINICAL,
    "hesin": HESIN,
    "hesin_diag": HESIN_DIAG,
    "hesin_oper": HESIN_OPER,
    "death": DEATH_OUT,
    "survey": SURVEY_CONDITIONS,
}
