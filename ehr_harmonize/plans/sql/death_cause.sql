-- ICD-10 codes of the deaths of array-genotyped cohort members, by the date ranks of the death table.
WITH cohort AS (
    SELECT DISTINCT person_id
    FROM person
    WHERE ethnicity_concept_id = 38003564
      AND race_concept_id IN (8527, 8516, 2000000008, 8515)
      AND person_id IN (SELECT person_id FROM cb_search_person WHERE has_ehr_data = 1)
),
deaths AS (
    SELECT person_id AS eid, cause_concept_id,
           dense_rank() OVER (PARTITION BY person_id ORDER BY death_date NULLS LAST) AS ins_index
    FROM death
    WHERE person_id IN (SELECT person_id FROM cohort)
      AND person_id IN (SELECT person_id FROM cb_search_person WHERE has_array_data = 1)
),
coded AS (
    SELECT DISTINCT eid, ins_index, k.concept_code AS cause_icd10
    FROM deaths
    JOIN concept_relationship r
      ON r.concept_id_1 = cause_concept_id AND r.relationship_id = 'Mapped from'
    JOIN concept k ON k.concept_id = r.concept_id_2 AND k.vocabulary_id = 'ICD10CM'
)
SELECT eid, ins_index, row_number() OVER (PARTITION BY eid, ins_index ORDER BY cause_icd10) AS arr_index,
       CAST(NULL AS BIGINT) AS level, cause_icd10
FROM coded
