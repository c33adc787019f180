-- Rows and persons per ICD-10 code over all visit-linked cohort diagnoses.
WITH cohort AS (
    SELECT DISTINCT person_id
    FROM person
    WHERE ethnicity_concept_id = 38003564
      AND race_concept_id IN (8527, 8516, 2000000008, 8515)
      AND person_id IN (SELECT person_id FROM cb_search_person WHERE has_ehr_data = 1)
),
candidates AS (
    SELECT v.person_id AS eid, v.visit_start_date, c.condition_start_date,
           k.concept_code AS icd10_code
    FROM visit_occurrence v
    JOIN condition_occurrence c
      ON c.person_id = v.person_id AND c.visit_occurrence_id = v.visit_occurrence_id
    JOIN concept_relationship r
      ON r.concept_id_1 = c.condition_concept_id AND r.relationship_id = 'Mapped from'
    JOIN concept k
      ON k.concept_id = r.concept_id_2 AND k.vocabulary_id = 'ICD10CM'
     AND k.concept_code IS NOT NULL
    WHERE v.person_id IN (SELECT person_id FROM cohort)
)
SELECT icd10_code, count(*) AS n_rows, count(DISTINCT eid) AS n_persons,
       (starts_with(icd10_code, 'C') OR starts_with(icd10_code, 'D0')) AS cancer
FROM candidates GROUP BY icd10_code
