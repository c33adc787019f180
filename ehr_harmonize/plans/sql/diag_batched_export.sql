-- Non-cancer diagnoses with the cohort person batch of 1,000.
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
      AND NOT (starts_with(k.concept_code, 'C') OR starts_with(k.concept_code, 'D0'))
),
diag AS (
    SELECT eid,
           dense_rank() OVER (PARTITION BY eid ORDER BY visit_start_date) AS ins_index,
           row_number() OVER (PARTITION BY eid, visit_start_date
                              ORDER BY condition_start_date NULLS FIRST, icd10_code) AS arr_index,
           icd10_code
    FROM candidates
),
batches AS (
    SELECT person_id AS eid, (row_number() OVER (ORDER BY person_id) - 1) // 1000 AS batch
    FROM cohort
)
SELECT d.eid, d.ins_index, d.arr_index, d.icd10_code, b.batch
FROM diag d JOIN batches b ON b.eid = d.eid
