-- Days from first hospital cancer diagnosis to recorded death.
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
      AND (starts_with(k.concept_code, 'C') OR starts_with(k.concept_code, 'D0'))
),
first_cancer AS (
    SELECT eid, min(visit_start_date) AS first_date, count(*) AS n_rows
    FROM candidates GROUP BY eid
),
array_members AS (
    SELECT person_id FROM cohort
    WHERE person_id IN (SELECT person_id FROM cb_search_person WHERE has_array_data = 1)
),
deaths AS (
    SELECT d.person_id AS eid, d.death_date
    FROM death d
    LEFT JOIN (SELECT r.concept_id_1 FROM concept_relationship r
               WHERE r.relationship_id = 'Mapped from') s
      ON s.concept_id_1 = d.death_type_concept_id
    WHERE d.person_id IN (SELECT person_id FROM array_members)
)
SELECT f.eid, f.first_date, min(d.death_date) AS death_date,
       CAST(min(d.death_date) - f.first_date AS BIGINT) AS days
FROM first_cancer f JOIN deaths d ON d.eid = f.eid
WHERE d.death_date IS NOT NULL
GROUP BY f.eid, f.first_date
