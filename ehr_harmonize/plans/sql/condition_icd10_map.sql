-- Condition concepts of cohort rows with the ICD-10 codes they are mapped from.
WITH cohort AS (
    SELECT DISTINCT person_id
    FROM person
    WHERE ethnicity_concept_id = 38003564
      AND race_concept_id IN (8527, 8516, 2000000008, 8515)
      AND person_id IN (SELECT person_id FROM cb_search_person WHERE has_ehr_data = 1)
),
per_concept AS (
    SELECT condition_concept_id, count(*) AS n_rows
    FROM condition_occurrence
    WHERE person_id IN (SELECT person_id FROM cohort)
    GROUP BY condition_concept_id
),
codes AS (
    SELECT DISTINCT r.concept_id_1, k.concept_code
    FROM concept_relationship r
    JOIN concept k ON k.concept_id = r.concept_id_2
    WHERE r.relationship_id = 'Mapped from' AND k.vocabulary_id = 'ICD10CM'
      AND k.concept_code IS NOT NULL
)
SELECT p.condition_concept_id, c.concept_code AS icd10_code, p.n_rows
FROM per_concept p JOIN codes c ON c.concept_id_1 = p.condition_concept_id
