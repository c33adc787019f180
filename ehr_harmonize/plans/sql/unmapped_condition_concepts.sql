-- Cohort condition concepts with no SNOMED condition code.
WITH cohort AS (
    SELECT DISTINCT person_id
    FROM person
    WHERE ethnicity_concept_id = 38003564
      AND race_concept_id IN (8527, 8516, 2000000008, 8515)
      AND person_id IN (SELECT person_id FROM cb_search_person WHERE has_ehr_data = 1)
)
SELECT condition_concept_id, count(*) AS n_rows, count(DISTINCT person_id) AS n_persons
FROM condition_occurrence
WHERE person_id IN (SELECT person_id FROM cohort)
  AND condition_concept_id NOT IN (
      SELECT r.concept_id_1
      FROM concept_relationship r
      JOIN concept k ON k.concept_id = r.concept_id_2
      WHERE r.relationship_id = 'Mapped from' AND k.vocabulary_id = 'SNOMED'
        AND k.domain_id = 'Condition' AND k.concept_code IS NOT NULL)
GROUP BY condition_concept_id
