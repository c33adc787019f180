-- Cohort person ids cut in ascending order into batches of 1,000.
WITH cohort AS (
    SELECT DISTINCT person_id
    FROM person
    WHERE ethnicity_concept_id = 38003564
      AND race_concept_id IN (8527, 8516, 2000000008, 8515)
      AND person_id IN (SELECT person_id FROM cb_search_person WHERE has_ehr_data = 1)
)
SELECT person_id, (row_number() OVER (ORDER BY person_id) - 1) // 1000 AS batch
FROM cohort
