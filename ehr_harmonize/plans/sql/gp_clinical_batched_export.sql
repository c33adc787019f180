-- GP clinical rows with the cohort person batch of 1,000.
WITH cohort AS (
    SELECT DISTINCT person_id
    FROM person
    WHERE ethnicity_concept_id = 38003564
      AND race_concept_id IN (8527, 8516, 2000000008, 8515)
      AND person_id IN (SELECT person_id FROM cb_search_person WHERE has_ehr_data = 1)
),
gp AS (
    SELECT c.person_id AS eid,
           CAST(NULL AS VARCHAR) AS data_provider,
           c.condition_start_date AS event_date,
           CAST(NULL AS VARCHAR) AS read_2,
           k.concept_code AS read_3
    FROM condition_occurrence c
    JOIN concept_relationship r
      ON r.concept_id_1 = c.condition_concept_id AND r.relationship_id = 'Mapped from'
    JOIN concept k
      ON k.concept_id = r.concept_id_2 AND k.vocabulary_id = 'SNOMED'
     AND k.domain_id = 'Condition' AND k.concept_code IS NOT NULL
    WHERE c.person_id IN (SELECT person_id FROM cohort)
),
batches AS (
    SELECT person_id AS eid, (row_number() OVER (ORDER BY person_id) - 1) // 1000 AS batch
    FROM cohort
)
SELECT gp.*, b.batch FROM gp JOIN batches b ON b.eid = gp.eid
