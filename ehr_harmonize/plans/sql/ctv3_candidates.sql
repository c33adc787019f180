-- Every CTV3 code that each GP event could be recoded to; the last distinct pair is the chosen one.
WITH cohort AS (
    SELECT DISTINCT person_id
    FROM person
    WHERE ethnicity_concept_id = 38003564
      AND race_concept_id IN (8527, 8516, 2000000008, 8515)
      AND person_id IN (SELECT person_id FROM cb_search_person WHERE has_ehr_data = 1)
),
gp AS (
    SELECT c.person_id AS eid, c.condition_start_date AS event_date, k.concept_code AS read_3
    FROM condition_occurrence c
    JOIN concept_relationship r
      ON r.concept_id_1 = c.condition_concept_id AND r.relationship_id = 'Mapped from'
    JOIN concept k
      ON k.concept_id = r.concept_id_2 AND k.vocabulary_id = 'SNOMED' AND k.domain_id = 'Condition'
    WHERE c.person_id IN (SELECT person_id FROM cohort)
),
pairs AS (
    SELECT sct_conceptid, ctv3_conceptid, min(line_no) AS ord
    FROM ctv3_crosswalk
    GROUP BY sct_conceptid, ctv3_conceptid
),
numbered AS (
    SELECT *, count(*) OVER (PARTITION BY sct_conceptid) AS n,
           max(ord) OVER (PARTITION BY sct_conceptid) AS last_ord
    FROM pairs
)
SELECT eid, event_date, read_3 AS snomed_code, ctv3_conceptid AS ctv3_code, n AS n_candidates,
       ord = last_ord AS chosen
FROM gp JOIN numbered ON sct_conceptid = read_3
