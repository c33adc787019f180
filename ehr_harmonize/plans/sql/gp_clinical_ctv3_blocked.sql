-- Historical recoding: first row per code in each block of 1,000 mapped persons.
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
pairs AS (
    SELECT sct_conceptid, ctv3_conceptid, CAST(min(line_no) AS BIGINT) AS ord
    FROM ctv3_crosswalk
    GROUP BY sct_conceptid, ctv3_conceptid
),
target AS (
    SELECT sct_conceptid, last(ctv3_conceptid ORDER BY ord) AS ctv3
    FROM pairs
    GROUP BY sct_conceptid
),
mapped AS (
    SELECT gp.eid, gp.data_provider, gp.event_date, gp.read_2, t.ctv3 AS read_3
    FROM gp JOIN target t ON t.sct_conceptid = gp.read_3
),
missing AS (
    SELECT DISTINCT eid, CAST(NULL AS VARCHAR) AS data_provider, event_date,
           CAST(NULL AS VARCHAR) AS read_2, CAST(NULL AS VARCHAR) AS read_3
    FROM gp
    WHERE eid NOT IN (SELECT eid FROM gp WHERE read_3 IN (SELECT sct_conceptid FROM target))
),
blocks AS (
    SELECT eid, (row_number() OVER (ORDER BY eid) - 1) // 1000 AS block
    FROM (SELECT DISTINCT eid FROM gp WHERE read_3 IN (SELECT sct_conceptid FROM target))
),
ranked AS (
    SELECT gp.eid, gp.event_date, gp.read_3, b.block,
           row_number() OVER (PARTITION BY b.block, gp.read_3 ORDER BY gp.eid, gp.event_date) AS rn
    FROM gp JOIN blocks b ON b.eid = gp.eid
    WHERE gp.read_3 IN (SELECT sct_conceptid FROM target)
)
SELECT r.eid, CAST(NULL AS VARCHAR) AS data_provider, r.event_date, CAST(NULL AS VARCHAR) AS read_2,
       t.ctv3 AS read_3
FROM ranked r JOIN target t ON t.sct_conceptid = r.read_3
WHERE r.rn = 1
UNION ALL
SELECT * FROM missing
