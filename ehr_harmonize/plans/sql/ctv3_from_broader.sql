-- Targets of the nearest broader concepts for GP codes without one. No nearest concept is over 40 steps away.
WITH RECURSIVE lost AS (
    SELECT read_3 AS snomed_code, count(*) AS n_rows
    FROM ({gp_clinical_extract})
    WHERE read_3 NOT IN (SELECT sct_conceptid FROM ctv3_crosswalk)
    GROUP BY read_3
),
target AS (SELECT sct_conceptid, ctv3_conceptid FROM ({crosswalk_target})),
climb AS (
    SELECT snomed_code, concept_id, 0 AS distance
    FROM lost JOIN concept ON vocabulary_id = 'SNOMED' AND concept_code = snomed_code
    UNION
    SELECT snomed_code, concept_id_2, distance + 1
    FROM climb JOIN concept_relationship ON concept_id_1 = concept_id AND relationship_id = 'Is a'
    WHERE distance < 40
),
hits AS (
    SELECT snomed_code, distance, ctv3_conceptid,
           min(distance) OVER (PARTITION BY snomed_code) AS nearest
    FROM climb
    JOIN concept k ON k.concept_id = climb.concept_id AND k.vocabulary_id = 'SNOMED'
    JOIN target ON sct_conceptid = k.concept_code
)
SELECT l.snomed_code, n_rows, CAST(min(distance) AS BIGINT) AS distance,
       coalesce(list_sort(list(DISTINCT ctv3_conceptid) FILTER (WHERE ctv3_conceptid IS NOT NULL)), []) AS ctv3_codes
FROM lost l LEFT JOIN hits h ON h.snomed_code = l.snomed_code AND distance = nearest
GROUP BY l.snomed_code, n_rows
