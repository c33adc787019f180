-- Persons left after each cumulative cohort criterion, and how many each criterion removes.
WITH people AS (
    SELECT person_id,
           coalesce(bool_or(ethnicity_concept_id = 38003564), false) AS eth_ok,
           coalesce(bool_or(ethnicity_concept_id = 38003564
                            AND race_concept_id IN (8527, 8516, 2000000008, 8515)), false) AS demo_ok
    FROM person
    GROUP BY person_id
),
ehr AS (SELECT DISTINCT person_id FROM cb_search_person WHERE has_ehr_data = 1),
arr AS (SELECT DISTINCT person_id FROM cb_search_person WHERE has_array_data = 1),
counts AS (
    SELECT count(*) AS n1,
           count(*) FILTER (WHERE eth_ok) AS n2,
           count(*) FILTER (WHERE demo_ok) AS n3,
           count(*) FILTER (WHERE demo_ok AND person_id IN (SELECT person_id FROM ehr)) AS n4,
           count(*) FILTER (WHERE demo_ok AND person_id IN (SELECT person_id FROM ehr)
                                          AND person_id IN (SELECT person_id FROM arr)) AS n5
    FROM people
)
SELECT 1 AS step_no, 'all persons' AS step, n1 AS n_persons, 0 AS n_removed FROM counts
UNION ALL SELECT 2, 'ethnicity', n2, n1 - n2 FROM counts
UNION ALL SELECT 3, 'race', n3, n2 - n3 FROM counts
UNION ALL SELECT 4, 'has_ehr_data', n4, n3 - n4 FROM counts
UNION ALL SELECT 5, 'has_array_data', n5, n4 - n5 FROM counts
