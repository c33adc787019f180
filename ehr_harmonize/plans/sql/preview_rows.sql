-- First six hospital episodes in person and index order.
WITH cohort AS (
    SELECT DISTINCT person_id
    FROM person
    WHERE ethnicity_concept_id = 38003564
      AND race_concept_id IN (8527, 8516, 2000000008, 8515)
      AND person_id IN (SELECT person_id FROM cb_search_person WHERE has_ehr_data = 1)
),
episodes AS (
    SELECT CAST(person_id AS VARCHAR) || '-' ||
             CAST(dense_rank() OVER (PARTITION BY person_id ORDER BY visit_start_date) AS VARCHAR)
             AS dnx_hesin_id,
           person_id AS eid,
           row_number() OVER (PARTITION BY person_id
                              ORDER BY visit_start_date, visit_occurrence_id) AS ins_index,
           visit_start_date AS epistart, visit_end_date AS epiend,
           visit_start_date AS admidate, visit_end_date AS disdate,
           CAST(visit_end_date - visit_start_date AS BIGINT) AS speldur,
           CAST(NULL AS BIGINT) AS epidur
    FROM visit_occurrence
    WHERE person_id IN (SELECT person_id FROM cohort)
)
SELECT * FROM episodes ORDER BY eid, ins_index LIMIT 6
