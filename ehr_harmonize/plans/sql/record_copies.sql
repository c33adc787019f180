-- Cohort condition and procedure records repeated as copies, and the extra rows they add.
WITH cohort AS (
    SELECT DISTINCT person_id
    FROM person
    WHERE ethnicity_concept_id = 38003564
      AND race_concept_id IN (8527, 8516, 2000000008, 8515)
      AND person_id IN (SELECT person_id FROM cb_search_person WHERE has_ehr_data = 1)
),
per_condition AS (
    SELECT condition_occurrence_id, count(*) AS copies
    FROM condition_occurrence
    WHERE person_id IN (SELECT person_id FROM cohort)
    GROUP BY condition_occurrence_id
),
per_procedure AS (
    SELECT procedure_occurrence_id, count(*) AS copies
    FROM procedure_occurrence
    WHERE person_id IN (SELECT person_id FROM cohort)
    GROUP BY procedure_occurrence_id
)
SELECT 'condition_occurrence' AS source_table, count(*) AS n_records, sum(copies) AS n_rows,
       count(*) FILTER (WHERE copies > 1) AS n_repeated_ids, sum(copies - 1) AS n_extra_rows
FROM per_condition
UNION ALL
SELECT 'procedure_occurrence', count(*), sum(copies),
       count(*) FILTER (WHERE copies > 1), sum(copies - 1)
FROM per_procedure
