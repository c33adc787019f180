-- Cohort condition and procedure rows by how they link to a visit.
WITH cohort AS (
    SELECT DISTINCT person_id
    FROM person
    WHERE ethnicity_concept_id = 38003564
      AND race_concept_id IN (8527, 8516, 2000000008, 8515)
      AND person_id IN (SELECT person_id FROM cb_search_person WHERE has_ehr_data = 1)
),
events AS (
    SELECT 'condition' AS source, person_id, visit_occurrence_id, condition_start_date AS d
    FROM condition_occurrence WHERE person_id IN (SELECT person_id FROM cohort)
    UNION ALL
    SELECT 'procedure', person_id, visit_occurrence_id, procedure_date
    FROM procedure_occurrence WHERE person_id IN (SELECT person_id FROM cohort)
)
SELECT e.source,
       CASE WHEN e.visit_occurrence_id IS NULL THEN 'no_visit'
            WHEN v.visit_occurrence_id IS NULL THEN 'unknown_visit'
            WHEN v.person_id <> e.person_id THEN 'other_person'
            WHEN e.d IS NULL OR v.visit_start_date IS NULL OR v.visit_end_date IS NULL
                 OR e.d < v.visit_start_date OR e.d > v.visit_end_date THEN 'outside'
            ELSE 'inside' END AS status,
       count(*) AS n_rows
FROM events e
LEFT JOIN visit_occurrence v ON v.visit_occurrence_id = e.visit_occurrence_id
GROUP BY 1, 2
