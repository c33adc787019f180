-- In-visit operations per OPCS4 code.
WITH cohort AS (
    SELECT DISTINCT person_id
    FROM person
    WHERE ethnicity_concept_id = 38003564
      AND race_concept_id IN (8527, 8516, 2000000008, 8515)
      AND person_id IN (SELECT person_id FROM cb_search_person WHERE has_ehr_data = 1)
),
oper AS (
    SELECT p.person_id AS eid, CAST(p.procedure_date - v.visit_start_date AS BIGINT) AS preopdur,
           CAST(v.visit_end_date - p.procedure_date AS BIGINT) AS posopdur, k.concept_code AS oper4
    FROM procedure_occurrence p
    JOIN visit_occurrence v
      ON v.person_id = p.person_id AND v.visit_occurrence_id = p.visit_occurrence_id
     AND p.procedure_date BETWEEN v.visit_start_date AND v.visit_end_date
    LEFT JOIN concept k
      ON k.concept_id = p.procedure_concept_id AND k.vocabulary_id = 'OPCS4'
     AND k.domain_id = 'Procedure'
    WHERE p.person_id IN (SELECT person_id FROM cohort)
)
SELECT oper4, count(*) AS n_ops, count(DISTINCT eid) AS n_persons,
       count(*) FILTER (WHERE preopdur = 0) AS day_of_admission, avg(posopdur) AS mean_posopdur
FROM oper GROUP BY oper4
