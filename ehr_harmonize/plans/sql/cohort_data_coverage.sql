-- Per cohort member: rows in each extracted table and current-condition answers.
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
answers AS (
    SELECT person_id AS eid,
           replace(regexp_replace(question, '^.*for ', '', 's'), '?', '') AS condition,
           survey_datetime,
           CAST(survey_datetime AS DATE) AS survey_date,
           strftime(survey_datetime, '%H:%M:%S') AS survey_time
    FROM ds_survey
    WHERE survey = 'Personal and Family Health History'
      AND contains(question, 'currently') AND contains(answer, 'Yes')
),
candidates AS (
    SELECT v.person_id AS eid, k.concept_code AS code
    FROM visit_occurrence v
    JOIN condition_occurrence c
      ON c.person_id = v.person_id AND c.visit_occurrence_id = v.visit_occurrence_id
    JOIN concept_relationship r
      ON r.concept_id_1 = c.condition_concept_id AND r.relationship_id = 'Mapped from'
    JOIN concept k
      ON k.concept_id = r.concept_id_2 AND k.vocabulary_id = 'ICD10CM'
     AND k.concept_code IS NOT NULL
    WHERE v.person_id IN (SELECT person_id FROM cohort)
),
oper AS (
    SELECT p.person_id AS eid
    FROM procedure_occurrence p
    JOIN visit_occurrence v
      ON v.person_id = p.person_id AND v.visit_occurrence_id = p.visit_occurrence_id
     AND p.procedure_date BETWEEN v.visit_start_date AND v.visit_end_date
    WHERE p.person_id IN (SELECT person_id FROM cohort)
),
deaths AS (
    SELECT d.person_id AS eid
    FROM death d
    LEFT JOIN (SELECT concept_id_1 FROM concept_relationship
               WHERE relationship_id = 'Mapped from') r
      ON r.concept_id_1 = d.death_type_concept_id
    WHERE d.person_id IN (SELECT person_id FROM cohort)
      AND d.person_id IN (SELECT person_id FROM cb_search_person WHERE has_array_data = 1)
)
SELECT c.person_id,
       (SELECT count(*) FROM gp WHERE gp.eid = c.person_id) AS n_gp,
       (SELECT count(*) FROM visit_occurrence v WHERE v.person_id = c.person_id) AS n_episodes,
       (SELECT count(*) FROM candidates d WHERE d.eid = c.person_id
          AND (starts_with(d.code, 'C') OR starts_with(d.code, 'D0'))) AS n_cancer_diagnoses,
       (SELECT count(*) FROM candidates d WHERE d.eid = c.person_id
          AND NOT (starts_with(d.code, 'C') OR starts_with(d.code, 'D0'))) AS n_other_diagnoses,
       (SELECT count(*) FROM oper o WHERE o.eid = c.person_id) AS n_operations,
       (SELECT count(*) FROM deaths x WHERE x.eid = c.person_id) AS n_deaths,
       (SELECT count(*) FROM answers a WHERE a.eid = c.person_id) AS n_answers
FROM cohort c
