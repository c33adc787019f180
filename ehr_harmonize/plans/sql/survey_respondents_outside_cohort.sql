-- Respondents who are not cohort members.
WITH cohort AS (
    SELECT DISTINCT person_id
    FROM person
    WHERE ethnicity_concept_id = 38003564
      AND race_concept_id IN (8527, 8516, 2000000008, 8515)
      AND person_id IN (SELECT person_id FROM cb_search_person WHERE has_ehr_data = 1)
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
)
SELECT DISTINCT eid AS person_id, eid IN (SELECT person_id FROM person) AS in_person
FROM answers WHERE eid NOT IN (SELECT person_id FROM cohort)
