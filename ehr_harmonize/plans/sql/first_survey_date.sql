-- Date of each respondent's first current-condition answer.
WITH answers AS (
    SELECT person_id AS eid,
           replace(regexp_replace(question, '^.*for ', '', 's'), '?', '') AS condition,
           survey_datetime,
           CAST(survey_datetime AS DATE) AS survey_date,
           strftime(survey_datetime, '%H:%M:%S') AS survey_time
    FROM ds_survey
    WHERE survey = 'Personal and Family Health History'
      AND contains(question, 'currently') AND contains(answer, 'Yes')
),
slotted AS (
    SELECT *, row_number() OVER (PARTITION BY eid
                                 ORDER BY survey_datetime NULLS FIRST, condition NULLS FIRST) AS slot
    FROM answers
)
SELECT eid, survey_date AS first_date FROM slotted WHERE slot = 1
