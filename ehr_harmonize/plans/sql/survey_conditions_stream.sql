-- Current self-reported conditions with the per-person date index.
WITH answers AS (
    SELECT person_id AS eid,
           replace(regexp_replace(question, '^.*for ', '', 's'), '?', '') AS condition,
           survey_datetime,
           CAST(survey_datetime AS DATE) AS survey_date,
           strftime(survey_datetime, '%H:%M:%S') AS survey_time
    FROM ds_survey
    WHERE survey = 'Personal and Family Health History'
      AND contains(question, 'currently') AND contains(answer, 'Yes')
)
SELECT eid, condition, survey_datetime, survey_date, survey_time,
       CASE WHEN survey_date IS NOT NULL
            THEN dense_rank() OVER (PARTITION BY eid ORDER BY survey_date NULLS LAST) - 1
       END AS date_index
FROM answers
