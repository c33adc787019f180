-- Self-reported non-cancer illness values across respondents.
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
),
dictionary AS (
    SELECT lower(meaning) AS term, first(coding ORDER BY line_no) AS code
    FROM dc6_coding GROUP BY lower(meaning)
),
synonyms AS (
    SELECT lower(term) AS term, first(code ORDER BY line_no) AS code
    FROM term_map WHERE list = 'synonym' AND code IS NOT NULL GROUP BY lower(term)
),
coded AS (
    SELECT s.*, lower(s.condition) AS term,
           coalesce(d.code, y.code, lower(s.condition)) AS value,
           CASE WHEN d.code IS NOT NULL THEN 'dictionary'
                WHEN y.code IS NOT NULL THEN 'synonym' ELSE 'text' END AS source
    FROM slotted s
    LEFT JOIN dictionary d ON d.term = lower(s.condition)
    LEFT JOIN synonyms y ON y.term = lower(s.condition)
),
illness AS (SELECT eid, value AS code FROM coded
            WHERE value IS NOT NULL AND NOT contains(lower(value), 'cancer'))
SELECT code, count(*) AS n_entries, count(DISTINCT eid) AS n_persons,
       code IN (SELECT coding FROM dc6_coding
                UNION SELECT code FROM term_map WHERE list = 'synonym' AND code IS NOT NULL) AS coded
FROM illness GROUP BY code
