-- Per respondent: self-reported cancer codes and assigned dates.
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
firsts AS (SELECT eid, survey_date AS first_date FROM slotted WHERE slot = 1),
cancer_list AS (
    SELECT lower(term) AS term, first(code ORDER BY line_no) AS code
    FROM term_map WHERE list = 'cancer' GROUP BY lower(term)
),
cancers AS (
    SELECT eid, row_number() OVER (PARTITION BY eid ORDER BY slot) AS k, value
    FROM coded WHERE contains(lower(value), 'cancer')
),
cancer_entries AS (
    SELECT c.eid, c.k, m.code AS icd10,
           CASE WHEN starts_with(m.code, 'C') THEN f.first_date END AS date, c.value
    FROM cancers c
    LEFT JOIN cancer_list m ON m.term = c.value
    LEFT JOIN firsts f ON f.eid = c.eid
)
SELECT eid, count(*) AS n_cancers, count(icd10) AS n_coded, count(date) AS n_dated,
       list(icd10 ORDER BY k) AS codes
FROM cancer_entries GROUP BY eid
