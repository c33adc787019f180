-- Respondents who report each line of the illness coding, and it or any line below it.
WITH RECURSIVE answers AS (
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
own AS (
    SELECT DISTINCT eid, line_no, node_id
    FROM coded JOIN dc6_coding ON coding = value
    WHERE coding <> '-1' AND NOT contains(lower(value), 'cancer')
),
below(line_no, node_id) AS (
    SELECT t.line_no, d.node_id FROM dc6_coding t JOIN dc6_coding d ON d.parent_id = t.node_id
    UNION
    SELECT b.line_no, d.node_id FROM below b JOIN dc6_coding d ON d.parent_id = b.node_id
),
reports AS (
    SELECT line_no, eid FROM own
    UNION
    SELECT b.line_no, o.eid FROM below b JOIN own o ON o.node_id = b.node_id
)
SELECT line_no, coding, meaning,
       (SELECT count(DISTINCT eid) FROM own o WHERE o.line_no = t.line_no) AS n_own,
       (SELECT count(*) FROM reports r WHERE r.line_no = t.line_no) AS n_persons
FROM dc6_coding t
