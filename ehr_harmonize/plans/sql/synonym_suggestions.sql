-- The three most similar illnesses by shared words for each term that has no code and is no cancer.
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
terms AS (
    SELECT term, count(*) AS n_answers,
           list_distinct(regexp_extract_all(term, '[\p{L}\p{Nd}]+')) AS words
    FROM coded WHERE source = 'text' AND NOT contains(term, 'cancer') GROUP BY term
),
lines AS (
    SELECT line_no, coding, meaning,
           list_distinct(regexp_extract_all(lower(meaning), '[\p{L}\p{Nd}]+')) AS words
    FROM dc6_coding WHERE selectable = 'Y'
),
compared AS (
    SELECT term, line_no, coding, meaning, len(list_intersect(t.words, l.words)) AS shared,
           shared / (len(t.words) + len(l.words) - shared) AS similarity
    FROM terms t JOIN lines l ON len(list_intersect(t.words, l.words)) > 0
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY term ORDER BY similarity DESC, line_no) AS rank FROM compared
)
SELECT t.term, coalesce(rank, 1) AS rank, coding, meaning, similarity, n_answers
FROM terms t LEFT JOIN ranked r ON r.term = t.term AND rank <= 3
