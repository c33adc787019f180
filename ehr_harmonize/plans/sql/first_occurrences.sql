-- First report of each disease category per cohort member over records, deaths and self-reported cancers.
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
cohort AS (
    SELECT DISTINCT person_id
    FROM person
    WHERE ethnicity_concept_id = 38003564
      AND race_concept_id IN (8527, 8516, 2000000008, 8515)
      AND person_id IN (SELECT person_id FROM cb_search_person WHERE has_ehr_data = 1)
),
cancer_codes AS (
    SELECT lower(term) AS term, first(code ORDER BY line_no) AS icd10
    FROM term_map WHERE list = 'cancer' GROUP BY lower(term)
),
first_dates AS (
    SELECT eid, first(survey_date ORDER BY survey_datetime NULLS FIRST) AS first_date FROM answers GROUP BY eid
),
mapping AS (
    SELECT r.concept_id_1, k.concept_code
    FROM concept_relationship r
    JOIN concept k ON k.concept_id = r.concept_id_2 AND k.vocabulary_id = 'ICD10CM'
    WHERE r.relationship_id = 'Mapped from'
),
reports AS (
    SELECT person_id AS eid, concept_code AS code, condition_start_date AS date, 'record' AS source
    FROM condition_occurrence JOIN mapping ON concept_id_1 = condition_concept_id
    UNION ALL
    SELECT person_id, concept_code, death_date, 'death'
    FROM death JOIN mapping ON concept_id_1 = cause_concept_id
    UNION ALL
    SELECT c.eid, icd10, CASE WHEN icd10 LIKE 'C%' THEN first_date END, 'self_report'
    FROM coded c JOIN cancer_codes k ON k.term = c.value JOIN first_dates f ON f.eid = c.eid
    WHERE contains(lower(value), 'cancer') AND icd10 IS NOT NULL
),
kept AS (
    SELECT eid, upper(substr(code, 1, 3)) AS category, date, source,
           min(date) OVER (PARTITION BY eid, upper(substr(code, 1, 3))) AS first_date
    FROM reports WHERE eid IN (SELECT person_id FROM cohort)
)
SELECT eid, category, first_date,
       coalesce(list_sort(list_distinct(list(source) FILTER (WHERE date = first_date))), []) AS first_sources,
       count(DISTINCT date) AS n_dates
FROM kept GROUP BY eid, category, first_date
