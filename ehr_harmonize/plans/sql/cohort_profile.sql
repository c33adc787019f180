-- Cohort members by recorded sex and birth decade.
WITH cohort AS (
    SELECT DISTINCT person_id
    FROM person
    WHERE ethnicity_concept_id = 38003564
      AND race_concept_id IN (8527, 8516, 2000000008, 8515)
      AND person_id IN (SELECT person_id FROM cb_search_person WHERE has_ehr_data = 1)
),
people AS (
    SELECT p.person_id, g.concept_name AS sex, p.year_of_birth AS birth_year,
           s.concept_name AS genetic_sex
    FROM person p
    LEFT JOIN concept g ON g.concept_id = p.gender_concept_id
    LEFT JOIN concept s ON s.concept_id = p.sex_at_birth_concept_id
    WHERE p.person_id IN (SELECT person_id FROM cohort)
)
SELECT sex, CAST(floor(birth_year / 10) * 10 AS INTEGER) AS decade, count(*) AS members,
       count(genetic_sex) AS with_genetic_sex,
       count(*) FILTER (WHERE lower(sex) <> lower(genetic_sex)) AS sex_mismatch
FROM people GROUP BY 1, 2
