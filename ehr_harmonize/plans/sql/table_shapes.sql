-- Row and column counts of the seven extracted target tables.
WITH cohort AS (
    SELECT DISTINCT person_id
    FROM person
    WHERE ethnicity_concept_id = 38003564
      AND race_concept_id IN (8527, 8516, 2000000008, 8515)
      AND person_id IN (SELECT person_id FROM cb_search_person WHERE has_ehr_data = 1)
),
array_members AS (
    SELECT person_id FROM cohort
    WHERE person_id IN (SELECT person_id FROM cb_search_person WHERE has_array_data = 1)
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
candidates AS (
    SELECT v.person_id AS eid, v.visit_start_date, c.condition_start_date,
           k.concept_code AS icd10_code
    FROM visit_occurrence v
    JOIN condition_occurrence c
      ON c.person_id = v.person_id AND c.visit_occurrence_id = v.visit_occurrence_id
    JOIN concept_relationship r
      ON r.concept_id_1 = c.condition_concept_id AND r.relationship_id = 'Mapped from'
    JOIN concept k
      ON k.concept_id = r.concept_id_2 AND k.vocabulary_id = 'ICD10CM'
     AND k.concept_code IS NOT NULL
    WHERE v.person_id IN (SELECT person_id FROM cohort)
)
SELECT 'person_extract' AS name,
       (SELECT count(*) FROM person WHERE person_id IN (SELECT person_id FROM cohort)) AS n_rows,
       7 AS n_cols
UNION ALL SELECT 'gp_clinical_extract', (SELECT count(*) FROM gp), 5
UNION ALL SELECT 'hesin_episodes',
       (SELECT count(*) FROM visit_occurrence WHERE person_id IN (SELECT person_id FROM cohort)), 9
UNION ALL SELECT 'hesin_diag_cancer',
       (SELECT count(*) FROM candidates
        WHERE starts_with(icd10_code, 'C') OR starts_with(icd10_code, 'D0')), 8
UNION ALL SELECT 'hesin_diag_non_cancer',
       (SELECT count(*) FROM candidates
        WHERE NOT (starts_with(icd10_code, 'C') OR starts_with(icd10_code, 'D0'))), 8
UNION ALL SELECT 'hesin_oper',
       (SELECT count(*) FROM procedure_occurrence p
        JOIN visit_occurrence v
          ON v.person_id = p.person_id AND v.visit_occurrence_id = p.visit_occurrence_id
         AND p.procedure_date BETWEEN v.visit_start_date AND v.visit_end_date
        WHERE p.person_id IN (SELECT person_id FROM cohort)), 13
UNION ALL SELECT 'death_extract',
       (SELECT count(*) FROM death d
        LEFT JOIN (SELECT concept_id_1 FROM concept_relationship
                   WHERE relationship_id = 'Mapped from') r
          ON r.concept_id_1 = d.death_type_concept_id
        WHERE d.person_id IN (SELECT person_id FROM array_members)), 5
