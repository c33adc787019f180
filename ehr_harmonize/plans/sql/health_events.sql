-- Distinct coded and dated events of cohort members over the target tables and the survey.
SELECT DISTINCT eid, source, code, event_date
FROM (
    SELECT v.person_id AS eid, 'hospital' AS source, k.concept_code AS code, v.visit_start_date AS event_date
    FROM visit_occurrence v
    JOIN condition_occurrence c
      ON c.person_id = v.person_id AND c.visit_occurrence_id = v.visit_occurrence_id
    JOIN concept_relationship r
      ON r.concept_id_1 = c.condition_concept_id AND r.relationship_id = 'Mapped from'
    JOIN concept k ON k.concept_id = r.concept_id_2 AND k.vocabulary_id = 'ICD10CM'
    UNION ALL
    SELECT eid, 'gp', read_3, event_date FROM ({gp_clinical_ctv3}) WHERE read_3 IS NOT NULL
    UNION ALL
    SELECT eid, 'operation', oper4, opdate FROM ({hesin_oper}) WHERE oper4 IS NOT NULL
    UNION ALL
    SELECT c.eid, 'death', cause_icd10, death_date
    FROM ({death_cause}) c
    JOIN ({death_extract}) d ON d.eid = c.eid AND d.ins_index = c.ins_index
    UNION ALL
    SELECT eid, 'illness', code, date FROM ({illness_entries})
    UNION ALL
    SELECT eid, 'cancer', icd10, date FROM ({cancer_entries}) WHERE icd10 IS NOT NULL
)
WHERE eid IN (SELECT person_id FROM ({cohort_members}))
