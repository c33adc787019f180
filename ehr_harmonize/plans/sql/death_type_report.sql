-- Death rows per death type with its mapped source concepts.
SELECT d.death_type_concept_id, count(*) AS n_rows, count(DISTINCT d.person_id) AS n_persons,
       (SELECT count(DISTINCT r.concept_id_2) FROM concept_relationship r
        WHERE r.relationship_id = 'Mapped from'
          AND r.concept_id_1 = d.death_type_concept_id) AS n_sources,
       d.death_type_concept_id IN (SELECT concept_id FROM concept) AS known
FROM death d GROUP BY d.death_type_concept_id
