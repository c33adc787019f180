-- Synonym lines the dictionary shadows, and cancer synonyms with a code.
SELECT * FROM (
    SELECT line_no, term,
           lower(term) IN (SELECT lower(meaning) FROM dc6_coding) AS shadowed,
           (contains(lower(term), 'cancer') AND code IS NOT NULL) AS cancer_coded
    FROM term_map WHERE list = 'synonym')
WHERE shadowed OR cancer_coded
