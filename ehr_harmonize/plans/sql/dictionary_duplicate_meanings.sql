-- Illness-coding meanings with more than one code.
SELECT lower(meaning) AS meaning, list(coding ORDER BY line_no) AS codes,
       first(coding ORDER BY line_no) AS chosen
FROM dc6_coding GROUP BY lower(meaning) HAVING count(*) >= 2
