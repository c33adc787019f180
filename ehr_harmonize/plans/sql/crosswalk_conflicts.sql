-- SNOMED codes with several distinct CTV3 targets.
WITH pairs AS (
    SELECT sct_conceptid, ctv3_conceptid, CAST(min(line_no) AS BIGINT) AS ord
    FROM ctv3_crosswalk
    GROUP BY sct_conceptid, ctv3_conceptid
)
SELECT sct_conceptid, list(ctv3_conceptid ORDER BY ord) AS targets,
       last(ctv3_conceptid ORDER BY ord) AS chosen, min(ord) AS first_line
FROM pairs
GROUP BY sct_conceptid
HAVING count(*) >= 2
