-- One CTV3 target per SNOMED code: the last distinct pair by first line.
WITH pairs AS (
    SELECT sct_conceptid, ctv3_conceptid, CAST(min(line_no) AS BIGINT) AS ord
    FROM ctv3_crosswalk
    GROUP BY sct_conceptid, ctv3_conceptid
)
SELECT sct_conceptid, last(ctv3_conceptid ORDER BY ord) AS ctv3_conceptid,
       count(*) AS n_targets
FROM pairs
GROUP BY sct_conceptid
