-- Distinct crosswalk pairs at the position of their first line.
WITH pairs AS (
    SELECT sct_conceptid, ctv3_conceptid, CAST(min(line_no) AS BIGINT) AS ord
    FROM ctv3_crosswalk
    GROUP BY sct_conceptid, ctv3_conceptid
)
SELECT sct_conceptid, ctv3_conceptid, ord FROM pairs
