-- Candidates with two or more stored applications.
SELECT candidate_id,
       CAST(count(*) AS BIGINT) AS application_count,
       CAST(count(DISTINCT position_id) AS BIGINT) AS distinct_positions,
       min(submitted_at) AS first_submitted_at,
       max(submitted_at) AS last_submitted_at
FROM application
WHERE candidate_id IS NOT NULL
GROUP BY candidate_id
HAVING count(*) >= 2
