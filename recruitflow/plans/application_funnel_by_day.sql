-- Per UTC day of submission: distinct submissions, accepted, and rejects by first reason.
WITH distinct_submissions AS (
  SELECT DISTINCT * FROM submissions
),
subs AS (
  SELECT seq, position_id, submitted_at,
         CASE WHEN json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT'
              THEN CAST(value AS JSON) END AS j
  FROM distinct_submissions
),
judged AS (
  SELECT seq, submitted_at,
         CASE WHEN j IS NULL THEN 'malformed'
              WHEN json_type(j, '$.id') IS DISTINCT FROM 'VARCHAR'
                OR lower(json_extract_string(j, '$.id')) NOT IN (SELECT lower(id) FROM candidate)
                THEN 'unknown_candidate'
              WHEN position_id IS NOT NULL AND position_id NOT IN (SELECT id FROM job_positions)
                THEN 'unknown_position'
         END AS reason
  FROM subs
)
SELECT CAST(timezone('UTC', submitted_at) AS DATE) AS submitted_day,
       CAST(count(*) AS BIGINT) AS submissions,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE reason = 'malformed') AS BIGINT) AS malformed,
       CAST(count(*) FILTER (WHERE reason = 'unknown_candidate') AS BIGINT) AS unknown_candidate,
       CAST(count(*) FILTER (WHERE reason = 'unknown_position') AS BIGINT) AS unknown_position
FROM judged
GROUP BY 1
