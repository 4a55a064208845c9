-- Distinct submissions that intake rejects, with the first reason that applies.
WITH distinct_submissions AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS rn FROM submissions) WHERE rn = 1
),
subs AS (
  SELECT seq, position_id, experience_years, noise, submitted_at,
         CASE WHEN json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT'
              THEN CAST(value AS JSON) END AS j
  FROM distinct_submissions
),
judged AS (
  SELECT seq, position_id, j IS NOT NULL AS is_object, CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN json_extract_string(j, '$.id') END AS message_id FROM subs
)
SELECT seq,
       CASE WHEN NOT is_object THEN 'malformed'
            WHEN message_id IS NULL
              OR lower(message_id) NOT IN (SELECT lower(id) FROM candidate) THEN 'unknown_candidate'
            ELSE 'unknown_position' END AS reason
FROM judged
WHERE NOT is_object
   OR message_id IS NULL
   OR lower(message_id) NOT IN (SELECT lower(id) FROM candidate)
   OR (position_id IS NOT NULL AND position_id NOT IN (SELECT id FROM job_positions))
