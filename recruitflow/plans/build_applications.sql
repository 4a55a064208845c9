-- The full application message of every distinct submission whose value is an object.
WITH distinct_submissions AS (
  SELECT DISTINCT * FROM submissions
),
subs AS (
  SELECT seq, position_id, experience_years, noise, submitted_at,
         CASE WHEN json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT'
              THEN CAST(value AS JSON) END AS j
  FROM distinct_submissions
),
message AS (
  SELECT seq, position_id, experience_years, noise, submitted_at,
         CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN json_extract_string(j, '$.id') END AS id, CASE WHEN json_type(j, '$.full_name') = 'VARCHAR' THEN json_extract_string(j, '$.full_name') END AS full_name, CASE WHEN json_type(j, '$.gender') = 'VARCHAR' THEN json_extract_string(j, '$.gender') END AS gender,
         CASE WHEN json_type(j, '$.age') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract_string(j, '$.age') AS INTEGER) END AS age,
         CASE WHEN json_type(j, '$.email') = 'VARCHAR' THEN json_extract_string(j, '$.email') END AS email, CASE WHEN json_type(j, '$.phone') = 'VARCHAR' THEN json_extract_string(j, '$.phone') END AS phone, CASE WHEN json_type(j, '$.city') = 'VARCHAR' THEN json_extract_string(j, '$.city') END AS city,
         CASE WHEN json_type(j, '$.country') = 'VARCHAR' THEN json_extract_string(j, '$.country') END AS country, CASE WHEN json_type(j, '$.nationality') = 'VARCHAR' THEN json_extract_string(j, '$.nationality') END AS nationality,
         CASE WHEN json_type(j, '$.picture_url') = 'VARCHAR' THEN json_extract_string(j, '$.picture_url') END AS picture_url,
         TRY_CAST(CASE WHEN json_type(j, '$.registered_at') = 'VARCHAR' THEN json_extract_string(j, '$.registered_at') END AS TIMESTAMPTZ) AS registered_at
  FROM subs
  WHERE j IS NOT NULL
)
SELECT m.seq + 1 AS application_id, m.id, m.id AS candidate_id, m.full_name, m.gender, m.age,
       m.email, m.phone, m.city, m.country, m.nationality, m.picture_url, m.registered_at,
       m.position_id, p.name AS position_name, 'submitted' AS status,
       CASE WHEN m.age IS NULL OR m.experience_years IS NULL THEN NULL
            ELSE CAST(least(greatest(8 * CAST(m.experience_years AS BIGINT)
                 + CASE WHEN m.age BETWEEN 25 AND 35 THEN 10 ELSE 0 END
                 + coalesce(m.noise, 0), 30), 100) AS INTEGER) END AS score,
       m.experience_years, m.submitted_at
FROM message m LEFT JOIN job_positions p ON p.id = m.position_id
