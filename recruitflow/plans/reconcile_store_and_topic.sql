-- Unpublished, unstored and repeatedly published applications.
WITH records AS (
  SELECT partition, "offset", "timestamp", key, value,
         CASE WHEN json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT'
              THEN CAST(value AS JSON) END AS j
  FROM application_messages
),
decoded AS (
  SELECT partition, "offset", "timestamp", key, value,
       j IS NOT NULL AS is_object,
       CASE WHEN json_type(j, '$.application_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.application_id') AS BIGINT) END AS application_id,
       TRY_CAST(CASE WHEN json_type(j, '$.submitted_at') = 'VARCHAR' THEN json_extract_string(j, '$.submitted_at') END AS TIMESTAMPTZ) AS submitted_at
  FROM records
),
carried AS (SELECT application_id, count(*) AS n FROM decoded
            WHERE application_id IS NOT NULL GROUP BY application_id),
since AS (SELECT min(submitted_at) AS t FROM decoded WHERE application_id IS NOT NULL)
SELECT a.id AS application_id, 'unpublished' AS issue, CAST(0 AS BIGINT) AS message_count
FROM application a, since
WHERE a.submitted_at >= since.t AND a.id NOT IN (SELECT application_id FROM carried)
UNION ALL
SELECT application_id, 'not_stored', CAST(n AS BIGINT) FROM carried
WHERE application_id NOT IN (SELECT id FROM application)
UNION ALL
SELECT application_id, 'repeated', CAST(n AS BIGINT) FROM carried WHERE n >= 2
