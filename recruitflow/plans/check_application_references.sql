-- Published records naming an unknown candidate or position.
WITH records AS (
  SELECT partition, "offset", "timestamp", key, value,
         CASE WHEN json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT'
              THEN CAST(value AS JSON) END AS j
  FROM application_messages
),
decoded AS (
  SELECT partition, "offset", "timestamp", key, value,
       j IS NOT NULL AS is_object,
       CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN json_extract_string(j, '$.id') END AS id,
       CASE WHEN json_type(j, '$.position_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.position_id') AS INTEGER) END AS position_id
  FROM records
)
SELECT partition, "offset", 'unknown_candidate' AS reason
FROM decoded
WHERE is_object AND (id IS NULL OR lower(id) NOT IN (SELECT lower(id) FROM candidate))
UNION ALL
SELECT partition, "offset", 'unknown_position'
FROM decoded
WHERE is_object AND position_id IS NOT NULL
  AND position_id NOT IN (SELECT id FROM job_positions)
