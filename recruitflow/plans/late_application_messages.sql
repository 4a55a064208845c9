-- Records that reached the topic more than 60 s after submission.
WITH records AS (
  SELECT partition, "offset", "timestamp", key, value,
         CASE WHEN json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT'
              THEN CAST(value AS JSON) END AS j
  FROM application_messages
),
decoded AS (
  SELECT partition, "offset", "timestamp", key, value,
       j IS NOT NULL AS is_object,
       CASE WHEN json_type(j, '$.position_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.position_id') AS INTEGER) END AS position_id,
       TRY_CAST(CASE WHEN json_type(j, '$.submitted_at') = 'VARCHAR' THEN json_extract_string(j, '$.submitted_at') END AS TIMESTAMPTZ) AS submitted_at
  FROM records
)
SELECT partition, "offset", position_id, submitted_at, "timestamp",
       (epoch_us("timestamp") - epoch_us(submitted_at)) / 1e6 AS lateness_seconds
FROM decoded
WHERE submitted_at IS NOT NULL AND epoch_us("timestamp") - epoch_us(submitted_at) > 60000000
