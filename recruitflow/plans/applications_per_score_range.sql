-- Count of ids per truncating ten-point score band from 30.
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
       CASE WHEN json_type(j, '$.score') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.score') AS INTEGER) END AS score
  FROM records
)
SELECT CAST((CAST(score AS BIGINT) - 30) - (CAST(score AS BIGINT) - 30) % 10 + 30 AS INTEGER) AS score_range, CAST(count(id) AS BIGINT) AS application_count
FROM decoded
GROUP BY 1
