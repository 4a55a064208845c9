-- Per position: count of ids and number of distinct ids.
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
       CASE WHEN json_type(j, '$.position_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.position_id') AS INTEGER) END AS position_id,
       CASE WHEN json_type(j, '$.position_name') = 'VARCHAR' THEN json_extract_string(j, '$.position_name') END AS position_name
  FROM records
)
SELECT position_id, position_name,
       CAST(count(id) AS BIGINT) AS application_count,
       CAST(count(DISTINCT id) AS BIGINT) AS distinct_candidates
FROM decoded
GROUP BY position_id, position_name
