-- Per (position_id, position_name): means of score, experience and age; count of ids.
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
       CASE WHEN json_type(j, '$.position_name') = 'VARCHAR' THEN json_extract_string(j, '$.position_name') END AS position_name,
       CASE WHEN json_type(j, '$.score') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.score') AS INTEGER) END AS score,
       CASE WHEN json_type(j, '$.experience_years') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.experience_years') AS INTEGER) END AS experience_years,
       CASE WHEN json_type(j, '$.age') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.age') AS INTEGER) END AS age
  FROM records
)
SELECT position_id, position_name,
       avg(score) AS total_score,
       avg(experience_years) AS total_experience_years,
       CAST(count(id) AS BIGINT) AS application_count,
       avg(age) AS average_age
FROM decoded
GROUP BY position_id, position_name
