-- Count of ids per truncating two-year experience band.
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
       CASE WHEN json_type(j, '$.experience_years') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.experience_years') AS INTEGER) END AS experience_years
  FROM records
)
SELECT CAST((CAST(experience_years AS BIGINT) - 0) - (CAST(experience_years AS BIGINT) - 0) % 2 + 0 AS INTEGER) AS experience_years_range, CAST(count(id) AS BIGINT) AS application_count
FROM decoded
GROUP BY 1
