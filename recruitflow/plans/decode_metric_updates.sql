-- Every metric changelog record decoded, with a parsed flag.
WITH parsed AS (
  SELECT topic, "offset", "timestamp", CAST(value AS JSON) AS j
  FROM metric_updates
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT'
),
updates AS (
  SELECT topic, "offset", "timestamp",
         CASE WHEN json_type(j, '$.position_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.position_id') AS INTEGER) END AS position_id,
         CASE WHEN json_type(j, '$.position_name') = 'VARCHAR' THEN json_extract_string(j, '$.position_name') END AS position_name,
         CASE WHEN json_type(j, '$.total_score') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(j, '$.total_score') AS DOUBLE) END AS total_score,
         CASE WHEN json_type(j, '$.total_experience_years') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(j, '$.total_experience_years') AS DOUBLE) END AS total_experience_years,
         CASE WHEN json_type(j, '$.application_count') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.application_count') AS BIGINT) END AS application_count,
         CASE WHEN json_type(j, '$.average_age') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(j, '$.average_age') AS DOUBLE) END AS average_age,
         CASE WHEN json_type(j, '$.score_range') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.score_range') AS INTEGER) END AS score_range,
         CASE WHEN json_type(j, '$.experience_years_range') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.experience_years_range') AS INTEGER) END AS experience_years_range
  FROM parsed
)
SELECT m.topic, m."offset", m."timestamp", u."offset" IS NOT NULL AS parsed,
       u.position_id, u.position_name, u.total_score, u.total_experience_years,
       u.application_count, u.average_age, u.score_range, u.experience_years_range
FROM metric_updates m
LEFT JOIN (SELECT DISTINCT * FROM updates) u
  ON m.topic = u.topic AND m."offset" = u."offset" AND m."timestamp" = u."timestamp"
