-- Every application topic record decoded; non-objects give all-NULL fields.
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
       CASE WHEN json_type(j, '$.candidate_id') = 'VARCHAR' THEN json_extract_string(j, '$.candidate_id') END AS candidate_id,
       CASE WHEN json_type(j, '$.application_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.application_id') AS BIGINT) END AS application_id,
       CASE WHEN json_type(j, '$.position_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.position_id') AS INTEGER) END AS position_id,
       CASE WHEN json_type(j, '$.position_name') = 'VARCHAR' THEN json_extract_string(j, '$.position_name') END AS position_name,
       CASE WHEN json_type(j, '$.status') = 'VARCHAR' THEN json_extract_string(j, '$.status') END AS status,
       CASE WHEN json_type(j, '$.score') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.score') AS INTEGER) END AS score,
       CASE WHEN json_type(j, '$.experience_years') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.experience_years') AS INTEGER) END AS experience_years,
       TRY_CAST(CASE WHEN json_type(j, '$.submitted_at') = 'VARCHAR' THEN json_extract_string(j, '$.submitted_at') END AS TIMESTAMPTZ) AS submitted_at,
       CASE WHEN json_type(j, '$.full_name') = 'VARCHAR' THEN json_extract_string(j, '$.full_name') END AS full_name,
       CASE WHEN json_type(j, '$.gender') = 'VARCHAR' THEN json_extract_string(j, '$.gender') END AS gender,
       CASE WHEN json_type(j, '$.age') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.age') AS INTEGER) END AS age,
       CASE WHEN json_type(j, '$.email') = 'VARCHAR' THEN json_extract_string(j, '$.email') END AS email,
       CASE WHEN json_type(j, '$.phone') = 'VARCHAR' THEN json_extract_string(j, '$.phone') END AS phone,
       CASE WHEN json_type(j, '$.city') = 'VARCHAR' THEN json_extract_string(j, '$.city') END AS city,
       CASE WHEN json_type(j, '$.country') = 'VARCHAR' THEN json_extract_string(j, '$.country') END AS country,
       CASE WHEN json_type(j, '$.nationality') = 'VARCHAR' THEN json_extract_string(j, '$.nationality') END AS nationality,
       CASE WHEN json_type(j, '$.picture_url') = 'VARCHAR' THEN json_extract_string(j, '$.picture_url') END AS picture_url,
       TRY_CAST(CASE WHEN json_type(j, '$.registered_at') = 'VARCHAR' THEN json_extract_string(j, '$.registered_at') END AS TIMESTAMPTZ) AS registered_at
  FROM records
)
SELECT partition, "offset", "timestamp", id, candidate_id, application_id, position_id, position_name, status, score, experience_years, submitted_at, full_name, gender, age, email, phone, city, country, nationality, picture_url, registered_at
FROM decoded
