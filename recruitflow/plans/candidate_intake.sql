-- Accepted answers as new candidates, id lower-case and hyphenated.
WITH answers AS (
  SELECT response_id, fetched_at,
         CASE WHEN status_code = 200 AND json_valid(body)
                   AND json_type(CAST(body AS JSON)) = 'OBJECT'
                   AND json_type(CAST(body AS JSON), '$.results') = 'ARRAY'
                   AND json_array_length(CAST(body AS JSON), '$.results') > 0
              THEN CAST(body AS JSON) -> '$.results[0]' END AS r
  FROM profile_responses
),
raw AS (
  SELECT response_id, fetched_at, r IS NOT NULL AS usable,
         json_extract_string(r, '$.login.uuid') AS id,
         json_extract_string(r, '$.name.first') || ' ' || json_extract_string(r, '$.name.last') AS full_name,
         json_extract_string(r, '$.gender') AS gender,
         json_extract_string(r, '$.dob.age') AS age_text,
         json_extract_string(r, '$.email') AS email,
         json_extract_string(r, '$.phone') AS phone,
         json_extract_string(r, '$.location.city') AS city,
         json_extract_string(r, '$.location.country') AS country,
         json_extract_string(r, '$.nat') AS nationality,
         json_extract_string(r, '$.picture.large') AS picture_url,
         json_extract_string(r, '$.registered.date') AS registered_text
  FROM answers
),
flat AS (
  SELECT *,
         CASE WHEN regexp_full_match(age_text, '[+-]?[0-9]+') THEN TRY_CAST(age_text AS INTEGER) END AS age,
         TRY_CAST(registered_text AS TIMESTAMPTZ) AS registered_at
  FROM raw
),
early AS (
  SELECT *,
         CASE WHEN NOT usable THEN 'unusable'
              WHEN id IS NULL OR NOT regexp_full_match(id, '[0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN 'bad_id'
              WHEN length(full_name) > 100 OR length(gender) > 10 OR length(email) > 100 OR length(phone) > 50 OR length(city) > 100 OR length(country) > 100 OR length(nationality) > 10 THEN 'too_long'
              WHEN (age_text IS NOT NULL AND age IS NULL)
                OR (registered_text IS NOT NULL AND registered_at IS NULL) THEN 'bad_value'
         END AS early_reason
  FROM flat
),
good AS (
  SELECT response_id, lower(replace(id, '-', '')) AS id_key, email,
         row_number() OVER (PARTITION BY lower(replace(id, '-', ''))
                            ORDER BY fetched_at, response_id) AS id_rank,
         row_number() OVER (PARTITION BY email ORDER BY fetched_at, response_id) AS email_rank
  FROM early
  WHERE early_reason IS NULL
),
flags AS (
  SELECT response_id,
         id_key IN (SELECT lower(replace(id, '-', '')) FROM candidate) AS id_in_store,
         id_rank > 1 AS id_in_input,
         email IS NOT NULL AND email IN (SELECT email FROM candidate WHERE email IS NOT NULL) AS email_in_store,
         email IS NOT NULL AND email_rank > 1 AS email_in_input
  FROM good
),
judged AS (
  SELECT e.*,
         coalesce(e.early_reason,
                  CASE WHEN f.id_in_store OR f.id_in_input THEN 'duplicate_id'
                       WHEN f.email_in_store OR f.email_in_input THEN 'duplicate_email' END) AS reason
  FROM early e LEFT JOIN flags f USING (response_id)
)
SELECT substr(lower(replace(id, '-', '')), 1, 8) || '-' || substr(lower(replace(id, '-', '')), 9, 4)
       || '-' || substr(lower(replace(id, '-', '')), 13, 4) || '-'
       || substr(lower(replace(id, '-', '')), 17, 4) || '-' || substr(lower(replace(id, '-', '')), 21, 12) AS id,
       full_name, gender, age, email, phone, city, country, nationality, picture_url, registered_at
FROM judged
WHERE reason IS NULL
