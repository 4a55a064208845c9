-- Usable profile answers flattened from results[0], unvalidated.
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
)
SELECT response_id, id, full_name, gender, age, email, phone, city, country, nationality, picture_url, registered_at
FROM flat
WHERE usable
