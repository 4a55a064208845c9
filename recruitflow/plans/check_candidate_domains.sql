-- Every column rule each usable flattened answer breaks.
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
SELECT response_id, 'id' AS column_name, 'null' AS rule FROM flat WHERE usable AND (id IS NULL)
UNION ALL
SELECT response_id, 'id' AS column_name, 'format' AS rule FROM flat WHERE usable AND (NOT regexp_full_match(id, '[0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'))
UNION ALL
SELECT response_id, 'full_name' AS column_name, 'length' AS rule FROM flat WHERE usable AND (length(full_name) > 100)
UNION ALL
SELECT response_id, 'gender' AS column_name, 'length' AS rule FROM flat WHERE usable AND (length(gender) > 10)
UNION ALL
SELECT response_id, 'email' AS column_name, 'length' AS rule FROM flat WHERE usable AND (length(email) > 100)
UNION ALL
SELECT response_id, 'phone' AS column_name, 'length' AS rule FROM flat WHERE usable AND (length(phone) > 50)
UNION ALL
SELECT response_id, 'city' AS column_name, 'length' AS rule FROM flat WHERE usable AND (length(city) > 100)
UNION ALL
SELECT response_id, 'country' AS column_name, 'length' AS rule FROM flat WHERE usable AND (length(country) > 100)
UNION ALL
SELECT response_id, 'nationality' AS column_name, 'length' AS rule FROM flat WHERE usable AND (length(nationality) > 10)
UNION ALL
SELECT response_id, 'age' AS column_name, 'type' AS rule FROM flat WHERE usable AND (age_text IS NOT NULL AND age IS NULL)
UNION ALL
SELECT response_id, 'registered_at' AS column_name, 'type' AS rule FROM flat WHERE usable AND (registered_text IS NOT NULL AND registered_at IS NULL)
