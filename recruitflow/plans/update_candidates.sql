-- Stored candidates changed by the latest well-formed answer about them.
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
  SELECT regexp_replace(lower(replace(id, '-', '')), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') AS person,
         * EXCLUDE (id)
  FROM early
  WHERE early_reason IS NULL
),
latest AS (
  SELECT * FROM good
  WHERE person IN (SELECT id FROM candidate)
  QUALIFY row_number() OVER (PARTITION BY person ORDER BY fetched_at DESC, response_id DESC) = 1
),
accepted AS (
  SELECT * FROM latest l
  WHERE NOT EXISTS (SELECT 1 FROM candidate c WHERE c.email = l.email AND c.id <> l.person)
    AND NOT EXISTS (SELECT 1 FROM latest o WHERE o.email = l.email AND o.person <> l.person)
),
merged AS (
  SELECT c.id, coalesce(a.full_name, c.full_name) AS full_name, coalesce(a.gender, c.gender) AS gender,
         coalesce(a.age, c.age) AS age, coalesce(a.email, c.email) AS email, coalesce(a.phone, c.phone) AS phone,
         coalesce(a.city, c.city) AS city, coalesce(a.country, c.country) AS country,
         coalesce(a.nationality, c.nationality) AS nationality,
         coalesce(a.picture_url, c.picture_url) AS picture_url,
         coalesce(a.registered_at, CAST(c.registered_at AS TIMESTAMPTZ)) AS registered_at
  FROM candidate c JOIN accepted a ON a.person = c.id
)
SELECT * FROM merged
EXCEPT
SELECT id, full_name, gender, age, email, phone, city, country, nationality, picture_url,
       CAST(registered_at AS TIMESTAMPTZ)
FROM candidate
