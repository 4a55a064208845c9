-- Per-position metrics as of each UTC day with records for the position.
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
),
daily AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS batch_day, position_id, position_name,
         sum(score) AS score_sum, count(score) AS score_n,
         sum(experience_years) AS exp_sum, count(experience_years) AS exp_n,
         count(id) AS id_n, sum(age) AS age_sum, count(age) AS age_n
  FROM decoded
  GROUP BY 1, 2, 3
),
running AS (
  SELECT batch_day, position_id, position_name,
         sum(score_sum) OVER w AS score_sum, sum(score_n) OVER w AS score_n,
         sum(exp_sum) OVER w AS exp_sum, sum(exp_n) OVER w AS exp_n,
         sum(id_n) OVER w AS id_n, sum(age_sum) OVER w AS age_sum, sum(age_n) OVER w AS age_n
  FROM daily
  WINDOW w AS (PARTITION BY position_id, position_name ORDER BY batch_day)
)
SELECT batch_day, position_id, position_name,
       CAST(score_sum AS DOUBLE) / NULLIF(score_n, 0) AS total_score,
       CAST(exp_sum AS DOUBLE) / NULLIF(exp_n, 0) AS total_experience_years,
       CAST(id_n AS BIGINT) AS application_count,
       CAST(age_sum AS DOUBLE) / NULLIF(age_n, 0) AS average_age
FROM running
