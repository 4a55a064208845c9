-- Running count of ids per score band, as of each UTC day with records in the band.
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
       CASE WHEN json_type(j, '$.score') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.score') AS INTEGER) END AS score
  FROM records
),
daily AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS batch_day, CAST((CAST(score AS BIGINT) - 30) - (CAST(score AS BIGINT) - 30) % 10 + 30 AS INTEGER) AS score_range,
         count(id) AS n
  FROM decoded
  GROUP BY 1, 2
)
SELECT batch_day, score_range,
       CAST(sum(n) OVER (PARTITION BY score_range ORDER BY batch_day) AS BIGINT) AS application_count
FROM daily
