-- Each group's latest published count against a recount of the application topic.
WITH parsed AS (
  SELECT topic, "offset", "timestamp", CAST(value AS JSON) AS j
  FROM metric_updates
  WHERE json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT'
),
groups AS (
  SELECT topic, "offset", "timestamp", j,
         json_extract(j, CASE topic WHEN 'applications_per_position' THEN '$.position_id'
                                    WHEN 'applications_per_score_range' THEN '$.score_range'
                                    ELSE '$.experience_years_range' END) AS g
  FROM parsed
  WHERE topic IN ('applications_per_position', 'applications_per_score_range', 'applications_per_experience_years')
),
published AS (
  SELECT topic, CASE WHEN json_type(g) IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(CAST(g AS VARCHAR) AS INTEGER) END AS group_id,
         CASE WHEN json_type(j, '$.application_count') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract_string(j, '$.application_count') AS BIGINT) END AS published_count,
         "timestamp" AS published_at
  FROM groups
  QUALIFY row_number() OVER (PARTITION BY topic, group_id ORDER BY "timestamp" DESC, "offset" DESC) = 1
),
records AS (
  SELECT CASE WHEN json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT' THEN CAST(value AS JSON) END AS j
  FROM application_messages
),
decoded AS (
  SELECT CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN 1 END AS id,
         CASE WHEN json_type(j, '$.position_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.position_id') AS INTEGER) END AS position_id,
         CASE WHEN json_type(j, '$.score') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.score') AS BIGINT) END AS score,
         CASE WHEN json_type(j, '$.experience_years') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.experience_years') AS BIGINT) END AS years
  FROM records
),
actual AS (
  SELECT 'applications_per_position' AS topic, position_id AS group_id, count(id) AS n FROM decoded GROUP BY 2
  UNION ALL
  SELECT 'applications_per_score_range', CAST(score - (score - 30) % 10 AS INTEGER), count(id) FROM decoded GROUP BY 2
  UNION ALL
  SELECT 'applications_per_experience_years', CAST(years - years % 2 AS INTEGER), count(id) FROM decoded GROUP BY 2
)
SELECT coalesce(p.topic, a.topic) AS topic, coalesce(p.group_id, a.group_id) AS group_id, published_count, published_at,
       coalesce(n, 0) AS actual_count, coalesce(published_count, 0) - coalesce(n, 0) AS difference
FROM published p FULL JOIN actual a ON p.topic = a.topic AND p.group_id IS NOT DISTINCT FROM a.group_id
