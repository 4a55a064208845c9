-- Each distinct submission's score from message age, experience and noise.
WITH distinct_submissions AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS rn FROM submissions) WHERE rn = 1
),
subs AS (
  SELECT seq, position_id, experience_years, noise, submitted_at,
         CASE WHEN json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT'
              THEN CAST(value AS JSON) END AS j
  FROM distinct_submissions
),
aged AS (SELECT seq, CASE WHEN json_type(j, '$.age') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.age') AS INTEGER) END AS age, experience_years, noise FROM subs)
SELECT seq, age, experience_years, noise,
       CASE WHEN age IS NULL OR experience_years IS NULL THEN NULL
            ELSE CAST(least(greatest(8 * CAST(experience_years AS BIGINT)
                 + CASE WHEN age BETWEEN 25 AND 35 THEN 10 ELSE 0 END
                 + coalesce(noise, 0), 30), 100) AS INTEGER) END AS score
FROM aged
