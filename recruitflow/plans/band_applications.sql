-- Stored applications with their score and experience bands.
SELECT id, CAST((CAST(score AS BIGINT) - 30) - (CAST(score AS BIGINT) - 30) % 10 + 30 AS INTEGER) AS score_range, CAST((CAST(experience_years AS BIGINT) - 0) - (CAST(experience_years AS BIGINT) - 0) % 2 + 0 AS INTEGER) AS experience_years_range
FROM application
