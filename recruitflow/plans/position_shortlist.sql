-- The ten best-scored applicants of each position, each person once.
WITH best AS (
  SELECT a.position_id, p.name AS position_name, a.id AS application_id, a.candidate_id,
         c.full_name, c.email, c.phone, a.score, a.submitted_at
  FROM application a
  JOIN job_positions p ON p.id = a.position_id
  JOIN candidate c ON c.id = a.candidate_id
  WHERE a.score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY a.position_id, a.candidate_id
                             ORDER BY a.score DESC, a.submitted_at NULLS LAST, a.id) = 1
)
SELECT position_id, position_name,
       CAST(row_number() OVER (PARTITION BY position_id
                               ORDER BY score DESC, submitted_at NULLS LAST, application_id) AS INTEGER) AS rank,
       application_id, candidate_id, full_name, email, phone, score, submitted_at
FROM best
QUALIFY rank <= 10
