-- Per-position metrics from the store, ages from the candidate table.
SELECT a.position_id, p.name AS position_name,
       avg(a.score) AS total_score,
       avg(a.experience_years) AS total_experience_years,
       CAST(count(*) AS BIGINT) AS application_count,
       avg(c.age) AS average_age
FROM application a
LEFT JOIN candidate c ON c.id = a.candidate_id
LEFT JOIN job_positions p ON p.id = a.position_id
GROUP BY a.position_id, p.name
