-- Applications, positions, mean score and active time of every stored candidate.
SELECT c.id AS candidate_id,
       CAST(count(a.id) AS BIGINT) AS application_count,
       CAST(count(DISTINCT a.position_id) AS BIGINT) AS distinct_positions,
       avg(a.score) AS mean_score,
       (epoch_us(max(a.submitted_at)) - epoch_us(min(a.submitted_at))) / 1000000 AS active_seconds
FROM candidate c
LEFT JOIN application a ON a.candidate_id = c.id
GROUP BY c.id
