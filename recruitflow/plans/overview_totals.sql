-- Row counts of the three stored tables.
SELECT (SELECT CAST(count(*) AS BIGINT) FROM application) AS total_applications,
       (SELECT CAST(count(*) AS BIGINT) FROM candidate) AS total_candidates,
       (SELECT CAST(count(*) AS BIGINT) FROM job_positions) AS total_positions
