-- Rows that break each declared rule of the store.
SELECT 'candidate' AS table_name, 'id' AS column_name, 'unique' AS rule, count(lower(replace(id, '-', ''))) - count(DISTINCT lower(replace(id, '-', ''))) AS violations FROM candidate
UNION ALL SELECT 'candidate', 'email', 'unique', count(email) - count(DISTINCT email) FROM candidate
UNION ALL SELECT 'job_positions', 'id', 'unique', count(id) - count(DISTINCT id) FROM job_positions
UNION ALL SELECT 'job_positions', 'name', 'unique', count(name) - count(DISTINCT name) FROM job_positions
UNION ALL SELECT 'application', 'id', 'unique', count(id) - count(DISTINCT id) FROM application
UNION ALL SELECT 'candidate', 'full_name', 'length', count(*) FILTER (length(full_name) > 100) FROM candidate
UNION ALL SELECT 'candidate', 'email', 'length', count(*) FILTER (length(email) > 100) FROM candidate
UNION ALL SELECT 'candidate', 'city', 'length', count(*) FILTER (length(city) > 100) FROM candidate
UNION ALL SELECT 'candidate', 'country', 'length', count(*) FILTER (length(country) > 100) FROM candidate
UNION ALL SELECT 'candidate', 'phone', 'length', count(*) FILTER (length(phone) > 50) FROM candidate
UNION ALL SELECT 'candidate', 'gender', 'length', count(*) FILTER (length(gender) > 10) FROM candidate
UNION ALL SELECT 'candidate', 'nationality', 'length', count(*) FILTER (length(nationality) > 10) FROM candidate
UNION ALL SELECT 'job_positions', 'name', 'length', count(*) FILTER (length(name) > 100) FROM job_positions
UNION ALL SELECT 'application', 'status', 'length', count(*) FILTER (length(status) > 20) FROM application
UNION ALL SELECT 'candidate', 'id', 'format', count(*) FILTER (NOT regexp_full_match(id, '[0-9a-fA-F]{32}|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')) FROM candidate
UNION ALL SELECT 'application', 'candidate_id', 'reference', count(*) FROM application a
WHERE candidate_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM candidate c WHERE lower(replace(c.id, '-', '')) = lower(replace(a.candidate_id, '-', '')))
UNION ALL SELECT 'application', 'position_id', 'reference', count(*) FROM application a
WHERE position_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM job_positions p WHERE p.id = a.position_id)
