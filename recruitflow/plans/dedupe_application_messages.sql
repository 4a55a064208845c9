-- First delivery (timestamp, partition, offset) of each distinct (key, value).
WITH first_delivery AS (
  SELECT partition, "offset", key, value, "timestamp"
  FROM (SELECT *, row_number() OVER (PARTITION BY key, value
                                      ORDER BY "timestamp", partition, "offset") AS rn
        FROM application_messages)
  WHERE rn = 1
)
SELECT partition, "offset", key, value, "timestamp" FROM first_delivery
