-- Records whose value is not a JSON object.
SELECT partition, "offset", key, value, "timestamp"
FROM application_messages
WHERE value IS NULL OR NOT json_valid(value) OR json_type(CAST(value AS JSON)) <> 'OBJECT'
