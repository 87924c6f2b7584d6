-- Every record, with its payload as doc where that is one complete UTF-8 JSON object.
SELECT *, CASE WHEN try(json_type(try(decode(msg_value)))) = 'OBJECT' THEN try(decode(msg_value)) END AS doc
FROM sensor_messages
