-- Topic messages that are not a UTF-8 JSON object.
SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
       CAST(octet_length(value) AS INTEGER) AS value_length
FROM (SELECT *, try(decode(value)) AS s FROM order_events)
WHERE NOT coalesce((CASE WHEN json_valid(s) THEN json_type(s) END) = 'OBJECT', false)
