-- Latest ten events with planning information.
SELECT id, timezone('UTC', "timestamp") AS "timestamp",
       json_extract_string(d, '$.flow_definition.output_dataset') AS output_dataset,
       json_extract_string(d, '$.flow_progress.status') AS status,
       CAST(json_extract(d, '$.planning_information') AS VARCHAR) AS planning_information
FROM (SELECT *, CASE WHEN json_valid(details) THEN details END AS d FROM run_log)
WHERE json_type(d) = 'OBJECT'
  AND json_type(d, '$.planning_information') IS NOT NULL
  AND json_type(d, '$.planning_information') <> 'NULL'
ORDER BY "timestamp" DESC, id
LIMIT 10
