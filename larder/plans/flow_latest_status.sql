-- Latest status and output rows per output dataset (ties to the larger id).
SELECT output_dataset, status, num_output_rows, id, "timestamp"
FROM (
  SELECT *, row_number() OVER (PARTITION BY output_dataset ORDER BY "timestamp" DESC, id DESC) AS k
  FROM (
    SELECT id, timezone('UTC', "timestamp") AS "timestamp",
           json_extract_string(d, '$.flow_definition.output_dataset') AS output_dataset,
           json_extract_string(d, '$.flow_progress.status') AS status,
           try_cast(json_extract(d, '$.flow_progress.metrics.num_output_rows') AS BIGINT) AS num_output_rows
    FROM (SELECT *, CASE WHEN json_valid(details) THEN details END AS d FROM run_log)
    WHERE json_type(d) = 'OBJECT'
  )
  WHERE output_dataset IS NOT NULL AND status IS NOT NULL
)
WHERE k = 1
