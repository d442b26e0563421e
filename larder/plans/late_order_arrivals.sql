-- Live messages arriving over an hour after their order time, per UTC order date.
SELECT CAST(order_ts AS DATE) AS order_date, CAST(count(*) AS BIGINT) AS late_messages,
       CAST(max(delay_us) // 1000000 AS BIGINT) AS max_delay_seconds
FROM (
  SELECT order_ts, epoch_us(broker_ts) - epoch_us(order_ts) AS delay_us
  FROM (
    SELECT CASE WHEN regexp_matches(t, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$')
                THEN CASE WHEN regexp_matches(t, '(Z|[+-]\d{2}:\d{2})$')
                          THEN timezone('UTC', try_cast(t AS TIMESTAMPTZ)) ELSE try_cast(t AS TIMESTAMP) END
           END AS order_ts,
           timezone('UTC', "timestamp") AS broker_ts
    FROM (
      SELECT "timestamp",
             json_extract_string(CASE WHEN (CASE WHEN json_valid(s) THEN json_type(s) END) = 'OBJECT' THEN s END, '$.timestamp') AS t
      FROM (SELECT *, try(decode(value)) AS s FROM order_events)
    )
  )
)
WHERE delay_us > 3600000000
GROUP BY 1
