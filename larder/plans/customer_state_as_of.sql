-- Customer dimension from the snapshot and the changes committed by 2025-08-15 00:00 UTC.
SELECT customer_id, name, email, phone, city, join_date, marketing_opt_in
FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id
                               ORDER BY src DESC, lsn DESC NULLS LAST, seq DESC NULLS LAST, is_delete DESC) AS rn
  FROM (
    SELECT customer_id, name, email, phone, city, join_date, CAST(NULL AS BOOLEAN) AS marketing_opt_in,
           0 AS src, NULL::BIGINT AS lsn, NULL::BIGINT AS seq, 0 AS is_delete
    FROM customers
    UNION ALL
    SELECT customer_id, name, email, phone, city, join_date, marketing_opt_in,
           1, lsn, seq, CASE WHEN op = 'delete' THEN 1 ELSE 0 END
    FROM customer_changes
    WHERE commit_time <= TIMESTAMPTZ '2025-08-15 00:00:00+00'
  )
)
WHERE rn = 1 AND is_delete = 0
