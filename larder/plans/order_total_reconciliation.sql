-- Valid orders whose total differs from the sum of their parsed line subtotals.
SELECT order_id, order_date, total_amount, lines_total,
       CAST(total_amount - lines_total AS DECIMAL(13, 2)) AS difference
FROM (
  SELECT f.order_id, f.order_date, f.total_amount,
         CAST((SELECT sum(try_cast(CAST(CAST(json_extract(e, '$.subtotal') AS DOUBLE) AS VARCHAR) AS DECIMAL(10, 2)))
               FROM unnest(CAST(json_extract(f.lines, '$[*]') AS JSON[])) AS u(e)
               WHERE json_type(e, '$.subtotal') IN ('DOUBLE', 'BIGINT', 'UBIGINT')) AS DECIMAL(12, 2)) AS lines_total
  FROM fact_orders_all f
)
WHERE lines_total IS DISTINCT FROM total_amount
