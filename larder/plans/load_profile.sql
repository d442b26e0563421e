-- Rows, first and last order time and summed amount per feed.
SELECT feed, CAST(count(*) AS BIGINT) AS rows, min(order_timestamp) AS first_order_ts,
       max(order_timestamp) AS last_order_ts,
       CAST(sum(total_amount) AS DECIMAL(18, 2)) AS total_amount
FROM order_fact_columns GROUP BY feed
