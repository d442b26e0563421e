-- Distinct orders per day of week.
SELECT day_of_week,
       CAST(CASE day_of_week WHEN 'Mon' THEN 1 WHEN 'Tue' THEN 2 WHEN 'Wed' THEN 3 WHEN 'Thu' THEN 4
            WHEN 'Fri' THEN 5 WHEN 'Sat' THEN 6 WHEN 'Sun' THEN 7 END AS INTEGER) AS weekday_index,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM silver_fact_orders GROUP BY day_of_week
