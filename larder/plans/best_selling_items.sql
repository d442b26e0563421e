-- Ten best-selling item names by units.
SELECT CAST(row_number() OVER (ORDER BY units_sold DESC, item_name) AS INTEGER) AS rank,
       item_name, units_sold, revenue
FROM (SELECT item_name, CAST(sum(quantity) AS BIGINT) AS units_sold,
             CAST(sum(subtotal) AS DECIMAL(18, 2)) AS revenue
      FROM silver_fact_order_items GROUP BY item_name)
ORDER BY units_sold DESC, item_name
LIMIT 10
