-- Units, revenue and orders per restaurant and item id.
SELECT restaurant_id, item_id, min(item_name) AS item_name, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(subtotal) AS DECIMAL(18, 2)) AS revenue, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM silver_fact_order_items GROUP BY restaurant_id, item_id
