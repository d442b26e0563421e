-- Pairs of dishes that share an order, with their lift.
WITH baskets AS (SELECT DISTINCT order_id, item_name FROM silver_fact_order_items),
dishes AS (SELECT item_name, count(*) AS orders FROM baskets GROUP BY 1)
SELECT a.item_name AS item_a, b.item_name AS item_b, count(*) AS orders_together,
       any_value(x.orders) AS orders_a, any_value(y.orders) AS orders_b,
       count(*) * CAST((SELECT count(DISTINCT order_id) FROM baskets) AS DOUBLE) / (any_value(x.orders) * any_value(y.orders)) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.item_name < b.item_name
JOIN dishes x ON x.item_name = a.item_name JOIN dishes y ON y.item_name = b.item_name
GROUP BY 1, 2
