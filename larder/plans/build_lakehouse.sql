-- Rows of every stored table.
SELECT 'bronze' AS layer, 'orders' AS table_name, count(*) AS rows FROM bronze_orders
UNION ALL SELECT 'bronze', 'reviews', count(*) FROM reviews
UNION ALL SELECT 'silver', 'fact_orders', count(*) FROM silver_fact_orders
UNION ALL SELECT 'silver', 'fact_order_items', count(*) FROM silver_fact_order_items
UNION ALL SELECT 'silver', 'fact_reviews', count(*) FROM valid_reviews
UNION ALL SELECT 'silver', 'dim_customers', count(*) FROM dim_customers
UNION ALL SELECT 'silver', 'dim_restaurants', count(*) FROM restaurants
UNION ALL SELECT 'silver', 'dim_menu_items', count(*) FROM dim_menu_items
UNION ALL SELECT 'gold', 'sales_summary', count(DISTINCT order_date) FROM silver_fact_orders
UNION ALL SELECT 'gold', 'customer_360', count(*) FROM dim_customers
UNION ALL SELECT 'gold', 'restaurant_reviews', count(*) FROM restaurants
