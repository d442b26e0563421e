-- Line revenue and units per category.
SELECT category, CAST(sum(subtotal) AS DECIMAL(18, 2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
FROM silver_fact_order_items GROUP BY category
