-- Order documents rebuilt from silver lines.
SELECT order_id,
       list(struct_pack(item_id := item_id, name := item_name, category := category, quantity := quantity,
                        unit_price := unit_price, subtotal := CAST(unit_price * quantity AS DECIMAL(12, 2)))
            ORDER BY item_id, quantity, unit_price, item_name, category) AS items,
       CAST(sum(CAST(unit_price * quantity AS DECIMAL(12, 2))) AS DECIMAL(12, 2)) AS total_amount,
       CAST(count(*) AS INTEGER) AS line_count
FROM silver_fact_order_items GROUP BY order_id
