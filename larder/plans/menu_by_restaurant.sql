-- Each restaurant's menu as one sorted array.
SELECT restaurant_id,
       list(struct_pack(item_id := item_id, name := name, category := category, price := price)
            ORDER BY item_id, name, category, price) AS menu,
       CAST(count(*) AS INTEGER) AS item_count
FROM menu_items GROUP BY restaurant_id
