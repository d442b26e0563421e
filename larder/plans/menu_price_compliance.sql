-- Prices charged against the menu prices in force at order time.
SELECT restaurant_id, item_id, count(*) AS lines, count_if(price IS NULL) AS off_menu_lines,
       count_if(coalesce(unit_price > price, false)) AS overcharged_lines, count_if(coalesce(unit_price < price, false)) AS undercharged_lines,
       CAST(coalesce(sum((unit_price - price) * quantity), 0) AS DECIMAL(18, 2)) AS charged_difference
FROM lines_with_menu GROUP BY ALL
