-- Menu dimension keyed by (restaurant_id, item_id): highest change decides, a delete wins ties.
SELECT restaurant_id, item_id, name, category, price, ingredients, is_vegetarian, spice_level
FROM (
  SELECT *, row_number() OVER (PARTITION BY restaurant_id, item_id
                               ORDER BY src DESC, lsn DESC NULLS LAST, seq DESC NULLS LAST, is_delete DESC) AS rn
  FROM (
    SELECT restaurant_id, item_id, name, category, price, ingredients, is_vegetarian, spice_level,
           0 AS src, NULL::BIGINT AS lsn, NULL::BIGINT AS seq, 0 AS is_delete
    FROM menu_items
    UNION ALL
    SELECT restaurant_id, item_id, name, category, price, ingredients, is_vegetarian, spice_level,
           1, lsn, seq, CASE WHEN op = 'delete' THEN 1 ELSE 0 END
    FROM menu_changes
  )
)
WHERE rn = 1 AND is_delete = 0
