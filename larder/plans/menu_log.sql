-- The menu snapshot and every different change, with their order per dish.
SELECT restaurant_id, item_id, price, ingredients, NULL::TIMESTAMP AS moment, true AS listed,
       0 AS src, NULL::BIGINT AS lsn, NULL::BIGINT AS seq, 0 AS op_order
FROM menu_items
UNION ALL
SELECT restaurant_id, item_id, price, ingredients, timezone('UTC', commit_time), op <> 'delete',
       1, lsn, seq, CASE op WHEN 'insert' THEN 1 WHEN 'update' THEN 2 ELSE 3 END
FROM (SELECT DISTINCT ON (lsn, seq, op) * FROM menu_changes)
