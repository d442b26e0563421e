-- Order lines with the menu row of their dish at order time: the last entry among those committed by then.
WITH lines AS (SELECT *, row_number() OVER () AS line FROM silver_fact_order_items)
SELECT l.*, m.listed, m.price, m.ingredients FROM lines l
LEFT JOIN (
  SELECT line, arg_max({'listed': listed, 'price': price, 'ingredients': ingredients},
                       {'src': src, 'lsn': coalesce(lsn, 0), 'seq': coalesce(seq, 0), 'op': op_order}) AS m
  FROM lines JOIN menu_log USING (restaurant_id, item_id)
  WHERE moment IS NULL OR moment <= order_timestamp GROUP BY line
) s USING (line), LATERAL (SELECT s.m.listed AS listed, CASE WHEN s.m.listed THEN s.m.price END AS price,
                                  CASE WHEN s.m.listed THEN s.m.ingredients END AS ingredients) m
