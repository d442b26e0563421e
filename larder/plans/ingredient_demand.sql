-- Portions per restaurant, week and ingredient.
WITH parts AS (
  SELECT restaurant_id, CAST(date_trunc('week', order_date) AS DATE) AS week, quantity,
         list_distinct(list_filter(list_transform(string_split(lower(ingredients), ','),
           lambda x: regexp_replace(x, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')), lambda x: x <> '')) AS names
  FROM lines_with_menu
)
SELECT restaurant_id, week, ingredient, CAST(sum(quantity) AS BIGINT) AS portions
FROM (SELECT restaurant_id, week, quantity, UNNEST(CASE WHEN len(names) > 0 THEN names ELSE [NULL] END) AS ingredient FROM parts)
GROUP BY ALL
