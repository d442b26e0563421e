-- Reviews per dish ordered, and those that name it.
WITH linked AS (
  SELECT DISTINCT review_id, rating, item_name,
         contains(regexp_replace(lower(review_text), '[\s\x{00A0}]+', ' ', 'g'),
                  trim(regexp_replace(lower(item_name), '[\s\x{00A0}]+', ' ', 'g'))) AS named
  FROM valid_reviews JOIN silver_fact_order_items USING (order_id)
)
SELECT item_name, count(*) AS reviews, CAST(floor(avg(rating) * 100 + 0.5000001) / 100 AS DECIMAL(12, 2)) AS avg_rating,
       count_if(named) AS mentions,
       CAST(floor(avg(rating) FILTER (named) * 100 + 0.5000001) / 100 AS DECIMAL(12, 2)) AS mention_rating
FROM linked GROUP BY 1
