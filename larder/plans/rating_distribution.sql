-- Distinct valid reviews per star rating.
SELECT rating, CAST(count(DISTINCT review_id) AS BIGINT) AS reviews FROM valid_reviews GROUP BY rating
