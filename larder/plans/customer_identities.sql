-- Customers linked by equal emails or phones, directly or over others, are one person.
SELECT customer_id, person_id, count(*) OVER (PARTITION BY person_id) AS accounts
FROM (
  WITH RECURSIVE marks AS (
    SELECT customer_id, 'email' AS kind, regexp_replace(lower(email), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS value FROM dim_customers
    UNION ALL
    SELECT customer_id, 'phone', ltrim(regexp_replace(phone, '[^0-9]', '', 'g'), '0') FROM dim_customers
  ),
  links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM marks a JOIN marks b ON a.kind = b.kind AND a.value = b.value AND a.value <> '' AND a.customer_id <> b.customer_id
  ),
  reached AS (
    SELECT customer_id, customer_id AS other FROM dim_customers
    UNION
    SELECT r.customer_id, l.other FROM reached r JOIN links l ON l.one = r.other
  )
  SELECT customer_id, min(other) AS person_id FROM reached GROUP BY 1
)
